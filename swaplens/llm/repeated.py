"""A compact filter for hashes that occur in more than one text of a corpus.

The filter is a bit map of fixed size, so it can go to every executor whatever the size of
the corpus. A repeated hash always has its bit set. A bit that is set by chance costs work
but changes no result, because everything that passes is compared exactly afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_slices, map_rows, texts

FILTER_BITS = 28  # 32 MB
_BUCKET_BITS = 10
_HELD = 2_000_000  # hashes that a task holds before it passes them on
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class HashFilter:
    """Bit map over the top ``FILTER_BITS`` bits of 64-bit hashes, once they are spread.

    Callers often keep the smallest hash of several. Multiplying by an odd number deals
    these over the whole map again and keeps different hashes apart.
    """

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __contains__(self, value: int) -> bool:
        return bool(self.passes(np.array([value], np.uint64))[0])

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes * _SPREAD >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def count(self) -> int:
        """Bits that are set: about as many as there are repeated hashes."""
        return int(np.bitwise_count(self.bits).sum())


def merged(held: list[np.ndarray]) -> np.ndarray:
    """All values of ``held``, sorted. Empties the list and sorts in place, as tasks hold millions of them."""
    values = np.concatenate(held)
    held.clear()
    values.sort()
    return values


def repeated_hashes(docs: DataFrame, hashes_of: Callable[[str], np.ndarray]) -> Broadcast:
    """Broadcast ``HashFilter`` of the hashes that ``hashes_of`` gives for two texts or more.

    A task passes on each hash at most twice per two million, however many of its texts
    have it, so a hash that is everywhere does not pile up in one bucket.
    """
    def gather(batches: Iterator[tuple]) -> Iterator[dict]:
        seen: set[bytes] = set()
        held: list[np.ndarray] = []
        size = 0

        def packed() -> dict:
            values = merged(held)
            values = values[np.concatenate([np.ones(min(2, len(values)), bool), values[2:] != values[:-2]])]  # two of each at most
            cuts = np.searchsorted(values, np.arange(1, 1 << _BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS))
            parts = np.split(values, cuts)
            return {"bucket": np.arange(len(parts)), "hashes": [p.tobytes() for p in parts]}

        for (text,) in in_slices(batches):
            for t in texts(text):
                key = xxhash.xxh3_128_digest(t)
                if key not in seen:  # a copy adds nothing
                    seen.add(key)
                    held.append(np.unique(hashes_of(t)) * _SPREAD)
                    size += len(held[-1])
                if size > _HELD:
                    yield packed()
                    size = 0
        if size:
            yield packed()

    def find(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.frombuffer(b"".join(parts["hashes"]), np.uint64))
        twice = values[1:][values[1:] == values[:-1]] >> np.uint64(64 - FILTER_BITS)
        bits = np.zeros(1 << (FILTER_BITS - _BUCKET_BITS), np.uint8)
        bits[(twice & np.uint64(len(bits) - 1)).astype(np.intp)] = 1
        # Few bits are set in a small corpus, so packed like this the map is no load for the driver.
        return pd.DataFrame({"bucket": [key[0]], "bits": [zlib.compress(np.packbits(bits, bitorder="little"), 1)]})

    found = (map_rows(docs.select("text"), "bucket int, hashes binary", gather)
             .where(F.length("hashes") > 0).groupBy("bucket").applyInPandas(find, "bucket int, bits binary"))
    bits = np.zeros((1 << _BUCKET_BITS, 1 << (FILTER_BITS - _BUCKET_BITS - 3)), np.uint8)
    for row in found.toLocalIterator():
        bits[row.bucket] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return docs.sparkSession.sparkContext.broadcast(HashFilter(bits.ravel()))
