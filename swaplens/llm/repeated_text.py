"""Removal of passages that an earlier document has already, found with suffix arrays.

A byte goes if some string of ``LENGTH`` bytes around it also starts in a document with a
smaller id. A suffix array over the whole corpus would not fit in one place, so the corpus
is cut into fragments that can be sorted independently:

1. Every window of ``LENGTH`` bytes is assigned to the smallest hash of the 16-byte strings
   inside it. Equal windows have equal smallest hashes. Neighbouring windows with the same
   hash form one fragment.
2. Fragments are compared only if their hash occurs in several texts. They are dealt out by
   hash, so all occurrences of a window meet.
3. Each bucket sorts the suffixes of its fragments and scans the common prefixes of
   neighbours with a stack. This visits the tree of common-prefix intervals. An interval
   whose occurrences follow different bytes is a maximal repeat, and it is reported with
   all its occurrences, not only with neighbours. In every document but the first, the
   repeat is removed.

Copies of whole documents are found by digest. A task passes on only the first of equal
fragments, so a passage that is everywhere costs each task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.frames import materialize
from .common import in_slices, map_rows, texts
from .repeated import repeated_hashes

LENGTH = 50
_GRAM = 16
_BUCKETS = 256           # at least; large corpora get one for every ``_BUCKET_HASHES`` repeated hashes
_BUCKET_HASHES = 30_000
_COMPARED = 500_000      # bytes of fragments whose suffixes are sorted at once
_LONGEST_RUN = 128
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


def window_hashes(data: bytes) -> np.ndarray:
    """For each window of ``LENGTH`` bytes, the smallest hash of the 16-byte strings in it."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    w = _words(data)
    h = (w[:-8] * _M1) ^ (w[8:] + _M2)
    h ^= h >> np.uint64(32)
    h *= _M2
    h ^= h >> np.uint64(29)
    h *= _M1
    width, left = 1, LENGTH - _GRAM + 1
    while width * 2 <= left:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return np.minimum(h[:len(h) - (left - width)], h[left - width:]) if width < left else h


def fragments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each run of windows with the same hash.

    Periodic text has very long runs. They are cut every ``_LONGEST_RUN`` windows, which
    keeps every window in one fragment and the suffixes short.
    """
    h = window_hashes(data)
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.intp)
    lengths = np.diff(np.append(starts, len(h)))
    if (lengths > _LONGEST_RUN).any():
        starts = np.concatenate([np.arange(a, a + n, _LONGEST_RUN) for a, n in zip(starts, lengths)])
    return h[starts], starts, np.append(starts[1:], len(h))[:len(starts)] + LENGTH - 1


def _sorted_suffixes(texts_: list[bytes], places: np.ndarray) -> list[tuple[bytes, int, int]]:
    """The suffixes that start at the (text, place) rows of ``places``, in order."""
    return sorted((texts_[t][i:], t, i) for t, i in places.tolist())


def _repeat_intervals(texts_: list[bytes], suffixes: list[tuple[bytes, int, int]], least: int) -> Iterator[tuple[int, int, int]]:
    """Length of each maximal repeat, and the first and end of its occurrences in ``suffixes``.

    The lengths of common prefixes of neighbours are scanned with a stack of open intervals.
    A closed interval counts if its occurrences follow at least two different bytes or the
    start of a text.
    """
    def shared(x: bytes, y: bytes) -> int:
        n = min(len(x), len(y))
        difference = int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])
        return n - (difference.bit_length() + 7) // 8

    def before(k: int) -> int | tuple[int, int]:
        _, t, i = suffixes[k]
        return texts_[t][i - 1] if i else (t, -1)

    stack: list[list] = []  # open intervals: length, first suffix, byte before all of them (None: several)
    mixed = object()
    for k in range(1, len(suffixes) + 1):
        length = shared(suffixes[k - 1][0], suffixes[k][0]) if k < len(suffixes) else 0
        length = length if length >= least else 0
        first, left = k - 1, before(k - 1) if stack or length else mixed
        while stack and stack[-1][0] > length:
            size, first, byte = stack.pop()
            left = byte if byte == left else mixed
            if left is mixed or isinstance(left, tuple):
                yield size, first, k
        if length and (not stack or stack[-1][0] < length):
            stack.append([length, first, left])
        elif stack and stack[-1][2] != left:
            stack[-1][2] = mixed


def maximal_repeats(texts_: list[bytes], least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """All maximal repeats of at least ``least`` bytes: their length and all occurrences.

    An occurrence is a text's number and a place in it.
    """
    places = np.array([(t, i) for t, x in enumerate(texts_) for i in range(len(x) - least + 1)], np.int64).reshape(-1, 2)
    suffixes = _sorted_suffixes(texts_, places)
    for size, first, end in _repeat_intervals(texts_, suffixes, least):
        yield size, [s[1:] for s in suffixes[first:end]]


def _repeat_starts(parts: list[bytes], docs_: np.ndarray) -> np.ndarray:
    """(fragment, place) of the windows that occur in two documents and may start a maximal repeat.

    Windows are told apart by a hash. If the same byte comes before all occurrences of a
    window, the repeats that it belongs to start further left, and it is left out.
    """
    data = b"".join(parts)
    sizes = np.array([len(p) for p in parts])
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + place
    w, n = _words(data), len(data) - LENGTH + 1
    h = np.zeros(n, np.uint64)
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        h = (h ^ (h >> np.uint64(31)) ^ w[i:i + n]) * _M1
    h = h[at]
    order = np.argsort(h)
    h, doc = h[order], docs_[owner[order]]
    left = np.where(place == 0, 256, np.frombuffer(data, np.uint8)[at - 1].astype(np.int64))[order]
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    last_left = np.maximum.reduceat(left, starts)
    open_ = ((np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts))
             & ((last_left == 256) | (np.minimum.reduceat(left, starts) != last_left)))
    kept = order[np.repeat(open_, np.diff(np.append(starts, len(h))))]
    return np.stack([owner[kept], place[kept]], axis=1)


def _in_portions(groups: Iterable[list[int]], parts: list[bytes]) -> Iterator[list[int]]:
    """Whole groups of fragments together, up to about ``_COMPARED`` bytes. Different groups share no window."""
    portion: list[int] = []
    size = 0
    for group in groups:
        portion += group
        size += sum(len(parts[k]) for k in group)
        if size >= _COMPARED:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _covered(docs_: np.ndarray, places: np.ndarray, keys: np.ndarray, parts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Byte ranges (document, start, end) that an earlier document has, within one bucket."""
    first: dict[bytes, int] = {}
    members: dict[int, list[int]] = {}
    again: dict[int, list[int]] = {}  # later places of a fragment in the document that has it first
    for k in np.lexsort((places, docs_)).tolist():  # by document, so that the first of equal fragments stays
        same = first.setdefault(parts[k], k)
        if same == k:
            members.setdefault(int(keys[k]), []).append(k)
        elif docs_[same] < docs_[k]:
            yield docs_[k], places[k], places[k] + len(parts[k])
        else:
            again.setdefault(same, []).append(k)
    for open_ in _in_portions((g for g in members.values() if docs_[g[0]] != docs_[g[-1]]), parts):
        left = [parts[k] for k in open_]
        suffixes = _sorted_suffixes(left, _repeat_starts(left, docs_[open_]))
        owners = docs_[[open_[t] for _, t, _ in suffixes]]
        reach = np.zeros(len(suffixes), np.int64)  # repeats lie within each other; the longest one counts
        for size, a, b in _repeat_intervals(left, suffixes, LENGTH):
            later = owners[a:b] > owners[a:b].min()
            reach[a:b] = np.maximum(reach[a:b], size * later)
        for j in np.flatnonzero(reach).tolist():
            _, t, i = suffixes[j]
            for k in (open_[t], *again.get(open_[t], ())):
                yield docs_[k], places[k] + i, places[k] + i + reach[j]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Union of (start, end) rows as sorted ranges that do not touch."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], axis=1)


def _range_columns(rows: Iterator[tuple[int, int, int]]) -> dict[str, list]:
    """Ranges as one row per document with packed (start, end) pairs."""
    table = np.array(list(rows), np.int64).reshape(-1, 3)
    table = table[np.argsort(table[:, 0], kind="stable")]
    ids, at = np.unique(table[:, 0], return_index=True)
    return {"doc_id": ids, "spans": [_merged(x[:, 1:]).tobytes() for x in np.split(table, at[1:])] if len(ids) else []}


def _fragment_rows(docs: DataFrame, repeated: Broadcast, buckets: int) -> DataFrame:
    """Per task and bucket, the fragments with repeated hashes; rows with ``n`` 0 have ranges already settled."""
    import zstandard

    def cut(batches: Iterator[tuple]) -> Iterator[dict]:
        copies: set[bytes] = set()
        first: dict[bytes, int] = {}
        held: list[tuple] = []
        settled: list[tuple[int, int, int]] = []
        size = 0

        def packed() -> Iterator[dict]:
            press = zstandard.ZstdCompressor(level=3).compress
            keys = np.array([h[0] for h in held], np.uint64)
            order = np.argsort(keys, kind="stable")
            bucket = (keys[order] % np.uint64(buckets)).astype(np.int64)
            order = order[np.argsort(bucket, kind="stable")]
            ends = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                k, d, p, t = zip(*[held[i] for i in order[ends[b]:ends[b + 1]]])
                head = np.array([np.array(k, np.uint64).view(np.int64), d, p, list(map(len, t))], np.int64)
                yield {"bucket": [b], "n": [len(k)], "data": [press(head.tobytes() + b"".join(t))]}
            if settled:
                yield {"bucket": [settled[0][0] % buckets], "n": [0], "data": [press(np.array(settled, np.int64).tobytes())]}

        for ids, text in in_slices(batches):
            for doc_id, t in zip(ids.to_pylist(), texts(text)):
                data = t.encode()
                digest = xxhash.xxh3_128_digest(data)
                if digest in copies:
                    continue
                copies.add(digest)
                keys, starts, ends = fragments(data)
                for i in np.flatnonzero(repeated.value.passes(keys)).tolist():
                    start, end = int(starts[i]), int(ends[i])
                    part = data[start:end]
                    earlier = first.setdefault(part, doc_id)
                    if earlier < doc_id:
                        settled.append((doc_id, start, end))
                    else:
                        held.append((int(keys[i]), doc_id, start, part))
                        size += len(part) + 150
                if size > 50_000_000:
                    yield from packed()
                    first, held, settled, size = {}, [], [], 0
        yield from packed()

    # In order of ids within a task, the first of equal texts or fragments is the one that counts.
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").sortWithinPartitions("doc_id")
    return map_rows(rows, "bucket int, n long, data binary", cut)


def _removed_ranges(docs: DataFrame) -> DataFrame:
    """Ranges to remove, as rows of ``doc_id`` and packed ``spans``; a document may have several rows."""
    repeated = repeated_hashes(docs, lambda t: np.unique(window_hashes(t.encode())))

    def compare(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        heads, pieces, settled = [np.zeros((3, 0), np.int64)], [], []
        for n, data in zip(parts["n"], parts["data"]):
            raw = zstandard.ZstdDecompressor().decompress(data)
            if not n:
                settled += np.frombuffer(raw, np.int64).reshape(-1, 3).tolist()
                continue
            head = np.frombuffer(raw, np.int64, 4 * n).reshape(4, n)
            ends = 32 * n + np.cumsum(head[3])
            pieces += [raw[a:b] for a, b in zip((ends - head[3]).tolist(), ends.tolist())]
            heads.append(head[:3])
        keys, docs_, places = np.concatenate(heads, axis=1)
        return pd.DataFrame(_range_columns(chain(settled, _covered(docs_, places, keys, pieces))))

    buckets = max(_BUCKETS, repeated.value.count() // _BUCKET_HASHES)
    return _fragment_rows(docs, repeated, buckets).groupBy("bucket").applyInPandas(compare, "doc_id long, spans binary")


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per document: what is left after removing passages of earlier documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256``, the digest of the remaining bytes; ``with_text`` adds these as ``kept``.
    Texts count as UTF-8, and null as empty. Texts shorter than ``LENGTH`` bytes stay whole.
    Ids must be unique and not null; other columns are ignored.
    """
    texts_ = docs.select(F.col("doc_id").cast("long"), "text")
    digest = F.sha2(F.col("text").cast("binary"), 256)
    digests = texts_.where(F.octet_length("text") >= LENGTH).select("doc_id", digest.alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(first, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))
    ranges = materialize(_removed_ranges(texts_).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
                         .join(copies, "doc_id", "full"), "removed-ranges")

    def remove(batches: Iterator[tuple]) -> Iterator[dict]:
        for ids, text, spans, copy in in_slices(batches):
            out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for t, parts, whole in zip(texts(text), spans, copy.to_pylist()):
                data = t.encode()
                cut = [[0, len(data)]] if whole else _merged(np.frombuffer(b"".join(parts.as_py() or []), np.int64).reshape(-1, 2)).tolist()
                edges = [0, *(x for span in cut for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                row = (len(data), len(data) - len(kept), len(cut), hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield {"doc_id": ids, **out}

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return map_rows(texts_.join(ranges, "doc_id", "left"), schema, remove)
