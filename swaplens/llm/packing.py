"""Best-fit packing of token pieces into training sequences by exact complements.

How many sequences are needed depends only on how many pieces there are of each length,
and a length is at most the capacity. So the plan is made from those counts, and the size
of its input does not depend on the corpus:

1. Start a sequence with the longest length left.
2. Look for one, two or three available lengths that fill the gap exactly. An index of
   the sums of two lengths finds triples.
3. If there are none, add the longest length that fits and go on with the smaller gap.
4. Repeat the finished pattern as often as the counts allow.

Then each piece takes the place that its running number among the pieces of its length
gives it. Numbering needs only counts per partition and length, so neither a common length
nor a large partition meets in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.frames import materialize
from .common import map_rows, texts
from .tokens import TextEncoder

CAPACITY = 2048


def _exact_fill(gap: int, left: np.ndarray, pairs: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""
    if left[gap]:
        return [gap]

    def two(total: int, left: np.ndarray) -> list[int] | None:
        a = np.arange((total + 1) // 2, total)
        fits = (left[a] > 0) & (left[total - a] > (a * 2 == total))
        return [int(a[fits][-1]), total - int(a[fits][-1])] if fits.any() else None

    if found := two(gap, left):
        return found
    first = np.flatnonzero(left[:gap])
    for a in first[pairs[gap - first]][::-1]:
        left[a] -= 1
        found = two(gap - int(a), left)
        left[a] += 1
        if found:
            return [int(a), *found]
    return None


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that share a sequence, each with its number of sequences."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[list[int], int]] = []
    while len(lengths := np.flatnonzero(left)):
        if len(plan) % 64 == 0:  # lengths only run out, so an old index has all sums that exist
            there = (left > 0).astype(np.float32)
            pairs = np.convolve(there, there)[:capacity + 1] > 0.5
        pattern = [int(lengths[-1])]
        left[pattern[0]] -= 1
        while gap := capacity - sum(pattern):
            more = _exact_fill(gap, left, pairs)
            if not more:
                fitting = np.flatnonzero(left[:gap + 1])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            for x in more:
                left[x] -= 1
            pattern += more
        uses = Counter(pattern)
        again = min(int(left[x]) // k for x, k in uses.items())
        for x, k in uses.items():
            left[x] -= again * k
        plan.append((pattern, again + 1))
    return plan


def _number_lengths(items: DataFrame, length_col: str, capacity: int) -> DataFrame:
    """Number the items of each length within their task, so that they need no shuffle for it.

    Returns the task as ``shard``, ``length``, ``number`` (from 0) and the row itself as ``item``.
    """
    def number(batches: Iterator[tuple]) -> Iterator[dict]:
        seen = np.zeros(capacity + 1, np.int64)
        for item, length in batches:
            size = length.to_numpy()
            order = np.argsort(size, kind="stable")
            lengths, first, n = np.unique(size[order], return_index=True, return_counts=True)
            numbers = np.empty(len(size), np.int64)
            numbers[order] = np.arange(len(size)) + np.repeat(seen[lengths] - first, n)
            seen[lengths] += n
            yield {"shard": np.full(len(size), TaskContext.get().partitionId()), "length": length, "number": numbers, "item": item}

    rows = items.select(F.struct(*[F.col(f"`{c}`") for c in items.columns]).alias("item"), F.col(length_col).cast("long").alias("length"))
    schema = StructType().add("shard", "long").add("length", "long").add("number", "long").add(rows.schema["item"])
    return map_rows(rows, schema, number)


def pack(items: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to ``items``.

    Lengths run from 1 to ``capacity``. Sequences have no gaps and start at offset 0. An
    empty table stays empty. Columns of ``items`` may have any other names, but those two
    names are replaced.
    """
    items = items.drop("sequence_id", "offset")
    numbered = materialize(_number_lengths(items, length_col, capacity), "packing-items")
    counts = numbered.groupBy("shard", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(counts.select("shard", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                        "packing-counts")
    total = {r[0]: r[1] for r in bases.groupBy("length").agg(F.sum("n")).collect()}

    # A slot range holds the pieces of one length, by running number, that share an offset.
    ranges, used, first = [], Counter(), 0
    for pattern, times in plan_patterns(total, capacity):
        offset = 0
        for x in pattern:
            ranges.append((x, used[x], first, offset))
            used[x] += times
            offset += x
        first += times
    ranges.sort()
    lengths, starts, firsts, offsets = (np.array(c, np.int64) for c in zip(*ranges)) if ranges else [np.zeros(0, np.int64)] * 4
    by_length = {int(x): slice(*np.searchsorted(lengths, [x, x + 1])) for x in np.unique(lengths)}

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length, number):
        import pandas as pd

        size, number = length.to_numpy(), number.to_numpy()
        at = np.zeros(len(size), np.intp)
        for x in np.unique(size):
            own_ranges, rows = by_length[int(x)], size == x
            at[rows] = own_ranges.start + np.searchsorted(starts[own_ranges], number[rows], "right") - 1
        return pd.DataFrame({"sequence_id": firsts[at] + number - starts[at], "offset": offsets[at]})

    placed = numbered.join(bases.drop("n"), ["shard", "length"]).withColumn("at", place("length", F.col("base") + F.col("number")))
    return placed.select("item.*", "at.sequence_id", "at.offset")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
               with_ids: bool = False) -> DataFrame:
    """Token pieces of each document: its ids and ``end_id``, cut only where they pass ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``, the
    checksum of the ids as little-endian 32-bit integers; ``with_ids`` adds those bytes as
    ``ids``. Null text counts as empty and gives one piece with ``end_id`` alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[tuple]) -> Iterator[dict]:
        encoder = TextEncoder(tokenizer)  # goes with the task: its cache would take memory from all later work of the process
        for ids, text in batches:
            out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for doc_id, t in zip(ids.to_pylist(), texts(text)):
                data = encoder.encode(t) + end
                for at in range(0, len(data), step):
                    part = data[at:at + step]
                    row = (doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None)
                    for column, value in zip(out.values(), row):
                        column.append(value)
            yield out

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), schema, cut)
