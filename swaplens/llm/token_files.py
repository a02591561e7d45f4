"""Token corpora on disk: whole texts as coded blocks, in ascending document order.

A corpus is a Parquet folder with one row per block. A block holds whole documents with
consecutive ids in sorted order, coded by ``token_coder``. Blocks are independent, so a
reader can start anywhere and a damaged block harms no other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import in_slices, map_rows
from .token_coder import decode_block, encode_block
from .tokens import text_encoder

# A block is closed once it has this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
# So many texts are encoded together: more share more words, but take more memory.
SLICE_ROWS = 4000


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode all texts, each followed by ``end_id``, and write them to the new folder ``path``.

    Null text counts as empty and gives ``end_id`` alone. A null id sorts first. Other
    columns are not stored.
    """
    end = end_id.to_bytes(4, "little")

    def block(part: int, number: int, before: int, ids: list, parts: list[bytes]) -> dict:
        data = np.frombuffer(b"".join(parts), "<u4")
        return {"part": [part], "block": [number], "ids_before": [before], "doc_ids": [ids],
                "lengths": [[len(p) // 4 for p in parts]], "n_ids": [len(data)], "ids": [encode_block(data)]}

    def write(batches: Iterator[tuple]) -> Iterator[dict]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        number = before = size = 0
        ids: list = []
        parts: list[bytes] = []
        for doc_ids, text in in_slices(batches, SLICE_ROWS):
            for doc_id, coded in zip(doc_ids.to_pylist(), encoder.encode_column(text)):
                ids.append(doc_id)
                parts.append(coded.as_py() + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(part, number, before, ids, parts)
                    number, before, size, ids, parts = number + 1, before + size, 0, [], []
        if ids:
            yield block(part, number, before, ids, parts)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    map_rows(ordered, "part int, block int, ids_before long, doc_ids array<long>, lengths array<long>, "
                      "n_ids long, ids binary", write).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document, decoded from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers. ``with_ids``
    adds these bytes as ``ids``.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    firsts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = blocks.join(firsts, "part").select(
        (F.col("first") + F.col("ids_before")).alias("start"), "doc_ids", "lengths", "ids")

    def read(batches: Iterator[tuple]) -> Iterator[dict]:
        for columns in batches:
            for start, doc_ids, lengths, coded in zip(*columns):
                data = decode_block(coded.as_py()).astype("<u4").tobytes()
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                parts = [data[4 * (e - k):4 * e] for e, k in zip(ends, n)]
                yield {"doc_id": doc_ids.as_py(), "start": start.as_py() + ends - n, "n_tokens": n,
                       "ids_crc32": [zlib.crc32(p) for p in parts], "ids": parts}

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return map_rows(placed, schema, read)
