"""Approximate nearest neighbours with a hash-prefix forest.

Each tree gives every vector a string of 64 bits, one for each side of a random plane, and
keeps the strings sorted. Vectors that share a long prefix with a query are likely near it.
The search descends in all trees to the longest matches, then climbs in all trees together,
one bit at a time, until the matches number enough candidates. Only those are scored.

Rows are dealt into blocks of bounded size, each with a forest of its own. Query chunks
visit all blocks, and the best of all blocks are merged. So a vector with very many copies
spreads over all blocks, and no task holds more than a block and a chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
CHUNK_QUERIES = 4_096
TREES = 32
# Share of a block that is scored for each query. On independent random directions, the
# hardest case, this finds more than nine tenths of the 20 nearest.
CANDIDATE_SHARE = 0.5
# Candidates for each wanted neighbour at least: the fewer rows there are, the less the nearest stand out.
CANDIDATES_PER_RESULT = 20
_BITS = 64


class PrefixForest:
    """Sorted hash strings of the rows of one block."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11) -> None:
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        # One more dimension gives all rows the same length, so that the smallest angle is the largest product.
        longest = norms.max(initial=0.0) or 1.0
        rest = np.sqrt(np.maximum(0.0, 1 - (norms / longest) ** 2))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, _BITS))
        hashes = [self._strings(np.column_stack([vectors / longest, rest]), p) for p in self.planes]
        self.order = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.order)]

    @staticmethod
    def _strings(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(points @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query, the rows found when the matches of all trees first number ``enough``."""
        points = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
        strings = [self._strings(points, p) for p in self.planes]
        low = np.zeros((len(self.planes), len(queries)), np.int64)
        high = np.full_like(low, len(self.vectors))
        open_ = np.full(len(queries), True)
        for depth in range(_BITS, 0, -1):
            tail = np.uint64((1 << (_BITS - depth)) - 1)
            at = np.flatnonzero(open_)
            found = [(np.searchsorted(rows, s[at] & ~tail, "left"), np.searchsorted(rows, s[at] | tail, "right"))
                     for rows, s in zip(self.sorted, strings)]
            starts, ends = (np.array(x) for x in zip(*found))
            done = self._distinct(starts, ends) >= enough
            low[:, at[done]], high[:, at[done]] = starts[:, done], ends[:, done]
            open_[at[done]] = False
            if not open_.any():
                break
        out = []
        for q in range(len(queries)):
            met = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, low[:, q], high[:, q]):
                met[order[a:b]] = True
            out.append(np.flatnonzero(met))
        return out

    def _distinct(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Expected number of different rows in the ranges of all trees."""
        n = max(1, len(self.vectors))
        return n * (1 - np.prod(1 - (ends - starts) / n, axis=0))


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int, share: float = CANDIDATE_SHARE, trees: int = TREES) -> pd.DataFrame:
    """The ``k`` best rows found for each query, itself excepted; ties go to the smaller id."""
    forest = PrefixForest(vectors, trees)
    enough = max(min(len(ids), CANDIDATES_PER_RESULT * k), int(share * len(ids)))
    out = []
    for query_id, query, rows in zip(query_ids, queries, forest.candidates(queries, enough)):
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:
            rough = vectors[rows] @ query
            last = np.partition(rough, -k)[-k]
            rows = rows[rough >= last - 1e-9 * (1 + abs(last))]
        scores = (vectors[rows] * query).sum(axis=1)  # unlike @, this gives equal vectors equal scores
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that is a query.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` in double precision. A query never finds itself, and finds all
    others if there are fewer than ``k``. Vectors take no part if they are null, empty, zero
    or hold a null or a value that is not finite, nor do those of another length than most.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", v.alias("v"), is_query.alias("query")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    sizes = (usable.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries"))
             .orderBy(F.desc("n"), "size").first())
    size, rows, queries = sizes or (0, 1, 1)
    blocks, chunks = -(-rows // BLOCK_ROWS), max(1, -(-queries // CHUNK_QUERIES))
    usable = usable.where(F.size("v") == size)

    def dealt(salt: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")

    def everywhere(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    indexed = usable.select("vec_id", "v", dealt(1, blocks).alias("block"), everywhere(chunks).alias("chunk"))
    asked = usable.where("query").select("vec_id", "v", dealt(2, chunks).alias("chunk"), everywhere(blocks).alias("block"))

    def search(block: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        if block.empty or chunk.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(block["vec_id"].to_numpy(), np.stack(block["v"]), chunk["vec_id"].to_numpy(),
                                np.stack(chunk["v"]), k)

    found = (indexed.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows from each block
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
