"""Hash-tree manifests of a corpus: one digest for all documents, and a short proof for each.

The documents of each language are the leaves of a tree, in ascending ``doc_id`` order. Two
neighbours make a node, and a last one without a neighbour makes a node alone, until one is
left. A last tree joins the languages' nodes in the same way, null first.

A manifest stores only every few levels, by default every eighth. A stored row is then a block
of up to 256 neighbouring nodes below one node of the next stored level. The levels between are hashed again when proofs
are taken and are not kept. So the manifest is hardly larger than its leaves, and no task
holds more than some blocks, whatever the size of a language.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from ..operators.frames import materialize

STORED_EVERY = 8
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# A proof is a chain of steps of 33 bytes: one of these marks and the sibling, or 32 zeros.
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
_STEP = 33


def document_digest(*fields: Column | str) -> Column:
    """SHA-256 (binary) over ``fields``: each with its length in bytes before it, null as a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields or DOCUMENT_FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _node(*children: bytes) -> bytes:
    return sha256("".join(c.hex() for c in children).encode()).digest()


def _levels(nodes: list[bytes], total: int, every: int) -> list[list[bytes]]:
    """All levels of a block of a tree with ``total`` nodes at the block's lowest level."""
    levels = [list(nodes)]
    for _ in range(min(every, (int(total) - 1).bit_length())):
        below = levels[-1]
        levels.append([_node(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


@F.pandas_udf(BinaryType())
def _top(nodes: pd.Series, total: pd.Series, every: pd.Series) -> pd.Series:
    return pd.Series([_levels(*block)[-1][0] for block in zip(nodes, total, every)], dtype=object)


def _steps(levels: list[list[bytes]], at: int) -> bytes:
    out = []
    for level in levels[:-1]:
        beside = at ^ 1
        out.append(ALONE + bytes(32) if beside >= len(level) else (LEFT if beside < at else RIGHT) + level[beside])
        at >>= 1
    return b"".join(out)


@F.pandas_udf(ArrayType(BinaryType()))
def _proofs(nodes: pd.Series, total: pd.Series, every: pd.Series, above: pd.Series) -> pd.Series:
    """The proof of each node of a block, given that of the node above the block."""
    blocks = (_levels(*block) for block in zip(nodes, total, every))
    return pd.Series([[_steps(b, i) + a for i in range(len(b[0]))] for b, a in zip(blocks, above)], dtype=object)


@F.pandas_udf(BinaryType())
def fold_proof(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """The root that ``leaf`` leads to. It equals the manifest's root only for the stored leaf."""
    def fold(node: bytes, steps: bytes) -> bytes:
        for i in range(0, len(steps), _STEP):
            mark, beside = steps[i:i + 1], steps[i + 1:i + _STEP]
            node = _node(node) if mark == ALONE else _node(beside, node) if mark == LEFT else _node(node, beside)
        return node

    return pd.Series([fold(a, b) for a, b in zip(leaf, proof)], dtype=object)


@F.pandas_udf(BinaryType())
def siblings_digest(proof: pd.Series) -> pd.Series:
    """SHA-256 over the siblings of a proof, in the order from leaf to root."""
    return pd.Series([_node(*(p[i + 1:i + _STEP] for i in range(0, len(p), _STEP) if p[i:i + 1] != ALONE))
                      for p in proof], dtype=object)


def _write_blocks(nodes: DataFrame, every: int, path: str) -> DataFrame:
    """Store one level. ``nodes`` has ``tree``, ``total``, ``pos``, ``digest`` and ``row``."""
    blocks = (nodes.groupBy("tree", "total", F.shiftright("pos", every).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("nodes")))
    blocks.write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _write_tree(leaves: DataFrame, order: str, every: int, path: str) -> DataFrame:
    """Store the trees of ``leaves`` (``tree``, ``digest``, ``row``), and return their last nodes.

    Leaves are sorted across tasks. A leaf's place is its place in its task plus the number of
    leaves in the tasks before, so a tree may spread over any number of tasks.
    """
    keys = ["tree", order, "digest"]
    placed = materialize(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("at", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("at", 33)), "sorted-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = materialize(runs.select("tree", "part", F.sum("n").over(tree).alias("total"),
                                   (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")),
                       "leaf-counts")
    nodes = placed.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift"))
    largest = runs.agg(F.max("total")).first()[0] or 0
    for level in range(_stored_levels(largest, every)):
        blocks = _write_blocks(nodes, every, f"{path}/{level}")
        nodes = blocks.select("tree", F.ceil(F.col("total") / (1 << every)).alias("total"),
                              F.col("block").alias("pos"), _top("nodes.digest", "total", F.lit(every)).alias("digest"),
                              F.lit(None).cast("string").alias("row"))
    return nodes.select("tree", "digest")


def _stored_levels(leaves: int, every: int) -> int:
    return max(1, -(-(max(leaves, 1) - 1).bit_length() // every))


def _take_proofs(spark: SparkSession, every: int, path: str, above: DataFrame) -> DataFrame:
    """Leaves below ``above``: its columns, with ``digest``, ``row`` and the whole ``proof``.

    ``above`` has ``tree`` and ``proof`` for each tree's last node, and any other columns.
    """
    largest = spark.read.parquet(f"{path}/0").agg(F.max("total")).first()[0] or 0
    others = [c for c in above.columns if c not in ("tree", "proof")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(range(_stored_levels(largest, every))):
        blocks = spark.read.parquet(f"{path}/{level}").join(above, ["tree", "block"])
        nodes = blocks.select("tree", *others, F.inline(F.arrays_zip(
            "nodes", _proofs("nodes.digest", "total", F.lit(every), "proof").alias("proofs"))).alias("node", "proof"))
        above = nodes.select("tree", *others, "proof", F.col("node.pos").alias("block"))
    return nodes.select("tree", *others, "proof", "node.digest", "node.row")


def write_manifest(docs: DataFrame, path: str, digest: Column | None = None, keep: tuple[str, ...] = (),
                   stored_every: int = STORED_EVERY) -> None:
    """Store the trees over all rows of ``docs`` in the new folder ``path``.

    ``digest`` is a row's leaf (default: ``document_digest`` over its five fields). ``keep``
    names further columns to store beside the leaf. Every row is a leaf: rows with one id stand
    in the order of their digests, and a null id comes first. Null and empty text differ.
    """
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        (document_digest() if digest is None else digest).alias("digest"),
        F.struct("doc_id", *keep).alias("row")), "leaves")
    languages = _write_tree(leaves, "row.doc_id", stored_every, f"{path}/documents")
    languages = materialize(languages.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row")),
                            "languages")
    root = _write_tree(languages, "row.name", stored_every, f"{path}/languages")
    root.withColumn("stored_every", F.lit(stored_every)).write.parquet(f"{path}/root")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``leaf``, ``subroot`` of its language, ``root``,
    ``proof`` and the columns kept. All digests are binary. An empty manifest has no rows."""
    root = spark.read.parquet(f"{path}/root")
    every = root.agg(F.max("stored_every")).first()[0] or STORED_EVERY
    root = root.select("tree", F.col("digest").alias("root"), F.lit(b"").alias("proof"))
    languages = _take_proofs(spark, every, f"{path}/languages", root).select(
        F.col("row.name").alias("tree"), "root", F.col("digest").alias("subroot"), "proof")
    found = _take_proofs(spark, every, f"{path}/documents", languages)
    return found.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
