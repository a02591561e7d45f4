"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept.
``run`` writes what a stage returns as Parquet and reads it again for the next one, so a
lost executor never costs more than the current stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplens.llm import decontaminate, packing, pii, quality, similarity_join
from swaplens.llm.common import held_out, read_corpus
from swaplens.llm.tokens import default_tokenizer
from swaplens.operators.frames import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = quality.score_quality(docs, quality.train_quality(docs, labels))
    rejected = scores.where(F.col("score") < quality.KEEP_FROM).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = similarity_join.near_duplicates(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a full window of words with a benchmark item.

    Items shorter than a window do not count: a few common words would drop most documents.
    """
    items = read_corpus(spark, tables_dir, "benchmark")
    items = items.where(F.size(decontaminate.words_of(F.col("text"))) >= decontaminate.WINDOW)
    found = decontaminate.find_contamination(docs, items)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048; ``ids`` holds them as 32-bit integers."""
    return packing.pack(packing.cut_pieces(docs, default_tokenizer(), with_ids=True))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
