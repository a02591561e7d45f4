"""The corpus operators applied to a folder of tables, each as ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import decontaminate, language, merkle, packing, page_text, pii, quality, repeated_text, similarity_join, token_alignment, token_files, vector_search
from .common import held_out, read_corpus
from .piece_encoder import decode_pieces, default_piece_model, encode_pieces
from .tokens import default_tokenizer


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from all documents what an earlier document has already."""
    return repeated_text.remove_repeats(read_corpus(spark, tables_dir, "documents"))


def token_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as coded token files and report each document as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, tables_dir, "documents"), default_tokenizer(), path)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(packing.cut_pieces(read_corpus(spark, tables_dir, "documents"), default_tokenizer()))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return pii.pii_report(read_corpus(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose runs of five words are at least 80 % alike."""
    return similarity_join.near_duplicates(read_corpus(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest vectors for every twentieth vector."""
    return vector_search.nearest(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return page_text.extract_text(read_corpus(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, having learnt from three quarters of them."""
    docs = read_corpus(spark, tables_dir, "documents")
    languages = language.train_languages(docs.where(~held_out("doc_id")))
    found = language.predict_languages(docs, languages)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    return decontaminate.contamination_report(read_corpus(spark, tables_dir, "documents"),
                                              read_corpus(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for quality, having learnt from labels outside the held-out quarter."""
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare how a byte-level tokenizer and a SentencePiece model cut all documents."""
    found = token_alignment.align_documents(
        read_corpus(spark, tables_dir, "documents"), token_alignment.default_byte_tokenizer(), default_piece_model(),
        describe=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode the ids again."""
    encoded = encode_pieces(read_corpus(spark, tables_dir, "documents"), default_piece_model())
    decoded = decode_pieces(encoded, default_piece_model())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def verify_documents(docs: DataFrame, seen: Column) -> DataFrame:
    """Record a manifest of ``docs``, then check each row's proof against ``seen``.

    ``seen`` is the digest (``merkle.document_digest``) of the document as found at the check.
    The recorded digests, the root that ``seen`` leads to, and whether it is the recorded one
    are returned in lower-case hexadecimal.
    """
    path = scratch_path(docs.sparkSession, "manifest")
    merkle.write_manifest(docs.withColumn("seen", seen), path, keep=("seen",))
    proofs = (merkle.read_proofs(docs.sparkSession, path)
              .withColumn("folded_root", merkle.fold_proof("seen", "proof"))
              .withColumn("proof_sha256", merkle.siblings_digest("proof")))
    digests = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return proofs.select("doc_id", *[F.lower(F.hex(c)).alias(c) for c in digests],
                         (F.col("folded_root") == F.col("root")).alias("verified"))
