"""Benchmark passages in documents, found by winnowing and confirmed word for word.

1. Each run of ``GRAM`` words gets a hash. Of every ``WINDOW - GRAM + 1`` neighbouring
   hashes only the smallest is kept. Two texts that share ``WINDOW`` words share all hashes
   inside them, and so also a kept one.
2. Documents that share a kept hash with a benchmark item are candidates.
3. Hits are extended on candidates only: each window of ``WINDOW`` words is compared with
   the windows of the items as text, so hash collisions leave no trace.

Items of fewer than ``WINDOW`` words are one window each. They have no kept hash to rely
on, so documents are searched for them by the hash of that whole window.

All steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.frames import materialize

WINDOW = 10
GRAM = 5
# Letters, digits and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TABLE_WORD_BITS = 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in lower case (A to Z only); none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _each_run(items: Column, length: int, make) -> Column:
    """``make`` of every run of ``length`` neighbouring elements; none if there are fewer."""
    starts = F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - (length - 1)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: make(F.slice(items, i, length)))


def _fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Add the array ``marks``: kept hashes, and the hashes of all windows of the lengths ``short``."""
    hashed = texts.withColumn("grams", _each_run(F.col("words"), GRAM, F.xxhash64))
    marks = [_each_run(F.col("grams"), WINDOW - GRAM + 1, F.array_min)]
    marks += [_each_run(F.col("words"), n, F.xxhash64) for n in short]
    return hashed.withColumn("marks", F.concat(*marks)).drop("grams")


def _windows(texts: DataFrame, lengths: list[int], key: str) -> DataFrame:
    """One row per window: ``key``, ``at`` (first word, from 0), ``length`` and ``window`` as text."""
    def of_length(n: int) -> Column:
        return F.transform(_each_run(F.col("words"), n, lambda w: F.array_join(w, " ")),
                           lambda w, i: F.struct(i.alias("at"), F.lit(n).alias("length"), w.alias("window")))

    return texts.select(key, F.explode(F.concat(*map(of_length, lengths))).alias("w")).select(key, "w.*")


def _word(mark: Column) -> Column:
    """The word of a bit table that holds a hash's bit. Its last six bits say which one."""
    return F.shiftrightunsigned(mark, 64 - _TABLE_WORD_BITS).cast("int")


def _bit_table(marks: DataFrame) -> DataFrame:
    """One row with the array ``bits``, of fixed size: the bits of all ``marks`` are set."""
    words = (marks.groupBy(_word(F.col("mark")).cast("long").alias("id"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")))
    every = marks.sparkSession.range(1 << _TABLE_WORD_BITS).join(words, "id", "left")
    rows = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(rows, lambda r: r.bits).alias("bits"))


def _may_be_known(mark: Column) -> Column:
    """Test of a hash against the column ``bits``, a bit table; every hash of the table passes."""
    return F.getbit(F.get(F.col("bits"), _word(mark)), mark.bitwiseAND(63).cast("int")) == 1


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per ``doc_id``: its words, how many lie in benchmark windows, and the items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (``item_id`` as strings, sorted
    as such; empty if there is no hit). Null or empty texts have no words, and items without
    words never occur. Repeated rows count once.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = materialize(items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))), "benchmark-words")
    short = sorted(r[0] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())
    # Written first, so that Spark knows their size when it chooses how to join.
    known = materialize(_fingerprints(items, short).select(F.explode("marks").alias("mark")).distinct(), "benchmark-marks")
    lengths = [*short, WINDOW]
    item_windows = materialize(_windows(items, lengths, "item_id").join(items.select("item_id", "length"), ["item_id", "length"], "left_semi")
                               .select("item_id", "window").distinct(), "benchmark-windows")

    # One pass over the texts. Words are kept only where a kept hash may be an item's.
    marked = _fingerprints(docs.select("doc_id", words_of(F.col("text")).alias("words")), short)
    shared = F.filter("marks", _may_be_known)
    marked = marked.withColumn("bits", _bit_table(known).scalar())
    marked = materialize(marked.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), shared.alias("marks"))
                         .select("doc_id", "n_words", "marks", F.when(F.size("marks") > 0, F.col("words")).alias("words")), "marked-documents")
    candidates = marked.select("doc_id", F.explode("marks").alias("mark")).join(known, "mark", "left_semi").select("doc_id").distinct()
    texts = marked.where("words is not null").select("doc_id", "words").join(candidates, "doc_id", "left_semi")
    hits = materialize(_windows(texts, lengths, "doc_id")
                       .join(item_windows.select("window").distinct(), "window", "left_semi").distinct(), "benchmark-hits")
    earlier = Window.partitionBy("doc_id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    new = end - F.greatest("at", F.least(end, F.coalesce(F.max(end).over(earlier), F.lit(0))))
    covered = hits.withColumn("new", new).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    by_item = (hits.select("doc_id", "window").distinct().join(item_windows, "window")
               .select("doc_id", F.col("item_id").cast("string").alias("item_id")).distinct()
               .groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    return (marked.select("doc_id", "n_words").distinct().join(covered, "doc_id", "left").join(by_item, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_contamination`` with the items as a count and a digest, and a flag for any hit."""
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
