"""The curated swap table: one row per swap, parsed, checked, partitioned by day.

Reports can read it instead of the raw records: repeated deliveries are gone,
durations are seconds, and ``ticker_known`` says whether network and currency
reports will see the swap.  A load deduplicates on (date1, exchange_id)
(copies share their creation time, so the pair identifies a swap), then
range-partitions the rows to write on the same pair, so each write task
gets a contiguous slice of days and a day partition gets few files.  That is
two shuffles; the second moves only deduplicated rows.

Incremental loads merge on exchange_id: a batch's rows are anti-joined with
the day partitions they touch, so re-running a batch, a repeated delivery or
a late record never adds a second row.

A single swap delivered very many times cannot overload one task: the
deduplication combines copies map-side before any shuffle, and only then are
the rows range-partitioned for writing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_date
from ..functions.durations import duration_seconds
from ..operators.dedup import collapse_copies
from ..sources import storage

log = logging.getLogger(__name__)

CURATED_COLUMNS = ["exchange_id", "created_at", "date1", "partner_id", "ticker_id",
                   "ticker_known", "amount_in_base_currency", "duration_seconds", "loaded_at"]

# Stored with every row: the id of the incremental or streaming batch that
# inserted it (null for a one-shot load), so derived tables can apply exactly
# that batch's rows.
STORED_COLUMNS = [*CURATED_COLUMNS, "load_batch"]
STORED_SCHEMA = ("exchange_id long, created_at timestamp_ntz, date1 date, partner_id long, ticker_id long, "
                 "ticker_known boolean, amount_in_base_currency double, duration_seconds double, "
                 "loaded_at timestamp_ntz, load_batch long")

COMMITS_DIR = "_swaplens_commits"


def curate(swaps: DataFrame, tickers: DataFrame) -> DataFrame:
    """Raw swap records -> one row per swap with the curated columns.

    A duration outside the accepted text forms stops the job.
    """
    parsed = swaps.select(
        "exchange_id", "created_at", calendar_date("created_at").alias("date1"),
        "partner_id", "ticker_id", "amount_in_base_currency",
        duration_seconds("exchange_duration", strict=True).alias("duration_seconds"),
        "loaded_at")
    one = collapse_copies(parsed, ["date1", "exchange_id"])
    known = tickers.select("ticker_id", F.lit(True).alias("_known")).dropDuplicates(["ticker_id"])
    return (one.join(known, "ticker_id", "left")
            .withColumn("ticker_known", F.coalesce(F.col("_known"), F.lit(False)))
            .withColumn("load_batch", F.lit(None).cast("long"))
            .select(*STORED_COLUMNS))


def _write_days(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` to the day folders. Each task writes a contiguous slice of days."""
    (rows.repartitionByRange("date1", "exchange_id").write.mode("append")
     .partitionBy("date1").parquet(folder))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The curated table with the batch that inserted each row."""
    return spark.read.schema(STORED_SCHEMA).parquet(storage.published(spark, path))


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path).select(*CURATED_COLUMNS)


def write_curated(curated: DataFrame, path: str) -> None:
    """Replace the whole curated table at ``path`` (partitioned by date1).

    Only a table this library created may be replaced."""
    storage.publish(curated.sparkSession, path, lambda folder: _write_days(curated, folder))


def merge_into_curated(batch: DataFrame, tickers: DataFrame, path: str,
                       load_batch: int | None = None) -> list[dt.date]:
    """Insert the batch's swaps that the curated table does not hold yet,
    tagged with ``load_batch``.

    Returns the calendar days the batch touches (new rows or not), so callers
    can refresh anything derived from those days.  The anti-join reads only
    those day partitions of the table.
    """
    spark = batch.sparkSession
    folder = storage.open_table(spark, path)
    rows = curate(batch, tickers).withColumn("load_batch", F.lit(load_batch).cast("long")).persist()
    try:
        days = sorted(r.date1 for r in rows.select("date1").distinct().collect())
        if not days:
            return []
        held = read_stored(spark, path).where(F.col("date1").isin(days)).select("date1", "exchange_id")
        _write_days(rows.join(held, ["date1", "exchange_id"], "left_anti").select(*STORED_COLUMNS), folder)
        return days
    finally:
        rows.unpersist()


def _ntz(t: dt.datetime):
    """A zone-less timestamp literal (no session or process time zone involved)."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def last_committed(spark: SparkSession, path: str) -> dt.datetime | None:
    """Upper loaded_at bound of the last committed batch, or None."""
    commits = f"{storage.current(spark, path)}/{COMMITS_DIR}"
    if not storage.exists(spark, commits):
        return None
    row = spark.read.json(commits).agg(F.max("loaded_until").alias("t")).first()
    return None if row.t is None else dt.datetime.fromisoformat(row.t)


def _commit(spark: SparkSession, path: str, batch_no: int, loaded_until: dt.datetime) -> None:
    record = spark.createDataFrame([(batch_no, loaded_until.isoformat())],
                                   "batch long, loaded_until string")
    record.coalesce(1).write.mode("overwrite").json(
        f"{storage.published(spark, path)}/{COMMITS_DIR}/batch={batch_no:08d}")


def incremental_load(swaps: DataFrame, tickers: DataFrame, path: str,
                     batch_span: dt.timedelta = dt.timedelta(days=30),
                     max_batches: int | None = None) -> int:
    """Load raw swaps into the curated table in batches of ``batch_span`` of
    loaded_at, in load order, committing each batch's upper bound.

    Restartable: a new run resumes after the last committed bound, and a batch
    that was written but not committed is merged again without duplicates.
    Returns the number of batches run.
    """
    spark = swaps.sparkSession
    commits = f"{storage.open_table(spark, path)}/{COMMITS_DIR}"
    done = last_committed(spark, path)
    pending = swaps if done is None else swaps.where(F.col("loaded_at") > _ntz(done))
    bounds = pending.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds.lo is None:
        return 0
    batch_no = (spark.read.json(commits).agg(F.max("batch")).first()[0] + 1
                if done is not None else 0)
    lower = done
    upper = bounds.lo - dt.timedelta(microseconds=1) if done is None else done
    runs = 0
    while upper < bounds.hi and (max_batches is None or runs < max_batches):
        upper = min(upper + batch_span, bounds.hi)
        window = F.col("loaded_at") <= _ntz(upper)
        if lower is not None:
            window = window & (F.col("loaded_at") > _ntz(lower))
        merge_into_curated(swaps.where(window), tickers, path, batch_no)
        _commit(spark, path, batch_no, upper)
        log.info("curated batch %d committed up to %s", batch_no, upper)
        lower, batch_no, runs = upper, batch_no + 1, runs + 1
    return runs
