"""Fixed schemas and readers for the raw tables.

Tables live as ``<root>/<name>.parquet``.  Reading with an explicit schema keeps
types stable (timestamps are zone-less ``timestamp_ntz``) and lets the Parquet
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SWAPS_SCHEMA = T.StructType([
    T.StructField("exchange_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("ticker_id", T.LongType()),
    T.StructField("amount_in_base_currency", T.DoubleType()),
    T.StructField("exchange_duration", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TICKERS_SCHEMA = T.StructType([
    T.StructField("ticker_id", T.LongType()),
    T.StructField("network_id", T.LongType()),
    T.StructField("currency_id", T.LongType()),
])

MARKET_VOLUMES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("volume24h", T.DoubleType()),
])

SUPPORTED_ASSETS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("network", T.StringType()),
])

LISTING_SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "swaps": SWAPS_SCHEMA,
    "tickers": TICKERS_SCHEMA,
    "market_volumes": MARKET_VOLUMES_SCHEMA,
    "supported_assets": SUPPORTED_ASSETS_SCHEMA,
    "listing_snapshots": LISTING_SNAPSHOTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the service tables from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_swaps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "swaps")


def read_tickers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tickers")


def read_market_volumes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_volumes")


def read_supported_assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "supported_assets")


def read_listing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_snapshots")


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int = 1_000) -> DataFrame:
    """Read a table as a file stream, whether it is one file or a folder of part files.

    New Parquet files for ``name`` that appear under ``root`` are picked up as
    they land; the source's checkpoint remembers which files were processed.  A
    backlog is taken up in batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
