"""Publishing results: a fully refreshed result table and CSV reports.

Every write is a new version that replaces the previous one only when it is complete, so a
run that fails or stops leaves the previous content in place (see ``sources.storage``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources import storage

MISSING_COIN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("volume24h", T.DoubleType()),
])

# RFC 4180 quoting: a quote inside a field is doubled, not backslash-escaped.
# White space is data (a symbol may end in a blank), so nothing is trimmed.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# Unquoted empty fields are nulls, quoted ones are empty text, and text may hold line breaks.
CSV_READ_OPTIONS = {"nullValue": "\u0001", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current content of a published Parquet table."""
    return spark.read.schema(schema).parquet(storage.published(spark, path))


@dataclass
class RefreshResult:
    table: DataFrame
    row_count: int
    preview: DataFrame


def refresh_table(new_content: DataFrame, path: str, schema: T.StructType,
                  order_by: str = "id", preview_rows: int = 10) -> RefreshResult:
    """Replace the whole content of the Parquet table at ``path``.

    The new content becomes a version of its own, which readers see only once it is complete.
    A run that fails or stops leaves the table as it was.
    """
    spark = new_content.sparkSession
    rows = new_content.select([f.name for f in schema.fields])
    storage.publish(spark, path, lambda folder: rows.write.parquet(folder))
    table = read_table(spark, path, schema)
    return RefreshResult(table=table, row_count=table.count(),
                         preview=table.orderBy(order_by).limit(preview_rows))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header line and return the folder of the new files.

    Nulls become empty fields. Each export is a new version under ``path``.

    By default every partition writes its own part file.  ``single_file``
    gathers the rows into one part file; use it only for results with a known
    small bound, such as one listing's missing coins.  It shuffles into one
    partition rather than coalescing, so the stages that compute ``df`` keep
    their parallelism and only the final write is a single task.
    """
    spark = df.sparkSession
    out = df.repartition(1) if single_file else df
    return storage.publish(spark, path, lambda folder: out.write.options(**CSV_OPTIONS).csv(folder))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report back with an explicit schema (digit-only text stays text)."""
    return spark.read.schema(schema).options(**{**CSV_OPTIONS, **CSV_READ_OPTIONS}).csv(
        storage.published(spark, path))
