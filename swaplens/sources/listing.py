"""Saved coin-listing responses: JSON text in, one row per listed coin out.

A response is *usable* when its HTTP status is 200, its payload is valid JSON
and ``data.cryptoCurrencyList`` is an array.  Coins are read with a fixed
nested schema (no inference), so a changed upstream format shows up as nulls
in known columns instead of as a different table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("volume24h", T.DoubleType()),
])

COIN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("quotes", T.ArrayType(QUOTE)),
])

COIN_LIST = T.ArrayType(COIN)

LIST_PATH = "$.data.cryptoCurrencyList"

# Position of the USD quote in each coin's quotes (BTC, ETH, USD).
USD_QUOTE_INDEX = 2


def _is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)) == 1


def _coins(list_text: Column) -> Column:
    """The coins of a list. If one element is no object, the list is read one by one, so that
    only this element becomes a coin without values."""
    one_by_one = F.transform(F.from_json(list_text, "array<string>"), lambda c: F.from_json(c, COIN))
    return F.coalesce(F.from_json(list_text, COIN_LIST), one_by_one)


def envelope_reason(status: Column, payload: Column) -> Column:
    """Why a response cannot be read at all, in check order; null if usable."""
    list_text = F.get_json_object(payload, LIST_PATH)
    return (F.when(status != 200, "http_status")
            .when(payload.isNull(), "no_payload")
            .when(F.get_json_object(payload, "$").isNull() | ~_is_one_value(payload), "bad_json")
            .when(F.json_array_length(list_text).isNull(), "no_listing"))


def parse_envelopes(snapshots: DataFrame) -> DataFrame:
    """Per response: its ids, ``envelope_reason`` and, when usable, ``coins`` as
    an array of structs."""
    payload, status = F.col("payload"), F.col("http_status")
    reason = envelope_reason(status, payload)
    return (snapshots
            .select("snapshot_id", "fetched_at", "http_status", "payload",
                    reason.alias("envelope_reason"))
            .select("snapshot_id", "fetched_at", "http_status", "envelope_reason",
                    F.when(F.col("envelope_reason").isNull(),
                           _coins(F.get_json_object(payload, LIST_PATH)))
                    .alias("coins")))


def listing_coins(envelopes: DataFrame, quote_index: int = USD_QUOTE_INDEX) -> DataFrame:
    """One row per coin of each usable response, in listing order.

    Columns: snapshot_id, fetched_at, pos (0-based), coin_id, name, symbol (as
    given), rank, quote_count (0 without quotes), usd_volume24h (volume of the
    quote at ``quote_index``, null if absent).
    """
    exploded = (envelopes.where(F.col("envelope_reason").isNull())
                .select("snapshot_id", "fetched_at", F.posexplode("coins").alias("pos", "c")))
    quotes = F.col("c.quotes")
    return exploded.select(
        "snapshot_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.col("c.id").alias("coin_id"), F.col("c.name").alias("name"),
        F.col("c.symbol").alias("symbol"), F.col("c.rank").alias("rank"),
        F.coalesce(F.size(quotes), F.lit(0)).cast("int").alias("quote_count"),
        F.get(quotes, quote_index).getField("volume24h").alias("usd_volume24h"))


def read_listing_files(spark, path: str) -> DataFrame:
    """Saved listing responses stored one JSON document per file, as snapshot rows.

    Each file becomes one row with ``payload`` holding the whole text; the
    file's modification time stands in for ``fetched_at`` and a stable hash of
    its path for ``snapshot_id``.  Files are assumed to be successful (200)
    responses, since a file holds no HTTP status.
    """
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("payload"))


def read_supported_files(spark, path: str) -> DataFrame:
    """The service catalogue saved as JSON files holding a top-level array of
    ``{"symbol", "name", "network"}`` objects; one row per element.

    An element without a symbol, such as a saved error body, stops the job."""
    schema = T.StructType([T.StructField("symbol", T.StringType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("network", T.StringType())])
    rows = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    missing = F.raise_error(F.lit("catalogue entry without a symbol")).cast("boolean")
    return rows.where(F.when(F.col("symbol").isNull(), missing).otherwise(F.lit(True)))
