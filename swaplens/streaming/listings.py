"""Listing responses as a stream: per-response missing coins and a quarantine.

Every micro-batch validates its responses against the supported catalogue,
appends the unsupported coins of valid responses to the history table and the
invalid responses, with their reason, to the quarantine.  Both tables are
partitioned by batch id and written with dynamic partition overwrite, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import catalog
from ..sources import storage

HISTORY = "missing_coins_history"
QUARANTINE = "listing_quarantine"


SCHEMAS = {
    HISTORY: "snapshot_id long, fetched_at timestamp_ntz, position long, name string, symbol string, volume24h double",
    QUARANTINE: "snapshot_id long, fetched_at timestamp_ntz, reason string",
}


def start_listing_stream(stream: DataFrame, supported_assets: DataFrame, out_root: str,
                         checkpoint: str, available_now: bool = True):
    for name in SCHEMAS:  # readable before the first batch, and when nothing is valid
        storage.make_folder(stream.sparkSession, f"{out_root}/{name}")

    def process(batch: DataFrame, batch_id: int) -> None:
        snaps = batch.persist()
        try:
            env, coins = catalog.prepare(snaps, supported_assets)
            bad = catalog.quarantine(catalog.validation_of(env, coins)).withColumn(
                "batch_id", F.lit(batch_id))
            history = catalog.missing_coins_by_snapshot(catalog.valid_coins_of(env, coins)).withColumn(
                "batch_id", F.lit(batch_id))
            for name, rows in ((QUARANTINE, bad), (HISTORY, history)):
                (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(f"{out_root}/{name}"))
        finally:
            snaps.unpersist()

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def missing_coins_history(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[HISTORY]).parquet(f"{out_root}/{HISTORY}").drop("batch_id")


def quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[QUARANTINE]).parquet(f"{out_root}/{QUARANTINE}").drop("batch_id")
