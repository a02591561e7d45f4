"""The missing-coin catalogue: listed coins the service does not support.

Inputs are the saved listing responses (``listing_snapshots``) and the
service's catalogue of swappable assets (``supported_assets``).  A coin is
supported when its upper-cased symbol equals an upper-cased catalogue symbol
(full Unicode upper-casing, white space kept).

A response is *valid* when it is usable (see ``sources.listing``), every coin
has a symbol, and every unsupported coin has a USD volume - the fields the
catalogue reads.  Invalid responses go to a quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.symbols import symbol_key
from ..sources.listing import listing_coins, parse_envelopes

CHECK_ORDER = ["http_status", "no_payload", "bad_json", "no_listing", "null_symbol", "short_quotes"]


def supported_symbols(supported_assets: DataFrame) -> DataFrame:
    """Distinct upper-cased catalogue symbols (networks and names ignored)."""
    return supported_assets.select(symbol_key("symbol").alias("symbol")).distinct()


def coins_with_support(coins: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Coins with ``symbol_key`` (upper-cased symbol) and ``supported``.

    The catalogue is a few hundred distinct symbols, broadcast by its measured
    size; the join never multiplies coins because the keys are distinct.
    """
    keys = supported_symbols(supported_assets).select(
        F.col("symbol").alias("symbol_key"), F.lit(True).alias("_hit"))
    with_key = coins.withColumn("symbol_key", symbol_key("symbol"))
    return (with_key.join(keys, "symbol_key", "left")
            .withColumn("supported", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit"))


def prepare(snapshots: DataFrame, supported_assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every response once: the envelopes, and the coins of usable
    responses with their support flags.  Both are checkpointed, so the JSON
    text is parsed a single time however many views read it."""
    env = parse_envelopes(snapshots).checkpoint(eager=True)
    coins = coins_with_support(listing_coins(env), supported_assets).checkpoint(eager=True)
    return env, coins


def validation_of(env: DataFrame, coins: DataFrame) -> DataFrame:
    """``snapshot_validation`` over frames from ``prepare``."""
    flags = coins.groupBy("snapshot_id").agg(
        F.max(F.col("symbol").isNull()).alias("_null_symbol"),
        F.max((~F.col("supported")) & F.col("usd_volume24h").isNull()).alias("_short"))
    out = env.join(flags, "snapshot_id", "left")
    reason = F.coalesce(
        F.col("envelope_reason"),
        F.when(F.col("_null_symbol"), F.lit("null_symbol")),
        F.when(F.col("_short"), F.lit("short_quotes")))
    return out.select(
        "snapshot_id", "fetched_at", reason.isNull().alias("is_valid"), reason.alias("reason"),
        F.when(F.col("envelope_reason").isNull(), F.size("coins")).cast("int").alias("coins"))


def valid_coins_of(env: DataFrame, coins: DataFrame) -> DataFrame:
    """Coins of valid responses, over frames from ``prepare``."""
    valid_ids = validation_of(env, coins).where("is_valid").select("snapshot_id")
    return coins.join(valid_ids, "snapshot_id", "left_semi")


def latest_of(env: DataFrame, coins: DataFrame) -> DataFrame:
    """The latest valid response id, over frames from ``prepare``."""
    return (validation_of(env, coins).where("is_valid")
            .orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).limit(1)
            .select("snapshot_id"))


def snapshot_validation(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """One row per response: snapshot_id, fetched_at, is_valid, reason, coins.

    ``reason`` is the first failing check in ``CHECK_ORDER``; ``coins`` is the
    length of the coin array, null when the response is not usable.
    """
    return validation_of(*prepare(snapshots, supported_assets))


def quarantine(validation: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, with the reason."""
    return validation.where(~F.col("is_valid")).select("snapshot_id", "fetched_at", "reason")


def valid_coins(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Coins of valid responses, with support flags."""
    return valid_coins_of(*prepare(snapshots, supported_assets))


def latest_valid_snapshot(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """The valid response with the latest fetch time (ties: highest id), as one
    row of snapshot_id, or no row when none is valid."""
    return latest_of(*prepare(snapshots, supported_assets))


def missing_coins_by_snapshot(coins: DataFrame) -> DataFrame:
    """Unsupported coins ranked per response by USD volume, ties in listing order.

    The window is partitioned by response, so a partition holds one listing
    (at most the endpoint's page size)."""
    w = Window.partitionBy("snapshot_id").orderBy(F.desc("usd_volume24h"), F.asc("pos"))
    return (coins.where(~F.col("supported"))
            .select("snapshot_id", "fetched_at",
                    F.row_number().over(w).cast("long").alias("position"),
                    "name", F.col("symbol_key").alias("symbol"),
                    F.col("usd_volume24h").alias("volume24h")))


def missing_coins_history(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Unsupported coins of every valid response."""
    return missing_coins_by_snapshot(valid_coins(snapshots, supported_assets))


def missing_coins_of(env: DataFrame, flagged: DataFrame) -> DataFrame:
    """Unsupported coins of the latest valid response, over frames from ``prepare``."""
    coins = valid_coins_of(env, flagged).join(latest_of(env, flagged), "snapshot_id", "left_semi")
    return (missing_coins_by_snapshot(coins)
            .select("position", "name", "symbol", "volume24h"))


def missing_coins(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Unsupported coins of the latest valid response, largest USD volume first."""
    return missing_coins_of(*prepare(snapshots, supported_assets))


def loadable_missing_coins(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """The missing-coin table content: id, name, symbol, volume24h.

    Stops with an error when no listing response is valid, so a refresh never
    replaces the table with an empty result by accident.
    """
    env, flagged = prepare(snapshots, supported_assets)
    if latest_of(env, flagged).isEmpty():
        raise ValueError("no valid listing response to load")
    return missing_coins_of(env, flagged).withColumnRenamed("position", "id")


def listing_changes(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Coins that entered or left the listing between one usable response and the next.

    Coins are compared by id; coins without one are ignored, and of a repeated id the first
    coin counts. Only the response ids and times are ordered in one task, never the coins.
    """
    env, flagged = prepare(snapshots, supported_assets)
    order = Window.orderBy("fetched_at", "snapshot_id")
    usable = env.where("envelope_reason is null").select(
        "snapshot_id", "fetched_at", F.lag("snapshot_id").over(order).alias("prev_snapshot_id"))
    steps = usable.where("prev_snapshot_id is not null")
    coins = (flagged.where("coin_id is not null").groupBy("snapshot_id", "coin_id")
             .agg(F.min_by(F.struct("name", "symbol", F.when(F.col("symbol").isNotNull(), F.col("supported"))
                                    .alias("supported")), "pos").alias("coin")))
    now = coins.withColumn("change", F.lit("entered"))
    before = (coins.withColumnRenamed("snapshot_id", "prev_snapshot_id").join(steps, "prev_snapshot_id")
              .select("snapshot_id", "coin_id", "coin", F.lit("left").alias("change")))
    one_sided = (now.union(before).groupBy("snapshot_id", "coin_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.first("coin").alias("coin"), F.first("change").alias("change"))
                 .where("n = 1"))
    return one_sided.join(steps, "snapshot_id").select(
        "snapshot_id", "coin_id", "prev_snapshot_id", "fetched_at", "change", "coin.*")


def missing_coins_top(snapshots: DataFrame, supported_assets: DataFrame, n: int = 3) -> DataFrame:
    return missing_coins(snapshots, supported_assets).where(F.col("position") <= n)


def supported_coverage(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Per valid response: coin counts and USD volume, supported vs missing."""
    env, flagged = prepare(snapshots, supported_assets)
    coins = valid_coins_of(env, flagged)
    vol, sup = F.col("usd_volume24h"), F.col("supported")
    out = coins.groupBy("snapshot_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("coins"),
        F.count(F.when(sup, 1)).alias("supported_coins"),
        F.count(F.when(~sup, 1)).alias("missing_coins"),
        F.sum(F.when(sup, vol)).alias("supported_volume"),
        F.sum(F.when(~sup, vol)).alias("missing_volume"))
    # Valid responses with an empty listing still get a row.
    validation = validation_of(env, flagged).where("is_valid")
    out = validation.select("snapshot_id", "fetched_at").join(
        out.drop("fetched_at"), "snapshot_id", "left")
    have, lack = (F.coalesce(c, F.lit(0.0)) for c in ("supported_volume", "missing_volume"))
    share = F.try_divide(have, have + lack)
    return out.select(
        "snapshot_id", "fetched_at",
        F.coalesce("coins", F.lit(0)).cast("long").alias("coins"),
        F.coalesce("supported_coins", F.lit(0)).cast("long").alias("supported_coins"),
        F.coalesce("missing_coins", F.lit(0)).cast("long").alias("missing_coins"),
        "supported_volume", "missing_volume", share.alias("supported_share"))


def missing_coin_persistence(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Per upper-cased unsupported symbol: in how many valid responses it was
    missing, first and last time seen, and its largest USD volume."""
    coins = valid_coins(snapshots, supported_assets).where(~F.col("supported"))
    per_snapshot = coins.groupBy(F.col("symbol_key").alias("symbol"), "snapshot_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.max("usd_volume24h").alias("v"))
    return per_snapshot.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max("v").alias("max_volume24h"))


def listing_duplicate_symbols(snapshots: DataFrame) -> DataFrame:
    """Upper-cased symbols shared by several coins of one usable response,
    with the coins' names in listing order."""
    coins = listing_coins(parse_envelopes(snapshots)).where(F.col("symbol").isNotNull())
    grouped = coins.groupBy("snapshot_id", symbol_key("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("coins"),
        F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("_named"))
    return (grouped.where(F.col("coins") > 1)
            .select("snapshot_id", "symbol", "coins",
                    F.transform("_named", lambda s: s.getField("name")).alias("names")))


def listing_ingest(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coins of usable responses, and the rejected responses with their reason."""
    env = parse_envelopes(snapshots)
    rejected = (env.where(F.col("envelope_reason").isNotNull())
                .select("snapshot_id", "fetched_at", F.col("envelope_reason").alias("reason")))
    return listing_coins(env), rejected
