"""Shared steps of the swap reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_tickers(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Attach network and currency; swaps with a null or unknown ticker drop out.

    The asset dimension is a few hundred rows; Spark broadcasts it by its
    measured file size (``autoBroadcastJoinThreshold``) and falls back to a
    shuffle join, split for skew by adaptive execution, if it ever grows.
    """
    return facts.join(tickers.select("ticker_id", "network_id", "currency_id"),
                      "ticker_id", "inner")
