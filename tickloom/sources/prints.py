"""Exchange trade prints: validation and bar building.

Prints are skewed by ticker (one ticker can hold a large share of all
prints), so nothing here groups raw prints by ticker alone. Redeliveries are
removed by ``print_id``, which spreads evenly; bars are then built with
partial aggregation, so each map task sends one partial row per
``(ticker, bucket)`` and a hot ticker costs no single reducer more than its
partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRINT_COLUMNS = ["print_id", "ticker", "ts", "price", "size", "venue", "sale_condition", "received_at"]

# Bar intervals the resampler accepts, in seconds.
INTERVALS = {"1m": 60, "5m": 300, "15m": 900, "60m": 3600, "1d": 86400}


def valid_prints(prints: DataFrame) -> DataFrame:
    """Prints that count: not cancelled, positive price and size (filters push into the scan)."""
    not_cancelled = F.col("sale_condition").isNull() | (F.col("sale_condition") != "cancelled")
    return prints.filter(not_cancelled & (F.col("price") > 0) & (F.col("size") > 0))


def clean_prints(prints: DataFrame) -> DataFrame:
    """One row per ``print_id``: redelivered copies (identical rows) count once."""
    return valid_prints(prints).dropDuplicates(["print_id"]).select(*PRINT_COLUMNS)


def bucket_start(ts: F.Column, interval: str) -> F.Column:
    """Start of the interval containing ``ts``, intervals aligned at 00:00 UTC."""
    seconds = INTERVALS[interval]
    if seconds == 86400:
        return F.date_trunc("day", ts)
    epoch = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(epoch - F.pmod(epoch, F.lit(step)))


def prints_to_bars(clean: DataFrame, interval: str = "1m") -> DataFrame:
    """OHLCV bars with print count and VWAP per ``(ticker, bucket)``.

    Open and close are the prints earliest and latest by ``(ts, print_id)``.
    """
    order = F.struct("ts", "print_id")
    bars = clean.withColumn("bucket", bucket_start(F.col("ts"), interval)).groupBy("ticker", "bucket").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("n_prints"),
        F.sum(F.col("price") * F.col("size")).alias("notional"),
    )
    return bars.select(
        "ticker",
        F.col("bucket").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        F.col("volume").cast("bigint"),
        F.col("n_prints").cast("bigint"),
        F.try_divide(F.col("notional"), F.col("volume")).alias("vwap"),
    )


def latest_prices(clean: DataFrame) -> DataFrame:
    """Last price (greatest ts, then print_id), total size and count per ticker."""
    last = F.max_by(F.struct("ts", "price"), F.struct("ts", "print_id"))
    agg = clean.groupBy("ticker").agg(
        last.alias("last"), F.sum("size").alias("volume"), F.count(F.lit(1)).alias("n_prints")
    )
    return agg.select(
        "ticker",
        F.col("last.ts").alias("last_ts"),
        F.col("last.price").alias("last_price"),
        F.col("volume").cast("bigint"),
        F.col("n_prints").cast("bigint"),
    )
