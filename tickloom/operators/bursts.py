"""Bursts of trading: prints of one ticker that follow each other closely.

A ticker can hold a large share of all prints, so runs are first found within each
minute. Only their summaries are then put in order per ticker, where runs of
neighbouring minutes join if no gap parts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio
from tickloom.sources.prints import clean_prints


def _runs(rows: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Number the runs: rows of ``start`` to ``end`` belong together unless a longer gap lies between."""
    in_order = Window.partitionBy(*keys).orderBy("start", "first")
    since = (F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))) / 1e6
    opened = rows.withColumn("opens", F.coalesce(since > gap_seconds, F.lit(True)).cast("int"))
    return opened.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _summary(run: DataFrame) -> DataFrame:
    edge: dict[str, Column] = {"first": F.min("first"), "last": F.max("last"), "start": F.min("start"), "end": F.max("end")}
    return run.agg(*[c.alias(name) for name, c in edge.items()], F.sum("n_prints").alias("n_prints"), F.sum("volume").alias("volume"))


def trading_bursts(prints: DataFrame, gap_seconds: float = 5.0, least_prints: int = 5) -> DataFrame:
    """Runs of at least ``least_prints`` valid prints with no gap above ``gap_seconds``, and how the price moved in them."""
    mark = F.struct("ts", "print_id", "price")
    single = clean_prints(prints).select(
        "ticker", F.date_trunc("minute", "ts").alias("minute"), mark.alias("first"), mark.alias("last"),
        F.col("ts").alias("start"), F.col("ts").alias("end"), F.lit(1).alias("n_prints"), F.col("size").alias("volume"),
    )
    of_minute = _summary(_runs(single, ["ticker", "minute"], gap_seconds).groupBy("ticker", "minute", "run")).drop("run")
    bursts = _summary(_runs(of_minute, ["ticker"], gap_seconds).groupBy("ticker", "run")).where(F.col("n_prints") >= least_prints)
    return bursts.select(
        "ticker",
        F.col("start").alias("start_ts"),
        F.col("end").alias("end_ts"),
        "n_prints",
        "volume",
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        (ratio("last.price", "first.price") - 1).alias("price_change"),
    )
