"""Bars at coarser intervals, reconciliation of bar sources, return quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = {"week": "week", "month": "month"}


def resample_bars(bars: DataFrame, period: str = "week") -> DataFrame:
    """Weekly (Monday-based) or monthly bars from daily bars.

    Open is the first bar's open (NULL stays NULL), close the last bar's
    close; high and low skip NULLs. The grouping keys include the ticker, so
    on bars already partitioned by ticker no exchange is added.
    """
    unit = PERIODS[period]
    grouped = bars.withColumn("period_ts", F.date_trunc(unit, F.col("ts"))).groupBy("ticker", "period_ts")
    out = grouped.agg(
        F.min_by(F.struct("open"), "ts").alias("first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    return out.select(
        "ticker",
        F.col("period_ts").alias("ts"),
        F.col("first.open").alias("open"),
        "high",
        "low",
        "close",
        F.col("volume").cast("bigint"),
        F.col("n_bars").cast("bigint"),
    )


def reconcile_bars(feed_bars: DataFrame, print_bars: DataFrame) -> DataFrame:
    """Feed bars against daily bars built from prints, on the days prints cover.

    Feed bars are first restricted to days that have any print (a semi join
    with the distinct print days, a calendar-bounded set), then matched with
    a full outer join on ``(ticker, ts)``.
    """
    days = print_bars.select("ts").distinct()
    feed = feed_bars.join(days, "ts", "left_semi").select(
        "ticker", "ts", F.col("close").alias("feed_close"), F.col("volume").alias("feed_volume")
    )
    prints = print_bars.select("ticker", "ts", F.col("close").alias("print_close"), F.col("volume").alias("print_volume"))
    both = feed.withColumn("in_feed", F.lit(True)).join(
        prints.withColumn("in_prints", F.lit(True)), ["ticker", "ts"], "full_outer"
    )
    return both.select(
        "ticker",
        "ts",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("in_prints", F.lit(False)).alias("in_prints"),
        "feed_close",
        "print_close",
        "feed_volume",
        "print_volume",
        (F.try_divide(F.col("print_close"), F.col("feed_close")) - 1).alias("close_diff"),
    )


QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


def return_quantiles(returns: DataFrame, r: str = "return_1d", key: str = "ticker", accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each ticker's returns, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per group, aggregated
    partially on the map side; with ``accuracy`` 10,000 the rank error is at
    most n / 10,000, well inside the 1% screening tolerance.
    """
    probs = list(QUANTILES.values())
    agg = returns.filter(F.col(r).isNotNull()).groupBy(key).agg(
        F.count(r).alias("n"), F.percentile_approx(r, probs, accuracy).alias("q")
    )
    return agg.select(key, F.col("n").cast("bigint"), *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)])
