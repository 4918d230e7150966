"""At which prices volume traded, by day, week and month, from stored daily summaries.

A summary holds a day's prices in order with the volume of each. Neighbouring
prices share an entry, the highest of them, as long as together they hold less than
a set share of the day's volume. Volume up to any price is then off by that share
at most. Summaries are merged by putting their entries together, which keeps the
share, so weeks and months need no prints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.prints import clean_prints

#: Share of a day's volume that neighbouring prices may merge, and the quantiles reported.
RESOLUTION = 1 / 256
QUANTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}


def daily_summaries(prints: DataFrame) -> DataFrame:
    """The price summary of every ticker and day: ``price``, ``volume`` and ``n_prints`` of each entry."""
    by_price = (
        clean_prints(prints)
        .groupBy("ticker", F.to_date("ts").alias("day"), "price")
        .agg(F.sum("size").alias("volume"), F.count("*").alias("n_prints"))
    )
    of_day = Window.partitionBy("ticker", "day")
    below = F.coalesce(F.sum("volume").over(of_day.orderBy("price").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    entry = F.floor(below / (F.sum("volume").over(of_day) * RESOLUTION))
    return (
        by_price.withColumn("entry", entry)
        .groupBy("ticker", "day", "entry")
        .agg(F.max("price").alias("price"), F.sum("volume").alias("volume"), F.sum("n_prints").alias("n_prints"))
        .drop("entry")
    )


def store_summaries(prints: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``prints``, which must hold these days whole; other stored days stay."""
    summaries = daily_summaries(prints).repartition("day").sortWithinPartitions("day", "ticker", "price")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def volume_price_profile(summaries: DataFrame) -> DataFrame:
    """Volume, prints and volume-weighted price quantiles of every ticker by day, week and month."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("start_date")) for p in ("day", "week", "month")])
    entries = summaries.select("ticker", F.inline(periods), "price", "volume", "n_prints")
    keys = ["ticker", "period", "start_date"]
    merged = entries.groupBy(*keys, "price").agg(F.sum("volume").alias("volume"), F.sum("n_prints").alias("n_prints"))
    whole = Window.partitionBy(*keys)
    reached = merged.select(
        "*",
        F.sum("volume").over(whole.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("so_far"),
        F.sum("volume").over(whole).alias("total"),
    )
    quantiles = [F.min(F.when(F.col("so_far") * 100 >= F.col("total") * q, F.col("price"))).alias(name) for name, q in QUANTILES.items()]
    return reached.groupBy(*keys).agg(F.sum("volume").alias("volume"), F.sum("n_prints").alias("n_prints"), *quantiles)
