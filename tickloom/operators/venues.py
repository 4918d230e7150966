"""Every trade print against the last earlier one of its ticker on another venue.

A ticker can hold a large share of all prints, so its day is cut into minutes and
no task sorts more than one of them. Inside a minute, a print whose predecessor
traded elsewhere has found its counterpart, and the prints that follow on the same
venue share it. A minute's first prints may need an earlier minute: each passes on
its last print and that one's counterpart, which are enough for any venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio
from tickloom.sources.prints import valid_prints

PRINT = ["ts", "print_id", "venue", "price"]


def _with_counterpart(prints: DataFrame, *series: str) -> DataFrame:
    """Add ``other``: the last print of the series before this one on another venue. Copies, which follow each other, go."""
    in_order = Window.partitionBy(*series).orderBy("ts", "print_id")
    follows = prints.withColumn("before", F.lag(F.struct(*PRINT)).over(in_order))
    once = follows.where(~F.col("before.print_id").eqNullSafe(F.col("print_id")))
    moved = F.when(F.col("before.venue") != F.col("venue"), F.col("before"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return once.withColumn("other", F.last(moved, ignorenulls=True).over(so_far)).drop("before")


def _handed_over(minutes: DataFrame) -> DataFrame:
    """For every minute, the last print of the day before it, ``last``, and that one's counterpart, ``last_other``."""
    print_, in_order = F.struct(*PRINT), F.struct("ts", "print_id")
    ends = minutes.groupBy("ticker", "minute").agg(F.max_by(F.array("other", print_), in_order).alias("end"))
    events = ends.select("ticker", "minute", F.to_date("minute").alias("day"), F.posexplode("end").alias("is_last", "event")).where("event is not null")
    settled = _with_counterpart(events.select("ticker", "minute", "day", "is_last", "event.*"), "ticker", "day").where("is_last = 1")
    by_minute = Window.partitionBy("ticker", "day").orderBy("minute")
    return settled.select(
        "ticker", "minute", F.lag(print_).over(by_minute).alias("last"), F.lag("other").over(by_minute).alias("last_other")
    )


def venue_price_gaps(prints: DataFrame) -> DataFrame:
    """How old and how far off the last price elsewhere was at every valid print.

    A ticker's prints are ordered by time and id; the counterpart is the last one
    before of the same day on another venue. ``gap`` is the price over the
    counterpart's less one. Redelivered prints count once.
    """
    dealt = valid_prints(prints).select("ticker", F.date_trunc("minute", "ts").alias("minute"), *PRINT).repartition("ticker", "minute")
    minutes = _with_counterpart(dealt, "ticker", "minute")
    passed = F.when(F.col("last.venue") != F.col("venue"), F.col("last")).otherwise(F.col("last_other"))
    found = minutes.join(_handed_over(minutes), ["ticker", "minute"]).withColumn("other", F.coalesce("other", passed))
    return found.select(
        "print_id",
        "ticker",
        "ts",
        "venue",
        "price",
        F.col("other.print_id").alias("other_print_id"),
        F.col("other.venue").alias("other_venue"),
        F.col("other.price").alias("other_price"),
        ((F.unix_micros("ts") - F.unix_micros("other.ts")) / 1_000_000).alias("age_seconds"),
        (ratio("price", "other.price") - 1).alias("gap"),
    )
