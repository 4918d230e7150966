"""The landed provider feed of daily bars: deduplication, landing and checks.

The feed re-sends and revises bars, so a bar is the *latest delivery* of its
``(ticker, ts)``: greatest ``fetched_at``, then greatest ``fetch_id``. The
deduplication is a ``max_by`` aggregate on ``(ticker, ts)`` over deliveries
partitioned by ticker. The per-ticker windows downstream need that partitioning
anyway, so the feed is shuffled once: a bar has few copies, and a ticker's
deliveries are bounded by its trading days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null
from tickloom.session import cut_lineage

BAR_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]


def _restrict(feed: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    if tickers is not None:
        feed = feed.filter(F.col("ticker").isin(list(tickers)))
    return feed


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``(ticker, ts)``: the latest delivery, NaN prices as NULL.

    Rows whose close or volume is NULL are kept here (flag ``usable``), since a
    NULL in the latest delivery must hide earlier, valid deliveries.
    """
    value = F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["volume", "fetched_at", "fetch_id"]])
    order = F.struct("fetched_at", "fetch_id")
    latest = feed.repartition("ticker").groupBy("ticker", "ts").agg(F.max_by(value, order).alias("d"))
    out = latest.select(
        "ticker",
        "ts",
        *[nan_to_null(F.col(f"d.{c}")).alias(c) for c in PRICE_COLUMNS],
        F.col("d.volume").alias("volume"),
        F.col("d.fetched_at").alias("fetched_at"),
        F.col("d.fetch_id").alias("fetch_id"),
    )
    return out.withColumn("usable", F.col("close").isNotNull() & F.col("volume").isNotNull())


def clean_feed_bars(feed: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Bars of the feed: latest delivery per ``(ticker, ts)``, unusable ones dropped."""
    return latest_deliveries(_restrict(feed, tickers)).filter("usable").select(*BAR_COLUMNS)


def latest_day(feed: DataFrame) -> dt.datetime | None:
    """The last day with a usable bar; only the newest days are read unless none of them has one."""
    first, newest = feed.agg(F.min("ts"), F.max("ts")).first()
    days = 7
    while newest is not None:
        since = newest - dt.timedelta(days=days)
        found = clean_feed_bars(feed.where(F.col("ts") > F.lit(since))).agg(F.max("ts")).first()[0]
        if found is not None or since < first:
            return found
        days *= 4
    return None


def trailing_months(bars: DataFrame, months: int) -> DataFrame:
    """Keep each ticker's bars within ``months`` calendar months of its latest bar."""
    from pyspark.sql import Window

    last = F.max("ts").over(Window.partitionBy("ticker"))
    marked = bars.withColumn("__start", F.timestamp_add("MONTH", F.lit(-months), last))
    return marked.filter(F.col("ts") > F.col("__start")).drop("__start")


def bar_ingest(feed: DataFrame, tickers: Sequence[str] | None = None, period_months: int | None = None) -> DataFrame:
    """The clean bar table: one bar per ticker and day, optionally restricted.

    ``tickers`` is pushed into the scan as an ``IN`` filter; ``period_months``
    keeps the trailing calendar months before each ticker's latest bar.
    """
    bars = clean_feed_bars(feed, tickers)
    if period_months is not None:
        bars = trailing_months(bars, period_months)
    return bars


def write_bars(bars: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write bars partitioned by ticker, replacing only the tickers present.

    Dynamic partition overwrite leaves the partitions of tickers not in
    ``bars`` untouched. Rows are clustered by ticker first, so each ticker's
    daily bars land in one file instead of one small file per task.
    """
    (
        bars.repartition("ticker")
        .sortWithinPartitions("ticker", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .format(fmt)
        .save(path)
    )


def read_bars(spark, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path).select(*BAR_COLUMNS)


def select_universe_window(
    feed: DataFrame,
    instruments: DataFrame,
    as_of=None,
    months: int = 6,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """The chosen tickers' complete bars in ``(as_of - months, as_of]``.

    ``as_of`` defaults to the latest ``ts`` in the feed; ``tickers`` defaults to
    the instruments on the watch list. The time range is applied before the
    deduplication, where it prunes the scan; it cannot change which delivery
    of a kept day wins.
    """
    if as_of is None:
        as_of = feed.agg(F.max("ts")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp")
    start = F.timestamp_add("MONTH", F.lit(-months), as_of_col)
    window = feed.filter((F.col("ts") > start) & (F.col("ts") <= as_of_col))
    if tickers is not None:
        window = window.filter(F.col("ticker").isin(list(tickers)))
    else:
        universe = instruments.filter(F.col("in_universe")).select("ticker").distinct()
        window = window.join(universe, "ticker", "left_semi")
    bars = latest_deliveries(window)
    complete = F.col("volume").isNotNull()
    for c in PRICE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return bars.filter(complete).select(*BAR_COLUMNS)


def latest_bar(bars: DataFrame) -> DataFrame:
    """The bar with the greatest ``ts`` of each ticker, all its columns."""
    rest = [c for c in bars.columns if c != "ticker"]
    last = bars.groupBy("ticker").agg(F.max_by(F.struct(*rest), "ts").alias("b"))
    return last.select("ticker", *[F.col(f"b.{c}").alias(c) for c in rest])


def bar_feed_quality(feed: DataFrame, late_days: int = 7, quarantine_path: str | None = None) -> DataFrame:
    """Per-ticker delivery statistics, with bad latest deliveries quarantined.

    A per-bar aggregation (partial on the map side, so repeated copies
    collapse early) feeds a per-ticker one over one row per bar. Revisions
    are counted with a distinct count of the delivered values, where Spark's
    grouping treats NaN as equal to NaN and NULL as equal to NULL.
    """
    values = F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["volume"]])
    order = F.struct("fetched_at", "fetch_id")
    per_bar = (
        feed.groupBy("ticker", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(values).alias("n_versions"),
            F.min("fetched_at").alias("first_fetch"),
            F.max_by(F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["volume", "fetched_at", "fetch_id"]]), order).alias("d"),
        )
        .select(
            "ticker",
            "ts",
            "n_rows",
            "n_versions",
            "first_fetch",
            *[nan_to_null(F.col(f"d.{c}")).alias(c) for c in PRICE_COLUMNS],
            F.col("d.volume").alias("volume"),
            F.col("d.fetched_at").alias("fetched_at"),
            F.col("d.fetch_id").alias("fetch_id"),
        )
    )
    all_prices = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    inconsistent = all_prices & (
        (F.col("high") < F.greatest("open", "close", "low")) | (F.col("low") > F.least("open", "close", "high"))
    )
    flagged = per_bar.select(
        "*",
        F.col("close").isNull().alias("missing_close"),
        F.col("volume").isNull().alias("missing_volume"),
        (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()).alias("missing_ohl"),
        F.coalesce(inconsistent, F.lit(False)).alias("inconsistent"),
        (F.col("volume") == 0).alias("zero_volume"),
        (F.col("first_fetch") > F.col("ts") + F.make_interval(days=F.lit(late_days))).alias("late"),
    )
    if quarantine_path is not None:
        flagged = cut_lineage(flagged)  # the quarantine and the statistics read the same rows
        bad = flagged.filter(F.col("missing_close") | F.col("missing_volume") | F.col("inconsistent"))
        bad.select(
            *BAR_COLUMNS, "fetched_at", "fetch_id", "missing_close", "missing_volume", "inconsistent"
        ).write.mode("overwrite").parquet(quarantine_path)
    return flagged.groupBy("ticker").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        (F.sum("n_rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.count_if(F.col("n_versions") > 1).alias("n_revised"),
        F.count_if("late").alias("n_late"),
        F.count_if("missing_close").alias("n_missing_close"),
        F.count_if("missing_volume").alias("n_missing_volume"),
        F.count_if("missing_ohl").alias("n_missing_ohl"),
        F.count_if("inconsistent").alias("n_inconsistent"),
        F.count_if(F.coalesce(F.col("zero_volume"), F.lit(False))).alias("n_zero_volume"),
    )
