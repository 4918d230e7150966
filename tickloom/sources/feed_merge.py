"""Incremental upsert of landed feed deliveries into the clean bar store.

The store keeps the latest delivery of every ``(ticker, ts)``, usable or not
(a later delivery with a NULL close must hide an earlier valid one), by bar
month. A run merges the deliveries landed since the last commit: it reads the
months those deliveries touch, keeps the later delivery per key, and writes
these months to a new folder. A row in the commit table, written last, makes
the folder current and records the last merged ``(fetched_at, fetch_id)``. A
run that stops earlier leaves the store as it was, and repeating a run changes
nothing. Folders whose months have all been replaced stay on disk for readers
that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import read_if_present
from tickloom.sources.feed import BAR_COLUMNS, PRICE_COLUMNS, latest_deliveries

#: Tasks, and so files, that a month's bars are written by.
WRITERS_PER_MONTH = 16
STORE_COLUMNS = ["ticker", "ts", *PRICE_COLUMNS, "volume", "fetched_at", "fetch_id"]
COMMIT_SCHEMA = "version bigint, folder string, months array<string>, fetched_at timestamp, fetch_id bigint, n_rows bigint"


def _month() -> F.Column:
    return F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("undated"))


def last_commit(spark: SparkSession, store_dir: str):
    """The newest row of the commit table, or None."""
    commits = read_if_present(spark, f"{store_dir}/_commits")
    return None if commits is None else commits.orderBy(F.desc("version")).first()


def current_months(spark: SparkSession, store_dir: str) -> dict[str, str]:
    """The folder that holds each month's current bars."""
    commits = read_if_present(spark, f"{store_dir}/_commits")
    if commits is None:
        return {}
    months = commits.select("version", "folder", F.explode("months").alias("month"))
    newest = months.groupBy("month").agg(F.max_by("folder", "version").alias("folder"))
    return {row["month"]: f"{store_dir}/bars/{row['folder']}/month={row['month']}" for row in newest.collect()}


def record_commit(spark: SparkSession, store_dir: str, commit: tuple) -> None:
    """Add one row to the commit table; its single file appears whole or not at all."""
    spark.createDataFrame([commit], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store_dir}/_commits")


def merge_deliveries(spark: SparkSession, feed: DataFrame, store_dir: str, until=None) -> int:
    """Merge deliveries landed after the last commit (and at or before ``until``).

    Returns the number of deliveries merged.
    """
    new = feed.select(*STORE_COLUMNS)
    done = last_commit(spark, store_dir)
    if done is not None:
        at, fid = F.lit(done["fetched_at"]).cast("timestamp"), F.lit(done["fetch_id"])
        new = new.filter((F.col("fetched_at") > at) | ((F.col("fetched_at") == at) & (F.col("fetch_id") > fid)))
    if until is not None:
        new = new.filter(F.col("fetched_at") <= F.lit(until).cast("timestamp"))
    stats = new.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("fetched_at", "fetch_id")).alias("last"),
        F.collect_set(_month()).alias("months"),
    ).first()
    if stats["n"] == 0:
        return 0
    stored = current_months(spark, store_dir)
    touched = [stored[month] for month in stats["months"] if month in stored]
    if touched:
        new = spark.read.parquet(*touched).select(*STORE_COLUMNS).unionByName(new)
    folder = uuid.uuid4().hex
    (
        latest_deliveries(new)
        .select(*STORE_COLUMNS, _month().alias("month"))
        .repartition("month", F.pmod(F.xxhash64("ticker"), F.lit(WRITERS_PER_MONTH)))
        .write.partitionBy("month")
        .parquet(f"{store_dir}/bars/{folder}")
    )
    version = 1 if done is None else done["version"] + 1
    last = stats["last"]
    record_commit(spark, store_dir, (version, folder, stats["months"], last["fetched_at"], last["fetch_id"], stats["n"]))
    return stats["n"]


def read_store_bars(spark: SparkSession, store_dir: str) -> DataFrame:
    """The clean bar table of the store: usable latest deliveries."""
    stored = spark.read.parquet(*current_months(spark, store_dir).values())
    usable = F.col("close").isNotNull() & F.col("volume").isNotNull()
    return stored.filter(usable).select(*BAR_COLUMNS)
