"""Continuous jobs over the trade-print stream.

Both jobs are Structured Streaming queries with checkpoints, so a restart
resumes from the last committed micro-batch. Results go through
``foreachBatch`` into a change table partitioned by batch id: a retried
batch overwrites its own partition, so nothing is counted twice, and the
current table is the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.prints import valid_prints

LATE_SECONDS = 4 * 3600


def _late(ts: F.Column, received: F.Column) -> F.Column:
    return (F.unix_micros(received) - F.unix_micros(ts)) > F.lit(LATE_SECONDS * 1_000_000)


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store a batch's changed rows as its own partition, which a retry of the batch overwrites."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def current_rows(spark: SparkSession, changes_path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Latest version of every key in a batch-partitioned change table; without any change yet, ``schema`` is needed."""
    reader = spark.read.schema(f"{schema}, batch_id bigint") if schema else spark.read
    changes = reader.parquet(changes_path)
    cols = [c for c in changes.columns if c not in key and c != "batch_id"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])


def minute_bars(prints: DataFrame) -> DataFrame:
    """Streaming one-minute bars; late prints excluded, redeliveries counted once.

    A print is late by its own delay, never by what else has arrived: there is
    no watermark, so a print stamped in the future cannot push others out, and
    files may land in any order. Print ids and bars therefore stay in state,
    for which long-running streams should use the RocksDB state store.
    """
    fresh = valid_prints(prints).filter(~_late(F.col("ts"), F.col("received_at")))
    deduped = fresh.dropDuplicates(["print_id"])
    order = F.struct("ts", "print_id")
    bars = deduped.groupBy("ticker", F.window("ts", "1 minute")).agg(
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
        F.col("window.start").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        F.col("volume").cast("bigint"),
        F.col("n_prints").cast("bigint"),
        F.try_divide(F.col("notional"), F.col("volume")).alias("vwap"),
    )


def start_print_bars(prints: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the bar query and the late-print query over a streaming print source.

    ``late_prints`` lists each valid print that came too late for its bar once;
    cancelled and non-positive prints belong to no bar and are not listed.
    """
    trigger = trigger or {"availableNow": True}
    bars = (
        minute_bars(prints)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_changes(df, bid, f"{out_dir}/bar_changes"))
        .option("checkpointLocation", f"{checkpoint_dir}/bars")
        .trigger(**trigger)
        .start()
    )
    late = (
        valid_prints(prints)
        .filter(_late(F.col("ts"), F.col("received_at")))
        .dropDuplicates(["print_id"])
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/late_prints")
        .option("checkpointLocation", f"{checkpoint_dir}/late")
        .trigger(**trigger)
        .start()
    )
    return [bars, late]


def read_print_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, f"{out_dir}/bar_changes", ["ticker", "ts"])


def latest_price_state(prints: DataFrame) -> DataFrame:
    """Streaming last price (greatest ts, then print_id), volume and count per ticker.

    All print ids stay in state, so a redelivered print counts once however
    late it comes, and prints that arrive out of order are never discarded.
    """
    deduped = valid_prints(prints).dropDuplicates(["print_id"])
    last = F.max_by(F.struct("ts", "price"), F.struct("ts", "print_id"))
    agg = deduped.groupBy("ticker").agg(last.alias("last"), F.sum("size").alias("volume"), F.count(F.lit(1)).alias("n_prints"))
    return agg.select(
        "ticker",
        F.col("last.ts").alias("last_ts"),
        F.col("last.price").alias("last_price"),
        F.col("volume").cast("bigint"),
        F.col("n_prints").cast("bigint"),
    )


def start_latest_prices(prints: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (
        latest_price_state(prints)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_changes(df, bid, f"{out_dir}/price_changes"))
        .option("checkpointLocation", f"{checkpoint_dir}/prices")
        .trigger(**trigger)
        .start()
    )


def read_latest_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, f"{out_dir}/price_changes", ["ticker"])

