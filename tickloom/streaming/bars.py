"""Keep clean bars and RSI-trend signals current as feed deliveries stream in.

Each micro-batch of deliveries is stored by ``batch_id``; a retried batch
overwrites its own partition. For every ticker touched by the batch, the
current bars are rebuilt from its stored deliveries and its signals recomputed;
rows at or after the earliest changed bar are written as a new version, with
tombstones for bars whose latest delivery is no longer usable. The current
signal table is the latest version of every ``(ticker, ts)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.signals import rsi_trend_signal, simple_indicator_set
from tickloom.sources.feed import latest_deliveries
from tickloom.streaming.prints import current_rows

SIGNAL_COLUMNS = ["ticker", "ts", "close", "rsi", "sma_20", "sma_50", "signal"]
FEED_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume", "fetch_id", "fetched_at"]


def apply_deliveries(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store one batch of deliveries and refresh the signals of the tickers it touches."""
    deliveries = f"{out_dir}/deliveries"
    (
        batch.select(*FEED_COLUMNS)
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(deliveries)
    )
    changed = batch.groupBy("ticker").agg(F.min("ts").alias("since"))
    if batch.isEmpty():
        return
    stored = spark.read.parquet(deliveries).join(changed, "ticker", "left_semi").drop("batch_id")
    current = latest_deliveries(stored)
    bars = current.filter("usable").select("ticker", "ts", "open", "high", "low", "close", "volume")
    signals = rsi_trend_signal(simple_indicator_set(bars)).withColumn("deleted", F.lit(False))
    dropped = current.filter(~F.col("usable")).select(
        "ticker", "ts", *[F.lit(None).cast("double").alias(c) for c in ["close", "rsi", "sma_20", "sma_50"]],
        F.lit(None).cast("int").alias("signal"), F.lit(True).alias("deleted"),
    )
    rows = signals.unionByName(dropped).join(changed, "ticker").filter(F.col("ts") >= F.col("since")).drop("since")
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{out_dir}/signal_changes")
    )


def start_daily_signals(spark: SparkSession, deliveries: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Run :func:`apply_deliveries` on every micro-batch of a streaming feed."""
    trigger = trigger or {"availableNow": True}
    return (
        deliveries.writeStream.foreachBatch(lambda df, bid: apply_deliveries(spark, df, bid, out_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/daily_signals")
        .trigger(**trigger)
        .start()
    )


def read_daily_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = current_rows(spark, f"{out_dir}/signal_changes", ["ticker", "ts"])
    return rows.filter(~F.col("deleted")).select(*SIGNAL_COLUMNS)


def read_current_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    stored = spark.read.parquet(f"{out_dir}/deliveries").drop("batch_id")
    return latest_deliveries(stored).filter("usable").select("ticker", "ts", "open", "high", "low", "close", "volume")
