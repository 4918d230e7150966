"""Keep the trade-log P&L summary current as the sheet grows.

The stream of appended rows is de-duplicated by ``log_row_id``, typed, and
reduced by one global streaming aggregate. Every micro-batch rewrites
the two summary tables from the aggregate's current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import ratio
from tickloom.sources.trade_log import read_trade_log


def summary_state(log_rows: DataFrame) -> DataFrame:
    # All ids stay in state: files may land in any order, and a watermark would discard the older rows.
    deduped = log_rows.dropDuplicates(["log_row_id"])
    pnl = F.col("pnl")
    return read_trade_log(deduped).agg(
        F.sum(pnl).alias("pnl_sum"),
        F.count_if(pnl > 0).alias("wins"),
        F.count_if(pnl < 0).alias("losses"),
        F.count(F.lit(1)).alias("n"),
    )


def finish_summary(state: DataFrame) -> DataFrame:
    return state.filter(F.col("n") > 0).select(
        F.round(F.coalesce(F.col("pnl_sum"), F.lit(0.0)), 2).alias("total_pnl"),
        F.col("wins").cast("bigint"),
        F.col("losses").cast("bigint"),
        F.coalesce(F.round(ratio(F.col("wins"), F.col("wins") + F.col("losses")), 4), F.lit(0.0)).alias("win_ratio"),
    )


def _rewrite(batch: DataFrame, out_dir: str) -> None:
    summary = finish_summary(batch).cache()
    if summary.limit(1).count() > 0:
        summary.select("total_pnl", "wins", "losses").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/pnl_summary")
        summary.select("wins", "losses", "win_ratio").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/win_ratio")
    summary.unpersist()


def start_trade_log_summary(log_rows: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (
        summary_state(log_rows)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: _rewrite(df, out_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/trade_log_summary")
        .trigger(**trigger)
        .start()
    )


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current summary, from one of its tables, so a reader never mixes two micro-batches."""
    share = F.coalesce(F.round(ratio(F.col("wins"), F.col("wins") + F.col("losses")), 4), F.lit(0.0))
    return spark.read.parquet(f"{out_dir}/pnl_summary").select("total_pnl", "wins", "losses", share.alias("win_ratio"))
