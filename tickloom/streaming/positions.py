"""Follow open positions on the trade-print stream.

A position's state is its latest print and its earliest breach of the
stop-loss or take-profit level. Both are extremes, so redelivered prints and
prints out of order change nothing and no print ids are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.ledger import round_trips
from tickloom.sources.prints import valid_prints
from tickloom.streaming.prints import current_rows, write_changes

STATE = (
    "ticker string, entry_ts timestamp, entry_price double, shares bigint, last_price double, pnl double, "
    "alert string, alert_ts timestamp, alert_price double"
)


def held_positions(trades: DataFrame) -> DataFrame:
    """One row per buy: its price and shares, and the days after which and until which it is held."""
    trips = round_trips(trades)
    return trips.select(
        "ticker",
        "entry_ts",
        "entry_price",
        F.col("quantity").alias("shares"),
        F.to_date("entry_ts").alias("bought_on"),
        F.to_date("exit_ts").alias("sold_on"),
    )


def position_state(prints: DataFrame, positions: DataFrame, stop: float = 0.05, target: float = 0.10) -> DataFrame:
    """Last price, profit and first breach of every position with a print; works on a stream or a table.

    A print counts from the day after the buy to the day of the sale.
    """
    day = F.to_date("ts")
    during = (day > F.col("bought_on")) & (F.col("sold_on").isNull() | (day <= F.col("sold_on")))
    held = valid_prints(prints).select("ticker", "ts", "print_id", "price").join(positions, "ticker").where(during)
    change = F.round(F.col("price") / F.col("entry_price") - 1, 8)
    alert = F.when(change < -stop, "stop").when(change > target, "target")
    breach = F.when(alert.isNotNull(), F.struct("ts", "print_id", alert.alias("alert"), "price"))
    state = held.groupBy("ticker", "entry_ts", "entry_price", "shares").agg(
        F.max_by("price", F.struct("ts", "print_id")).alias("last_price"), F.min(breach).alias("first")
    )
    return state.select(
        "ticker",
        "entry_ts",
        "entry_price",
        "shares",
        "last_price",
        (F.col("shares") * (F.col("last_price") - F.col("entry_price"))).alias("pnl"),
        F.col("first.alert").alias("alert"),
        F.col("first.ts").alias("alert_ts"),
        F.col("first.price").alias("alert_price"),
    )


def start_position_monitor(
    prints: DataFrame, positions: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the positions' state current after every batch of a streaming print source.

    ``positions`` is a stored table that stays as it is while the monitor's
    checkpoint is in use.
    """
    return (
        position_state(prints, positions)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_changes(df, bid, f"{out_dir}/position_changes"))
        .option("checkpointLocation", f"{checkpoint_dir}/positions")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, f"{out_dir}/position_changes", ["ticker", "entry_ts"], STATE)
