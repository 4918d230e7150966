"""Tickers and portfolios against the market, the mean return of all tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio
from tickloom.operators.indicators import with_returns
from tickloom.operators.sliding import sliding


def market_returns(returns: DataFrame) -> DataFrame:
    """The mean one-bar return of all tickers that have one, per day."""
    return returns.groupBy("ts").agg(F.avg("return_1d").alias("market_return"))


def rolling_beta(bars: DataFrame, length: int = 252) -> DataFrame:
    """How strongly each ticker moved with the market over its last ``length`` bars.

    ``beta`` is the slope of the ticker's returns on the market's and
    ``r_squared`` their squared correlation. Both are null until all bars of the
    frame have a return, and where the market did not vary; ``r_squared`` also
    where the ticker did not.
    """
    own = with_returns(bars, periods=(1,)).select("ticker", "ts", "return_1d")
    rows = own.join(F.broadcast(market_returns(own)), "ts")  # one row per trading day
    r, b = F.col("return_1d"), F.col("market_return")
    paired = F.when(r.isNotNull(), b)
    totals = {
        "n": (F.sum, r.isNotNull().cast("int")), "r": (F.sum, r), "b": (F.sum, paired),
        "rr": (F.sum, r * r), "rb": (F.sum, r * b), "bb": (F.sum, paired * paired),
        "least_r": (F.min, r), "most_r": (F.max, r), "least_b": (F.min, paired), "most_b": (F.max, paired),
    }
    frames = sliding(rows, totals, length)
    n = F.lit(float(length))
    together, own_spread, market_spread = (
        F.col(xy) - F.col(x) * F.col(y) / n for xy, x, y in (("rb", "r", "b"), ("rr", "r", "r"), ("bb", "b", "b"))
    )
    defined = (F.col("n") == length) & (F.col("least_b") < F.col("most_b"))
    shared = F.least(ratio(together * together, own_spread * market_spread), F.lit(1.0))
    return frames.select(
        "ticker",
        "ts",
        "market_return",
        F.when(defined, ratio(together, market_spread)).alias("beta"),
        F.when(defined & (F.col("least_r") < F.col("most_r")), shared).alias("r_squared"),
    )
