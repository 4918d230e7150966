"""Calm and stormy stretches of a ticker's history, by the best of all ways to cut it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.metrics import SQRT_YEAR

#: Fewest returns in a regime, and the least mean square that counts.
SHORTEST, FLOOR = 20, 1e-8
#: Costs closer than this are ties.
SAME = 1e-9


def best_cuts(returns: np.ndarray) -> list[int]:
    """Where regimes start, so that the sum of their costs is least.

    A regime of ``k`` returns with mean square ``v`` costs ``k ln v`` and a fixed
    share for its being one. From the end backwards, the best cut of every rest
    of the series follows from those of shorter rests. Ties go to fewer regimes,
    then to earlier boundaries.
    """
    n = len(returns)
    squares = np.concatenate([[0.0], np.cumsum(returns * returns)])
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(max(n - SHORTEST, 0), -1, -1):
        ends = np.arange(min(start + SHORTEST, n), n + 1)
        length = ends - start
        total = length * np.log(np.maximum((squares[ends] - squares[start]) / length, FLOOR)) + 2 * np.log(n) + cost[ends]
        ties = np.flatnonzero(total <= total.min() + SAME)
        chosen = ties[count[ends[ties]].argmin()]
        cost[start], count[start], following[start] = total[chosen], count[ends[chosen]] + 1, ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """The regimes of every ticker: their first and last day, number of returns and annualised volatility.

    ``returns`` has ``ticker``, ``ts`` and ``return_1d``; missing ones are left
    out. A group is one ticker's daily returns, bounded by the calendar.
    """

    def divide(series: pa.Table) -> pa.Table:
        series = series.sort_by("ts")
        values = series["return_1d"].to_numpy()
        starts = np.array(best_cuts(values))
        ends = np.append(starts[1:], len(values))
        squares = np.add.reduceat(values * values, starts)
        return pa.table({
            "ticker": pa.repeat(series["ticker"][0], len(starts)),
            "regime_no": pa.array(np.arange(1, len(starts) + 1), pa.int32()),
            "start_ts": series["ts"].take(pa.array(starts)),
            "end_ts": series["ts"].take(pa.array(ends - 1)),
            "n_returns": ends - starts,
            "volatility": np.sqrt(squares / (ends - starts)) * SQRT_YEAR,
        })

    schema = "ticker string, regime_no int, start_ts timestamp, end_ts timestamp, n_returns bigint, volatility double"
    present = returns.where(F.col("return_1d").isNotNull()).select("ticker", "ts", "return_1d")
    return present.groupBy("ticker").applyInArrow(divide, schema)
