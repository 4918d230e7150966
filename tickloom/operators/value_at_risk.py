"""Value at risk of a whole book by historical simulation.

Every day's book is revalued under the returns of the days up to it. That is a
product of holdings and returns, summed over tickers. Each task adds up its
tickers' share of it in one table of days by scenarios, whose size depends on
the calendar alone, and only these tables are shuffled, a day to a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def book_outcomes(days: np.ndarray, at: np.ndarray, value: np.ndarray, returns: np.ndarray, scenarios: int) -> tuple[np.ndarray, np.ndarray]:
    """One ticker's value on every day, and its gains under the scenarios and on the next day.

    ``at`` are the ticker's days, in order. Its value holds until its next bar;
    a missing return counts as zero.
    """
    place = np.searchsorted(days, at)
    latest, held = np.zeros(len(days), np.int64), np.zeros(len(days))
    latest[place], held[place] = place, value
    held = held[np.maximum.accumulate(latest)]
    padded = np.zeros(len(days) + scenarios)
    padded[place + scenarios - 1] = np.nan_to_num(returns)
    return held, held[:, None] * np.lib.stride_tricks.sliding_window_view(padded, scenarios + 1)


def value_at_risk(holdings: DataFrame, scenarios: int = 252, tail: float = 0.05) -> DataFrame:
    """Value at risk and expected shortfall of the book on every day with enough history.

    ``holdings`` has a row per ``ticker`` and ``ts`` with ``value`` and
    ``return_1d``, and is read twice. Scenarios are the last ``scenarios`` days,
    that day included. ``var_95`` is the smallest of the ``tail`` largest losses
    and ``cvar_95`` their mean (named for the default tail). ``next_pnl`` is
    what the book made on the next day; ``breached`` tells whether it lost more
    than ``var_95``. Both are null on the last day.
    """
    rows = holdings.select("ticker", F.unix_micros("ts").alias("day"), F.col("value").cast("double").alias("value"), "return_1d")
    days = np.array([r["day"] for r in rows.select("day").distinct().orderBy("day").collect()], np.int64)  # the trading calendar
    worst = math.ceil(round(tail * scenarios, 9))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, gains = np.zeros(len(days)), np.zeros((len(days), scenarios + 1))
        for batch in batches:
            bars, ends = batch.column(0).values, batch.column(0).offsets.to_pylist()
            day, value, returns = (bars.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for a, b in zip(ends, ends[1:]):
                held, outcomes = book_outcomes(days, day[a:b], value[a:b], returns[a:b].astype(float), scenarios)
                book += held
                gains += outcomes
        full = slice(scenarios - 1, None)
        columns = [pa.array(days[full]), pa.array(book[full]), pa.array(list(gains[full]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["day", "book", "gains"])

    def measure(parts: pa.Table) -> pa.Table:
        gains = np.array(parts["gains"].to_pylist()).sum(axis=0)
        losses = np.sort(-gains[:-1])[::-1][:worst] + 0.0
        day, last = parts["day"][0].as_py(), parts["day"][0].as_py() == days[-1]
        columns = {
            "day": [day],
            "book_value": [sum(parts["book"].to_pylist())],
            "var_95": [float(losses[-1])],
            "cvar_95": [float(losses.mean())],
            "next_pnl": [None if last else float(gains[-1])],
            "breached": [None if last else bool(gains[-1] < -losses[-1])],
        }
        types = [pa.int64(), *[pa.float64()] * 4, pa.bool_()]
        return pa.table({name: pa.array(column, kind) for (name, column), kind in zip(columns.items(), types, strict=True)})

    series = rows.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("day", "value", "return_1d"))).alias("bars"))
    sums = series.select("bars").mapInArrow(add_up, "day long, book double, gains array<double>")
    measured = sums.groupBy("day").applyInArrow(
        measure, "day long, book_value double, var_95 double, cvar_95 double, next_pnl double, breached boolean"
    )
    return measured.select(F.timestamp_micros("day").alias("ts"), "book_value", "var_95", "cvar_95", "next_pnl", "breached")
