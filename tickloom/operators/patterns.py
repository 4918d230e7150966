"""Price patterns in the bars of each ticker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio, series_window

LOOKBACK, AHEAD = 50, 20


def retests(close: np.ndarray, level: np.ndarray) -> list[tuple[int, int, float]]:
    """Breakouts that held their level until a higher close: both bars and the lowest close between.

    ``level`` is NaN where undefined. Open breakouts lie on a stack, the lowest
    close on top, each with the lowest close since; a higher close settles them.
    """
    found, waiting = [], []
    for bar, price in enumerate(close):
        low = price
        while waiting and close[waiting[-1][0]] < price:
            start, since = waiting.pop()
            if bar > start + 1 and since >= level[start]:
                found.append((start, bar, since))
            if waiting:
                waiting[-1][1] = min(waiting[-1][1], since, close[start])
        if waiting:
            waiting[-1][1] = min(waiting[-1][1], low)
        if price > level[bar]:
            waiting.append([bar, np.inf])
    return found


def breakout_retests(bars: DataFrame) -> DataFrame:
    """Closes above the last 50 bars' high that pulled back, held that high and were then exceeded.

    ``next_return`` tells what the 20 bars after the confirming close brought. A
    group is one ticker's daily bars, bounded by the calendar.
    """
    series = series_window("ticker", "ts")
    earlier = series.rowsBetween(-LOOKBACK, -1)
    level = F.when(F.count("close").over(earlier) == LOOKBACK, F.max("close").over(earlier))
    later = ratio(F.lead("close", AHEAD).over(series), "close") - 1
    measured = bars.select("ticker", "ts", "close", level.alias("level"), later.alias("next_return"))

    def match(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ts")
        close, level = rows["close"].to_numpy(), rows["level"].to_numpy()
        found = retests(close, level)
        start, end = (pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))
        return pa.table({
            "ticker": rows["ticker"].take(start),
            "breakout_ts": rows["ts"].take(start),
            "confirm_ts": rows["ts"].take(end),
            "level": rows["level"].take(start),
            "low_close": pa.array([f[2] for f in found], pa.float64()),
            "n_pullback": pa.array([f[1] - f[0] - 1 for f in found], pa.int64()),
            "next_return": rows["next_return"].take(end),
        })

    schema = (
        "ticker string, breakout_ts timestamp, confirm_ts timestamp, level double, low_close double, n_pullback bigint, next_return double"
    )
    return measured.groupBy("ticker").applyInArrow(match, schema)


#: Bars of a chart stretch, and series that one task searches.
STRETCH, SERIES_PER_TASK, TARGETS_PER_TASK = 50, 128, 1024
#: Squared distances from products are this close to the exact ones, and more.
ROUNDING = 1e-6


def shapes(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every stretch of a series, centred and scaled, and which of them vary at all."""
    stretches = np.lib.stride_tricks.sliding_window_view(close, STRETCH)
    varied = stretches.max(axis=1) > stretches.min(axis=1)
    deviation = np.where(varied, stretches.std(axis=1), 1.0)
    return (stretches - stretches.mean(axis=1)[:, None]) / deviation[:, None], varied


def closest_stretch(targets: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every target the first of the closest candidates, and its distance to 8 places.

    Products give all distances nearly; those near the least are then taken exactly.
    """
    nearly = 2.0 * STRETCH - 2.0 * targets @ candidates.T
    best, distance = np.zeros(len(targets), np.int64), np.zeros(len(targets))
    for i, row in enumerate(nearly):
        near = np.flatnonzero(row <= row.min() + ROUNDING)
        exact = np.sqrt(((candidates[near] - targets[i]) ** 2).sum(axis=1)).round(8)
        best[i], distance[i] = near[exact.argmin()], exact.min()
    return best, distance


def chart_analogues(bars: DataFrame, watched: DataFrame, most: int = 10) -> DataFrame:
    """The past stretches of 50 bars that look most like each watched ticker's last one.

    Every ticker offers its closest stretch with 20 later bars; one that shares a
    bar with the target does not count. Groups of tickers meet blocks of targets,
    and each task returns the best ``most`` of its tickers only.
    """
    series = bars.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("ts", "close"))).alias("bars"))
    targets = series.join(watched.select("ticker").distinct(), "ticker", "left_semi").where(F.size("bars") >= STRETCH)
    asked = targets.select(F.col("ticker").alias("target"), F.slice("bars", -STRETCH, STRETCH)["close"].alias("close"))
    tickers = series.count()
    tasks, blocks = max(1, -(-tickers // SERIES_PER_TASK)), max(1, -(-tickers // TARGETS_PER_TASK))

    def dealt(side: DataFrame, name: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")
        return side.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    columns = {
        "ticker": pa.string(), "match_ticker": pa.string(), "match_start": pa.int64(), "match_end": pa.int64(),
        "distance": pa.float64(), "next_return": pa.float64(),
    }

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        names = np.array(asked["target"].to_pylist(), object)
        found: list[list] = [[] for _ in names]
        if len(names):
            targets, vary = shapes(np.array(asked["close"].to_pylist()).ravel())
            targets, vary = targets[::STRETCH], vary[::STRETCH]
        for one in candidates.to_pylist() if len(names) else []:
            close = np.array(one["close"])
            if len(close) < STRETCH + AHEAD:
                continue
            stretches, varied = shapes(close[:-AHEAD])
            for who, last in ((names != one["ticker"], len(stretches)), (names == one["ticker"], len(close) - 2 * STRETCH + 1)):
                usable, who = np.flatnonzero(varied[: max(last, 0)]), np.flatnonzero(who & vary)
                if len(usable) and len(who):
                    best, distance = closest_stretch(targets[who], stretches[usable])
                    for i, start, far in zip(who, usable[best], distance):
                        end = start + STRETCH - 1
                        later = close[end + AHEAD] / close[end] - 1 if close[end] else None
                        found[i].append((far, one["ticker"], one["day"][start], one["day"][end], later))
        rows = [(name, t, a, b, far, later) for name, top in zip(names, found) for far, t, a, b, later in sorted(top, key=lambda f: f[:2])[:most]]
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(columns.items(), zip(*rows) if rows else [[]] * len(columns))})

    history = series.select("ticker", F.transform("bars", lambda b: F.unix_micros(b["ts"])).alias("day"), F.col("bars.close").alias("close"))
    found = (
        dealt(history, "ticker", "task", tasks, "block", blocks)
        .groupBy("task", "block")
        .cogroup(dealt(asked, "target", "block", blocks, "task", tasks).groupBy("task", "block"))
        .applyInArrow(search, "ticker string, match_ticker string, match_start bigint, match_end bigint, distance double, next_return double")
    )
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("distance", "match_ticker"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "ticker", "rank", "match_ticker", F.timestamp_micros("match_start").alias("match_start"),
        F.timestamp_micros("match_end").alias("match_end"), "distance", "next_return",
    )
