"""Correlations between every two series, computed block by block.

Series are hashed into blocks of about :data:`SERIES_PER_BLOCK`. A task holds
two blocks as a matrix of days by series, so memory is bounded by the calendar
and no joined row per pair and day is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_PER_BLOCK = 128


def _against(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days of ``x`` with each column of ``others``, and the correlation over them (NaN: undefined)."""
    present = ~np.isnan(x)
    x, y = x[present, None], others[present]
    both = ~np.isnan(y)
    days = both.sum(axis=0)
    x, y = np.where(both, x, np.nan), np.where(both, y, np.nan)

    def centred(values: np.ndarray) -> np.ndarray:
        return np.where(both, values - np.nansum(values, axis=0) / np.maximum(days, 1), 0.0)

    def constant(values: np.ndarray) -> np.ndarray:
        return np.where(both, values, -np.inf).max(axis=0, initial=-np.inf) <= np.where(both, values, np.inf).min(axis=0, initial=np.inf)

    dx, dy = centred(x), centred(y)
    scale = np.sqrt((dx**2).sum(axis=0) * (dy**2).sum(axis=0))
    defined = ~constant(x) & ~constant(y) & (scale > 0)
    found = np.divide((dx * dy).sum(axis=0), scale, out=np.full(len(days), np.nan), where=defined)
    return days, np.clip(found, -1.0, 1.0)


def _correlate(table: pa.Table) -> pa.Table:
    names, series = np.unique(np.array(table["ticker"].to_pylist(), dtype=object), return_inverse=True)
    days, day = np.unique(table["ts"].to_numpy(), return_inverse=True)
    values = np.full((len(days), len(names)), np.nan)
    values[day, series] = table["value"].to_numpy()
    block = np.zeros(len(names), dtype=int)
    block[series] = table["block"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    out: list[tuple] = []
    for i in np.flatnonzero(block == low):
        partners = np.arange(i + 1, len(names)) if low == high else np.flatnonzero(block == high)
        n_days, found = _against(values[:, i], values[:, partners])
        for j, n, r in zip(partners, n_days, found):
            if n >= 2:
                out.append((*sorted((names[i], names[j])), int(n), None if np.isnan(r) else float(r)))
    types = {"ticker_a": pa.string(), "ticker_b": pa.string(), "n_days": pa.int64(), "correlation": pa.float64()}
    columns = zip(*out) if out else [[]] * len(types)
    return pa.table({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns)})


def pair_correlations(rows: DataFrame, value: str, series_per_block: int = SERIES_PER_BLOCK) -> DataFrame:
    """Pearson correlation of every two tickers over the days on which both have a value.

    One row per pair with at least two common days; the correlation is null
    where either side does not vary on them.
    """
    rows = rows.where(F.col(value).isNotNull()).select("ticker", "ts", F.col(value).alias("value"))
    blocks = max(1, -(-rows.select("ticker").distinct().count() // series_per_block))
    placed = rows.select(
        "*",
        F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
    )
    paired = placed.select(
        "ticker", "ts", "value", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    schema = "ticker_a string, ticker_b string, n_days bigint, correlation double"
    return paired.groupBy("low", "high").applyInArrow(_correlate, schema)
