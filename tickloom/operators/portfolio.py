"""The accounts of a parameter set on all tickers, seen as one portfolio.

A portfolio's value changes only by the gains of its accounts, so days on which
nothing was held need no rows: their returns are zero, and the sums over them are
known from the market alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio
from tickloom.operators.metrics import SQRT_YEAR, TRADING_DAYS

#: Successive days that a resample takes together, and the number of resamples.
BLOCK_DAYS, RESAMPLES = 20, 20_000


def daily_returns(accounts: DataFrame) -> DataFrame:
    """The return of every set's portfolio on the days on which an account moved or ended."""
    moves = accounts.groupBy("strategy_id", "ts").agg(F.sum("gain").alias("gain"), F.sum("opening").alias("opening"))
    days = Window.partitionBy("strategy_id").orderBy("ts")
    capital = F.sum("opening").over(Window.partitionBy("strategy_id"))
    value = F.round(capital + F.sum("gain").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)), 4)
    valued = moves.select("strategy_id", "ts", value.alias("value"), capital.alias("capital"))
    before = F.coalesce(F.lag("value").over(days), F.round("capital", 4))
    return valued.select("strategy_id", "ts", (ratio("value", before) - 1).alias("ret"))


def benchmark_comparison(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Beta, alpha, tracking error and information ratio of every portfolio against the market.

    ``market`` has ``ts`` and ``market_return``; days without one are left out.
    """
    known = market.where(F.col("market_return").isNotNull())
    b = F.col("market_return")
    n, sum_b, sum_bb = known.agg(F.count(b), F.coalesce(F.sum(b), F.lit(0.0)), F.coalesce(F.sum(b * b), F.lit(0.0))).first()
    r = F.when(b.isNotNull(), F.col("ret"))
    sums = returns.join(known, "ts", "left").groupBy("strategy_id").agg(
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(name) for name, x in (("r", r), ("rr", r * r), ("rb", r * b))]
    )
    days = F.lit(float(n))
    beta = ratio(F.col("rb") - ratio(F.col("r") * sum_b, days), F.lit(sum_bb - sum_b * sum_b / max(n, 1)))
    excess = ratio(F.col("r") - sum_b, days)
    spread = F.col("rr") - 2 * F.col("rb") + sum_bb - days * excess * excess
    error = F.when(days > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (days - 1)) * SQRT_YEAR)
    return sums.withColumn("beta", beta).select(
        "strategy_id",
        F.lit(n).cast("long").alias("n_days"),
        "beta",
        ((ratio("r", days) - F.col("beta") * ratio(F.lit(sum_b), days)) * TRADING_DAYS).alias("alpha"),
        error.alias("tracking_error"),
        ratio(excess * TRADING_DAYS, error).alias("information_ratio"),
    )


def sharpe_ratio(total: np.ndarray, squares: np.ndarray, n: int) -> np.ndarray:
    """Annualised Sharpe ratios from sums of ``n`` returns and of their squares; zero without any deviation."""
    spread = np.maximum(squares - total * total / n, 0.0) / max(n - 1, 1)
    deviation = np.where(spread > 1e-15 * squares, np.sqrt(spread), 0.0)
    return np.divide(total / n * TRADING_DAYS, deviation * SQRT_YEAR, out=np.zeros(np.shape(total)), where=deviation > 0)


def resampled_sharpe(returns: np.ndarray, seed: int, resamples: int = RESAMPLES) -> np.ndarray:
    """Sharpe ratios of series put together from random blocks of days, the first day following the last."""
    n = len(returns)
    whole, rest = divmod(n, BLOCK_DAYS)
    rng = np.random.default_rng(seed)
    around = np.concatenate([returns, np.resize(returns, BLOCK_DAYS)])
    sums = []
    for values in (around, around * around):
        running = np.concatenate([[0.0], np.cumsum(values)])
        sums.append([running[size : size + n] - running[:n] for size in (BLOCK_DAYS, rest)])
    starts, last = rng.integers(0, n, (resamples, whole)), rng.integers(0, n, resamples)
    total, squares = (blocks[starts].sum(axis=1) + cut[last] for blocks, cut in sums)
    return sharpe_ratio(total, np.maximum(squares, 0.0), n)


def sharpe_confidence(returns: DataFrame, days: DataFrame) -> DataFrame:
    """A 95% confidence range for the Sharpe ratio of every portfolio, by resampling blocks of days.

    ``days`` holds every trading day in ``ts``. The first has no return. The same
    returns give the same range.
    """
    calendar = np.array(sorted(r[0] for r in days.select(F.unix_micros("ts")).distinct().collect()), np.int64)[1:]

    def measure(moves: pa.Table) -> pa.Table:
        series, at, ret = np.zeros(len(calendar)), moves["day"].to_numpy(), moves["ret"].to_numpy()
        series[np.searchsorted(calendar, at[at >= calendar[0]])] = ret[at >= calendar[0]]
        strategy = moves["strategy_id"][0].as_py()
        low, high = np.quantile(resampled_sharpe(series, abs(strategy)), [0.025, 0.975], method="inverted_cdf")
        sharpe = float(sharpe_ratio(series.sum(), (series * series).sum(), len(series)))
        return pa.table({"strategy_id": [strategy], "n_days": [len(series)], "sharpe": [sharpe], "ci_low": [float(low)], "ci_high": [float(high)]})

    schema = "strategy_id bigint, n_days bigint, sharpe double, ci_low double, ci_high double"
    if not len(calendar):
        return returns.sparkSession.createDataFrame([], schema)
    return returns.select("strategy_id", F.unix_micros("ts").alias("day"), "ret").groupBy("strategy_id").applyInArrow(measure, schema)


def capital_in_use(round_trips: DataFrame, keys: list[str]) -> DataFrame:
    """Positions open at the same time and what was paid for them, after every day on which that changed.

    An entry adds its cost on its day and the exit takes it away again, so no
    position is compared with another.
    """
    cost = F.col("quantity") * F.col("entry_price")
    opened = F.struct(F.col("entry_ts").alias("ts"), F.lit(1).alias("positions"), cost.alias("capital"))
    closed = F.struct(F.col("exit_ts").alias("ts"), F.lit(-1).alias("positions"), (-cost).alias("capital"))
    changes = round_trips.select(*keys, F.inline(F.array(opened, closed))).where("ts is not null")
    daily = changes.groupBy(*keys, "ts").agg(F.sum("positions").alias("positions"), F.sum("capital").alias("capital"))
    so_far = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = F.sum("positions").over(so_far)
    return daily.select(
        *keys, "ts", positions.alias("n_positions"), F.when(positions > 0, F.round(F.sum("capital").over(so_far), 4)).otherwise(0.0).alias("capital")
    )
