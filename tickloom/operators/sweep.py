"""Many parameter sets of the built-in strategies on every ticker's bars.

Indicators, moving averages and the rules of every set are Spark columns; a bar
carries one flag per set for entry and one for exit. Only the ledger, which must
follow the bars in order, is walked in Python, for all sets of a ticker in one task.
It returns the bars on which an account held or traded something, and every report
is a Spark aggregate of those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import cmp_value, is_true, series_window, trailing
from tickloom.operators import indicators as ind
from tickloom.operators import ledger as lg
from tickloom.operators.metrics import SQRT_YEAR, TRADING_DAYS

KINDS = ("rsi_trend", "multi_factor")
SHARED_INDICATORS = ["rsi_simple", "rsi_wilder", "bb_lower", "vwap"]
ACCOUNT = {
    "strategy_id": "bigint", "ticker": "string", "period": "int", "ts": "timestamp", "close": "double", "n_bars": "bigint",
    "equity": "double", "gain": "double", "ret": "double", "drawdown": "double", "bought": "boolean", "pnl": "double",
    "opening": "double",
}


def with_shared_indicators(bars: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The indicators that all sets use, rounded for comparison, beside the columns to ``carry``."""
    rsi = ind.with_rsi_wilder(
        ind.with_vwap(ind.with_bollinger(ind.with_rsi_simple(bars, name="rsi_simple"))), name="rsi_wilder"
    )
    return rsi.select("ticker", "ts", "close", *carry, *[cmp_value(name).alias(name) for name in SHARED_INDICATORS])


def _rules(p: Row) -> tuple[str, str]:
    """The entry and exit rule of a set as SQL; a comparison with a missing value does not hold."""
    short, long = (f"sma_{n}" if n and n > 0 else "null" for n in (p["sma_short"], p["sma_long"]))
    oversold, overbought = (f"double('{p[name]}')" if p[name] is not None else "null" for name in ("rsi_oversold", "rsi_overbought"))
    if p["kind"] == "rsi_trend":
        rsi, trigger = "rsi_simple", f"rsi_simple < {oversold}"
    else:
        rsi, trigger = "rsi_wilder", f"(rsi_wilder < {oversold} or close < bb_lower) and close > vwap"
    return f"coalesce({trigger} and {short} > {long}, false)", f"coalesce({rsi} > {overbought} or {short} < {long}, false)"


def _account(close: np.ndarray, ts: np.ndarray, p: dict, enter: np.ndarray, leave: np.ndarray) -> dict[str, np.ndarray]:
    """The bars of one ledger on which anything was held or traded, and the last one."""
    size = np.full(len(close), p["position_fraction"])
    state = lg.walk(ts, close, enter, leave, size, p["initial_capital"], p["stop_loss"], p["take_profit"], p["kind"] == "multi_factor")
    equity, ret, drawdown = lg.equity_path(state, close)
    pnl, unsold = state["sell_pnl"]
    bought = ~state["buy_shares"][1]
    at = np.flatnonzero((state["position"] > 0) | ~unsold | (np.arange(len(close)) == len(close) - 1))
    return {
        "ts": ts[at], "close": close[at], "n_bars": np.diff(at, prepend=-1), "equity": equity[at],
        "gain": np.diff(equity, prepend=p["initial_capital"])[at], "ret": ret[at], "drawdown": drawdown[at],
        "bought": bought[at], "pnl": np.where(unsold, np.nan, pnl)[at], "opening": np.where(np.arange(len(at)), 0.0, p["initial_capital"]),
    }


def with_flags(bars: DataFrame, sets: list[Row], carry: tuple[str, ...] = ()) -> DataFrame:
    """Every bar with the flags of all sets: whether their entry and exit rules hold; columns to ``carry`` stay."""
    lengths = sorted({n for p in sets for n in (p["sma_short"], p["sma_long"]) if n and n > 0})
    shared = with_shared_indicators(bars, carry).withColumn("n_bars", F.row_number().over(series_window("ticker", "ts")))
    means = {n: cmp_value(F.avg("close").over(trailing("ticker", "ts", n))) for n in lengths}
    averaged = shared.select("*", *[F.when(F.col("n_bars") >= n, mean).alias(f"sma_{n}") for n, mean in means.items()])
    rules = [_rules(p) for p in sets]
    flags = [F.expr(f"array({', '.join(side)})").alias(name) for name, side in zip(("enter", "leave"), zip(*rules))]
    return averaged.select("ticker", "ts", "close", *carry, *flags)


def accounts(bars: DataFrame, params: DataFrame, yearly: bool = False) -> DataFrame:
    """The account of every parameter set on every ticker, with the columns of :data:`ACCOUNT`.

    A row is a bar on which the account held or traded something, or the last
    one; ``n_bars`` counts it and the idle bars before it. ``gain`` is the change
    of equity since the bar before, ``pnl`` the profit of a sale, null without
    one, and ``opening`` the initial capital on the first row, else zero. With ``yearly`` every calendar year, then in ``period``, starts anew.
    ``params`` is a table of settings, which the plan spells out. Sets of a kind
    other than :data:`KINDS` are left out.
    """
    sets = params.where(F.col("kind").isin(*KINDS)).orderBy("strategy_id").collect()
    settings = [{k: np.nan if v is None else v for k, v in p.asDict().items()} for p in sets]
    ids = np.array([p["strategy_id"] for p in sets], np.int64)

    def walk(series: pa.Table) -> pa.Table:
        series = series.sort_by("ts")
        close, ts = series["close"].to_numpy(), series["ts"].to_numpy()
        enter, leave = (series[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ts), -1) for c in ("enter", "leave"))
        walked = [_account(close, ts, p, enter[:, i], leave[:, i]) for i, p in enumerate(settings)]
        rows = {name: np.concatenate([w[name] for w in walked]) for name in walked[0]}
        same = {name: pa.repeat(series[name][0], len(rows["ts"])) for name in ("ticker", "period")}
        moment = pa.array(rows.pop("ts")).cast(series.schema.field("ts").type)
        columns = {"strategy_id": np.repeat(ids, [len(w["ts"]) for w in walked]), **same, "ts": moment}
        return pa.table(columns | {name: pa.array(values, from_pandas=True) for name, values in rows.items()})

    schema = ", ".join(f"{name} {kind}" for name, kind in ACCOUNT.items())
    if not sets:
        return bars.sparkSession.createDataFrame([], schema)
    flagged = with_flags(bars, sets).withColumn("period", F.year("ts") if yearly else F.lit(0))
    return flagged.groupBy("ticker", "period").applyInArrow(walk, schema)


def backtest_metrics(account: DataFrame, params: DataFrame) -> DataFrame:
    """Metrics of every parameter set on every ticker, as the per-ticker backtest reports them."""
    n_returns = F.sum("n_bars") - 1
    spread = F.sum(F.col("ret") * F.col("ret")) - F.try_divide(F.sum("ret") * F.sum("ret"), n_returns)
    totals = account.groupBy("strategy_id", "ticker").agg(
        F.max_by("equity", "ts").alias("final_value"),
        F.coalesce(F.try_divide(F.sum("ret"), n_returns), F.lit(0.0)).alias("mean"),
        F.when(n_returns > 1, F.sqrt(F.greatest(F.try_divide(spread, n_returns - 1), F.lit(0.0))) * SQRT_YEAR).alias("volatility"),
        F.least(F.min("drawdown"), F.lit(0.0)).alias("max_drawdown"),
        F.coalesce(F.avg((F.col("pnl") > 0).cast("double")), F.lit(0.0)).alias("win_rate"),
        F.count("pnl").alias("n_sells"),
    )
    return totals.join(F.broadcast(params.select("strategy_id", "initial_capital")), "strategy_id").select(
        "strategy_id",
        "ticker",
        (F.col("final_value") / F.col("initial_capital") - 1).alias("total_return"),
        F.when(F.col("volatility") > 0, F.col("mean") * TRADING_DAYS / F.col("volatility")).otherwise(0.0).alias("sharpe"),
        F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown"),
        "win_rate",
        "n_sells",
        "final_value",
    )


def yearly_returns(account: DataFrame, params: DataFrame) -> DataFrame:
    """The return of every set on every ticker in each year that its accounts started anew."""
    last = account.groupBy("strategy_id", "ticker", F.col("period").alias("year")).agg(F.max_by("equity", "ts").alias("equity"))
    capital = F.broadcast(params.select("strategy_id", "initial_capital"))
    return last.join(capital, "strategy_id").select(
        "strategy_id", "ticker", "year", (F.col("equity") / F.col("initial_capital") - 1).alias("total_return")
    )


def closed_trades(account: DataFrame, bars: DataFrame, params: DataFrame) -> DataFrame:
    """Each closed trade of the multi-factor sets with the rule that opened it and the first one that closed it."""
    traded = account.where(F.col("bought") | F.col("pnl").isNotNull()).join(F.broadcast(params.drop("created_at")), "strategy_id")
    seen = traded.join(with_shared_indicators(bars).drop("close"), ["ticker", "ts"])
    oversold, below_band = is_true(F.col("rsi_wilder") < F.col("rsi_oversold")), is_true(F.col("close") < F.col("bb_lower"))
    opened = F.when(oversold & below_band, "both").when(oversold, "rsi").otherwise("band")
    earlier = Window.partitionBy("strategy_id", "ticker").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.last(F.when(F.col("bought"), F.struct(opened.alias("rule"), F.col("close").alias("price"))), ignorenulls=True).over(earlier)
    sold = seen.withColumn("entry", entry).where(F.col("pnl").isNotNull())
    paid = F.col("entry.price")
    closed = (
        F.when(F.col("close") < paid * (1 - F.col("stop_loss")), "stop")
        .when(F.col("close") > paid * (1 + F.col("take_profit")), "target")
        .when(F.col("rsi_wilder") > F.col("rsi_overbought"), "rsi")
        .otherwise("trend")
    )
    return sold.select(
        "strategy_id", "ticker", F.col("entry.rule").alias("entry_rule"), closed.alias("exit_rule"), "pnl",
        (F.col("close") / paid - 1).alias("trade_return"),
    )
