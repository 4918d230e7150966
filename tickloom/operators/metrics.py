"""Performance metrics of ledgers and return series.

Three Sharpe ratios and three win rates exist side by side, as in the
strategies' own reports; the functions keep them apart. None subtracts a
risk-free rate, and every Sharpe ratio is 0 unless volatility is positive.
Volatility is always the sample deviation times sqrt(252).

Per-ticker metrics are one ``groupBy`` that aggregates partially where the
rows already are, so only one partial row per ticker and partition is
shuffled. Cross-ticker figures reduce each ticker to a few numbers first and
combine those, never a window over all bars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import TRADING_DAYS, fixed_text, ratio, running
from tickloom.operators.indicators import with_drawdown

SQRT_YEAR = math.sqrt(TRADING_DAYS)

RETURN_METRICS = [
    "total_return", "annualized_return", "volatility", "sharpe", "max_drawdown", "win_rate", "avg_win", "avg_loss",
]


def _sharpe(numerator: Column, vol: Column) -> Column:
    return F.when(vol > 0, numerator / vol).otherwise(F.lit(0.0))


def ledger_metrics(ledger_equity: DataFrame, capital: float | Column | None = None, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Backtest metrics per group from the per-bar ledger with equity and return.

    total_return, Sharpe = mean return * 252 / volatility, maximum drawdown
    (0 if none), win rate = winning SELLs over SELLs (0 without SELL), SELL
    count and final value.
    """
    keys = list(keys)
    if capital is None:
        capital = F.first("capital")
    cap = capital if isinstance(capital, Column) else F.lit(float(capital))
    dd = ledger_equity if "drawdown" in ledger_equity.columns else with_drawdown(ledger_equity, "equity", "drawdown", key=keys)
    agg = dd.groupBy(*keys).agg(
        F.max_by("equity", "ts").alias("final_value"),
        F.avg("ret").alias("mean_ret"),
        (F.stddev_samp("ret") * F.lit(SQRT_YEAR)).alias("volatility"),
        F.min("drawdown").alias("dd"),
        F.count("sell_shares").alias("n_sells"),
        F.count_if(F.col("sell_pnl") > 0).alias("n_wins"),
        *([cap.alias("capital")] if isinstance(capital, Column) else []),
    )
    if isinstance(capital, Column):
        cap = F.col("capital")
    return agg.select(
        *keys,
        (F.col("final_value") / cap - 1).alias("total_return"),
        _sharpe(F.col("mean_ret") * TRADING_DAYS, F.col("volatility")).alias("sharpe"),
        F.coalesce(F.col("dd"), F.lit(0.0)).alias("max_drawdown"),
        F.coalesce(ratio(F.col("n_wins"), F.col("n_sells")), F.lit(0.0)).alias("win_rate"),
        F.col("n_sells").cast("bigint").alias("n_sells"),
        "final_value",
    )


def equity_metrics(ledger_equity: DataFrame, capital: float, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Strategy performance with annualised return; tickers under 2 bars have no row."""
    keys = list(keys)
    dd = ledger_equity if "drawdown" in ledger_equity.columns else with_drawdown(ledger_equity, "equity", "drawdown", key=keys)
    agg = dd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count("ret").alias("n"),
        F.max_by("equity", "ts").alias("final_value"),
        (F.stddev_samp("ret") * F.lit(SQRT_YEAR)).alias("volatility"),
        F.min("drawdown").alias("dd"),
        F.count("sell_shares").alias("total_trades"),
        F.count_if(F.col("sell_pnl") > 0).alias("n_wins"),
    ).filter(F.col("n_bars") >= 2)
    total = F.col("final_value") / F.lit(float(capital)) - 1
    annual = F.pow(F.lit(1.0) + F.col("total_return"), F.lit(float(TRADING_DAYS)) / F.col("n")) - 1
    return agg.withColumn("total_return", total).select(
        *keys,
        "total_return",
        annual.alias("annualized_return"),
        "volatility",
        _sharpe(annual, F.col("volatility")).alias("sharpe"),
        F.coalesce(F.col("dd"), F.lit(0.0)).alias("max_drawdown"),
        F.coalesce(ratio(F.col("n_wins"), F.col("total_trades")), F.lit(0.0)).alias("win_rate"),
        F.col("total_trades").cast("bigint").alias("total_trades"),
        "final_value",
    )


def _return_aggs(r: str, dd: str) -> list[Column]:
    x = F.col(r)
    return [
        F.count(x).alias("n_returns"),
        (F.product(F.lit(1.0) + x) - 1).alias("total_return"),
        (F.pow(F.lit(1.0) + F.avg(x), F.lit(float(TRADING_DAYS))) - 1).alias("annualized_return"),
        (F.stddev_samp(x) * F.lit(SQRT_YEAR)).alias("volatility"),
        F.min(dd).alias("max_drawdown"),
        ratio(F.count_if(x > 0), F.count(x)).alias("win_rate"),
        F.coalesce(F.avg(F.when(x > 0, x)), F.lit(0.0)).alias("avg_win"),
        F.coalesce(F.avg(F.when(x < 0, x)), F.lit(0.0)).alias("avg_loss"),
    ]


def _finish_return_metrics(agg: DataFrame, keys: list[str]) -> DataFrame:
    return agg.select(
        *keys,
        "total_return",
        "annualized_return",
        "volatility",
        _sharpe(F.col("annualized_return"), F.col("volatility")).alias("sharpe"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
        "win_rate",
        "avg_win",
        "avg_loss",
    )


def return_metrics(returns: DataFrame, r: str = "ret", keys: Sequence[str] = ("ticker",), ts: str = "ts") -> DataFrame:
    """Return-series statistics per group over the non-null returns ``r``.

    Drawdown follows the compounded growth, whose peak starts at the first
    compounded value.
    """
    keys = list(keys)
    rows = returns.filter(F.col(r).isNotNull())
    w = running(keys, ts)
    grown = rows.withColumn("__growth", F.product(F.lit(1.0) + F.col(r)).over(w))
    grown = grown.withColumn("__dd", ratio(F.col("__growth") - F.max("__growth").over(w), F.max("__growth").over(w)))
    agg = grown.groupBy(*keys).agg(*_return_aggs(r, "__dd"))
    return _finish_return_metrics(agg, keys)


def pooled_return_metrics(returns: DataFrame, r: str = "ret", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Return statistics over all groups' returns laid end to end in key order.

    One pass reduces the returns to a row per ticker and a row over all. A
    ticker's deepest pooled drawdown is the deeper of its own and of its
    lowest growth against the peak of the tickers before it, so only the rows
    per ticker are put in order. Growth over many tickers leaves the double
    range, so levels across tickers are carried as logarithms.
    """
    w = running(key, ts)
    local = returns.filter(F.col(r).isNotNull()).withColumn("__g", F.product(F.lit(1.0) + F.col(r)).over(w))
    local = local.withColumn("__h", F.max("__g").over(w)).withColumn("__dd", ratio(F.col("__g"), F.col("__h")) - 1)
    sums = local.rollup(key).agg(
        *_return_aggs(r, "__dd"),
        F.grouping(key).alias("pooled"),
        F.max_by("__g", ts).alias("end"),
        F.max("__h").alias("high"),
        F.min("__g").alias("low"),
    )

    def log(growth: str) -> Column:
        return F.when(F.col(growth) > 0, F.log(growth)).otherwise(float("-inf"))

    prior = Window.partitionBy("pooled").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    level = sums.withColumn("start", F.coalesce(F.sum(log("end")).over(prior), F.lit(0.0)))
    level = level.withColumn("peak", F.max(F.col("start") + log("high")).over(prior))
    deepest = F.least("max_drawdown", F.exp(F.col("start") + log("low") - F.col("peak")) - 1)
    names = ["n_returns", *[m for m in RETURN_METRICS if m not in ("sharpe", "max_drawdown")]]
    agg = level.agg(
        F.min(F.when(F.col("pooled") == 0, deepest)).alias("max_drawdown"),
        *[F.max_by(name, "pooled").alias(name) for name in names],
    ).filter(F.col("n_returns") > 0)
    return _finish_return_metrics(agg, [])


def portfolio_equity(equity: DataFrame, capital: float, key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Daily portfolio equity: every ticker's latest equity at or before each day.

    Each bar contributes its change of equity (the first bar of a ticker its
    change from the starting capital); the portfolio level on a day is the
    starting capital of all tickers plus the running sum of those changes.
    Only one row per day reaches the final, calendar-sized ordering, and the
    ticker count comes from the same pass.
    """
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag("equity", 1).over(w)
    delta = equity.select(
        ts,
        (F.col("equity") - F.coalesce(prev, F.lit(float(capital)))).alias("delta"),
        prev.isNull().cast("long").alias("starts"),
    )
    daily = delta.groupBy(ts).agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts"))
    day_order = Window.orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_days = Window.orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.sum("starts").over(all_days) * F.lit(float(capital))
    return daily.select(ts, (base + F.sum("delta").over(day_order)).alias("equity"))


def portfolio_return_metrics(equity: DataFrame, capital: float, key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Return statistics of the summed portfolio, with its day count and final equity."""
    daily = portfolio_equity(equity, capital, key, ts).withColumn("__all", F.lit(1))
    w = Window.partitionBy("__all").orderBy(ts)
    daily = daily.withColumn("ret", ratio(F.col("equity"), F.lag("equity", 1).over(w)) - 1)
    stats = return_metrics(daily, "ret", keys=["__all"], ts=ts)
    summary = daily.groupBy("__all").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"), F.max_by("equity", ts).alias("final_equity")
    )
    return summary.join(stats, "__all").select("n_days", "final_equity", *RETURN_METRICS)


def portfolio_summary(metrics: DataFrame, capital: float) -> DataFrame:
    """Total final value, amount invested and return across tickers."""
    agg = metrics.agg(F.count(F.lit(1)).alias("n_tickers"), F.sum("final_value").alias("total_value"))
    invested = F.col("n_tickers") * F.lit(float(capital))
    return agg.select(
        F.col("n_tickers").cast("bigint").alias("n_tickers"),
        "total_value",
        invested.alias("total_invested"),
        ratio(F.col("total_value") - invested, invested).alias("portfolio_return"),
    )


def net_profit(ledger: DataFrame, initial_cash: float, key: str = "ticker") -> DataFrame:
    """Cash and marked-to-market profit per ticker, plus a total row (key NULL)."""
    per = ledger.groupBy(key).agg(
        F.max_by(F.struct("cash", "position", "close"), "ts").alias("last"),
        (F.count("sell_shares") + F.count("buy_shares")).cast("bigint").alias("n_trades"),
    )
    per = per.select(
        key,
        "n_trades",
        (F.col("last.cash") - F.lit(float(initial_cash))).alias("cash_profit"),
        (F.col("last.cash") - F.lit(float(initial_cash)) + F.col("last.position") * F.col("last.close")).alias("marked_profit"),
    )
    total = per.agg(
        F.lit(None).cast("string").alias(key),
        F.coalesce(F.sum("n_trades"), F.lit(0)).cast("bigint").alias("n_trades"),
        F.coalesce(F.sum("cash_profit"), F.lit(0.0)).alias("cash_profit"),
        F.coalesce(F.sum("marked_profit"), F.lit(0.0)).alias("marked_profit"),
    )
    return per.unionByName(total)


def pnl_summary(typed_log: DataFrame) -> DataFrame:
    """Total P&L (2 places), wins, losses and win ratio (4 places); no row when empty."""
    pnl = F.col("pnl")
    agg = typed_log.agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.coalesce(F.sum(pnl), F.lit(0.0)), 2).alias("total_pnl"),
        F.count_if(pnl > 0).alias("wins"),
        F.count_if(pnl < 0).alias("losses"),
    )
    ratio_col = F.coalesce(F.round(ratio(F.col("wins"), F.col("wins") + F.col("losses")), 4), F.lit(0.0))
    return agg.filter(F.col("n") > 0).select(
        "total_pnl", F.col("wins").cast("bigint"), F.col("losses").cast("bigint"), ratio_col.alias("win_ratio")
    )


REPORT_METRICS = [
    ("total_return", "total_return"),
    ("annualized_return", "annualized_return"),
    ("volatility", "volatility"),
    ("sharpe_ratio", "sharpe"),
    ("max_drawdown", "max_drawdown"),
    ("win_rate", "win_rate"),
    ("avg_win", "avg_win"),
    ("avg_loss", "avg_loss"),
]


def performance_report(metrics: DataFrame, key: str = "ticker") -> DataFrame:
    """Printable lines: percentages to 2 places, the Sharpe ratio to 3."""
    pairs = ", ".join(f"'{name}', CAST({src} AS DOUBLE)" for name, src in REPORT_METRICS)
    long = metrics.select(key, F.expr(f"stack({len(REPORT_METRICS)}, {pairs}) AS (metric, value)"))
    text = F.when(F.col("metric") == "sharpe_ratio", fixed_text("value", 3)).otherwise(
        F.concat(fixed_text(F.col("value") * 100, 2), F.lit("%"))
    )
    return long.withColumn("text", text)


def longest_drawdown(equity: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """The longest unbroken run of bars below the highest earlier equity, per group.

    Of equally long runs the earliest counts. ``recovered`` says whether a bar
    follows the run; without a run its length is 0 and the rest is null.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    level = F.round("equity", 4)
    peak = F.max(level).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = equity.select(*keys, F.col(ts).alias("at"), F.coalesce(level < peak, F.lit(False)).alias("under"))
    in_order = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        marked.withColumn("run", F.count_if(~F.col("under")).over(in_order))
        .groupBy(*keys, "run")
        .agg(
            F.count_if("under").alias("bars"),
            F.min(F.when(F.col("under"), F.col("at"))).alias("first"),
            F.max(F.when(F.col("under"), F.col("at"))).alias("last"),
            F.max("at").alias("end"),
        )
    )
    best = F.max_by(F.struct("bars", "first", "last"), F.struct("bars", -F.coalesce(F.unix_micros("first"), F.lit(0))))
    return runs.groupBy(*keys).agg(best.alias("run"), F.max("end").alias("end")).select(
        *keys,
        F.col("run.bars").alias("longest_run"),
        F.col("run.first").alias("run_start"),
        F.col("run.last").alias("run_end"),
        (F.col("end") > F.col("run.last")).alias("recovered"),
    )


def downside_metrics(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sortino ratio against a target return of 0, and gross profit over gross loss of the closed trades.

    Gains count as 0 in the downside deviation but stay in its mean. A group
    without losing trades has no profit factor.
    """
    level = F.round("equity", 4)
    previous = F.lag(level).over(Window.partitionBy(*keys).orderBy("ts"))
    rows = ledger.select(*keys, F.col("sell_pnl").alias("pnl"), (ratio(level, previous) - 1).alias("r"))
    r, pnl = F.col("r"), F.col("pnl")
    agg = rows.groupBy(*keys).agg(
        (F.sqrt(F.avg(F.when(r < 0, r * r).when(r >= 0, 0.0))) * SQRT_YEAR).alias("downside_deviation"),
        (F.avg(r) * TRADING_DAYS).alias("annual"),
        F.coalesce(F.sum(F.when(pnl > 0, pnl)), F.lit(0.0)).alias("gross_profit"),
        F.coalesce(F.sum(F.when(pnl < 0, -pnl)), F.lit(0.0)).alias("gross_loss"),
    )
    return agg.select(
        *keys,
        "downside_deviation",
        _sharpe(F.col("annual"), F.col("downside_deviation")).alias("sortino"),
        "gross_profit",
        "gross_loss",
        ratio("gross_profit", "gross_loss").alias("profit_factor"),
    )


#: The printed report: headings, and the metrics below each as (name, column).
REPORT_SECTIONS = [
    ("Return Metrics:", [("Total Return", "total_return"), ("Annualized Return", "annualized_return"), ("Volatility", "volatility")]),
    ("Risk-Adjusted Metrics:", [("Sharpe Ratio", "sharpe"), ("Max Drawdown", "max_drawdown")]),
    ("Win/Loss Analysis:", [("Win Rate", "win_rate"), ("Avg Win", "avg_win"), ("Avg Loss", "avg_loss")]),
]


def _report_value(name: str) -> Column:
    value, places, unit = (F.col(name), 3, "") if name == "sharpe" else (F.col(name) * 100, 2, "%")
    number = (
        F.when(value.isNull() | F.isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .otherwise(F.format_string(f"%.{places}f", value))
    )
    return F.format_string("%8s", F.concat(number, F.lit(unit)))


def report_page(metrics: DataFrame, title: str = "=== Portfolio Performance Report ===") -> DataFrame:
    """The printable report of one row of return metrics: ``line_no`` from 1, and ``text``."""
    lines = [F.lit(title)]
    for heading, entries in REPORT_SECTIONS:
        lines += [F.lit(""), F.lit(heading)]
        lines += [F.concat(F.lit(f"  {name + ':':<21}"), _report_value(column)) for name, column in entries]
    return metrics.select(F.posexplode(F.array(*lines)).alias("pos", "text")).select(
        (F.col("pos") + 1).alias("line_no"), "text"
    )
