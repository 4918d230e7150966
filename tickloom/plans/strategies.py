"""The two built-in strategies and their ledgers, as composed DataFrame plans.

``rsi_trend``: simple RSI and moving averages; buys with all cash on an
oversold bar in an uptrend, sells everything on overbought RSI or a
down-cross; at most one action per bar.

``multi_factor``: Wilder RSI, bands, VWAP and volatility; buys a fixed
fraction of cash on a long signal, exits on stop, target, overbought RSI or a
down-cross, and may re-enter on the bar of an exit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import ledger as lg
from tickloom.operators.signals import (
    multi_factor_indicator_set,
    multi_factor_signal,
    rsi_trend_signal,
    simple_indicator_set,
    trend_exit_condition,
)

ALL_IN_CASH = 100_000.0
RISK_CAPITAL = 1_000_000.0


def rsi_trend_strategy(
    oversold: float = 30.0, overbought: float = 70.0, capital: float = ALL_IN_CASH, short: int = 20, long: int = 50
) -> lg.Strategy:
    return lg.Strategy(
        name="rsi_trend",
        indicators=lambda bars, key="ticker": rsi_trend_signal(
            simple_indicator_set(bars, short=short, long=long, key=key), oversold
        ),
        enter=lambda: F.col("signal") == 1,
        leave=lambda: trend_exit_condition(overbought),
        size=1.0,
        capital=capital,
    )


def multi_factor_strategy(
    oversold: float = 30.0,
    overbought: float = 70.0,
    capital: float = RISK_CAPITAL,
    fraction: float = 0.2,
    stop: float = 0.05,
    take: float = 0.10,
    short: int = 20,
    long: int = 50,
) -> lg.Strategy:
    return lg.Strategy(
        name="multi_factor",
        indicators=lambda bars, key="ticker": multi_factor_signal(
            multi_factor_indicator_set(bars, short=short, long=long, key=key), oversold, overbought
        ),
        enter=lambda: F.col("signal") == 1,
        leave=lambda: trend_exit_condition(overbought),
        size=fraction,
        capital=capital,
        stop=stop,
        take=take,
        reenter=True,
    )


def with_equity(ledger: DataFrame) -> DataFrame:
    """The per-bar ledger with equity and one-bar equity return added."""
    from tickloom.functions.columns import ratio, series_window

    if "equity" in ledger.columns and "ret" in ledger.columns:
        return ledger
    eq = ledger.withColumn("equity", F.col("cash") + F.col("position") * F.col("close"))
    return eq.withColumn("ret", ratio(F.col("equity"), F.lag("equity", 1).over(series_window("ticker", "ts"))) - 1)


EQUITY_COLUMNS = ["ticker", "ts", "cash", "position", "equity", "ret"]


def all_in_ledger(bars: DataFrame, initial_cash: float = ALL_IN_CASH, oversold: float = 30.0) -> DataFrame:
    return rsi_trend_strategy(oversold=oversold, capital=initial_cash).ledger(bars)


def risk_managed_ledger(bars: DataFrame, capital: float = RISK_CAPITAL, **kw) -> DataFrame:
    return multi_factor_strategy(capital=capital, **kw).ledger(bars)
