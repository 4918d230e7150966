"""Indicator bundles of the two strategies and the signals derived from them.

Indicators are compared with thresholds after rounding to 8 decimals
(:func:`tickloom.functions.columns.cmp_value`); a comparison with NULL is
false, and ``signal`` is never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import cmp_value, is_true
from tickloom.operators import indicators as ind

SIMPLE_COLUMNS = ["ticker", "ts", "close", "rsi", "sma_20", "sma_50"]
MULTI_FACTOR_COLUMNS = [
    "ticker", "ts", "close", "rsi", "sma_20", "sma_50", "atr", "bb_upper", "bb_lower", "vwap", "volatility",
]


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def simple_indicator_set(
    bars: DataFrame, rsi_n: int = 14, short: int = 20, long: int = 50, key: str | list[str] = "ticker"
) -> DataFrame:
    """Simple RSI and two moving averages (``sma_20``/``sma_50`` name the short and long one)."""
    df = ind.with_rsi_simple(bars, rsi_n, key=key)
    df = ind.with_sma(df, short, name="sma_20", key=key)
    df = ind.with_sma(df, long, name="sma_50", key=key)
    return df.select(*_keys(key), *SIMPLE_COLUMNS[1:])


def multi_factor_indicator_set(
    bars: DataFrame, short: int = 20, long: int = 50, key: str | list[str] = "ticker"
) -> DataFrame:
    """Wilder RSI, moving averages, ATR, Bollinger bands, rolling VWAP and volatility."""
    df = ind.with_sma(bars, short, name="sma_20", key=key)
    df = ind.with_sma(df, long, name="sma_50", key=key)
    df = ind.with_bollinger(df, key=key)
    df = ind.with_vwap(df, key=key)
    df = ind.with_volatility(df, key=key)
    df = ind.atr_prep(ind.rsi_change(ind.with_row_index(df, key, "ts"), key=key), key=key)
    df = ind.with_atr(df, key=key)
    df = ind.with_rsi_wilder(df, key=key)
    return df.select(*_keys(key), *MULTI_FACTOR_COLUMNS[1:])


def rsi_trend_condition(oversold: float = 30.0) -> F.Column:
    return (cmp_value("rsi") < oversold) & (cmp_value("sma_20") > cmp_value("sma_50"))


def trend_exit_condition(overbought: float = 70.0) -> F.Column:
    """Overbought RSI or a down-cross of the averages; NULL comparisons false."""
    return is_true((cmp_value("rsi") > overbought) | (cmp_value("sma_20") < cmp_value("sma_50")))


def rsi_trend_signal(df: DataFrame, oversold: float = 30.0) -> DataFrame:
    """1 when RSI < oversold and the short average is above the long one, else 0."""
    return df.withColumn("signal", F.when(rsi_trend_condition(oversold), 1).otherwise(0).cast("int"))


def multi_factor_signal(df: DataFrame, oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """+1, -1 or 0 from RSI or band breaks, trend of the averages and close vs VWAP.

    A missing VWAP counts as "not above", which allows a short signal.
    """
    close = F.col("close")
    above = is_true(close > cmp_value("vwap"))
    up = cmp_value("sma_20") > cmp_value("sma_50")
    down = cmp_value("sma_20") < cmp_value("sma_50")
    long = ((cmp_value("rsi") < oversold) | (close < cmp_value("bb_lower"))) & up & above
    short = ((cmp_value("rsi") > overbought) | (close > cmp_value("bb_upper"))) & down & ~above
    return df.withColumn("signal", F.when(long, 1).when(short, -1).otherwise(0).cast("int"))


def volatility_scale(target_vol: float = 0.15, vol_floor: float = 0.05) -> F.Column:
    """How far a position shrinks for a volatile ticker: 1 up to the target volatility, or without any."""
    return F.coalesce(
        F.least(F.lit(1.0), F.lit(target_vol) / F.greatest(F.col("volatility"), F.lit(vol_floor))), F.lit(1.0)
    )


def position_size(
    df: DataFrame,
    portfolio_value: float = 1_000_000.0,
    fraction: float = 0.2,
    target_vol: float = 0.15,
    vol_floor: float = 0.05,
    cost: float = 0.001,
) -> DataFrame:
    """Volatility-scaled share count per signal bar; 0 when |signal| < 0.1.

    shares = trunc(value * fraction * |signal| * f / (close * (1 + cost))),
    f = min(1, target / max(volatility, floor)), f = 1 without volatility.
    """
    strength = F.abs(F.col("signal").cast("double"))
    scale = volatility_scale(target_vol, vol_floor)
    raw = F.try_divide(F.lit(portfolio_value * fraction) * strength * scale, F.col("close") * F.lit(1.0 + cost))
    shares = F.when(strength < 0.1, F.lit(0)).otherwise(F.greatest(F.floor(raw), F.lit(0)))
    return df.withColumn("shares", shares.cast("bigint"))
