"""Technical indicators over each ticker's bars, as Spark window functions.

Every function takes a bar table (``key``, ``ts`` and price columns) and
returns it with indicator columns added. Windows count rows, not days, and a
rolling value stays NULL until its frame holds ``n`` values. All windows are
partitioned by the key, so a chain of indicators plans one exchange; the
recurrences of :mod:`tickloom.operators.recurrence` add sorts, not shuffles.

Definitions: Wilder (1978) for RSI and ATR, Bollinger (2001) for bands,
Granville (1963) for on-balance volume, Appel (2005) for MACD.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import TRADING_DAYS, before, ratio, running, series_window, trailing
from tickloom.operators.recurrence import drop_blocks, linear_scans, row_index

IDX = "__row"


def with_row_index(df: DataFrame, key: str, ts: str) -> DataFrame:
    return df if IDX in df.columns else df.withColumn(IDX, row_index(key, ts))


def _full(x: Column, value: Column, n: int, key: str, ts: str) -> Column:
    """``value`` only where the trailing n-row frame holds n non-null ``x``."""
    return F.when(F.count(x).over(trailing(key, ts, n)) == n, value)


def with_returns(df: DataFrame, periods=(1, 5), price: str = "close", key: str = "ticker", ts: str = "ts", names=None) -> DataFrame:
    """Simple returns x[t] / x[t-k] - 1; NULL without an earlier row or on a zero price."""
    names = names or {1: "return_1d", 5: "return_5d"}
    w = series_window(key, ts)
    for k in periods:
        df = df.withColumn(names.get(k, f"return_{k}"), ratio(F.col(price), F.lag(price, k).over(w)) - 1)
    return df


def with_sma(df: DataFrame, n: int, price: str = "close", name: str | None = None, key: str = "ticker", ts: str = "ts") -> DataFrame:
    x = F.col(price)
    return df.withColumn(name or f"sma_{n}", _full(x, F.avg(x).over(trailing(key, ts, n)), n, key, ts))


def with_rsi_simple(df: DataFrame, n: int = 14, price: str = "close", name: str = "rsi", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """RSI from plain n-row means of gains and losses; the first change is 0.

    100 when losses are 0 and gains are not, NULL when both are 0.
    """
    w = series_window(key, ts)
    tmp = f"__{name}_d"
    df = df.withColumn(tmp, F.coalesce(F.col(price) - F.lag(price, 1).over(w), F.lit(0.0)))
    frame = trailing(key, ts, n)
    gain = F.avg(F.greatest(F.col(tmp), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col(tmp), F.lit(0.0))).over(frame)
    rsi = F.when(loss == 0, F.when(gain > 0, F.lit(100.0))).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio(gain, loss))
    )
    return df.withColumn(name, F.when(F.count(F.col(tmp)).over(frame) == n, rsi)).drop(tmp)


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, price: str = "close", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Mean ± k population deviations; width relative to the close."""
    x = F.col(price)
    frame = trailing(key, ts, n)
    df = df.withColumns({"__bb_mean": _full(x, F.avg(x).over(frame), n, key, ts), "__bb_dev": F.stddev_pop(x).over(frame)})
    mean, reach = F.col("__bb_mean"), F.lit(k) * F.col("__bb_dev")
    df = df.withColumns({"bb_upper": mean + reach, "bb_lower": mean - reach}).drop("__bb_mean", "__bb_dev")
    return df.withColumn("bb_width", ratio(F.col("bb_upper") - F.col("bb_lower"), x))


def with_vwap(df: DataFrame, n: int = 20, key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Rolling n-row volume-weighted typical price, no daily reset."""
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    frame = trailing(key, ts, n)
    vwap = ratio(F.sum(typical * F.col("volume")).over(frame), F.sum("volume").over(frame))
    return df.withColumn("vwap", F.when(F.count(typical).over(frame) == n, vwap))


def with_obv(df: DataFrame, key: str = "ticker", ts: str = "ts", name: str = "obv") -> DataFrame:
    """Running volume, subtracted when the close falls, added otherwise."""
    w = series_window(key, ts)
    signed = F.when(F.col("close") < F.lag("close", 1).over(w), -F.col("volume")).otherwise(F.col("volume"))
    tmp = f"__{name}_v"
    return df.withColumn(tmp, signed).withColumn(name, F.sum(tmp).over(running(key, ts))).drop(tmp)


def with_volume_ratio(df: DataFrame, n: int = 20, key: str = "ticker", ts: str = "ts") -> DataFrame:
    v = F.col("volume")
    return df.withColumn("vol_ratio", _full(v, ratio(v, F.avg(v).over(trailing(key, ts, n))), n, key, ts))


def with_volatility(df: DataFrame, n: int = 20, ret: str = "return_1d", name: str = "volatility", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Sample deviation of the last n one-bar returns, annualised."""
    if ret not in df.columns:
        df = with_returns(df, periods=(1,), key=key, ts=ts, names={1: ret})
    r = F.col(ret)
    dev = F.stddev_samp(r).over(trailing(key, ts, n)) * F.lit(math.sqrt(TRADING_DAYS))
    return df.withColumn(name, _full(r, dev, n, key, ts))


def with_drawdown(df: DataFrame, value: str = "equity", name: str = "drawdown", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """(x - running max) / running max; never positive."""
    peak = F.max(value).over(running(key, ts))
    return df.withColumn(name, ratio(F.col(value) - peak, peak))


def compound_returns(df: DataFrame, ret: str = "return_1d", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Running product of (1 + r) over non-null returns, and its drawdown.

    The peak starts at the first compounded value, not at 1.
    """
    grown = df.filter(F.col(ret).isNotNull()).withColumn(
        "growth", F.product(F.lit(1.0) + F.col(ret)).over(running(key, ts))
    )
    return with_drawdown(grown, value="growth", name="drawdown", key=key, ts=ts)


def with_ema(df: DataFrame, n: int, price: str = "close", name: str | None = None, key: str = "ticker", ts: str = "ts") -> DataFrame:
    """EMA seeded with the first value, a = 2 / (n + 1); NULL before row n."""
    name = name or f"ema_{n}"
    df = with_row_index(df, key, ts)
    raw = f"__{name}_y"
    df = linear_scans(df, [(raw, _ema_term(n, price), 1.0 - 2.0 / (n + 1))], IDX, key, ts)
    return df.withColumn(name, F.when(F.col(IDX) >= n, F.col(raw))).drop(raw)


def _ema_term(n: int, price: str) -> Column:
    a = 2.0 / (n + 1)
    return F.when(F.col(IDX) == 1, F.col(price)).otherwise(F.lit(a) * F.col(price))


def rsi_change(df: DataFrame, name: str = "rsi", price: str = "close", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """The close-to-close change the Wilder RSI smooths (0 on the first row)."""
    d = f"__{name}_d"
    if d in df.columns:
        return df
    return df.withColumn(d, F.coalesce(F.col(price) - F.lag(price, 1).over(series_window(key, ts)), F.lit(0.0)))


def with_rsi_wilder(df: DataFrame, n: int = 14, price: str = "close", name: str = "rsi", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """RSI on gains and losses smoothed with a = 1/n from a zero seed.

    100 whenever the smoothed loss is 0, a flat series included.
    """
    df = rsi_change(with_row_index(df, key, ts), name, price, key, ts)
    a = 1.0 / n
    d = F.col(f"__{name}_d")
    gain, loss = f"__{name}_g", f"__{name}_l"
    specs = [(gain, F.lit(a) * F.greatest(d, F.lit(0.0)), 1.0 - a), (loss, F.lit(a) * F.greatest(-d, F.lit(0.0)), 1.0 - a)]
    df = linear_scans(df, specs, IDX, key, ts)
    rsi = F.when(F.col(loss) == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio(F.col(gain), F.col(loss)))
    )
    return df.withColumn(name, F.when(F.col(IDX) >= n, rsi)).drop(f"__{name}_d", gain, loss)


def atr_prep(df: DataFrame, n: int = 14, name: str = "atr", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Per-row inputs of the ATR: series position, true range and its running sum."""
    if f"__{name}_s" in df.columns:
        return df
    valid = F.col("high").isNotNull() & F.col("low").isNotNull()
    s, pc, tr, tot = (f"__{name}_{x}" for x in ("s", "pc", "tr", "tot"))
    df = df.withColumn(s, F.sum(F.when(valid, 1).otherwise(0)).over(running(key, ts))).withColumn(
        pc, F.last(F.when(valid, F.col("close")), ignorenulls=True).over(before(key, ts))
    )
    hl = F.col("high") - F.col("low")
    true_range = F.when(F.col(s) == 1, hl).otherwise(
        F.greatest(hl, F.abs(F.col("high") - F.col(pc)), F.abs(F.col("low") - F.col(pc)))
    )
    df = df.withColumn(tr, F.when(valid, true_range))
    df = df.withColumn(tot, F.sum(tr).over(running(key, ts)))
    return df.withColumn(f"__{name}_i", F.when(valid, F.col(s)))


def with_atr(df: DataFrame, n: int = 14, name: str = "atr", key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Average true range with Wilder smoothing over the bars that have high and low.

    Rows 1 to n-1 of that series are 0, row n is the mean of the first n true
    ranges, then (n-1) * previous + true range, over n. Bars without high or
    low are outside the series and get NULL.
    """
    df = atr_prep(df, n, name, key, ts)
    s, tr, tot, idx, y = (f"__{name}_{x}" for x in ("s", "tr", "tot", "i", "y"))
    step = (
        F.when(F.col(s) < n, F.lit(0.0))
        .when(F.col(s) == n, F.col(tot) / float(n))
        .otherwise(F.col(tr) / float(n))
    )
    df = linear_scans(df, [(y, step, (n - 1.0) / n)], idx, key, ts)
    atr = F.when(F.col(idx).isNotNull(), F.when(F.col(s) < n, F.lit(0.0)).otherwise(F.col(y)))
    df = df.withColumn(name, atr)
    return drop_blocks(df).drop(s, f"__{name}_pc", tr, tot, idx, y)


def with_macd(
    df: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    price: str = "close",
    key: str = "ticker",
    ts: str = "ts",
    keep_emas: bool = False,
) -> DataFrame:
    """MACD = EMA(fast) - EMA(slow) from row ``slow``; its EMA(signal) seeded there.

    The signal recurrence runs on the same row blocks as the averages: it is 0
    before row ``slow`` and starts from the first MACD value. With
    ``keep_emas`` the two averages are kept as ``ema_{fast}``/``ema_{slow}``.
    """
    df = with_row_index(df, key, ts)
    idx = F.col(IDX)
    ef, es = "__macd_f", "__macd_s"
    df = linear_scans(
        df, [(ef, _ema_term(fast, price), 1.0 - 2.0 / (fast + 1)), (es, _ema_term(slow, price), 1.0 - 2.0 / (slow + 1))],
        IDX, key, ts,
    )
    start = max(fast, slow)
    df = df.withColumn("macd", F.when(idx >= start, F.col(ef) - F.col(es)))
    a = 2.0 / (signal + 1)
    b = F.when(idx < start, F.lit(0.0)).when(idx == start, F.col("macd")).otherwise(F.lit(a) * F.col("macd"))
    df = linear_scans(df, [("__macd_y", b, 1.0 - a)], IDX, key, ts)
    df = df.withColumn("macd_signal", F.when(idx >= start + signal - 1, F.col("__macd_y")))
    if keep_emas:
        df = df.withColumn(f"ema_{fast}", F.when(idx >= fast, F.col(ef))).withColumn(
            f"ema_{slow}", F.when(idx >= slow, F.col(es))
        )
    return df.drop(ef, es, "__macd_y")
