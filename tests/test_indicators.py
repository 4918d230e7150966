import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import bruteforce as bf
from tickloom.operators import indicators as ind
from tickloom.operators.recurrence import block_rows, linear_scan
from tickloom.plans import queries as q


def _bars(spark, closes, volumes=None, ticker="AAA.XA", highs=None, lows=None):
    volumes = volumes or [100] * len(closes)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c + 1.0
        lo = lows[i] if lows else c - 1.0
        rows.append((ticker, base + dt.timedelta(days=i), c, h, lo, c, volumes[i]))
    return spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint")


def _col(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


HAND = [10.0, 11.0, 13.0, 12.0, 12.0]


def _approx(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert bf.close_enough(g, w, 1e-6), (got, want)


def test_hand_worked_window_cases(spark):
    bars = _bars(spark, HAND, [100, 200, 300, 400, 500])
    _approx(_col(ind.with_sma(bars, 3, name="s"), "s"), [None, None, 11.333333, 12, 12.333333])
    _approx(_col(ind.with_ema(bars, 3, name="e"), "e"), [None, None, 11.75, 11.875, 11.9375])
    _approx(_col(ind.with_rsi_simple(bars, 3), "rsi"), [None, None, 100, 75, 66.666667])
    _approx(_col(ind.with_rsi_wilder(bars, 3), "rsi"), [None, None, 100, 64, 64])
    assert _col(ind.with_obv(bars), "obv") == [100, 300, 600, 200, 700]


def test_flat_series_rsi(spark):
    bars = _bars(spark, [5.0] * 20)
    assert all(v is None for v in _col(ind.with_rsi_simple(bars), "rsi"))
    assert _col(ind.with_rsi_wilder(bars), "rsi")[13:] == [100.0] * 7


def test_rsi_keeps_its_value_on_a_long_flat_series(spark):
    closes = [10.0, 11.0, 10.5] + [10.5] * 9000  # three blocks of the recurrence
    start = dt.datetime(2000, 1, 1)
    bars = spark.createDataFrame([("A", start + dt.timedelta(days=i), c) for i, c in enumerate(closes)], "ticker string, ts timestamp, close double")
    values = _col(ind.with_rsi_wilder(bars), "rsi")[14:]
    assert max(values) - min(values) < 1e-6


def test_zero_volume_vwap_and_ratio_are_null(spark):
    bars = _bars(spark, [5.0 + i for i in range(25)], [0] * 25)
    assert all(v is None for v in _col(ind.with_vwap(bars), "vwap"))
    assert all(v is None for v in _col(ind.with_volume_ratio(bars), "vol_ratio"))


def test_drawdown_and_compound(spark):
    eq = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, d), v) for d, v in zip(range(1, 5), [100.0, 110.0, 99.0, 121.0])],
        "ticker string, ts timestamp, equity double",
    )
    _approx(_col(ind.with_drawdown(eq), "drawdown"), [0, 0, -0.1, 0])
    rets = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1), -0.5), ("A", dt.datetime(2024, 1, 2), 0.1)],
        "ticker string, ts timestamp, return_1d double",
    )
    _approx(_col(ind.compound_returns(rets), "drawdown"), [0, 0])


@pytest.mark.parametrize("c", [0.2, 0.8, 11 / 13, 13 / 14])
def test_linear_scan_matches_sequential_across_blocks(spark, c):
    """Series several blocks long: the block decomposition equals the loop."""
    size = block_rows(-math.log(c))
    n = 3 * size + 17
    rows = [("K", dt.datetime(2000, 1, 1) + dt.timedelta(minutes=i), float((i * 7919) % 101) - 50.0) for i in range(n)]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, x double")
    df = df.withColumn("i", F.row_number().over(Window.partitionBy("ticker").orderBy("ts")))
    got = _col(linear_scan(df, "y", F.col("x"), c, F.col("i")), "y")
    y, want = 0.0, []
    for _, _, x in rows:
        y = c * y + x
        want.append(y)
    for g, w in zip(got, want):
        assert abs(g - w) <= 1e-9 * max(1.0, abs(w))


@pytest.fixture(scope="module")
def sf_bars(spark, sf001):
    pdf = q.feed_bars(spark, sf001).toPandas().sort_values(["ticker", "ts"])
    return pdf


def _per_ticker(pdf, spark_df, column, fn):
    got = spark_df.toPandas().sort_values(["ticker", "ts"])
    assert len(got) == len(pdf)
    for t, g in pdf.groupby("ticker"):
        want = fn(g)
        have = bf.as_list(got[got.ticker == t][column])
        for a, b in zip(have, want):
            assert bf.close_enough(a, b, 1e-8), (t, column, a, b)


def test_indicators_match_bruteforce(spark, sf001, sf_bars):
    feats = q.feed_bars(spark, sf001)
    feats = ind.with_sma(ind.with_sma(feats, 20), 50)
    feats = ind.with_ema(ind.with_ema(feats, 12), 26)
    feats = ind.with_macd(feats)
    feats = ind.with_rsi_wilder(feats, name="rsi_w")
    feats = ind.with_rsi_simple(feats, name="rsi_s")
    feats = ind.with_atr(feats).cache()
    close = lambda g: bf.as_list(g.close)
    _per_ticker(sf_bars, feats, "sma_20", lambda g: bf.sma(close(g), 20))
    _per_ticker(sf_bars, feats, "sma_50", lambda g: bf.sma(close(g), 50))
    _per_ticker(sf_bars, feats, "ema_12", lambda g: bf.ema(close(g), 12))
    _per_ticker(sf_bars, feats, "ema_26", lambda g: bf.ema(close(g), 26))
    _per_ticker(sf_bars, feats, "macd", lambda g: bf.macd(close(g))[0])
    _per_ticker(sf_bars, feats, "macd_signal", lambda g: bf.macd(close(g))[1])
    _per_ticker(sf_bars, feats, "rsi_w", lambda g: bf.rsi_wilder(close(g)))
    _per_ticker(sf_bars, feats, "rsi_s", lambda g: bf.rsi_simple(close(g)))
    _per_ticker(sf_bars, feats, "atr", lambda g: bf.atr(bf.as_list(g.high), bf.as_list(g.low), close(g)))
    feats.unpersist()


def test_rsi_within_bounds(spark, sf001):
    df = q.rsi_wilder(spark, sf001).union(q.rsi_simple(spark, sf001))
    assert df.filter((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0


def test_later_bars_never_change_earlier_rows(spark, sf001):
    bars = q.feed_bars(spark, sf001)
    cut = dt.datetime(2024, 6, 28)
    full = ind.with_macd(ind.with_atr(bars)).filter(F.col("ts") <= cut)
    part = ind.with_macd(ind.with_atr(bars.filter(F.col("ts") <= cut)))
    cols = ["ticker", "ts", "macd", "macd_signal", "atr"]
    diff = full.select(*cols).exceptAll(part.select(*cols))
    assert diff.count() == 0
