import datetime as dt
import tempfile

import numpy as np
import pytest

import bruteforce as bf
from tickloom.models import features as fx
from tickloom.plans import queries as q


def test_direction_label_hand_case(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("A", base + dt.timedelta(days=i), c) for i, c in enumerate([10.0, 11.0, 13.0, 12.0, 12.0])]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, close double")
    assert [r.label for r in fx.with_direction_label(df).orderBy("ts").collect()] == [1, 1, 0, 0, None]


def _plain_features(bars):
    """The 17 features of one ticker's bars by plain loops."""
    close, high, low = (bf.as_list(bars[c]) for c in ("close", "high", "low"))
    volume, n = bf.as_list(bars.volume), len(bars)
    back = lambda k: [close[i] / close[i - k] - 1 if i >= k and close[i - k] else None for i in range(n)]
    frames = [slice(i - 19, i + 1) if i >= 19 else None for i in range(n)]
    bands = [None if f is None else (np.mean(close[f]), np.std(close[f])) for f in frames]
    typical = [None if h is None or lo is None else (h + lo + c) / 3 for h, lo, c in zip(high, low, close)]
    returns, obv = back(1), []
    for i in range(n):
        obv.append((obv[-1] if i else 0) + (-volume[i] if i and close[i] < close[i - 1] else volume[i]))
    macd, signal = bf.macd(close)
    return {
        "rsi": bf.rsi_wilder(close), "macd": macd, "macd_signal": signal, "sma_20": bf.sma(close, 20), "sma_50": bf.sma(close, 50),
        "ema_12": bf.ema(close, 12), "ema_26": bf.ema(close, 26), "atr": bf.atr(high, low, close),
        "bb_upper": [b and b[0] + 2 * b[1] for b in bands], "bb_lower": [b and b[0] - 2 * b[1] for b in bands],
        "bb_width": [b and 4 * b[1] / c for b, c in zip(bands, close)],
        "vwap": [
            None if f is None or None in typical[f] or not sum(volume[f]) else np.dot(typical[f], volume[f]) / sum(volume[f]) for f in frames
        ],
        "obv": obv, "vol_ratio": [None if f is None or not sum(volume[f]) else v / np.mean(volume[f]) for f, v in zip(frames, volume)],
        "return_1d": returns, "return_5d": back(5),
        "volatility_20d": [None if f is None or None in returns[f] else np.std(returns[f], ddof=1) * 252**0.5 for f in frames],
    }


def test_features_and_training_rows_match_plain_loops(spark, sf001):
    bars = q.feed_bars(spark, sf001).toPandas().sort_values(["ticker", "ts"])
    found = q.engineer_features(spark, sf001).toPandas().sort_values(["ticker", "ts"])
    assert list(found.columns) == ["ticker", "ts", *fx.FEATURES] and len(found) == len(bars)
    keys = {}
    for ticker, own in bars.groupby("ticker"):
        features, got = _plain_features(own), found[found.ticker == ticker]
        for name, expected in features.items():
            for a, b in zip(bf.as_list(got[name]), expected, strict=True):
                assert bf.close_enough(a, b, 1e-8), (ticker, name, a, b)
        closes, days = list(own.close), list(own.ts)
        for i in range(len(own) - 1):  # the last bar has no label
            if all(values[i] is not None for values in features.values()):
                keys[ticker, days[i]] = int(closes[i + 1] > closes[i])
    rows = q.training_set(spark, sf001)
    assert {(r.ticker, r.ts): r.label for r in rows.select("ticker", "ts", "label").collect()} == keys
    profile = fx.dataset_profile(rows).first()
    up = sum(keys.values()) / len(keys)
    assert profile.asDict() == {
        "n_rows": len(keys), "n_tickers": len({t for t, _ in keys}), "first_ts": min(d for _, d in keys), "last_ts": max(d for _, d in keys),
        "share_up": pytest.approx(up), "share_down": pytest.approx(1 - up),
    }
    assert fx.dataset_profile(rows.limit(0)).collect() == []


def _noisy_rows(spark, n, seed):
    x = np.random.default_rng(seed).random((n, 3))
    return spark.createDataFrame([(int(a + b > 1), float(a), float(b), float(c)) for a, b, c in x], "label int, a double, b double, c double")
