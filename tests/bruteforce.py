"""Plain sequential pandas versions of the operators, for comparison in tests.

Each function walks one ticker's bars in time order with explicit loops, the
most direct reading of each definition.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def sma(x, n):
    out = [None] * len(x)
    for i in range(n - 1, len(x)):
        out[i] = sum(x[i - n + 1 : i + 1]) / n
    return out


def ema(x, n):
    a = 2.0 / (n + 1)
    out, y = [None] * len(x), None
    for i, v in enumerate(x):
        y = v if i == 0 else (1 - a) * y + a * v
        if i >= n - 1:
            out[i] = y
    return out


def rsi_simple(x, n=14):
    d = [0.0] + [x[i] - x[i - 1] for i in range(1, len(x))]
    out = [None] * len(x)
    for i in range(n - 1, len(x)):
        g = sum(max(v, 0.0) for v in d[i - n + 1 : i + 1]) / n
        lo = sum(max(-v, 0.0) for v in d[i - n + 1 : i + 1]) / n
        if lo == 0:
            out[i] = 100.0 if g > 0 else None
        else:
            out[i] = 100 - 100 / (1 + g / lo)
    return out


def rsi_wilder(x, n=14):
    a = 1.0 / n
    g = lo = 0.0
    out = [None] * len(x)
    for i in range(len(x)):
        d = 0.0 if i == 0 else x[i] - x[i - 1]
        g = (1 - a) * g + a * max(d, 0.0)
        lo = (1 - a) * lo + a * max(-d, 0.0)
        if i >= n - 1:
            out[i] = 100.0 if lo == 0 else 100 - 100 / (1 + g / lo)
    return out


def atr(high, low, close, n=14):
    out = [None] * len(close)
    prev_close, s, y, trs = None, 0, 0.0, []
    for i in range(len(close)):
        if high[i] is None or low[i] is None or pd.isna(high[i]) or pd.isna(low[i]):
            continue
        s += 1
        hl = high[i] - low[i]
        tr = hl if s == 1 else max(hl, abs(high[i] - prev_close), abs(low[i] - prev_close))
        prev_close = close[i]
        trs.append(tr)
        if s < n:
            out[i] = 0.0
        elif s == n:
            y = sum(trs) / n
            out[i] = y
        else:
            y = ((n - 1) * y + tr) / n
            out[i] = y
    return out


def macd(x, fast=12, slow=26, signal=9):
    a_f, a_s = 2.0 / (fast + 1), 2.0 / (slow + 1)
    yf = ys = None
    m = [None] * len(x)
    for i, v in enumerate(x):
        yf = v if i == 0 else (1 - a_f) * yf + a_f * v
        ys = v if i == 0 else (1 - a_s) * ys + a_s * v
        if i >= slow - 1:
            m[i] = yf - ys
    a = 2.0 / (signal + 1)
    sig, s = [None] * len(x), None
    for i in range(slow - 1, len(x)):
        s = m[i] if i == slow - 1 else (1 - a) * s + a * m[i]
        if i >= slow - 1 + signal - 1:
            sig[i] = s
    return m, sig


def ledger(close, enter, leave, capital, size, stop=None, take=None, reenter=False):
    """Actions (i, action, shares, pnl) and per-bar (cash, position)."""
    cash, shares, entry = capital, 0, 0.0
    actions, state = [], []
    for i, p in enumerate(close):
        sold = False
        if shares > 0:
            out = leave[i]
            if stop is not None and p < entry * (1 - stop):
                out = True
            if take is not None and p > entry * (1 + take):
                out = True
            if out:
                actions.append((i, "SELL", shares, shares * (p - entry)))
                cash += shares * p
                shares, sold = 0, True
        if shares == 0 and enter[i] and (reenter or not sold) and p > 0:
            q = math.floor(cash * size / p)
            if q > 0:
                actions.append((i, "BUY", q, None))
                cash -= q * p
                shares, entry = q, p
        state.append((cash, shares))
    return actions, state


def close_enough(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def as_list(series: pd.Series):
    return [None if pd.isna(v) else float(v) for v in series]


def r8(v):
    return None if v is None else round(v, 8)


def lt(a, b):
    return a is not None and b is not None and a < b


def gt(a, b):
    return a is not None and b is not None and a > b

