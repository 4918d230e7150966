"""Signals as they could be known, the shared account and the yearly refitted model against plain loops."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from bruteforce import gt, lt, r8, rsi_simple, sma
from pyspark.sql import functions as F

from tickloom.models.yearly import model_driven_backtest
from tickloom.operators.as_known import last_known, signals_as_known
from tickloom.operators.indicators import with_volatility
from tickloom.operators.shared_account import bars_in_play, follow, shared_accounts
from tickloom.operators.signals import trend_exit_condition
from tickloom.plans import queries as q
from tickloom.plans.strategies import multi_factor_strategy, rsi_trend_strategy
from tickloom.session import read_table, scratch_path


def _plain_signal(deliveries, ts):
    """Close and signal of a bar from the given deliveries alone; None where it has no usable bar."""
    latest = {}
    for d in sorted(deliveries, key=lambda d: (d.fetched_at, d.fetch_id)):
        latest[d.ts] = d
    usable = {t: d.close for t, d in latest.items() if d.close is not None and not math.isnan(d.close) and d.volume is not None}
    if ts not in usable:
        return None, None
    closes = [usable[t] for t in sorted(usable) if t <= ts][-70:]
    short, long, rsi = (r8(series[-1]) for series in (sma(closes, 20), sma(closes, 50), rsi_simple(closes)))
    return usable[ts], int(lt(rsi, 30.0) and gt(short, long))


def test_signals_from_the_deliveries_of_the_time(spark, sf0001):
    feed = read_table(spark, sf0001, "daily_bars").where(F.year("ts") < 2024)
    own = defaultdict(list)
    for d in feed.collect():
        own[d.ticker].append(d)
    found = {(r.ticker, r.ts): r for r in signals_as_known(feed.union(feed)).collect()}
    assert set(found) == {(t, d.ts) for t, rows in own.items() for d in rows}
    for (ticker, ts), r in found.items():
        known_at = min(d.fetched_at for d in own[ticker] if d.ts == ts)
        live = _plain_signal([d for d in own[ticker] if d.fetched_at <= known_at], ts)
        final = _plain_signal(own[ticker], ts)
        assert (r.known_at, r.live_close, r.live_signal, r.final_close, r.final_signal) == (known_at, *live, *final)


def test_late_deliveries_take_a_signal_away(spark):
    """Made-up bars: a rise, then a dip that signals; a later revision of an earlier bar and a withdrawn bar."""
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    closes = [100.0 + n for n in range(60)] + [158.0 - n for n in range(12)]
    rows = [("T", day(n), close, 10, day(n), n) for n, close in enumerate(closes)]
    rows += [("T", day(n), 300.0, 10, day(200), 500 + n) for n in range(30, 45)] + [("T", day(70), None, 10, day(201), 900)]
    schema = "ticker string, ts timestamp, close double, volume long, fetched_at timestamp, fetch_id long"
    feed = spark.createDataFrame(rows, schema).withColumns({c: F.col("close") for c in ("open", "high", "low")})
    found = {r.ts: r for r in signals_as_known(feed).collect()}
    assert (found[day(71)].live_signal, found[day(71)].final_signal, found[day(71)].status) == (1, 0, "vanished")
    assert (found[day(70)].live_close, found[day(70)].final_close, found[day(70)].final_signal) == (148.0, None, None)
    assert found[day(5)].status == "same"
    assert signals_as_known(feed.limit(0)).collect() == []


def test_look_back_over_long_gaps():
    import numpy as np

    closes = np.full(1000, np.nan)
    closes[[3, 10, 990]] = 1.0
    assert last_known(closes, 999, 2).tolist() == [10, 990]
    assert last_known(closes, 5, 2).tolist() == [3]


def _plain_account(days, p):
    """One account over all tickers, read straight from its rules."""
    cash, held, last, rows = p["initial_capital"], {}, {}, {}
    fraction = min(0.2, p["position_fraction"])
    worth = lambda: cash + sum(n * last[t] for t, (n, _) in held.items())
    for ts in sorted(days):
        bars = sorted(days[ts], key=lambda b: b.ticker.encode())
        last |= {b.ticker: b.close for b in bars}
        sells = buys = short = 0
        for b in bars:
            if b.ticker in held:
                n, paid = held[b.ticker]
                stop = p["stop_loss"] is not None and b.close < paid * (1 - p["stop_loss"])
                target = p["take_profit"] is not None and b.close > paid * (1 + p["take_profit"])
                if b.leave or stop or target:
                    cash += n * b.close * 0.999
                    sells += 1
                    del held[b.ticker]
        equity = worth()
        for b in bars:
            if b.signal == 1 and b.ticker not in held:
                scale = 1.0 if b.volatility is None else min(1.0, 0.15 / max(b.volatility, 0.05))
                want = math.floor(equity * fraction * scale / (b.close * 1.001))
                n = min(want, int(cash / (b.close * 1.001)))
                short += n < want
                if n > 0:
                    cash -= n * b.close * 1.001
                    held[b.ticker] = (n, b.close)
                    buys += 1
        rows[ts] = (cash, worth(), len(held), buys, sells, short)
    return rows


def test_shared_accounts_by_hand(spark, sf001):
    sets = [
        (7, "multi_factor", 60.0, 65.0, 10, 30, 0.03, 0.04, 0.5, 1e6), (8, "rsi_trend", 60.0, 70.0, 20, 50, None, None, 1.0, 1e5),
        (9, "rsi_trend", 70.0, 90.0, 5, 20, None, None, 1.0, 2e4),
    ]
    params = spark.createDataFrame(
        sets, "strategy_id bigint, kind string, rsi_oversold double, rsi_overbought double, sma_short int, sma_long int,"
        " stop_loss double, take_profit double, position_fraction double, initial_capital double",
    )
    bars = q.feed_bars(spark, sf001)
    found = defaultdict(dict)
    accounts = shared_accounts(bars, params)
    for r in accounts.collect():
        found[r.strategy_id][r.ts] = r
        assert r.cash >= 0 and len(r.trades) == r.n_buys + r.n_sells
    volatility = with_volatility(bars).select("ticker", "ts", "volatility")
    strategies = {
        7: multi_factor_strategy(60.0, 65.0, short=10, long=30), 8: rsi_trend_strategy(60.0, 70.0), 9: rsi_trend_strategy(70.0, 90.0, short=5, long=20),
    }
    traded = 0
    for p in params.collect():
        rows = strategies[p.strategy_id].indicators(bars).withColumn("leave", trend_exit_condition(p.rsi_overbought))
        days = defaultdict(list)
        for b in rows.select("ticker", "ts", "close", "signal", "leave").join(volatility, ["ticker", "ts"]).collect():
            days[b.ts].append(b)
        plain = _plain_account(days, p.asDict())
        assert set(plain) == set(found[p.strategy_id])
        for ts, expected in plain.items():
            r = found[p.strategy_id][ts]
            assert (r.cash, r.equity, r.n_positions, r.n_buys, r.n_sells, r.n_underfunded) == pytest.approx(expected, abs=1e-4)
            traded += r.n_buys
    assert traded > 50
    assert shared_accounts(bars, params.limit(0)).collect() == shared_accounts(bars.limit(0), params).collect() == []


def test_purchases_beyond_the_cash_are_cut_in_order_of_names():
    """Seven made-up tickers signal on one day; five take a fifth of the equity each, less costs."""
    p = {"initial_capital": 1000.0, "position_fraction": 1.0, "stop_loss": 0.1, "take_profit": math.nan}
    first, second = follow([(1, [(t, 10.0, 1.0, True, False) for t in "ABCDEFG"]), (2, [("A", 8.0, 1.0, False, False), ("B", 90.0, 1.0, False, False)])], p)
    assert [(t["ticker"], t["shares"]) for t in first["trades"]] == [(t, 19) for t in "ABCDE"] + [("F", 4)]
    assert (first["n_underfunded"], first["n_positions"], first["cash"]) == (2, 6, pytest.approx(1000 - 99 * 10.01))
    assert [(t["ticker"], t["side"]) for t in second["trades"]] == [("A", "sell")]
    assert second["equity"] == pytest.approx(first["cash"] + 19 * 8 * 0.999 + 19 * 90 + 61 * 10)


def test_yearly_models_know_nothing_of_later_years(spark, sf0001):
    bars = q.feed_bars(spark, sf0001)
    whole = {(r.ticker, r.ts): r for r in model_driven_backtest(bars, scratch_path(spark, "yearly")).collect()}
    earlier = model_driven_backtest(bars.where("year(ts) < 2025"), scratch_path(spark, "yearly")).collect()
    assert {(r.ticker, r.ts) for r in earlier} == {key for key in whole if key[1].year < 2025} != set()
    for r in earlier:
        assert r.probability_up == pytest.approx(whole[r.ticker, r.ts].probability_up, abs=1e-6)
    accounts = {}
    for (ticker, _), r in sorted(whole.items()):
        cash, shares = accounts.get(ticker, (100_000.0, 0))
        if r.probability_up is not None:
            if shares == 0 and r.probability_up > 0.5:
                shares = math.floor(cash / r.close)
                cash -= shares * r.close
            elif shares and r.probability_up <= 0.5:
                cash, shares = cash + shares * r.close, 0
        accounts[ticker] = cash, shares
        assert (r.shares, r.equity) == (shares, pytest.approx(cash + shares * r.close, abs=1e-4))


def test_only_bars_in_play_reach_the_accounts(spark):
    """The first set may hold from the fourth day to the sixth and on the last one; the second never enters."""
    enter, leave = [0, 0, 0, 1, 0, 0, 0, 0, 1], [0, 1, 0, 0, 0, 1, 0, 1, 1]
    rows = [("A", dt.datetime(2024, 1, 1 + i), 10.0, 1.0, [bool(e), False], [bool(x), True]) for i, (e, x) in enumerate(zip(enter, leave))]
    flagged = spark.createDataFrame(rows, "ticker string, ts timestamp, close double, scale double, enter array<boolean>, leave array<boolean>")
    assert sorted((r.number, r.ts.day) for r in bars_in_play(flagged, 2).collect()) == [(0, 4), (0, 5), (0, 6), (0, 9)]
