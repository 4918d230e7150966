import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tickloom.operators import ledger as lg
from tickloom.operators import metrics as mt
from tickloom.operators.signals import position_size
from tickloom.plans import queries as q
from tickloom.plans.strategies import multi_factor_strategy, rsi_trend_strategy, with_equity

SCHEMA = "ticker string, ts timestamp, close double, e boolean, x boolean"


def _series(spark, closes, enters, exits, ticker="AAA.XA"):
    base = dt.datetime(2024, 1, 1)
    rows = [(ticker, base + dt.timedelta(days=i), c, e, x) for i, (c, e, x) in enumerate(zip(closes, enters, exits))]
    return spark.createDataFrame(rows, SCHEMA)


def _ledger(df, **kw):
    return lg.run_ledger(lg.ledger_input(df, F.col("e"), F.col("x"), **kw))


def test_all_in_hand_case(spark):
    df = _series(spark, [30.0, 33.0, 40.0], [True, False, True], [False, True, False])
    state = _ledger(df, size=1.0, capital=1000.0)
    trades = lg.trades(state).orderBy("seq").collect()
    assert [(t.action, t.shares, t.price, t.pnl) for t in trades] == [
        ("BUY", 33, 30.0, None), ("SELL", 33, 33.0, 99.0), ("BUY", 27, 40.0, None),
    ]
    npf = mt.net_profit(state, 1000.0).filter("ticker is not null").first()
    assert npf.cash_profit == pytest.approx(-981.0)
    assert npf.marked_profit == pytest.approx(99.0)


def test_risk_managed_same_bar_reentry(spark):
    df = _series(spark, [100.0, 94.0, 104.0], [True, True, False], [False, False, False])
    state = with_equity(_ledger(df, size=0.2, capital=1_000_000.0, stop=0.05, take=0.10, reenter=True))
    trades = lg.trades(state).orderBy("seq").collect()
    assert [(t.action, t.shares) for t in trades] == [("BUY", 2000), ("SELL", 2000), ("BUY", 2102), ("SELL", 2102)]
    assert [t.pnl for t in trades if t.action == "SELL"] == [pytest.approx(-12000.0), pytest.approx(21020.0)]
    eq = [r.equity for r in state.orderBy("ts").collect()]
    assert eq == [pytest.approx(1_000_000.0), pytest.approx(988_000.0), pytest.approx(1_009_020.0)]


def test_price_above_cash_buys_nothing(spark):
    df = _series(spark, [500.0, 10.0], [True, True], [False, False])
    state = _ledger(df, size=1.0, capital=100.0)
    assert [(t.action, t.shares) for t in lg.trades(state).collect()] == [("BUY", 10)]


def test_round_trips_and_mark_to_market(spark):
    df = _series(spark, [10.0, 12.0, 11.0, 15.0], [True, False, True, False], [False, True, False, False])
    state = _ledger(df, size=1.0, capital=100.0)
    trips = lg.round_trips(lg.trades(state)).orderBy("entry_ts").collect()
    assert [(t.quantity, t.pnl, t.is_open) for t in trips] == [(10, pytest.approx(20.0), False), (10, None, True)]
    mtm = lg.mark_to_market(state).first()
    assert (mtm.quantity, mtm.market_value, mtm.unrealized_pnl) == (10, 150.0, pytest.approx(40.0))


def test_ticker_without_trades_keeps_capital(spark):
    df = _series(spark, [10.0, 11.0, 12.0], [False] * 3, [False] * 3)
    state = with_equity(_ledger(df, size=0.2, capital=1_000_000.0))
    m = mt.ledger_metrics(state, 1_000_000.0).first()
    assert (m.total_return, m.sharpe, m.max_drawdown, m.win_rate, m.n_sells, m.final_value) == (0.0, 0.0, 0.0, 0.0, 0, 1_000_000.0)


def test_position_size_example(spark):
    df = spark.createDataFrame([(1, 100.0, 0.30), (1, 100.0, None), (0, 100.0, 0.3)], "signal int, close double, volatility double")
    assert [r.shares for r in position_size(df).collect()] == [999, 1998, 0]


def test_pnl_summary_leaves_out_break_even(spark):
    log = spark.createDataFrame([(10.0,), (-5.0,), (0.0,), (None,)], "pnl double")
    row = mt.pnl_summary(log).first()
    assert (row.total_pnl, row.wins, row.losses, row.win_ratio) == (5.0, 1, 1, 0.5)
    assert mt.pnl_summary(log.limit(0)).count() == 0


def _bf_ledger_check(spark, root, strategy, enter_fn, leave_fn, kw):
    """Compare the Spark ledger with a plain loop over the same flags."""
    bars = q.feed_bars(spark, root)
    sig = strategy.indicators(bars).cache()
    state = with_equity(strategy.ledger(bars)).toPandas()
    pdf = sig.toPandas().sort_values(["ticker", "ts"])
    n_checked = 0
    for t, g in pdf.groupby("ticker"):
        closes = bf.as_list(g.close)
        enters = [enter_fn(r) for r in g.itertuples()]
        leaves = [leave_fn(r) for r in g.itertuples()]
        actions, st = bf.ledger(closes, enters, leaves, **kw)
        mine = state[state.ticker == t].sort_values("ts")
        assert len(mine) == len(st)
        for (cash, pos), (_, row) in zip(st, mine.iterrows()):
            assert bf.close_enough(cash, row.cash, 1e-9) and pos == row.position
        n_checked += len(actions)
    sig.unpersist()
    return n_checked


def _v(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_all_in_ledger_matches_loop(spark, sf001):
    def enter(r):
        return bf.lt(bf.r8(_v(r.rsi)), 30) and bf.gt(bf.r8(_v(r.sma_20)), bf.r8(_v(r.sma_50)))

    def leave(r):
        return bf.gt(bf.r8(_v(r.rsi)), 70) or bf.lt(bf.r8(_v(r.sma_20)), bf.r8(_v(r.sma_50)))

    n = _bf_ledger_check(spark, sf001, rsi_trend_strategy(), enter, leave, dict(capital=100_000.0, size=1.0))
    assert n > 0


def test_risk_managed_ledger_matches_loop(spark, sf001):
    strategy = multi_factor_strategy(oversold=60.0, overbought=65.0)

    def enter(r):
        return r.signal == 1

    def leave(r):
        return bf.gt(bf.r8(_v(r.rsi)), 65) or bf.lt(bf.r8(_v(r.sma_20)), bf.r8(_v(r.sma_50)))

    n = _bf_ledger_check(
        spark, sf001, strategy, enter, leave, dict(capital=1_000_000.0, size=0.2, stop=0.05, take=0.10, reenter=True)
    )
    assert n > 0


def test_metrics_match_pandas(spark, sf001):
    state = with_equity(rsi_trend_strategy().ledger(q.feed_bars(spark, sf001))).cache()
    got = {r.ticker: r for r in mt.ledger_metrics(state, 100_000.0).collect()}
    pdf = state.toPandas().sort_values(["ticker", "ts"])
    for t, g in pdf.groupby("ticker"):
        eq = g.equity.to_numpy()
        ret = g.ret.dropna().to_numpy()
        vol = ret.std(ddof=1) * math.sqrt(252) if len(ret) > 1 else float("nan")
        sharpe = ret.mean() * 252 / vol if vol > 0 else 0.0
        peak = np.maximum.accumulate(eq)
        dd = ((eq - peak) / peak).min()
        m = got[t]
        assert m.final_value == pytest.approx(eq[-1])
        assert m.sharpe == pytest.approx(sharpe, rel=1e-9, abs=1e-12)
        assert m.max_drawdown == pytest.approx(dd, abs=1e-12)
    state.unpersist()


def test_symbols_do_not_affect_each_other(spark, sf001):
    bars = q.feed_bars(spark, sf001)
    one = bars.select("ticker").distinct().orderBy("ticker").first()[0]
    alone = lg.trades(rsi_trend_strategy().ledger(bars.filter(F.col("ticker") == one)))
    together = lg.trades(rsi_trend_strategy().ledger(bars)).filter(F.col("ticker") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_vectorised_walk_equals_loop(seed):
    """Random flags, prices, stops and targets: the jump-based walk equals the loop."""
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(seed)
    n = 400
    close = np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.03, n))), 2)
    close[rng.integers(0, n, 3)] = 0.0
    enter = rng.random(n) < 0.08
    leave = rng.random(n) < 0.05
    stop = [None, 0.05][seed % 2]
    take = [None, 0.1][(seed // 2) % 2]
    reenter = bool(seed % 3)
    ts = pd.date_range("2020-01-01", periods=n).to_numpy()
    nan = float("nan")
    got = lg.walk(ts, close, enter, leave, np.full(n, 0.5), 10_000.0, nan if stop is None else stop, nan if take is None else take, reenter)
    actions, state = bf.ledger(list(close), list(enter), list(leave), 10_000.0, 0.5, stop, take, reenter)
    assert list(got["position"]) == [s[1] for s in state]
    assert all(bf.close_enough(a, b[0], 1e-9) for a, b in zip(got["cash"], state))
    sells = [(i, sh) for i, act, sh, _ in actions if act == "SELL"]
    values, missing = got["sell_shares"]
    assert [(i, int(values[i])) for i in range(n) if not missing[i]] == sells


def test_portfolio_equity_sums_latest_equity_per_day(spark):
    rows = [
        ("A", dt.datetime(2024, 1, 1), 100.0), ("A", dt.datetime(2024, 1, 3), 110.0),
        ("B", dt.datetime(2024, 1, 2), 90.0), ("B", dt.datetime(2024, 1, 3), 95.0),
    ]
    eq = spark.createDataFrame(rows, "ticker string, ts timestamp, equity double")
    got = [(r.ts.day, r.equity) for r in mt.portfolio_equity(eq, 100.0).orderBy("ts").collect()]
    assert got == [(1, 200.0), (2, 190.0), (3, 205.0)]


def test_return_metrics_hand_series(spark):
    import numpy as np

    r = [0.01, -0.02, 0.0, 0.03, -0.01]
    rows = [("A", dt.datetime(2024, 1, i + 1), v) for i, v in enumerate(r)] + [("A", dt.datetime(2024, 2, 1), None)]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, ret double")
    m = mt.return_metrics(df).first()
    x = np.array(r)
    growth = np.cumprod(1 + x)
    peak = np.maximum.accumulate(growth)
    vol = x.std(ddof=1) * math.sqrt(252)
    annual = (1 + x.mean()) ** 252 - 1
    assert m.total_return == pytest.approx(growth[-1] - 1)
    assert m.annualized_return == pytest.approx(annual)
    assert m.volatility == pytest.approx(vol)
    assert m.sharpe == pytest.approx(annual / vol)
    assert m.max_drawdown == pytest.approx(((growth - peak) / peak).min())
    assert (m.win_rate, m.avg_win, m.avg_loss) == (pytest.approx(0.4), pytest.approx(0.02), pytest.approx(-0.015))
    pooled = mt.pooled_return_metrics(df.union(df.withColumn("ticker", F.lit("B")))).first()
    both = np.concatenate([x, x])
    g2 = np.cumprod(1 + both)
    assert pooled.max_drawdown == pytest.approx(((g2 - np.maximum.accumulate(g2)) / np.maximum.accumulate(g2)).min())
    assert pooled.total_return == pytest.approx(g2[-1] - 1)


def test_longest_drawdown_hand_worked(spark):
    start = dt.datetime(2024, 1, 1)
    series = {"A": [100, 110, 99, 105, 110, 108], "B": [100, 100, 101], "C": [100, 90, 80]}
    rows = [(k, start + dt.timedelta(days=i), float(e)) for k, values in series.items() for i, e in enumerate(values)]
    found = {r.ticker: r for r in mt.longest_drawdown(spark.createDataFrame(rows, "ticker string, ts timestamp, equity double"), ["ticker"]).collect()}
    assert (found["A"].longest_run, found["A"].run_start.day, found["A"].run_end.day, found["A"].recovered) == (2, 3, 4, True)
    assert tuple(found["B"])[1:] == (0, None, None, None)
    assert (found["C"].longest_run, found["C"].recovered) == (2, False)


def test_pooled_drawdown_survives_growth_beyond_the_double_range(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"A{i:04d}", start, 1.0) for i in range(1100)] + [("B", start, 1.0), ("B", start + dt.timedelta(days=1), -0.5)]
    returns = spark.createDataFrame(rows, "ticker string, ts timestamp, ret double")
    assert mt.pooled_return_metrics(returns).first().max_drawdown == pytest.approx(-0.5)


def test_later_bars_never_change_earlier_trades(spark, sf001):
    bars = q.feed_bars(spark, sf001)
    cut = dt.datetime(2024, 9, 30)
    full = lg.trades(rsi_trend_strategy().ledger(bars)).filter(F.col("ts") <= cut)
    part = lg.trades(rsi_trend_strategy().ledger(bars.filter(F.col("ts") <= cut)))
    rows = lambda df: sorted(map(tuple, df.select("ticker", "seq", "ts", "action", "shares").collect()), key=repr)
    assert rows(full) == rows(part)
    state = with_equity(rsi_trend_strategy().ledger(bars))
    bad = state.filter(F.abs(F.col("equity") - (F.col("cash") + F.col("position") * F.col("close"))) > 1e-6)
    assert bad.count() == 0


def test_risk_managed_reports_hand_worked(spark):
    """Stop, re-entry on the same bar, target, an exit by rule at break-even, and an open position."""
    closes = [10.0, 9.0, 10.0, 12.0, 12.0, 11.0, 12.0]
    enters = [True, True, False, True, False, True, False]
    exits = [False, False, False, False, True, False, False]
    state = _ledger(_series(spark, closes, enters, exits), size=0.5, capital=1000.0, stop=0.05, take=0.10, reenter=True).cache()
    trades = lg.trades(state)
    assert [(t.action, t.shares, t.price, t.pnl) for t in trades.orderBy("seq").collect()] == [
        ("BUY", 50, 10.0, None), ("SELL", 50, 9.0, -50.0), ("BUY", 52, 9.0, None), ("SELL", 52, 10.0, 52.0),
        ("BUY", 41, 12.0, None), ("SELL", 41, 12.0, 0.0), ("BUY", 45, 11.0, None),
    ]
    trips = lg.round_trips(trades).orderBy("entry_ts").collect()
    assert [(t.quantity, t.pnl, t.is_open) for t in trips] == [(50, -50.0, False), (52, 52.0, False), (41, 0.0, False), (45, None, True)]
    assert tuple(lg.mark_to_market(state).first())[1:] == (45, 11.0, 12.0, 540.0, 45.0)
    equity = np.array([1000.0, 950.0, 1002.0, 1002.0, 1002.0, 1002.0, 1047.0])
    assert [r.equity for r in state.orderBy("ts").collect()] == list(equity)
    returns = equity[1:] / equity[:-1] - 1
    volatility = returns.std(ddof=1) * math.sqrt(252)
    m = mt.ledger_metrics(state, 1000.0).first()
    assert (m.total_return, m.max_drawdown, m.win_rate, m.n_sells) == (pytest.approx(0.047), pytest.approx(-0.05), pytest.approx(1 / 3), 3)
    assert m.sharpe == pytest.approx(returns.mean() * 252 / volatility)
    e = mt.equity_metrics(state, 1000.0).first()
    annual = 1.047 ** (252 / 6) - 1
    assert (e.annualized_return, e.sharpe, e.total_trades) == (pytest.approx(annual), pytest.approx(annual / volatility), 3)
    r = mt.return_metrics(state).first()
    assert (r.total_return, r.win_rate, r.avg_loss) == (pytest.approx(0.047), pytest.approx(1 / 3), pytest.approx(-0.05))
    state.unpersist()
