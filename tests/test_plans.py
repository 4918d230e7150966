import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tickloom.operators import metrics as mt
from tickloom.operators import sweep as sw
from tickloom.plans import jobs
from tickloom.plans import queries as q
from tickloom.plans.strategies import all_in_ledger, multi_factor_strategy, with_equity
from tickloom.session import read_table, scratch_path


def _by_ticker(df):
    return {r.ticker: r for r in df.collect()}


def _same_metrics(a, b):
    for name in ["total_return", "sharpe", "max_drawdown", "win_rate", "final_value"]:
        assert getattr(a, name) == pytest.approx(getattr(b, name), rel=1e-9, abs=1e-9), name
    assert a.n_sells == b.n_sells


def test_default_parameter_sets_reproduce_the_built_in_backtests(spark, sf001):
    params = read_table(spark, sf001, "strategy_params")
    sweep = q.strategy_parameter_sweep(spark, sf001)
    names = {r.strategy_name: r.strategy_id for r in params.select("strategy_name", "strategy_id").collect()}
    bars = q.feed_bars(spark, sf001)
    simple = _by_ticker(mt.ledger_metrics(with_equity(all_in_ledger(bars)), 100_000.0))
    risk = _by_ticker(q.backtest_metrics(spark, sf001))
    got_simple = _by_ticker(sweep.filter(F.col("strategy_id") == names["rsi_trend_default"]))
    got_risk = _by_ticker(sweep.filter(F.col("strategy_id") == names["multi_factor_default"]))
    assert set(got_simple) == set(simple) and set(got_risk) == set(risk)
    for t in simple:
        _same_metrics(got_simple[t], simple[t])
        _same_metrics(got_risk[t], risk[t])
    assert sweep.count() == params.count() * len(simple)


def test_backtest_job_writes_its_tables(spark, sf0001):
    out = scratch_path(spark, "test-backtest")
    metrics = jobs.multi_factor_backtest(spark, read_table(spark, sf0001, "daily_bars"), out)
    assert metrics.count() == q.feed_bars(spark, sf0001).select("ticker").distinct().count()
    summary = spark.read.parquet(f"{out}/summary").first()
    assert summary.n_tickers == metrics.count()
    assert summary.total_value == pytest.approx(metrics.agg(F.sum("final_value")).first()[0])
    assert spark.read.parquet(f"{out}/equity").count() == q.feed_bars(spark, sf0001).count()


def test_alert_messages(spark):
    rows = [("A.X", dt.datetime(2024, 1, 2), 12.345, 1),
            ("A.X", dt.datetime(2024, 1, 1), 10.0, 1),
            ("B.Y", dt.datetime(2024, 1, 2), 5.0, 0)]
    sig = spark.createDataFrame(rows, "ticker string, ts timestamp, close double, signal int")
    got = [r.message for r in jobs.signal_alerts(sig).collect()]
    assert got == ["BUY signal for A.X at 12.35"]


def test_accounts_do_not_depend_on_the_other_sets(spark, sf0001):
    bars = q.feed_bars(spark, sf0001)
    params = read_table(spark, sf0001, "strategy_params")
    parts = [params.where(F.col("strategy_id") % 3 == part) for part in range(3)]
    rows = lambda sets: sorted(map(tuple, sw.accounts(bars, sets).collect()), key=repr)
    assert rows(params) == sorted((row for part in parts for row in rows(part)), key=repr)
    assert rows(params.limit(0)) == []


def test_sweep_trades_match_the_ledger_at_looser_thresholds(spark, sf0001):
    """A set that trades often gives the trades, profits and metrics of the strategy run by itself."""
    bars = q.feed_bars(spark, sf0001)
    params = spark.createDataFrame(
        [(7, "multi_factor", 60.0, 65.0, 10, 30, 0.03, 0.04, 0.5, 1e6)],
        "strategy_id bigint, kind string, rsi_oversold double, rsi_overbought double, sma_short int, sma_long int,"
        " stop_loss double, take_profit double, position_fraction double, initial_capital double",
    )
    strategy = multi_factor_strategy(60.0, 65.0, 1e6, 0.5, 0.03, 0.04, 10, 30)
    ledger = with_equity(strategy.ledger(bars)).cache()
    want = _by_ticker(mt.ledger_metrics(ledger, 1e6))
    got = _by_ticker(jobs.strategy_parameter_sweep(bars, params))
    assert sum(r.n_sells for r in want.values()) > 10 and set(got) == set(want)
    for ticker in want:
        _same_metrics(got[ticker], want[ticker])
    rules = jobs.trade_attribution(bars, params).collect()
    assert sum(r.n_trades for r in rules) == sum(r.n_sells for r in want.values())
    assert sum(r.total_pnl for r in rules) == pytest.approx(ledger.agg(F.sum("sell_pnl")).first()[0])
    assert {r.entry_rule for r in rules} <= {"rsi", "band", "both"} and {"stop", "target"} <= {r.exit_rule for r in rules}
    ledger.unpersist()


def test_walk_forward_uses_only_the_year_before(spark, sf0001):
    bars, params = q.feed_bars(spark, sf0001), read_table(spark, sf0001, "strategy_params")
    runs = sw.yearly_returns(sw.accounts(bars, params, yearly=True), params).toPandas()
    scores = runs.groupby(["year", "strategy_id"]).total_return.mean().round(8)
    rows = {r.year: r for r in q.walk_forward_selection(spark, sf0001).collect()}
    years = sorted(runs.year.unique())
    assert sorted(rows) == [y for y in years if y - 1 in years]
    for year, row in rows.items():
        before = scores[year - 1]
        assert row.strategy_id == min(before[before == before.max()].index)
        assert (row.train_return, row.test_return) == (pytest.approx(before.max()), pytest.approx(scores[year][row.strategy_id]))
        assert row.best_return == pytest.approx(scores[year].max())
        assert row.n_tickers == runs[runs.year == year].ticker.nunique()


def test_user_strategy_equals_a_plain_macd_loop(spark, sf001):
    bars = q.feed_bars(spark, sf001).toPandas().sort_values(["ticker", "ts"])
    found = _by_ticker(q.custom_strategy_backtest(spark, sf001))
    assert set(found) == set(bars.ticker)
    for ticker, own in bars.groupby("ticker"):
        close = list(own.close)
        line, signal = ([bf.r8(v) for v in side] for side in bf.macd(close))
        enter, leave = [bf.gt(a, b) for a, b in zip(line, signal)], [bf.lt(a, b) for a, b in zip(line, signal)]
        actions, state = bf.ledger(close, enter, leave, 1e6, 0.5, stop=0.08)
        equity = pd.Series([cash + shares * price for (cash, shares), price in zip(state, close)])
        returns, profits = equity.pct_change().dropna(), [a[3] for a in actions if a[1] == "SELL"]
        row = found[ticker]
        assert (row.strategy, row.n_sells) == ("macd_crossover", len(profits))
        assert row.final_value == pytest.approx(equity.iloc[-1]) and row.total_return == pytest.approx(equity.iloc[-1] / 1e6 - 1)
        assert row.max_drawdown == pytest.approx((equity / equity.cummax() - 1).min())
        assert row.win_rate == pytest.approx(np.mean([p > 0 for p in profits]) if profits else 0)
        assert row.sharpe == pytest.approx(returns.mean() * 252 / (returns.std() * 252**0.5) if returns.std() > 0 else 0)
