"""Physical plan checks: exchanges per pipeline, no window over all bars."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from tickloom.models import features as fx
from tickloom.plans import queries as q


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_indicator_set_shuffles_the_feed_twice_at_most(spark, sf001):
    plan = _plan(q.multi_factor_signals(spark, sf001))
    exchanges = re.findall(r"^\(\d+\) Exchange", plan, re.M)
    assert len(exchanges) <= 2
    assert "hashpartitioning(ticker" in plan
    assert "SinglePartition" not in plan


def test_ledger_metrics_use_partial_aggregation(spark, sf001):
    plan = _plan(q.backtest_metrics(spark, sf001))
    assert "FlatMapGroupsInArrow" in plan
    assert "SinglePartition" not in plan
    assert plan.count("HashAggregate") + plan.count("SortAggregate") >= 2


def test_symbol_filter_reaches_the_scan(spark, sf001):
    from tickloom.sources.feed import bar_ingest
    from tickloom.session import read_table

    df = bar_ingest(read_table(spark, sf001, "daily_bars"), tickers=["QUVA.XA"])
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[.*In\(ticker|PushedFilters: \[.*EqualTo\(ticker", plan)


def test_prints_never_group_raw_rows_by_ticker_alone(spark, sf001):
    plan = _plan(q.resample_prints_to_bars(spark, sf001))
    assert "hashpartitioning(print_id" in plan
    assert re.search(r"hashpartitioning\(ticker#\d+, bucket", plan)


def test_results_do_not_depend_on_row_order(spark, sf001):
    from tickloom.sources.feed import bar_ingest
    from tickloom.operators.signals import multi_factor_indicator_set
    from tickloom.session import read_table

    feed = read_table(spark, sf001, "daily_bars")
    shuffled = feed.repartition(13, F.rand(seed=5))
    a = multi_factor_indicator_set(bar_ingest(feed)).select("ticker", "ts", F.round("rsi", 9).alias("r"), F.round("atr", 9).alias("a"))
    b = multi_factor_indicator_set(bar_ingest(shuffled)).select("ticker", "ts", F.round("rsi", 9).alias("r"), F.round("atr", 9).alias("a"))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("job", [q.all_in_trades, q.risk_managed_trades, q.round_trips, q.mark_to_market, q.pooled_return_metrics])
def test_ledger_runs_once(spark, sf0001, job):
    assert len(re.findall(r"^\(\d+\) FlatMapGroupsInArrow", _plan(job(spark, sf0001)), re.M)) == 1


def test_feed_is_shuffled_once_for_all_features(spark, sf0001):
    assert len(re.findall(r"^\(\d+\) Exchange", _plan(q.engineer_features(spark, sf0001)), re.M)) == 1


def test_labels_and_recurrences_of_the_training_set_share_their_orders(spark, sf0001):
    """Deliveries are sorted once; blocks of rows add one order for the true ranges and one for all other recurrences."""
    plan = _plan(fx.training_set(q.feed_bars(spark, sf0001)))
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.M)) == 3
