"""Market and strategy studies against plain loops over the same bars and prints."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickloom.operators import groups, market, patterns, portfolio, price_profile, regimes, sweep, venues
from tickloom.operators.indicators import with_returns
from tickloom.plans import queries as q
from tickloom.plans import studies
from tickloom.plans.strategies import multi_factor_strategy, rsi_trend_strategy, with_equity
from tickloom.session import read_table, scratch_path


@pytest.fixture(scope="module")
def closes(spark, sf001):
    """Each ticker's days and closes in order."""
    bars = q.feed_bars(spark, sf001).select("ticker", "ts", "close").toPandas().sort_values(["ticker", "ts"])
    return {ticker: (list(b.ts), b.close.to_numpy()) for ticker, b in bars.groupby("ticker")}


def test_counterparts_across_minutes_and_copies(spark):
    """Made-up prints: long runs on one venue, equal times, a copy, and the next day."""
    at = lambda minute, second=0, day=1: dt.datetime(2024, 1, day, 4, minute, second)
    rows = [
        (1, at(0), "A"), (2, at(0, 5), "B"), (3, at(2), "B"), (3, at(2), "B"), (4, at(7), "B"), (5, at(7), "C"),
        (6, at(9), "C"), (7, at(30), "B"), (8, at(31), "B"), (9, at(0, 0, 2), "C"),
    ]
    schema = "print_id long, ticker string, ts timestamp, price double, size long, venue string, sale_condition string"
    prints = spark.createDataFrame([(i, "T", ts, 10.0 + i, 1, venue, None) for i, ts, venue in rows], schema)
    found = {r.print_id: (r.other_print_id, r.age_seconds) for r in venues.venue_price_gaps(prints).collect()}
    assert found == {
        1: (None, None), 2: (1, 5.0), 3: (1, 120.0), 4: (1, 420.0), 5: (4, 0.0), 6: (4, 120.0), 7: (6, 1260.0), 8: (6, 1320.0), 9: (None, None),
    }


def test_short_beta_frames(spark, sf0001):
    bars = q.feed_bars(spark, sf0001)
    data = with_returns(bars, periods=(1,)).select("ticker", "ts", "return_1d").toPandas().sort_values(["ticker", "ts"])
    data["b"] = data.groupby("ts").return_1d.transform("mean")
    found = {(r.ticker, r.ts): r for r in market.rolling_beta(bars, 7).collect()}
    assert len(found) == len(data)
    for ticker, own in data.groupby("ticker"):
        for i, ts in enumerate(own.ts):
            frame = own.iloc[max(0, i - 6) : i + 1]
            row = found[ticker, ts]
            if len(frame) < 7 or frame.return_1d.isna().any():
                assert row.beta is None and row.r_squared is None
            else:
                slope = np.cov(frame.return_1d, frame.b)[0, 1] / frame.b.var()
                assert row.beta == pytest.approx(slope, rel=1e-7, abs=1e-9)


def _plain_portfolio(spark, root, strategies):
    """Daily returns of all tickers' equity, each held at its last value and at the start before its first bar."""
    bars = q.feed_bars(spark, root)
    series = {}
    for number, (strategy, capital) in strategies.items():
        equity = with_equity(strategy.ledger(bars)).select("ticker", "ts", "equity").toPandas()
        by_day = equity.pivot(index="ts", columns="ticker", values="equity").sort_index().ffill().fillna(capital)
        series[number] = by_day.sum(axis=1).round(4).pct_change().iloc[1:]
    return series


def test_portfolios_against_plain_series(spark, sf0001):
    params = spark.createDataFrame(
        [(7, "multi_factor", 60.0, 65.0, 10, 30, 0.03, 0.04, 0.5, 1e6), (8, "rsi_trend", 60.0, 70.0, 20, 50, None, None, 1.0, 1e5),
         (9, "multi_factor", 0.0, 100.0, 10, 30, 0.03, 0.04, 0.0, 1e6)],
        "strategy_id bigint, kind string, rsi_oversold double, rsi_overbought double, sma_short int, sma_long int,"
        " stop_loss double, take_profit double, position_fraction double, initial_capital double",
    )
    plain = _plain_portfolio(spark, sf0001, {
        7: (multi_factor_strategy(60.0, 65.0, 1e6, 0.5, 0.03, 0.04, 10, 30), 1e6),
        8: (rsi_trend_strategy(60.0, 70.0, capital=1e5), 1e5),
    })
    bars = q.feed_bars(spark, sf0001)
    daily = market.market_returns(with_returns(bars, periods=(1,)))
    b = daily.toPandas().set_index("ts").market_return
    returns = portfolio.daily_returns(sweep.accounts(bars, params))
    compared = {r.strategy_id: r for r in portfolio.benchmark_comparison(returns, daily).collect()}
    ranges = {r.strategy_id: r for r in portfolio.sharpe_confidence(returns, bars.select("ts")).collect()}
    assert set(compared) == set(ranges) == {7, 8, 9}
    for number, r in plain.items():
        assert (r != 0).sum() > 10
        both = pd.DataFrame({"r": r, "b": b}).dropna()
        beta = both.r.cov(both.b) / both.b.var()
        excess = both.r - both.b
        error = excess.std() * math.sqrt(252)
        expected = [len(both), beta, (both.r.mean() - beta * both.b.mean()) * 252, error, excess.mean() * 252 / error]
        assert list(compared[number][1:]) == pytest.approx(expected, rel=1e-7)
        row = ranges[number]
        assert (row.n_days, row.sharpe) == (len(r), pytest.approx(r.mean() * 252 / (r.std() * math.sqrt(252)), rel=1e-7))
        rng, values, again = np.random.default_rng(99), r.to_numpy(), []
        for _ in range(4000):
            starts = rng.integers(0, len(r), -(-len(r) // 20))
            drawn = values[(starts[:, None] + np.arange(20)).ravel()[: len(r)] % len(r)]
            again.append(drawn.mean() * 252 / (drawn.std(ddof=1) * math.sqrt(252)) if drawn.std() > 0 else 0.0)
        assert np.mean(np.array(again) < row.ci_low - 1e-9) <= 0.035 and np.mean(np.array(again) <= row.ci_low + 1e-9) >= 0.015
        assert np.mean(np.array(again) < row.ci_high - 1e-9) <= 0.985 and np.mean(np.array(again) <= row.ci_high + 1e-9) >= 0.965
    assert compared[9].beta == 0.0 and (ranges[9].sharpe, ranges[9].ci_low, ranges[9].ci_high) == (0.0, 0.0, 0.0)


def _all_cuts(n, start=0):
    yield [start]
    for nxt in range(start + 20, n - 19):
        yield from ([start, *rest] for rest in _all_cuts(n, nxt))


def test_no_other_cut_costs_less():
    rng = np.random.default_rng(1)
    for n in (5, 39, 41, 66, 85):
        for _ in range(4):
            r = rng.normal(0, rng.choice([0.001, 0.05, 0.01], n // 20 + 1).repeat(20)[:n])

            def cost(starts):
                parts = np.split(r, starts[1:])
                return sum(len(p) * math.log(max((p * p).mean(), 1e-8)) + 2 * math.log(n) for p in parts)

            assert regimes.best_cuts(r) == min(_all_cuts(n), key=lambda s: (round(cost(s), 7), len(s), s))
    assert regimes.best_cuts(np.zeros(100)) == [0]


def test_regimes_cover_every_return(spark, sf001):
    returns = with_returns(q.feed_bars(spark, sf001), periods=(1,)).where("return_1d is not null").toPandas().sort_values(["ticker", "ts"])
    found = studies.volatility_regimes(spark, sf001).toPandas().sort_values(["ticker", "regime_no"])
    assert set(found.ticker) == set(returns.ticker) and found.regime_no.max() > 1
    for ticker, own in returns.groupby("ticker"):
        at = 0
        for row in found[found.ticker == ticker].itertuples():
            part = own.iloc[at : at + row.n_returns]
            assert (part.ts.iloc[0], part.ts.iloc[-1]) == (row.start_ts, row.end_ts)
            assert row.volatility == pytest.approx(math.sqrt((part.return_1d**2).mean() * 252))
            at += row.n_returns
        assert at == len(own)


def test_retests_by_definition(spark, sf001, closes):
    expected = []
    for ticker, (days, close) in closes.items():
        for b in range(50, len(close)):
            level = close[b - 50 : b].max()
            if close[b] <= level:
                continue
            c = b + 1
            while c < len(close) and level <= close[c] <= close[b]:
                c += 1
            if c < len(close) and c > b + 1 and close[c] > close[b]:
                later = close[c + 20] / close[c] - 1 if c + 20 < len(close) else None
                expected.append((ticker, days[b], days[c], level, close[b + 1 : c].min(), c - b - 1, later))
    found = sorted(map(tuple, studies.breakout_retests(spark, sf001).collect()))
    assert len(expected) > 20 and [f[:6] for f in found] == [e[:6] for e in sorted(expected)]
    assert [f[6] for f in found] == [e[6] if e[6] is None else pytest.approx(e[6]) for e in sorted(expected)]


def test_retests_that_fall_through_the_level():
    """Made-up closes: a breakout over 50 flat bars that holds, one that does not, and one without a pullback."""
    def found(*after):
        close = np.array([10.0] * 50 + list(after))
        level = np.array([np.nan] * 50 + [close[i - 50 : i].max() for i in range(50, len(close))])
        return patterns.retests(close, level)

    assert found(12, 11, 12, 13) == [(50, 53, 11.0)]
    assert found(12, 9.9, 11, 13) == []
    assert found(12, 13, 12.5, 14) == [(51, 53, 12.5)]
    assert found(12, 11, 11.5) == []


def test_analogues_by_comparing_all_stretches(spark, sf001, closes):
    watched = {r.ticker for r in read_table(spark, sf001, "instruments").where("in_universe").collect()}

    def shape(x):
        return (x - x.mean()) / x.std()

    expected = {}
    for ticker in watched & set(closes):
        _, own = closes[ticker]
        if len(own) < 50 or own[-50:].min() == own[-50:].max():
            continue
        offers = []
        for other, (days, close) in closes.items():
            ends = len(close) - 20 if other != ticker else min(len(close) - 20, len(close) - 50)
            stretches = [
                (round(math.sqrt(((shape(close[s : s + 50]) - shape(own[-50:])) ** 2).sum()), 8), s)
                for s in range(ends - 49) if close[s : s + 50].min() < close[s : s + 50].max()
            ]
            if stretches:
                distance, s = min(stretches)
                offers.append((distance, other, days[s], days[s + 49], close[s + 69] / close[s + 49] - 1))
        for rank, offer in enumerate(sorted(offers)[:10], 1):
            expected[ticker, rank] = offer
    found = {(r.ticker, r["rank"]): (r.distance, r.match_ticker, r.match_start, r.match_end, r.next_return) for r in studies.chart_analogues(spark, sf001).collect()}
    assert expected and set(found) == set(expected)
    for key, (distance, *match, later) in expected.items():
        assert list(found[key][1:4]) == match
        assert (found[key][0], found[key][4]) == (pytest.approx(distance, abs=2e-8), pytest.approx(later))


def test_groups_by_joining_sets(spark):
    """Made-up correlations with ties and a ticker whose only pair is unknown."""
    rng = np.random.default_rng(3)
    names = [f"T{i:02}" for i in range(40)]
    rows = [(a, b, float(rng.integers(-9, 10) / 10)) for i, a in enumerate(names) for b in names[i + 1 :] if rng.random() < 0.3]
    rows += [("Z1", "Z2", 0.5), ("A0", "Z3", None)]
    member, expected = {}, []
    for a, b, c in sorted((r for r in rows if r[2] is not None), key=lambda r: (-r[2], r[0], r[1])):
        one, two = (member.setdefault(t, {t}) for t in (a, b))
        if one is not two:
            one |= two
            member.update(dict.fromkeys(two, one))
            expected.append((len(expected) + 1, a, b, c, len(one)))
    pairs = spark.createDataFrame(rows, "ticker_a string, ticker_b string, correlation double")
    for parts in (1, 7):
        assert sorted(map(tuple, groups.correlation_groups(pairs.repartition(parts)).collect())) == expected
    assert groups.correlation_groups(pairs.limit(0)).collect() == []


def test_every_watched_ticker_is_linked(spark, sf001):
    links = studies.correlation_groups(spark, sf001).collect()
    pairs = q.return_correlations(spark, sf001).where("correlation is not null").collect()
    assert len(links) == len({t for p in pairs for t in p[:2]}) - 1 == links[-1].group_size - 1


def test_profiles_stay_within_one_percent(spark, sf001):
    prints = q.clean_prints(spark, sf001).select("ticker", F.to_date("ts").alias("day"), "price", "size").toPandas()
    volumes = defaultdict(lambda: defaultdict(int))
    for row in prints.itertuples():
        for period, start in (("day", row.day), ("week", row.day - dt.timedelta(row.day.weekday())), ("month", row.day.replace(day=1))):
            volumes[row.ticker, period, start][row.price] += row.size
    found = studies.volume_price_profile(spark, sf001).collect()
    assert len(found) == len(volumes)
    for row in found:
        own = volumes[row.ticker, row.period, row.start_date]
        total = sum(own.values())
        assert row.volume == total
        values = [row.p05, row.p25, row.p50, row.p75, row.p95]
        assert values == sorted(values) and min(own) <= values[0] and values[-1] <= max(own)
        for share, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), values):
            assert sum(v for p, v in own.items() if p < value) <= (share + 0.01) * total
            assert sum(v for p, v in own.items() if p <= value) >= (share - 0.01) * total


def test_stored_summaries_replace_only_their_days(spark, sf0001):
    prints, path = read_table(spark, sf0001, "trade_prints"), scratch_path(spark, "test-summaries")
    whole = price_profile.volume_price_profile(price_profile.daily_summaries(prints))
    days = sorted(r[0] for r in prints.select(F.to_date("ts")).distinct().collect())
    for part in (days[:8], days[6:]):  # two days come again
        price_profile.store_summaries(prints.where(F.to_date("ts").isin(part)), path)
    assert sorted(map(tuple, price_profile.volume_price_profile(spark.read.parquet(path)).collect())) == sorted(map(tuple, whole.collect()))


def test_capital_in_use_by_counting_open_positions(spark, sf001):
    trips = q.round_trips(spark, sf001).toPandas()
    found = portfolio.capital_in_use(q.round_trips(spark, sf001).withColumn("strategy", F.lit("x")), ["strategy"]).collect()
    assert {r.ts for r in found} == set(trips.entry_ts) | set(trips.exit_ts.dropna())
    for row in found:
        held = trips[(trips.entry_ts <= row.ts) & ~(trips.exit_ts <= row.ts)]
        assert (row.n_positions, row.capital) == (len(held), pytest.approx((held.quantity * held.entry_price).sum(), abs=1e-3))
    assert studies.capital_in_use(spark, sf001).select("strategy").distinct().count() >= 1
