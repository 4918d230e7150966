import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickloom.operators.resample import resample_bars, return_quantiles
from tickloom.plans import queries as q
from tickloom.sources import feed as fd
from tickloom.sources import feed_merge as fm
from tickloom.sources import prints as pr

# A made-up raw bar file with the faults the cleaners handle: a junk second
# header, lines out of order, a bad date, a junk close, a missing high, a flat
# zero-volume bar and a missing volume.
RAW_CSV = """Date,Close,High,Low,Open,Volume,Ticker
,AAA.XX,AAA.XX,AAA.XX,AAA.XX,AAA.XX,
2024-01-03,11.0,11.5,10.0,10.0,200,AAA.XX
2024-01-02,10.0,10.5,9.5,9.8,100,AAA.XX
not-a-date,12.0,12.5,11.5,11.0,100,AAA.XX
2024-01-04,oops,13.5,11.0,11.0,300,AAA.XX
2024-01-05,12.0,,11.5,13.0,400,AAA.XX
2024-01-08,12.0,12.0,12.0,12.0,0,AAA.XX
2024-01-09,12.5,13.0,12.0,12.0,,AAA.XX
"""

# The same bars in another column order and without a Ticker column.
RAW_CSV_REORDERED = """Volume,Open,Date,Low,High,Close
x,x,,x,x,x
100,9.8,2024-01-02,9.5,10.5,10.0
120.0,10.0,2024-01-03,9.9,11.0,10.5
"""


@pytest.fixture(scope="module")
def csv_folder():
    folder = tempfile.mkdtemp(prefix="bars-csv-")
    with open(os.path.join(folder, "AAA_XX.csv"), "w") as f:
        f.write(RAW_CSV)
    with open(os.path.join(folder, "BBB_YY.csv"), "w") as f:
        f.write(RAW_CSV_REORDERED)
    return folder


def _days(df):
    return sorted(r.ts.day for r in df.collect())


FEED_SCHEMA = "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint, fetch_id bigint, fetched_at timestamp"


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_latest_delivery_wins_and_hides_earlier(spark):
    d1, d2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    t0, t1 = dt.datetime(2024, 1, 2, 18), dt.datetime(2024, 1, 3, 18)
    rows = [
        ("A", d1, 1.0, 2.0, 0.5, 1.5, 10, 1, t0),
        ("A", d1, 1.0, 2.0, 0.5, 1.7, 11, 2, t1),  # revision: later delivery wins
        ("A", d1, 1.0, 2.0, 0.5, 1.7, 11, 2, t1),  # exact copy
        ("A", d2, float("nan"), 2.0, 0.5, 1.6, 12, 2, t1),
        ("B", d1, 1.0, 2.0, 0.5, 1.5, 10, 1, t0),
        ("B", d1, 1.0, 2.0, 0.5, None, 10, 2, t1),  # later delivery without close drops the bar
    ]
    bars = fd.bar_ingest(_feed(spark, rows)).orderBy("ticker", "ts").collect()
    assert [(r.ticker, r.ts.day, r.open, r.close, r.volume) for r in bars] == [
        ("A", 2, 1.0, 1.7, 11), ("A", 3, None, 1.6, 12),
    ]
    quality = {r.ticker: r for r in fd.bar_feed_quality(_feed(spark, rows)).collect()}
    assert (quality["A"].n_rows, quality["A"].n_bars, quality["A"].n_repeats, quality["A"].n_revised) == (4, 2, 2, 1)
    assert (quality["A"].n_missing_ohl, quality["B"].n_missing_close) == (1, 1)


def test_write_bars_replaces_only_fetched_tickers(spark, sf0001):
    out = tempfile.mkdtemp(prefix="bars-")
    bars = q.feed_bars(spark, sf0001)
    fd.write_bars(bars, out)
    one = bars.select("ticker").distinct().orderBy("ticker").first()[0]
    before = fd.read_bars(spark, out).count()
    fd.write_bars(bars.filter(F.col("ticker") == one).limit(3), out)
    after = fd.read_bars(spark, out)
    assert after.filter(F.col("ticker") == one).count() == 3
    assert after.filter(F.col("ticker") != one).count() == before - bars.filter(F.col("ticker") == one).count()


def test_prints_dedupe_and_bars(spark):
    # Made-up prints: a redelivered copy, a tie on ts, a cancelled and a zero-price print.
    t = dt.datetime(2025, 12, 1, 4, 0, 10)
    rows = [
        (1, "Q", t, 10.0, 5, "XA-LIT", None, t),
        (1, "Q", t, 10.0, 5, "XA-LIT", None, t),  # redelivered copy
        (2, "Q", t, 11.0, 5, "XA-LIT", None, t),  # same ts: print_id breaks the tie
        (3, "Q", t + dt.timedelta(seconds=20), 9.0, 10, "XA-MID", "odd_lot", t),
        (4, "Q", t, 50.0, 5, "XA-LIT", "cancelled", t),
        (5, "Q", t, 0.0, 5, "XA-LIT", None, t),
    ]
    schema = "print_id bigint, ticker string, ts timestamp, price double, size bigint, venue string, sale_condition string, received_at timestamp"
    prints = spark.createDataFrame(rows, schema)
    assert pr.clean_prints(prints).count() == 3
    bar = pr.prints_to_bars(pr.clean_prints(prints), "1m").first()
    assert (bar.open, bar.high, bar.low, bar.close, bar.volume, bar.n_prints) == (10.0, 11.0, 9.0, 9.0, 20, 3)
    assert bar.vwap == pytest.approx((50 + 55 + 90) / 20)
    assert bar.ts == dt.datetime(2025, 12, 1, 4, 0)


def test_weekly_bars_keep_null_first_open(spark):
    rows = [
        ("A", dt.datetime(2024, 1, 1), None, 2.0, 1.0, 1.5, 10),
        ("A", dt.datetime(2024, 1, 3), 1.6, None, 1.1, 1.8, 20),
        ("A", dt.datetime(2024, 1, 8), 2.0, 2.5, 1.9, 2.2, 30),
    ]
    bars = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint")
    out = resample_bars(bars, "week").orderBy("ts").collect()
    assert [(r.ts.day, r.open, r.high, r.low, r.close, r.volume, r.n_bars) for r in out] == [
        (1, None, 2.0, 1.0, 1.8, 30, 2), (8, 2.0, 2.5, 1.9, 2.2, 30, 1),
    ]


def test_return_quantiles_within_rank_tolerance(spark, sf001):
    rets = q.bar_returns(spark, sf001).select("ticker", "return_1d")
    got = {r.ticker: r for r in return_quantiles(rets).collect()}
    pdf = rets.dropna().toPandas()
    for t, g in pdf.groupby("ticker"):
        vals = sorted(g.return_1d)
        n = len(vals)
        assert got[t].n == n
        for name, p in [("q01", 0.01), ("q50", 0.5), ("q99", 0.99)]:
            exact = max(1, -(-int(p * n * 1e9) // int(1e9)))
            lo, hi = vals[max(0, int(exact - 0.01 * n) - 1)], vals[min(n - 1, int(exact + 0.01 * n) - 1)]
            assert lo <= getattr(got[t], name) <= hi


def test_bar_ingest_restricts_tickers_and_trailing_months(spark):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for k, day in enumerate([dt.datetime(2023, 6, 30), dt.datetime(2023, 7, 31), dt.datetime(2023, 12, 29), dt.datetime(2024, 1, 31)]):
        rows.append(("A", day, 1.0, 2.0, 0.5, 1.5, 10, k, t))
        rows.append(("B", day, 1.0, 2.0, 0.5, 1.5, 10, k, t))
    feed = _feed(spark, rows)
    got = fd.bar_ingest(feed, tickers=["A"], period_months=6).orderBy("ts").collect()
    # The window is (latest - 6 months, latest]: 2023-07-31 sits exactly on the open end.
    assert [(r.ticker, r.ts.month, r.ts.day) for r in got] == [("A", 12, 29), ("A", 1, 31)]


def test_other_intervals_and_explicit_universe(spark):
    t = dt.datetime(2025, 12, 1, 4, 7, 30)
    schema = "print_id bigint, ticker string, ts timestamp, price double, size bigint, venue string, sale_condition string, received_at timestamp"
    prints = spark.createDataFrame(
        [(1, "Q", t, 10.0, 1, "XA-LIT", None, t), (2, "Q", t + dt.timedelta(minutes=4), 11.0, 1, "XA-LIT", None, t)], schema
    )
    five = [(r.ts.minute, r.n_prints) for r in pr.prints_to_bars(prints, "5m").orderBy("ts").collect()]
    assert five == [(5, 1), (10, 1)]
    hour = pr.prints_to_bars(prints, "60m").first()
    assert (hour.ts.hour, hour.ts.minute, hour.n_prints) == (4, 0, 2)
    rows = [("A", dt.datetime(2024, 1, 31), 1.0, 2.0, 0.5, 1.5, 10), ("A", dt.datetime(2024, 2, 1), 1.1, 2.0, 0.5, 1.6, 20)]
    bars = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint")
    months = [(r.ts.month, r.open, r.close) for r in resample_bars(bars, "month").orderBy("ts").collect()]
    assert months == [(1, 1.0, 1.5), (2, 1.1, 1.6)]
    feed = _feed(spark, [("A", dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, 1, t), ("B", dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, 1, t)])
    inst = spark.createDataFrame([("A", True), ("B", False)], "ticker string, in_universe boolean")
    assert [r.ticker for r in fd.select_universe_window(feed, inst).collect()] == ["A"]
    assert [r.ticker for r in fd.select_universe_window(feed, inst, tickers=["B"]).collect()] == ["B"]


def test_merge_stopped_before_its_commit_loses_nothing(spark, tmp_path, monkeypatch):
    day, t0, t1 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 18), dt.datetime(2024, 1, 3, 18)
    feed = _feed(spark, [
        ("A", day, 1.0, 2.0, 0.5, 1.5, 10, 1, t0),
        ("B", day, 1.0, 2.0, 0.5, 1.4, 10, 1, t0),
        ("A", day, 1.0, 2.0, 0.5, 1.7, 10, 2, t1),
    ])
    store = str(tmp_path / "store")
    closes = lambda: sorted((r.ticker, r.close) for r in fm.read_store_bars(spark, store).collect())
    assert fm.merge_deliveries(spark, feed, store, until=t0) == 2

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(fm, "record_commit", stop)
        with pytest.raises(RuntimeError):
            fm.merge_deliveries(spark, feed, store)
    assert closes() == [("A", 1.5), ("B", 1.4)]
    assert fm.merge_deliveries(spark, feed, store) == 1
    assert closes() == [("A", 1.7), ("B", 1.4)]
    assert fm.merge_deliveries(spark, feed, store) == 0


def test_latest_day_passes_over_days_without_a_usable_bar(spark):
    """Made-up deliveries: the last usable bar lies 100 days before the newest, broken ones."""
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [("A", day(0), 1.0, 10, 1, day(1)), ("A", day(3), 1.0, 10, 1, day(4)), ("A", day(103), 1.0, 10, 1, day(104)), ("A", day(103), None, 10, 2, day(105))]
    feed = spark.createDataFrame(
        [(t, ts, c, c, c, c, v, i, at) for t, ts, c, v, i, at in rows],
        "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint, fetch_id bigint, fetched_at timestamp",
    )
    assert fd.latest_day(feed) == day(3)
    assert fd.latest_day(feed.where("close is null")) is None and fd.latest_day(feed.limit(0)) is None
