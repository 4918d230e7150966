"""The book's value at risk and the position monitor against plain loops over the same rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.operators.value_at_risk import value_at_risk
from tickloom.session import read_table
from tickloom.streaming.positions import position_state, read_positions, start_position_monitor


def test_value_at_risk_matches_a_loop_over_days_and_tickers(spark):
    rng = np.random.default_rng(7)
    first = dt.datetime(2025, 1, 1)
    rows = [
        (ticker, first + dt.timedelta(days=d), float(rng.choice([0, 0, 100, 250])), None if rng.random() < 0.1 else float(rng.normal(0, 0.02)))
        for ticker in "ABCDE"
        for d in range(40)
        if rng.random() < 0.8 or ticker == "A"
    ]
    table = spark.createDataFrame(rows, "ticker string, ts timestamp, value double, return_1d double")
    got = {(r.ts - first).days: r for r in value_at_risk(table, scenarios=10, tail=0.25).collect()}
    held = {(t, (ts - first).days): v for t, ts, v, _ in rows}
    gain = {(t, (ts - first).days): r or 0.0 for t, ts, _, r in rows}
    assert sorted(got) == list(range(9, 40))
    for day, row in got.items():
        book = {t: next((held[t, d] for d in range(day, -1, -1) if (t, d) in held), 0.0) for t in "ABCDE"}
        made = {d: sum(v * gain.get((t, d), 0.0) for t, v in book.items()) for d in range(day - 9, day + 2)}
        losses = sorted((-made[d] for d in range(day - 9, day + 1)), reverse=True)[:3]
        assert (row.book_value, row.var_95, row.cvar_95) == pytest.approx((sum(book.values()), losses[-1], sum(losses) / 3))
        if day == 39:
            assert row.next_pnl is None and row.breached is None
        else:
            assert row.next_pnl == pytest.approx(made[day + 1])
            assert row.breached == (row.next_pnl < -row.var_95)
    assert value_at_risk(table.limit(0)).count() == 0


POSITIONS = "ticker string, entry_ts timestamp, entry_price double, shares bigint, bought_on date, sold_on date"
PRINTS = "print_id bigint, ticker string, ts timestamp, price double, size bigint, sale_condition string"


def test_position_monitor_takes_prints_in_any_order(spark, tmp_path):
    # Made-up prints: on the day of the buy, cancelled, delivered twice, late, and after the sale.
    day = dt.datetime(2025, 12, 1)
    at = [day + dt.timedelta(days=d, hours=12) for d in range(5)]
    positions = [("Q", day, 100.0, 10, day.date(), at[2].date()), ("Q", at[2].replace(hour=0), 80.0, 5, at[2].date(), None), ("R", day, 1.0, 1, day.date(), None)]
    batches = [
        [(5, "Q", at[2], 111.0, 1, None), (6, "Q", at[3], 81.0, 1, None)],
        [(1, "Q", at[0], 50.0, 1, None), (2, "Q", at[1], 94.0, 1, None), (3, "Q", at[1], 120.0, 1, None)],
        [(5, "Q", at[2], 111.0, 1, None), (7, "Q", at[4], 20.0, 1, "cancelled"), (4, "Q", at[1], 95.0, 1, None)],
    ]
    for batch in batches:
        spark.createDataFrame(batch, PRINTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(PRINTS).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    held = spark.createDataFrame(positions, POSITIONS)
    for _ in range(2):  # a second start finds nothing new
        start_position_monitor(stream, held, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    rows = read_positions(spark, str(tmp_path / "out")).orderBy("entry_ts").collect()
    assert [(r.last_price, r.pnl, r.alert, r.alert_ts, r.alert_price) for r in rows] == [
        (111.0, 110.0, "stop", at[1], 94.0),
        (81.0, 5.0, None, None, None),
    ]


def test_position_state_follows_only_days_held(spark, sf0001):
    prints = read_table(spark, sf0001, "trade_prints")
    span = prints.agg(F.min("ts").alias("a"), F.max("ts").alias("b")).first()
    tickers = [r.ticker for r in prints.select("ticker").distinct().collect()]
    later = [(t, span.b, 1.0, 1, span.b.date(), None) for t in tickers]
    assert position_state(prints, spark.createDataFrame(later, POSITIONS)).count() == 0
