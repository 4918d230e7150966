"""Reports across tickers, the repaired trade log and the split in ticker order."""

import datetime as dt

import numpy as np
import pytest

from tickloom.models import features as fx
from tickloom.operators import metrics as mt
from tickloom.operators.correlations import pair_correlations

DAY = dt.datetime(2024, 1, 1)


def test_downside_metrics_hand_worked(spark):
    rows = [
        ("A", DAY, 100.0, None), ("A", DAY + dt.timedelta(1), 102.0, 30.0), ("A", DAY + dt.timedelta(2), 100.98, -10.0),
        ("B", DAY, 100.0, None),
    ]
    ledger = spark.createDataFrame(rows, "ticker string, ts timestamp, equity double, sell_pnl double")
    a, b = mt.downside_metrics(ledger, ["ticker"]).orderBy("ticker").collect()
    assert (a.downside_deviation, a.sortino) == (pytest.approx(0.112250, abs=1e-6), pytest.approx(11.22497, abs=1e-5))
    assert (a.gross_profit, a.gross_loss, a.profit_factor) == (30.0, 10.0, 3.0)
    assert tuple(b)[1:] == (None, 0.0, 0.0, 0.0, None)


def test_report_page_text(spark):
    names = ", ".join(f"{name} double" for name in mt.RETURN_METRICS)
    values = dict(zip(mt.RETURN_METRICS, [0.1234, -0.00001, None, 1.23456, -0.5, float("inf"), 12345.678, float("nan")]))
    page = mt.report_page(spark.createDataFrame([tuple(values.values())], names)).orderBy("line_no").collect()
    assert [r.line_no for r in page] == list(range(1, 16))
    assert [r.text for r in page] == [
        "=== Portfolio Performance Report ===", "", "Return Metrics:",
        "  Total Return:          12.34%", "  Annualized Return:     -0.00%", "  Volatility:              nan%",
        "", "Risk-Adjusted Metrics:", "  Sharpe Ratio:           1.235", "  Max Drawdown:         -50.00%",
        "", "Win/Loss Analysis:", "  Win Rate:                inf%", "  Avg Win:             1234567.80%", "  Avg Loss:                nan%",
    ]


@pytest.mark.parametrize("series_per_block", [128, 2])
def test_correlations_match_pandas(spark, series_per_block):
    rng = np.random.default_rng(3)
    rows = [(t, DAY + dt.timedelta(d), float(rng.normal())) for t in "ABCDEFG" for d in range(30) if rng.random() < 0.7]
    rows += [("K", DAY + dt.timedelta(d), 0.1) for d in range(30)] + [("L", DAY, 1.0), ("M", DAY, None)]
    frame = spark.createDataFrame(rows, "ticker string, ts timestamp, r double")
    got = {(r.ticker_a, r.ticker_b): r for r in pair_correlations(frame, "r", series_per_block).collect()}
    wide = frame.toPandas().pivot(index="ts", columns="ticker", values="r")
    names = "ABCDEFGK"
    assert set(got) == {(a, b) for a in names for b in names if a < b}
    for (a, b), row in got.items():
        both = wide[[a, b]].dropna()
        assert row.n_days == len(both)
        assert row.correlation is None if b == "K" else row.correlation == pytest.approx(both[a].corr(both[b]))


def test_split_in_ticker_order(spark):
    rows = spark.createDataFrame([(t, DAY + dt.timedelta(d)) for t in "AB" for d in range(5)], "ticker string, ts timestamp")
    split = fx.symbol_order_split(rows)
    assert {(r.ts.day, r.split) for r in split.collect()} == {(d, "train" if d <= 4 else "test") for d in range(1, 6)}
    assert fx.symbol_order_split(rows.limit(0)).count() == 0


def test_report_lines_per_ticker(spark):
    metrics = "total_return, annualized_return, volatility, sharpe, max_drawdown, win_rate, avg_win, avg_loss".split(", ")
    rows = [("A", 0.12345, 0.1, 0.2, 1.23456, -0.05555, 0.5, 0.01, -0.02), ("B", 0.0, None, 0.0, 0.0, 0.0, 0.0, None, None)]
    report = mt.performance_report(spark.createDataFrame(rows, "ticker string, " + ", ".join(f"{m} double" for m in metrics)))
    text = {(r.ticker, r.metric): r.text for r in report.collect()}
    assert len(text) == 16 and text["B", "avg_win"] is None
    assert [text["A", m] for m in ("total_return", "sharpe_ratio", "max_drawdown", "avg_loss")] == ["12.35%", "1.235", "-5.56%", "-2.00%"]
