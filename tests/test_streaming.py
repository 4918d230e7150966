"""Streams whose files land in any order give the batch result."""

import datetime as dt

from pyspark.sql import functions as F
from tickloom.session import read_table
from tickloom.sources.prints import clean_prints
from tickloom.streaming.prints import read_latest_prices, read_print_bars, start_latest_prices, start_print_bars
from tickloom.streaming.trade_log import read_summary, start_trade_log_summary


def _newest_first(spark, table, time, folder):
    """A stream of three files, the latest rows first, with the first file's rows delivered again at the end."""
    marks = table.agg(F.percentile_approx(F.unix_micros(time), [0.33, 0.66])).first()[0]
    at = F.unix_micros(time)
    parts = [at > marks[1], (at > marks[0]) & (at <= marks[1]), at <= marks[0], at > marks[1]]
    for part in parts:
        table.where(part).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_latest_prices_keep_late_and_repeated_prints_right(spark, sf0001, tmp_path):
    prints = read_table(spark, sf0001, "trade_prints")
    stream = _newest_first(spark, prints, "received_at", str(tmp_path / "prints"))
    start_latest_prices(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    want = clean_prints(prints).groupBy("ticker").agg(F.count("*").alias("n"), F.sum("size").alias("v")).collect()
    got = read_latest_prices(spark, str(tmp_path / "out")).select("ticker", "n_prints", "volume").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_print_bars_keep_prints_after_one_from_the_future(spark, tmp_path):
    # Made-up prints: one stamped a year ahead lands first; one is late, delivered twice; one is cancelled and late.
    noon = dt.datetime(2025, 12, 1, 12)
    rows = [
        [(1, "Q", noon + dt.timedelta(days=365), 10.0, 1, None, noon)],
        [(2, "Q", noon, 11.0, 2, None, noon), (3, "Q", noon, 12.0, 3, None, noon + dt.timedelta(hours=5))],
        [(3, "Q", noon, 12.0, 3, None, noon + dt.timedelta(hours=5)), (2, "Q", noon, 11.0, 2, None, noon)],
        [(4, "Q", noon, 13.0, 4, "cancelled", noon + dt.timedelta(hours=5)), (5, "Q", noon, 9.0, 5, None, noon)],
    ]
    schema = "print_id bigint, ticker string, ts timestamp, price double, size bigint, sale_condition string, received_at timestamp"
    for batch in rows:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    for query in start_print_bars(stream, str(tmp_path / "out"), str(tmp_path / "state")):
        query.awaitTermination()
    bars = {r.ts.year: (r.low, r.high, r.volume, r.n_prints) for r in read_print_bars(spark, str(tmp_path / "out")).collect()}
    assert bars == {2025: (9.0, 11.0, 7, 2), 2026: (10.0, 10.0, 1, 1)}
    assert [r.print_id for r in spark.read.parquet(str(tmp_path / "out" / "late_prints")).collect()] == [3]
