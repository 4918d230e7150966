"""End-to-end jobs that read landed tables and write result tables.

Each job writes its tables below an output folder it is given and returns a
DataFrame read back from what it wrote, so the result is stable, cheap to
reuse and independent of the lineage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import cmp_value, fixed_text
from tickloom.operators import indicators as ind
from tickloom.operators import ledger as lg
from tickloom.operators import metrics as mt
from tickloom.operators import sweep as sw
from tickloom.operators.signals import rsi_trend_signal, simple_indicator_set
from tickloom.plans.strategies import (
    ALL_IN_CASH,
    RISK_CAPITAL,
    risk_managed_ledger,
    rsi_trend_strategy,
    with_equity,
)
from tickloom.sources import bar_files as bf
from tickloom.sources import feed as fd
from tickloom.sources import trade_log as tl


def multi_factor_backtest(spark: SparkSession, feed: DataFrame, out_dir: str, capital: float = RISK_CAPITAL) -> DataFrame:
    """Clean bars, multi-factor ledger, equity, per-ticker metrics and a portfolio summary.

    Writes ``equity`` (per-bar ledger state), ``trades``, ``metrics`` and
    ``summary`` below ``out_dir`` and returns the metrics. The per-bar table
    is written once and every later table is derived from it, so the keyed
    scan runs once.
    """
    bars = fd.clean_feed_bars(feed)
    state = with_equity(risk_managed_ledger(bars, capital=capital))
    state.write.mode("overwrite").parquet(f"{out_dir}/equity")
    state = spark.read.parquet(f"{out_dir}/equity")
    lg.trades(state).write.mode("overwrite").parquet(f"{out_dir}/trades")
    mt.ledger_metrics(state, capital).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    metrics = spark.read.parquet(f"{out_dir}/metrics")
    mt.portfolio_summary(metrics, capital).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return metrics


def signal_alerts(signals: DataFrame) -> DataFrame:
    """A message for every ticker whose latest bar carries a buy signal."""
    last = fd.latest_bar(signals.select("ticker", "ts", "close", "signal"))
    return last.filter(F.col("signal") == 1).select(
        "ticker",
        "ts",
        "close",
        F.concat(F.lit("BUY signal for "), F.col("ticker"), F.lit(" at "), fixed_text("close", 2)).alias("message"),
    )


def watch_list_bars(feed: DataFrame, instruments: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Clean bars of the watch list over ``(as_of - months, as_of]``.

    ``as_of`` defaults to the latest clean bar. The range filter sits below the
    deduplication, where it prunes the scan; it cannot change which delivery
    of a kept day wins.
    """
    if as_of is None:
        as_of = fd.latest_day(feed)
    end = F.lit(as_of).cast("timestamp")
    start = F.timestamp_add("MONTH", F.lit(-months), end)
    universe = instruments.filter(F.col("in_universe")).select("ticker").distinct()
    window = feed.filter((F.col("ts") > start) & (F.col("ts") <= end)).join(universe, "ticker", "left_semi")
    return fd.clean_feed_bars(window)


def daily_run_trades(feed: DataFrame, instruments: DataFrame, as_of=None, initial_cash: float = ALL_IN_CASH):
    """Signals and all-in trades of the watch list's trailing six months."""
    bars = watch_list_bars(feed, instruments, as_of)
    ledger = rsi_trend_strategy(capital=initial_cash).ledger(bars)
    signals = rsi_trend_signal(simple_indicator_set(bars))
    return signals, lg.trades(ledger)


def daily_signal_run(
    spark: SparkSession,
    feed: DataFrame,
    instruments: DataFrame,
    log_path: str,
    out_dir: str,
    as_of=None,
    run_id: int | None = None,
) -> DataFrame:
    """The daily run: signals, trades, idempotent log append, summaries and alerts.

    Appends the run's unseen trades to the log at ``log_path``, rewrites the
    P&L and win-ratio tables from the whole log, writes the alerts table and
    returns it.
    """
    signals, trades = daily_run_trades(feed, instruments, as_of)
    trades = trades.cache()
    tl.append_trade_log(spark, trades, log_path, run_id)
    typed = tl.read_trade_log(spark.read.parquet(log_path))
    tl.refresh_summaries(typed, f"{out_dir}/pnl_summary", f"{out_dir}/win_ratio")
    alerts = signal_alerts(signals).select(
        F.lit("signal").alias("kind"), "ticker", "ts", F.col("close").alias("value"), "message"
    )
    net = trades.agg(F.coalesce(F.sum(F.when(F.col("action") == "SELL", F.col("pnl"))), F.lit(0.0)).alias("value"))
    summary = net.select(
        F.lit("summary").alias("kind"),
        F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("timestamp").alias("ts"),
        "value",
        F.concat(F.lit("Run complete. Net P&L: "), fixed_text("value", 2)).alias("message"),
    )
    alerts.unionByName(summary).write.mode("overwrite").parquet(f"{out_dir}/alerts")
    trades.unpersist()
    return spark.read.parquet(f"{out_dir}/alerts")


def csv_strategy_run(raw_lines: DataFrame, initial_cash: float = ALL_IN_CASH) -> DataFrame:
    """Per bar file: strict cleaning, RSI-trend signals and all-in trades.

    A file failing strict date parsing reports status ``error`` instead of
    stopping the run. Each file is its own series (key ``file_name``). One row
    per file plus a ``total`` row over the ``ok`` files.
    """
    good, failed = bf.strict_file_bars(raw_lines)
    ticker = raw_lines.select("file_name").distinct()
    files = bf.type_bar_lines(raw_lines).groupBy("file_name").agg(F.min("ticker").alias("ticker"))
    ledger = rsi_trend_strategy(capital=initial_cash).ledger(good, keys=("file_name",))
    per = mt.net_profit(ledger, initial_cash, key="file_name").filter(F.col("file_name").isNotNull())
    rows = (
        ticker.join(files, "file_name", "left")
        .join(failed.select("file_name", F.lit(True).alias("failed")), "file_name", "left")
        .join(per, "file_name", "left")
    )
    ok = F.col("failed").isNull()
    out = rows.select(
        "file_name",
        "ticker",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.coalesce("n_trades", F.lit(0))).cast("bigint").alias("n_trades"),
        F.when(ok, F.coalesce("cash_profit", F.lit(0.0))).alias("cash_profit"),
        F.when(ok, F.coalesce("marked_profit", F.lit(0.0))).alias("marked_profit"),
    )
    total = out.filter(F.col("status") == "ok").agg(
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("string").alias("ticker"),
        F.lit("total").alias("status"),
        F.coalesce(F.sum("n_trades"), F.lit(0)).cast("bigint").alias("n_trades"),
        F.coalesce(F.sum("cash_profit"), F.lit(0.0)).alias("cash_profit"),
        F.coalesce(F.sum("marked_profit"), F.lit(0.0)).alias("marked_profit"),
    )
    return out.unionByName(total)


def strategy_parameter_sweep(bars: DataFrame, params: DataFrame) -> DataFrame:
    """Backtest every parameter set on every ticker; metrics per (strategy, ticker)."""
    return sw.backtest_metrics(sw.accounts(bars, params), params)


def trade_attribution(bars: DataFrame, params: DataFrame) -> DataFrame:
    """Closed trades of every multi-factor set by the rules that opened and closed them."""
    sets = params.where(F.col("kind") == "multi_factor")
    trades = sw.closed_trades(sw.accounts(bars, sets), bars, sets)
    return trades.groupBy("strategy_id", "entry_rule", "exit_rule").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(F.col("pnl") > 0).alias("n_wins"),
        F.sum("pnl").alias("total_pnl"),
        F.avg("trade_return").alias("mean_return"),
    )


def walk_forward_selection(spark: SparkSession, bars: DataFrame, params: DataFrame, out_dir: str) -> DataFrame:
    """Choose each year's parameter set on the year before and report how it then did.

    A set's score for a year is its mean return over the tickers with bars in
    it. The scores are written below ``out_dir``, since choosing a set and
    looking up how it did both read them.
    """
    runs = sw.yearly_returns(sw.accounts(bars, params, yearly=True), params)
    runs.groupBy("year", "strategy_id").agg(
        F.round(F.avg("total_return"), 8).alias("score"), F.count(F.lit(1)).alias("n_tickers")
    ).write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    best = scores.groupBy("year").agg(
        F.max_by("strategy_id", F.struct("score", -F.col("strategy_id"))).alias("strategy_id"), F.max("score").alias("best")
    )
    chosen = best.select((F.col("year") + 1).alias("year"), "strategy_id", F.col("best").alias("train_return"))
    return chosen.join(scores, ["year", "strategy_id"]).join(best.select("year", "best"), "year").select(
        "year", "strategy_id", "train_return", F.col("score").alias("test_return"), F.col("best").alias("best_return"), "n_tickers"
    )


def macd_crossover_strategy(fraction: float = 0.5, stop: float = 0.08, capital: float = RISK_CAPITAL) -> lg.Strategy:
    """An example of a user strategy: long while MACD is above its signal line."""
    return lg.Strategy(
        name="macd_crossover",
        indicators=lambda bars, key="ticker": ind.with_macd(bars, key=key),
        enter=lambda: cmp_value("macd") > cmp_value("macd_signal"),
        leave=lambda: cmp_value("macd") < cmp_value("macd_signal"),
        size=fraction,
        capital=capital,
        stop=stop,
        reenter=False,
    )


def custom_strategy_backtest(bars: DataFrame, strategy: lg.Strategy) -> DataFrame:
    """Ledger, equity and per-ticker metrics of any user-supplied strategy."""
    state = with_equity(strategy.ledger(bars))
    metrics = mt.ledger_metrics(state, strategy.capital)
    return metrics.withColumn("strategy", F.lit(strategy.name))
