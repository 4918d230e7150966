"""Named jobs over a folder of landed tables, each ``(spark, root) -> DataFrame``.

``root`` holds one parquet table per name (``daily_bars``, ``bar_files``,
``trade_prints``, ``trade_log``, ``instruments``, ``strategy_params``).
Every job reads whole tables and returns a lazy DataFrame; jobs that also
write tables put them below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tickloom.models import features as fx
from tickloom.models import scoring as sg
from tickloom.operators import indicators as ind
from tickloom.operators import ledger as lg
from tickloom.operators import metrics as mt
from tickloom.operators import resample as rs
from tickloom.operators.correlations import pair_correlations
from tickloom.operators.signals import (
    multi_factor_indicator_set,
    multi_factor_signal,
    position_size,
    rsi_trend_signal,
    simple_indicator_set,
)
from tickloom.operators.value_at_risk import value_at_risk
from tickloom.plans.strategies import (
    ALL_IN_CASH,
    EQUITY_COLUMNS,
    RISK_CAPITAL,
    all_in_ledger,
    risk_managed_ledger,
    with_equity,
)
from tickloom.plans import jobs
from tickloom.session import lasting_path, read_table, scratch_path
from tickloom.sources import feed as fd
from tickloom.sources import prints as pr


# --- bars -----------------------------------------------------------------

def feed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars from the provider feed (latest delivery per day)."""
    return fd.bar_ingest(read_table(spark, root, "daily_bars"))


def select_universe_window(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list bars over the six months ending at the latest feed day, complete bars only."""
    return fd.select_universe_window(read_table(spark, root, "daily_bars"), read_table(spark, root, "instruments"))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The last clean bar of each ticker."""
    return fd.latest_bar(feed_bars(spark, root))


# --- indicators -----------------------------------------------------------

def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """One- and five-bar simple returns of the close per ticker."""
    return ind.with_returns(feed_bars(spark, root)).select("ticker", "ts", "return_1d", "return_5d")


def simple_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar simple moving averages of the close."""
    df = ind.with_sma(ind.with_sma(feed_bars(spark, root), 20), 50)
    return df.select("ticker", "ts", "sma_20", "sma_50")


def exponential_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """12- and 26-bar exponential moving averages seeded with the first close."""
    df = ind.with_ema(ind.with_ema(feed_bars(spark, root), 12), 26)
    return df.select("ticker", "ts", "ema_12", "ema_26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and its 9-bar signal line."""
    return ind.with_macd(feed_bars(spark, root)).select("ticker", "ts", "macd", "macd_signal")


def rsi_simple(spark: SparkSession, root: str) -> DataFrame:
    """14-bar RSI from plain rolling means of gains and losses."""
    return ind.with_rsi_simple(feed_bars(spark, root)).select("ticker", "ts", "rsi")


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    """14-bar RSI with Wilder-smoothed gains and losses."""
    return ind.with_rsi_wilder(feed_bars(spark, root)).select("ticker", "ts", "rsi")


def average_true_range(spark: SparkSession, root: str) -> DataFrame:
    """14-bar average true range with Wilder smoothing."""
    return ind.with_atr(feed_bars(spark, root)).select("ticker", "ts", "atr")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands at two population deviations and their width over the close."""
    return ind.with_bollinger(feed_bars(spark, root)).select("ticker", "ts", "bb_upper", "bb_lower", "bb_width")


def rolling_vwap(spark: SparkSession, root: str) -> DataFrame:
    """20-bar rolling volume-weighted typical price, no daily reset."""
    return ind.with_vwap(feed_bars(spark, root)).select("ticker", "ts", "vwap")


def on_balance_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running on-balance volume."""
    return ind.with_obv(feed_bars(spark, root)).select("ticker", "ts", F.col("obv").cast("bigint"))


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Volume over its 20-bar mean, current bar included."""
    return ind.with_volume_ratio(feed_bars(spark, root)).select("ticker", "ts", "vol_ratio")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised 20-bar sample deviation of one-bar returns."""
    return ind.with_volatility(feed_bars(spark, root)).select("ticker", "ts", "volatility")


def compound_returns(spark: SparkSession, root: str) -> DataFrame:
    """Running compounded growth of one-bar returns and its drawdown."""
    df = ind.compound_returns(ind.with_returns(feed_bars(spark, root), periods=(1,)))
    return df.select("ticker", "ts", "growth", "drawdown")


def simple_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The simple strategy's indicators: simple RSI and the 20- and 50-bar averages."""
    return simple_indicator_set(feed_bars(spark, root))


def multi_factor_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The multi-factor strategy's indicators: Wilder RSI, averages, ATR, bands, VWAP, volatility."""
    return multi_factor_indicator_set(feed_bars(spark, root))


# --- signals --------------------------------------------------------------

def rsi_trend_signals(spark: SparkSession, root: str) -> DataFrame:
    """RSI-trend signal on every bar: oversold in an uptrend of the averages."""
    return rsi_trend_signal(simple_indicator_set(feed_bars(spark, root)))


def oversold_uptrend_days(spark: SparkSession, root: str) -> DataFrame:
    """Days each ticker was oversold on simple RSI while in an uptrend."""
    sig = rsi_trend_signals(spark, root)
    return sig.filter(F.col("signal") == 1).select("ticker", "ts", "close", "rsi", "sma_20", "sma_50")


MULTI_FACTOR_SIGNAL_COLUMNS = [
    "ticker", "ts", "close", "rsi", "sma_20", "sma_50", "bb_upper", "bb_lower", "vwap", "volatility", "signal",
]


def multi_factor_signals(spark: SparkSession, root: str) -> DataFrame:
    """Long, short or no signal from RSI or band breaks, trend and close against VWAP."""
    sig = multi_factor_signal(multi_factor_indicator_set(feed_bars(spark, root)))
    return sig.select(*MULTI_FACTOR_SIGNAL_COLUMNS)


def position_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Volatility-scaled share count for every multi-factor signal bar."""
    sig = multi_factor_signal(multi_factor_indicator_set(feed_bars(spark, root)))
    return position_size(sig).select("ticker", "ts", "signal", "close", "volatility", "shares")


def latest_signal_screen(spark: SparkSession, root: str, portfolio_value: float = 1_000_000.0) -> DataFrame:
    """Every watch-list ticker's latest multi-factor signal and position size.

    The indicators need each ticker's history, so they run over all bars and
    the latest bar is taken afterwards; the instrument master is joined last.
    """
    sig = position_size(multi_factor_signal(multi_factor_indicator_set(feed_bars(spark, root))), portfolio_value)
    last = fd.latest_bar(sig.select("ticker", "ts", "close", "rsi", "sma_20", "sma_50", "vwap", "signal", "shares"))
    inst = read_table(spark, root, "instruments").select("ticker", "in_universe", "delisted_on")
    listed = last.join(inst, "ticker").filter(
        F.col("in_universe") & (F.col("delisted_on").isNull() | (F.col("delisted_on").cast("timestamp") > F.col("ts")))
    )
    return listed.select("ticker", "ts", "close", "rsi", "sma_20", "sma_50", "vwap", "signal", "shares")


# --- ledgers --------------------------------------------------------------

TRADE_OUTPUT = ["ticker", "seq", "ts", "action", "price", "shares", "pnl"]


def all_in_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade ledger of the simple all-in strategy."""
    return lg.trades(all_in_ledger(feed_bars(spark, root))).select(*TRADE_OUTPUT)


def risk_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar ledger state of the risk-managed multi-factor strategy."""
    return risk_managed_ledger(feed_bars(spark, root))


def risk_managed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade ledger of the risk-managed multi-factor strategy."""
    return lg.trades(risk_ledger(spark, root)).select(*TRADE_OUTPUT)


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cash, position, equity and one-bar equity return per ticker and bar."""
    return with_equity(risk_ledger(spark, root)).select(*EQUITY_COLUMNS)


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    """Equity drawdown from its running peak; the ledger scan computes it in time order."""
    return with_equity(risk_ledger(spark, root)).select("ticker", "ts", "equity", "drawdown")


def _both_ledgers(spark: SparkSession, root: str) -> DataFrame:
    bars = feed_bars(spark, root)
    multi_factor = with_equity(risk_managed_ledger(bars)).withColumn("strategy", F.lit("multi_factor"))
    return multi_factor.unionByName(with_equity(all_in_ledger(bars)).withColumn("strategy", F.lit("rsi_trend")))


def drawdown_duration(spark: SparkSession, root: str) -> DataFrame:
    """The longest time under water of each ticker's equity, for both strategies."""
    return mt.longest_drawdown(_both_ledgers(spark, root), ["strategy", "ticker"])


def sortino_profit_factor(spark: SparkSession, root: str) -> DataFrame:
    """Sortino ratio and profit factor of each ticker, for both strategies."""
    return mt.downside_metrics(_both_ledgers(spark, root), ["strategy", "ticker"])


ROUND_TRIP_COLUMNS = [
    "ticker", "side", "entry_ts", "exit_ts", "entry_price", "exit_price", "quantity", "pnl", "is_open",
]


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each buy paired with its sell, with profit; the last one open if unsold."""
    return lg.round_trips(lg.trades(risk_ledger(spark, root))).select(*ROUND_TRIP_COLUMNS)


def mark_to_market(spark: SparkSession, root: str) -> DataFrame:
    """Open positions valued at each ticker's latest close."""
    return lg.mark_to_market(risk_ledger(spark, root))


def backtest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker return, Sharpe ratio, drawdown, win rate, sells and final value."""
    return mt.ledger_metrics(with_equity(risk_ledger(spark, root)), RISK_CAPITAL)


def equity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker performance with annualised return and Sharpe on it."""
    return mt.equity_metrics(with_equity(risk_ledger(spark, root)), RISK_CAPITAL)


def return_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return-series statistics per ticker of the equity returns."""
    return mt.return_metrics(with_equity(risk_ledger(spark, root)))


def pooled_return_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return statistics over all tickers' equity returns laid end to end in ticker order."""
    return mt.pooled_return_metrics(with_equity(risk_ledger(spark, root)))


def portfolio_return_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return statistics of the portfolio: all tickers' equity summed by day."""
    return mt.portfolio_return_metrics(with_equity(risk_ledger(spark, root)), RISK_CAPITAL)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total final value, amount invested and return across tickers."""
    return mt.portfolio_summary(backtest_metrics(spark, root), RISK_CAPITAL)


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Printable report lines per ticker and metric."""
    return mt.performance_report(return_metrics(spark, root))


def portfolio_report(spark: SparkSession, root: str) -> DataFrame:
    """The printable report of the pooled returns and of the daily portfolio."""
    path = scratch_path(spark, "equity")
    with_equity(risk_ledger(spark, root)).write.parquet(path)
    equity = spark.read.parquet(path)
    pages = [("pooled", mt.pooled_return_metrics(equity)), ("daily", mt.portfolio_return_metrics(equity, RISK_CAPITAL))]
    pooled, daily = (mt.report_page(metrics).select(F.lit(basis).alias("basis"), "line_no", "text") for basis, metrics in pages)
    return pooled.unionByName(daily)


def portfolio_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each day's value at risk of the all-in strategy's whole book, checked against the next day."""
    path = scratch_path(spark, "holdings")
    value = (F.col("position") * F.col("close")).alias("value")
    state = ind.with_returns(all_in_ledger(feed_bars(spark, root)), periods=(1,))
    state.select("ticker", "ts", value, "return_1d").write.parquet(path)
    return value_at_risk(spark.read.parquet(path))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily returns of every two watch-list tickers move together."""
    watched = read_table(spark, root, "instruments").where("in_universe").select("ticker")
    returns = ind.with_returns(feed_bars(spark, root), periods=(1,)).join(watched, "ticker", "left_semi")
    return pair_correlations(returns, "return_1d")


def net_profit(spark: SparkSession, root: str) -> DataFrame:
    """Cash and marked-to-market profit of the all-in strategy per ticker, plus a total."""
    return mt.net_profit(all_in_ledger(feed_bars(spark, root)), ALL_IN_CASH)


# --- feed landing and checks ------------------------------------------------

def bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed as a ticker-partitioned bar table and read it back."""
    out = scratch_path(spark, "bars")
    fd.write_bars(feed_bars(spark, root), out)
    return fd.read_bars(spark, out)


def bar_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker feed statistics, with bad latest deliveries written to a quarantine table."""
    return fd.bar_feed_quality(read_table(spark, root, "daily_bars"), quarantine_path=scratch_path(spark, "quarantine"))


def resample_daily_bars(spark: SparkSession, root: str, period: str = "week") -> DataFrame:
    """Weekly (or monthly) bars from clean daily bars."""
    return rs.resample_bars(feed_bars(spark, root), period)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st to 99th percentiles of each ticker's one-bar returns."""
    return rs.return_quantiles(ind.with_returns(feed_bars(spark, root), periods=(1,)))


# --- prints -------------------------------------------------------------------

def clean_prints(spark: SparkSession, root: str) -> DataFrame:
    """Valid trade prints: one per print_id, cancelled and non-positive ones left out."""
    return pr.clean_prints(read_table(spark, root, "trade_prints"))


def resample_prints_to_bars(spark: SparkSession, root: str, interval: str = "1m") -> DataFrame:
    """OHLCV bars with count and VWAP from trade prints at a chosen interval."""
    return pr.prints_to_bars(clean_prints(spark, root), interval)


def bars_from_prints_check(spark: SparkSession, root: str) -> DataFrame:
    """Feed bars reconciled with daily bars built from prints on the days prints cover."""
    return rs.reconcile_bars(feed_bars(spark, root), pr.prints_to_bars(clean_prints(spark, root), "1d"))


# --- trade log ----------------------------------------------------------------


# --- composed jobs ------------------------------------------------------------

def multi_factor_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The main backtest: ledger, equity, metrics and summary tables written, metrics returned."""
    return jobs.multi_factor_backtest(spark, read_table(spark, root, "daily_bars"), scratch_path(spark, "backtest"))


def signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for tickers whose latest bar carries an RSI-trend buy signal."""
    return jobs.signal_alerts(rsi_trend_signals(spark, root))


def csv_strategy_run(spark: SparkSession, root: str) -> DataFrame:
    """Per raw bar file: strict cleaning, RSI-trend trades, cash and marked profit, and a total."""
    return jobs.csv_strategy_run(read_table(spark, root, "bar_files"))


def strategy_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Backtest metrics of every strategy parameter set on every ticker."""
    return jobs.strategy_parameter_sweep(feed_bars(spark, root), read_table(spark, root, "strategy_params"))


def trade_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every multi-factor parameter set by the rules that opened and closed its trades."""
    return jobs.trade_attribution(feed_bars(spark, root), read_table(spark, root, "strategy_params"))


def walk_forward_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each year's parameter set, chosen on the year before, and how it then performed."""
    params = read_table(spark, root, "strategy_params")
    return jobs.walk_forward_selection(spark, feed_bars(spark, root), params, scratch_path(spark, "walk-forward"))


def custom_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of a user strategy (a MACD crossover example) through the shared ledger."""
    return jobs.custom_strategy_backtest(feed_bars(spark, root), jobs.macd_crossover_strategy())


# --- direction model ----------------------------------------------------------

def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    """The 17 indicator features of the direction model on every bar."""
    return fx.engineer_features(feed_bars(spark, root)).select("ticker", "ts", *fx.FEATURES)


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    """Next-bar direction label: 1 when the next close is higher, NULL on the last bar."""
    return fx.with_direction_label(feed_bars(spark, root)).select("ticker", "ts", "close", "label")


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Complete feature rows with their label, all tickers stacked, written once for repeated fits."""
    path = scratch_path(spark, "training-set")
    fx.training_set(feed_bars(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, date range and class balance of the training set."""
    return fx.dataset_profile(training_set(spark, root))


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    return fx.time_split(training_set(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows split at the 80% point in time, never inside a timestamp."""
    return _split_rows(spark, root).select("ticker", "ts", "split")


def symbol_order_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows split at the 80% position in ticker order, to compare with models split this way."""
    return fx.symbol_order_split(training_set(spark, root)).select("ticker", "ts", "split")


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding validation folds over the training rows."""
    train = _split_rows(spark, root).filter(F.col("split") == "train")
    return fx.time_series_folds(train).select("ticker", "ts", "test_fold")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Features centred and scaled by training-row statistics."""
    rows = _split_rows(spark, root)
    stats = fx.scaling_stats(rows.filter(F.col("split") == "train"))
    return fx.standardize(rows, stats).select("ticker", "ts", "split", *fx.FEATURES)


def select_features_anova(spark: SparkSession, root: str) -> DataFrame:
    """The 15 features with the highest ANOVA F score on training rows."""
    rows = _split_rows(spark, root)
    return fx.select_features(fx.anova_f_scores(rows.filter(F.col("split") == "train")))


# Final models per application and state of the feed: the model queries of one session
# share a training run until the feed's files change. It fits a model once, when a query needs it.
_RUNS: dict = {}


def _feed_state(spark: SparkSession, root: str) -> int | None:
    """A fingerprint of the feed's files, their sizes and modification times."""
    fields = [F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")]
    files = spark.read.parquet(f"{root.rstrip('/')}/daily_bars.parquet").select(F.xxhash64(*fields).alias("file"))
    return files.distinct().agg(F.bit_xor("file")).first()[0]
