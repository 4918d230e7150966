"""Named studies of markets and strategies, each ``(spark, root) -> DataFrame``.

They read the same folder of landed tables as the jobs in
``tickloom.plans.queries`` and answer questions about them: who leads, what moves
together, what a strategy's results are worth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models import yearly
from tickloom.operators import as_known, bursts, groups, market, patterns, portfolio, price_profile, regimes, shared_account, sweep, venues
from tickloom.operators.indicators import with_returns
from tickloom.operators.ledger import round_trips, trades
from tickloom.plans.queries import feed_bars, return_correlations
from tickloom.plans.strategies import all_in_ledger, risk_managed_ledger
from tickloom.session import read_table, scratch_path


def venue_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every trade against the last earlier one on another venue, to see which venues lead."""
    return venues.venue_price_gaps(read_table(spark, root, "trade_prints"))


def rolling_market_beta(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each ticker moves with the market, day by day, over its trailing year."""
    return market.rolling_beta(feed_bars(spark, root))


def _portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    accounts = sweep.accounts(feed_bars(spark, root), read_table(spark, root, "strategy_params"))
    return portfolio.daily_returns(accounts)


def benchmark_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every parameter set's portfolio against holding the market."""
    returns = with_returns(feed_bars(spark, root), periods=(1,))
    return portfolio.benchmark_comparison(_portfolio_returns(spark, root), market.market_returns(returns))


def sharpe_confidence(spark: SparkSession, root: str) -> DataFrame:
    """A 95% confidence range for the Sharpe ratio of every parameter set's portfolio, to tell skill from luck."""
    return portfolio.sharpe_confidence(_portfolio_returns(spark, root), feed_bars(spark, root).select("ts"))


def volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Calm and stormy regimes in the history of every ticker."""
    return regimes.volatility_regimes(with_returns(feed_bars(spark, root), periods=(1,)))


def chart_analogues(spark: SparkSession, root: str) -> DataFrame:
    """Past chart stretches that look like the last 50 bars of each watch-list ticker, and what followed them."""
    return patterns.chart_analogues(feed_bars(spark, root), read_table(spark, root, "instruments").where("in_universe"))


def breakout_retests(spark: SparkSession, root: str) -> DataFrame:
    """Breakouts that pulled back, held the old high and broke out again, and what followed."""
    return patterns.breakout_retests(feed_bars(spark, root))


def correlation_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which watch-list tickers move together, so that positions can be spread over groups."""
    return groups.correlation_groups(return_correlations(spark, root))


def volume_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """At which prices volume traded, by day, week and month, from stored daily summaries."""
    path = scratch_path(spark, "price-summaries")
    price_profile.store_summaries(read_table(spark, root, "trade_prints"), path)
    return price_profile.volume_price_profile(spark.read.parquet(path))


def trading_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of trading in each ticker and how its price moved in them, to see where orders were split up or news broke."""
    return bursts.trading_bursts(read_table(spark, root, "trade_prints"))


def capital_in_use(spark: SparkSession, root: str) -> DataFrame:
    """How many positions each built-in strategy holds at once and the capital they tie up, to size the account."""
    bars = feed_bars(spark, root)
    ledgers = {"multi_factor": risk_managed_ledger(bars), "rsi_trend": all_in_ledger(bars)}
    trips = [round_trips(trades(ledger)).withColumn("strategy", F.lit(name)) for name, ledger in ledgers.items()]
    return portfolio.capital_in_use(trips[0].unionByName(trips[1]), ["strategy"])


def signals_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each day's signal from the deliveries that had arrived by then, to show which ones nobody could have acted on."""
    return as_known.signals_as_known(read_table(spark, root, "daily_bars"))


def shared_account_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every parameter set as one account over all tickers, day by day; its trades are written as a ledger beside it."""
    days, ledger = scratch_path(spark, "shared-accounts"), scratch_path(spark, "shared-account-trades")
    shared_account.shared_accounts(feed_bars(spark, root), read_table(spark, root, "strategy_params")).write.parquet(days)
    accounts = spark.read.parquet(days)
    accounts.select("strategy_id", "ts", F.inline("trades")).write.parquet(ledger)
    return accounts.drop("trades")


def model_driven_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Trading on the direction model's predictions, refitted each year on what was known before it."""
    return yearly.model_driven_backtest(feed_bars(spark, root), scratch_path(spark, "yearly-rows"))
