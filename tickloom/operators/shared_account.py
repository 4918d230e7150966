"""One account per parameter set that trades all tickers from the same cash.

What an account can buy depends on every trade before it, so its days must be
followed in order. Indicators and rules are Spark columns, and so is the choice of
the bars that can matter to an account: those on which it may buy, and those after
them up to the next exit. They reach one task sorted by day and stream through it;
it holds a day's bars and the open positions, never the history. Accounts run side
by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import series_window
from tickloom.operators.indicators import with_volatility
from tickloom.operators.signals import volatility_scale
from tickloom.operators.sweep import KINDS, with_flags

#: Share of the price paid as cost on either side of a trade, and the most that one position may take of the equity.
COST, LARGEST_SHARE = 0.001, 0.2
_TRADE = {"ticker": "string", "side": "string", "shares": "bigint", "price": "double", "cost": "double"}
_DAY = {
    "strategy_id": "bigint", "ts": "timestamp", "cash": "double", "equity": "double", "n_positions": "bigint",
    "n_buys": "bigint", "n_sells": "bigint", "n_underfunded": "bigint",
}
_BATCH_DAYS = 4096


def follow(days: Iterable[tuple[int, list[tuple]]], p: dict) -> Iterator[dict]:
    """The account after each day, given the day's bars by ticker: ticker, close, scale, and whether to enter and to leave."""
    cash, share = p["initial_capital"], min(LARGEST_SHARE, p["position_fraction"])
    held: dict[str, list] = {}  # shares, price paid, latest close
    for ts, bars in days:
        trades, short = [], 0
        for ticker, close, _, _, leave in bars:
            if ticker in held:
                shares, paid, _ = held[ticker]
                held[ticker][2] = close
                # A missing stop or target is NaN, which no close passes.
                if leave or close < paid * (1.0 - p["stop_loss"]) or close > paid * (1.0 + p["take_profit"]):
                    cash += shares * close * (1.0 - COST)
                    trades.append((ticker, "sell", shares, close, shares * close * COST))
                    del held[ticker]
        sold, worth = len(trades), cash + sum(shares * close for shares, _, close in held.values())
        for ticker, close, scale, enter, _ in bars:
            if enter and ticker not in held and close > 0:
                want = max(0, math.floor(worth * share * scale / (close * (1.0 + COST))))
                shares = min(want, math.trunc(cash / (close * (1.0 + COST))))
                short += shares < want
                if shares > 0:
                    cash = max(0.0, cash - shares * close * (1.0 + COST))  # rounding may leave a hair below zero
                    trades.append((ticker, "buy", shares, close, shares * close * COST))
                    held[ticker] = [shares, close, close]
        yield {
            "ts": ts, "cash": cash, "equity": cash + sum(shares * close for shares, _, close in held.values()), "n_positions": len(held),
            "n_buys": len(trades) - sold, "n_sells": sold, "n_underfunded": short, "trades": [dict(zip(_TRADE, t)) for t in trades],
        }


def bars_in_play(flagged: DataFrame, n_sets: int) -> DataFrame:
    """For each set the bars on which its account may buy or hold the ticker, given the flags of all sets."""
    earlier = series_window("ticker", "ts").rowsBetween(Window.unboundedPreceding, -1)
    live = []
    for number in range(n_sets):
        enter, leave = F.col("enter")[number], F.col("leave")[number]
        # A ticker can be held only if its last bar with a rule that held was one to enter.
        may_hold = F.last(F.when(enter | leave, enter), ignorenulls=True).over(earlier)
        live.append(F.when(enter | may_hold, F.struct(F.lit(number).alias("number"), enter.alias("enter"), leave.alias("leave"))))
    chosen = flagged.select("ts", "ticker", "close", "scale", F.array(*live).alias("sets"))
    return chosen.select("ts", "ticker", "close", "scale", F.explode(F.array_compact("sets")).alias("set")).select(
        "set.number", "ts", "ticker", "close", "scale", "set.enter", "set.leave"
    )


def shared_accounts(bars: DataFrame, params: DataFrame) -> DataFrame:
    """Every parameter set's account after each day on which any ticker has a bar, with the day's ``trades``.

    On each day positions whose exit rule holds are sold first. The equity then
    sizes the purchases, which are made in order of the tickers' names while the
    cash lasts; ``n_underfunded`` counts those it did not pay for in full. A
    missing or empty table of bars or sets gives an empty result. ``params`` is a
    table of settings, which the plan spells out.
    """
    sets = params.where(F.col("kind").isin(*KINDS)).orderBy("strategy_id").collect()
    settings = [{k: math.nan if v is None else v for k, v in p.asDict().items()} for p in sets]
    schema = ", ".join(f"{name} {kind}" for name, kind in _DAY.items())
    schema += f", trades array<struct<{', '.join(f'{name}: {kind}' for name, kind in _TRADE.items())}>>"
    if not sets:
        return bars.sparkSession.createDataFrame([], schema)
    flagged = with_flags(with_volatility(bars).withColumn("scale", volatility_scale()), sets, carry=("scale",))
    rows = bars_in_play(flagged, len(sets))
    # A row without a ticker stands for the day itself, so that days without such bars are reported too.
    days = bars.select("ts").distinct().select(F.explode(F.sequence(F.lit(0), F.lit(len(sets) - 1))).alias("number"), "ts")
    rows = rows.unionByName(days, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.timestamp("us", "UTC")
        days = pa.schema([
            ("strategy_id", pa.int64()), ("ts", kind), ("cash", pa.float64()), ("equity", pa.float64()),
            *((name, pa.int64()) for name in ("n_positions", "n_buys", "n_sells", "n_underfunded")),
            ("trades", pa.list_(pa.struct([
                ("ticker", pa.string()), ("side", pa.string()), ("shares", pa.int64()), ("price", pa.float64()), ("cost", pa.float64()),
            ]))),
        ])

        def bars_in_order() -> Iterator[tuple]:
            for batch in batches:
                moments = batch.column(1).cast(pa.int64()).to_pylist()
                yield from zip(batch.column(0).to_pylist(), moments, *(c.to_pylist() for c in batch.columns[2:]))

        done: list[dict] = []
        for number, own in groupby(bars_in_order(), itemgetter(0)):
            by_day = ((ts, [bar[2:] for bar in day if bar[2] is not None]) for ts, day in groupby(own, itemgetter(1)))
            for day in follow(by_day, settings[number]):
                done.append({"strategy_id": settings[number]["strategy_id"], **day})
                if len(done) == _BATCH_DAYS:
                    yield pa.RecordBatch.from_pylist(done, days)
                    done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, days)

    return rows.repartition("number").sortWithinPartitions("number", "ts", "ticker").mapInArrow(run, schema)
