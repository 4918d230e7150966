"""Long-only trade ledgers: signals in, per-bar positions, trades and equity out.

A ledger is sequential within a ticker (exits depend on the entry price and
share counts on truncated cash) and independent across tickers. Everything
stateless is evaluated first as Spark columns; the keyed scan receives only
``ts``, ``close``, an entry flag, a stateless exit flag, the size fraction
and the per-group constants, and walks one series of daily bars in order.
The scan runs as ``groupBy(keys).applyInArrow`` on the exchange the
indicator windows already made, so it adds no shuffle. A group is one
ticker's bars for one strategy: one row per trading day, bounded by the
calendar rather than by the size of the data.

The scan emits one row per bar (state after the bar's actions), with the
equity, its one-bar return and drawdown from the running peak, which need
the same time order. Trades, equity curves and metrics are all projections
or plain aggregates of that one table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.functions.columns import is_true, series_window

SCAN_INPUT = ["ts", "close", "enter", "leave", "size", "capital", "stop", "take", "reenter"]

STATE_FIELDS = [
    StructField("ts", TimestampType()),
    StructField("close", DoubleType()),
    StructField("cash", DoubleType()),
    StructField("position", LongType()),
    StructField("entry_price", DoubleType()),
    StructField("sell_shares", LongType()),
    StructField("sell_pnl", DoubleType()),
    StructField("sell_seq", IntegerType()),
    StructField("buy_shares", LongType()),
    StructField("buy_seq", IntegerType()),
    StructField("capital", DoubleType()),
    StructField("equity", DoubleType()),
    StructField("ret", DoubleType()),
    StructField("drawdown", DoubleType()),
]

def _next_true(flags: np.ndarray) -> np.ndarray:
    """For each row, the first row at or after it where ``flags`` holds (n if none)."""
    n = len(flags)
    idx = np.where(flags, np.arange(n), n)
    return np.minimum.accumulate(idx[::-1])[::-1] if n else idx


def walk(ts, close, enter, leave, size, capital, stop, take, reenter) -> dict:
    """Walk one series in time order; state is (cash, shares, entry price).

    Inputs are NumPy arrays sorted by time plus the group's constants. The
    walk jumps from action to action: the next possible entry and the next
    stateless exit are looked up in precomputed arrays, and only the bars of
    a holding period are scanned for the stop and the target, so the work is
    linear in the bars plus a constant per trade. Returns NumPy arrays; the
    per-action ones come with a mask of bars without that action.
    """
    n = len(close)
    enter = enter & (close > 0)
    low = None if stop is None or math.isnan(stop) else 1.0 - float(stop)
    high = None if take is None or math.isnan(take) else 1.0 + float(take)
    next_enter, next_leave = _next_true(enter), _next_true(leave)
    sell_sh = np.zeros(n, dtype=np.int64)
    sell_pnl = np.zeros(n)
    sell_seq = np.zeros(n, dtype=np.int32)
    buy_sh = np.zeros(n, dtype=np.int64)
    buy_seq = np.zeros(n, dtype=np.int32)
    sold_at = np.zeros(n, dtype=bool)
    bought_at = np.zeros(n, dtype=bool)
    marks = []  # (bar, cash, shares, entry) after the bar's actions
    cash, shares, entry, seq, pos = capital, 0, 0.0, 0, 0
    while pos < n:
        if shares == 0:
            j = int(next_enter[pos])
            if j >= n:
                break
            qty = math.floor(cash * size[j] / close[j])
            if qty <= 0:
                pos = j + 1
                continue
            seq += 1
            bought_at[j], buy_sh[j], buy_seq[j] = True, qty, seq
            cash -= qty * close[j]
            shares, entry = qty, float(close[j])
            marks.append((j, cash, shares, entry))
            pos = j + 1
        else:
            last = int(next_leave[pos])
            exit_at = last if last < n else None
            if low is not None or high is not None:
                seg = close[pos : min(last, n - 1) + 1]
                hit = np.zeros(len(seg), dtype=bool)
                if low is not None:
                    hit |= seg < entry * low
                if high is not None:
                    hit |= seg > entry * high
                found = np.flatnonzero(hit)
                if len(found):
                    exit_at = pos + int(found[0])
            if exit_at is None:
                break
            j = exit_at
            seq += 1
            sold_at[j], sell_sh[j], sell_pnl[j], sell_seq[j] = True, shares, shares * (float(close[j]) - entry), seq
            cash += shares * close[j]
            shares = 0
            marks.append((j, cash, shares, entry))
            pos = j if reenter else j + 1

    cash_out = np.full(n, capital)
    pos_out = np.zeros(n, dtype=np.int64)
    entry_out = np.zeros(n)
    holding = np.zeros(n, dtype=bool)
    if marks:
        at = np.full(n, -1)
        at[[m[0] for m in marks]] = np.arange(len(marks))
        last_mark = np.maximum.accumulate(at)
        has = last_mark >= 0
        idx = last_mark[has]
        cash_out[has] = np.array([m[1] for m in marks])[idx]
        pos_out[has] = np.array([m[2] for m in marks], dtype=np.int64)[idx]
        entry_out[has] = np.array([m[3] for m in marks])[idx]
        holding = pos_out > 0
    return {
        "cash": cash_out,
        "position": pos_out,
        "entry_price": (entry_out, ~holding),
        "sell_shares": (sell_sh, ~sold_at),
        "sell_pnl": (sell_pnl, ~sold_at),
        "sell_seq": (sell_seq, ~sold_at),
        "buy_shares": (buy_sh, ~bought_at),
        "buy_seq": (buy_seq, ~bought_at),
    }


def equity_path(state: dict, close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equity of a walked series, its one-bar return and its drawdown from the running peak (NaN: undefined)."""
    equity = state["cash"] + state["position"] * close
    prev = np.concatenate([[np.nan], equity[:-1]])
    ret = np.divide(equity, prev, out=np.full(len(close), np.nan), where=(prev != 0) & ~np.isnan(prev)) - 1.0
    peak = np.maximum.accumulate(equity)
    return equity, ret, np.divide(equity - peak, peak, out=np.full(len(close), np.nan), where=peak != 0)


def _scan_table(table: pa.Table, keys: list[str]) -> pa.Table:
    """One group as an Arrow table in, its per-bar ledger state out."""
    n = table.num_rows
    if n == 0:
        return pa.table({})
    order = pc.sort_indices(table, sort_keys=[("ts", "ascending")])
    t = table.take(order)

    def col(name, dtype):
        return t.column(name).to_numpy(zero_copy_only=False).astype(dtype)

    def const(name):
        v = t.column(name)[0].as_py()
        return float("nan") if v is None else v

    close = col("close", float)
    state = walk(
        col("ts", "datetime64[us]"), close, col("enter", bool), col("leave", bool), col("size", float),
        float(const("capital")), const("stop"), const("take"), bool(const("reenter")),
    )
    out = {k: t.column(k) for k in keys}
    out["ts"] = t.column("ts")
    out["close"] = pa.array(close, pa.float64())
    out["cash"] = pa.array(state["cash"], pa.float64())
    out["position"] = pa.array(state["position"], pa.int64())
    types = {"entry_price": pa.float64(), "sell_shares": pa.int64(), "sell_pnl": pa.float64(),
             "sell_seq": pa.int32(), "buy_shares": pa.int64(), "buy_seq": pa.int32()}
    for name, typ in types.items():
        values, mask = state[name]
        out[name] = pa.array(values, typ, mask=mask)
    out["capital"] = pa.array(np.full(n, float(const("capital"))), pa.float64())
    equity, ret, drawdown = equity_path(state, close)
    out["equity"] = pa.array(equity, pa.float64())
    out["ret"] = pa.array(ret, pa.float64(), mask=np.isnan(ret))
    out["drawdown"] = pa.array(drawdown, pa.float64(), mask=np.isnan(drawdown))
    return pa.table(out)


def run_ledger(signals: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Per-bar ledger state for each group of ``keys``.

    ``signals`` needs the columns of :data:`SCAN_INPUT` (see
    :func:`ledger_input`). Output: the keys, then ``ts, close, cash,
    position, entry_price`` and the bar's SELL and BUY, if any. Groups go to
    the scan as Arrow tables, so no pandas frame is built per group.
    """
    keys = list(keys)
    key_fields = [f for f in signals.schema.fields if f.name in keys]
    schema = StructType(key_fields + STATE_FIELDS)

    def scan(table: pa.Table) -> pa.Table:
        return _scan_table(table, keys)

    return signals.select(*keys, *SCAN_INPUT).groupBy(*keys).applyInArrow(scan, schema)


def ledger_input(
    df: DataFrame,
    enter: Column,
    leave: Column,
    size: Column | float = 1.0,
    capital: Column | float = 100_000.0,
    stop: Column | float | None = None,
    take: Column | float | None = None,
    reenter: bool | Column = False,
) -> DataFrame:
    """Attach the scan's inputs: flags evaluated in Spark, constants as columns."""

    def lit(v, dtype):
        return (v if isinstance(v, Column) else F.lit(v)).cast(dtype)

    return df.select(
        "*",
        is_true(enter).alias("enter"),
        is_true(leave).alias("leave"),
        lit(size, "double").alias("size"),
        lit(capital, "double").alias("capital"),
        lit(stop, "double").alias("stop"),
        lit(take, "double").alias("take"),
        lit(reenter, "boolean").alias("reenter"),
    )


def trades(ledger: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """One row per action: ``seq, ts, action, price, shares, pnl`` (pnl NULL on BUY).

    A bar can hold a SELL and a BUY; both come from one pass over the ledger.
    """

    def action(side: str, pnl: Column) -> Column:
        return F.struct(
            F.col(f"{side}_seq").alias("seq"),
            F.lit(side.upper()).alias("action"),
            F.col(f"{side}_shares").alias("shares"),
            pnl.cast("double").alias("pnl"),
        )

    both = F.array(action("sell", F.col("sell_pnl")), action("buy", F.lit(None)))
    acted = ledger.filter(F.col("sell_shares").isNotNull() | F.col("buy_shares").isNotNull())
    rows = acted.select(*keys, "ts", F.col("close").alias("price"), F.inline(both))
    return rows.filter(F.col("shares").isNotNull()).select(*keys, "seq", "ts", "action", "price", "shares", "pnl")


def round_trips(trade_rows: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Pair each BUY with the next action (its SELL), leaving the last one open."""
    keys = list(keys)
    w = series_window(keys, "seq")
    nxt = trade_rows.select(
        "*",
        F.lead("action", 1).over(w).alias("next_action"),
        F.lead("ts", 1).over(w).alias("next_ts"),
        F.lead("price", 1).over(w).alias("next_price"),
    ).filter(F.col("action") == "BUY")
    closed = F.col("next_action") == "SELL"
    out = nxt.select(
        *keys,
        F.lit("long").alias("side"),
        F.col("ts").alias("entry_ts"),
        F.when(closed, F.col("next_ts")).alias("exit_ts"),
        F.col("price").alias("entry_price"),
        F.when(closed, F.col("next_price")).alias("exit_price"),
        F.col("shares").alias("quantity"),
    )
    return with_trade_pnl(out)


def with_trade_pnl(round_trip_rows: DataFrame) -> DataFrame:
    """Long: (exit - entry) * qty; any other side: (entry - exit) * qty; NULL while open."""
    side_long = F.col("side") == "long"
    gain = F.when(side_long, F.col("exit_price") - F.col("entry_price")).otherwise(
        F.col("entry_price") - F.col("exit_price")
    )
    return round_trip_rows.withColumn(
        "pnl", F.when(F.col("exit_ts").isNotNull(), gain * F.col("quantity"))
    ).withColumn("is_open", F.col("exit_ts").isNull())


def mark_to_market(ledger: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Positions open after each series' last bar, valued at its close."""
    last = ledger.groupBy(*keys).agg(F.max_by(F.struct("position", "entry_price", "close"), "ts").alias("last"))
    held = last.select(
        *keys,
        F.col("last.position").alias("quantity"),
        F.col("last.entry_price").alias("avg_price"),
        F.col("last.close").alias("price"),
    ).filter(F.col("quantity") > 0)
    return held.select(
        "*",
        (F.col("quantity") * F.col("price")).alias("market_value"),
        ((F.col("price") - F.col("avg_price")) * F.col("quantity")).alias("unrealized_pnl"),
    )


@dataclass
class Strategy:
    """A user strategy: indicator columns, then entry, exit and sizing rules.

    ``indicators(bars, key)`` adds columns to a bar table whose series are
    keyed by ``key``; ``enter`` and ``leave`` are
    boolean columns over them (NULL counts as false); ``size`` is the share
    of cash spent per entry. ``stop`` and ``take`` are optional fractions of
    the entry price; ``reenter`` allows a new entry on the bar of an exit.
    """

    name: str
    indicators: Callable[..., DataFrame]
    enter: Callable[[], Column]
    leave: Callable[[], Column]
    size: float | Callable[[], Column] = 1.0
    capital: float = 100_000.0
    stop: float | None = None
    take: float | None = None
    reenter: bool = False

    def ledger(self, bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
        keys = list(keys)
        df = self.indicators(bars, keys[0] if len(keys) == 1 else keys)
        size = self.size() if callable(self.size) else self.size
        staged = ledger_input(df, self.enter(), self.leave(), size, self.capital, self.stop, self.take, self.reenter)
        return run_ledger(staged, keys)
