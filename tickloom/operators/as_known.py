"""Daily signals as they could be known when each bar first arrived.

The feed revises bars and fills in missed days later, so a backtest on today's
feed may act on values that nobody had at the time. The deliveries of a ticker are
replayed in the order in which they arrived. Only where the last bars then differ
from those of the whole feed are they handed back, and Spark computes the signal
from them with the same columns as for the whole feed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null
from tickloom.operators.signals import rsi_trend_signal, simple_indicator_set
from tickloom.sources.feed import clean_feed_bars

#: Bars that the signal looks back over, the current one included.
LOOK_BACK = 50


def last_known(closes: np.ndarray, at: int, most: int = LOOK_BACK) -> np.ndarray:
    """Places of the last ``most`` closes up to ``at`` that are not missing."""
    span = 2 * most
    while True:
        start = max(0, at + 1 - span)
        found = start + np.flatnonzero(~np.isnan(closes[start : at + 1]))
        if len(found) >= most or start == 0:
            return found[-most:]
        span *= 4


def _replay(deliveries: pa.Table) -> pa.Table:
    """Every bar of a ticker with the time it was first known and, if they differed, the bars known then."""
    rows = deliveries.sort_by([("fetched_at", "ascending"), ("fetch_id", "ascending")])
    days, place = np.unique(rows["ts"].cast(pa.int64()).to_numpy(), return_inverse=True)
    arrived, close = rows["fetched_at"].cast(pa.int64()).to_numpy(), rows["close"].to_numpy()
    known_at = np.full(len(days), np.iinfo(np.int64).max)
    np.minimum.at(known_at, place, arrived)
    final, now = np.full(len(days), np.nan), np.full(len(days), np.nan)
    final[place] = close  # the latest delivery of a bar is assigned last
    changed, frames, applied = np.zeros(len(days), bool), [None] * len(days), 0
    for day in np.argsort(known_at, kind="stable"):
        upto = int(np.searchsorted(arrived, known_at[day], side="right"))
        now[place[applied:upto]] = close[applied:upto]
        applied = upto
        then, finally_ = last_known(now, day), last_known(final, day)
        same_bar = np.isnan(now[day]) == np.isnan(final[day])
        if not (same_bar and np.array_equal(then, finally_) and np.array_equal(now[then], final[then])):
            changed[day] = True
            frames[day] = now[then].tolist() if not np.isnan(now[day]) else None
    moment = rows.schema.field("ts").type
    return pa.table({
        "ticker": pa.repeat(rows["ticker"][0], len(days)),
        "as_of": pa.array(days).cast(moment),
        "known_at": pa.array(known_at).cast(rows.schema.field("fetched_at").type),
        "changed": changed,
        "closes": pa.array(frames, pa.list_(pa.float64())),
    })


def signals_as_known(feed: DataFrame) -> DataFrame:
    """Close and signal of every bar when it first arrived and in the whole feed.

    Returns ``ticker``, ``ts``, ``known_at``, ``live_close``, ``live_signal``,
    ``final_close``, ``final_signal`` and ``status``: 'vanished' for a signal that
    later deliveries took away, 'appeared' for one that only they brought about,
    else 'same'. A pair is null where the feed in question has no usable bar.
    """
    usable = F.when(F.col("volume").isNotNull(), nan_to_null("close"))
    deliveries = feed.select("ticker", "ts", "fetched_at", "fetch_id", F.coalesce(usable, F.lit(float("nan"))).alias("close"))
    replayed = deliveries.groupBy("ticker").applyInArrow(
        _replay, "ticker string, as_of timestamp, known_at timestamp, changed boolean, closes array<double>"
    )
    bar = ["ticker", "as_of", "known_at", "changed"]
    series = replayed.select(*bar, F.size("closes").alias("n"), F.posexplode_outer("closes").alias("ts", "close"))
    known = rsi_trend_signal(simple_indicator_set(series, key=[*bar, "n"])).where("ts is null or ts = n - 1")
    final = rsi_trend_signal(simple_indicator_set(clean_feed_bars(feed)))
    both = known.select(*bar, "close", "signal").join(
        final.select("ticker", F.col("ts").alias("as_of"), F.col("close").alias("final_close"), F.col("signal").alias("final_signal")),
        ["ticker", "as_of"],
        "left",
    )
    live_close = F.when(F.col("changed"), F.col("close")).otherwise(F.col("final_close"))
    live_signal = F.when(~F.col("changed"), F.col("final_signal")).when(F.col("close").isNotNull(), F.col("signal"))
    before, after = F.coalesce("live_signal", F.lit(0)) == 1, F.coalesce("final_signal", F.lit(0)) == 1
    named = both.withColumns({"live_close": live_close, "live_signal": live_signal})
    return named.select(
        "ticker", F.col("as_of").alias("ts"), "known_at", "live_close", "live_signal", "final_close", "final_signal",
        F.when(before & ~after, "vanished").when(after & ~before, "appeared").otherwise("same").alias("status"),
    )
