"""Training data of the next-bar direction model: features, labels, splits.

All 17 features come from one pass of per-ticker windows over the bars (one
exchange). Split points and fold boundaries are found from per-day row
counts, a calendar-bounded table, so only a handful of timestamps ever reach
the driver; rows are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import series_window
from tickloom.operators import indicators as ind

FEATURES = [
    "rsi", "macd", "macd_signal", "sma_20", "sma_50", "ema_12", "ema_26", "atr", "bb_upper", "bb_lower",
    "bb_width", "vwap", "obv", "vol_ratio", "return_1d", "return_5d", "volatility_20d",
]


def engineer_features(bars: DataFrame, key: str = "ticker", ts: str = "ts", keep: Sequence[str] = ()) -> DataFrame:
    """The 17 indicator features on every bar, each NULL where its definition says, and the bars' columns ``keep``."""
    df = ind.with_returns(bars, key=key, ts=ts)
    df = ind.with_sma(df, 20, name="sma_20", key=key, ts=ts)
    df = ind.with_sma(df, 50, name="sma_50", key=key, ts=ts)
    df = ind.with_bollinger(df, key=key, ts=ts)
    df = ind.with_vwap(df, key=key, ts=ts)
    df = ind.with_obv(df, key=key, ts=ts)
    df = ind.with_volume_ratio(df, key=key, ts=ts)
    df = ind.with_volatility(df, name="volatility_20d", key=key, ts=ts)
    # Every plain window over (key, ts) first, then the recurrences, so the
    # block sorts of the scans are not undone by later time-ordered windows.
    df = ind.atr_prep(ind.rsi_change(ind.with_row_index(df, key, ts), key=key, ts=ts), key=key, ts=ts)
    df = ind.with_atr(df, key=key, ts=ts)
    df = ind.with_macd(df, key=key, ts=ts, keep_emas=True)
    df = ind.with_rsi_wilder(df, key=key, ts=ts)
    return df.select(key, ts, *[F.col(c).cast("double").alias(c) for c in FEATURES], "close", *keep)


def with_direction_label(df: DataFrame, key: str = "ticker", ts: str = "ts", last_as_zero: bool = False) -> DataFrame:
    """1 when the next close is higher, 0 when equal or lower; NULL on the last bar."""
    nxt = F.lead("close", 1).over(series_window(key, ts))
    unknown = F.lit(0) if last_as_zero else F.lit(None)
    return df.withColumn("label", F.when(nxt.isNull(), unknown).otherwise((nxt > F.col("close")).cast("int")).cast("int"))


def training_set(bars: DataFrame, key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Rows with all 17 features and a label, all tickers stacked."""
    # The label reads only closes: added first, it shares the order in time that the indicators start from.
    df = engineer_features(with_direction_label(bars, key, ts), key, ts, keep=["label"])
    return df.dropna(subset=FEATURES + ["label"]).select(key, ts, "label", *FEATURES)


def dataset_profile(train: DataFrame, key: str = "ticker", ts: str = "ts") -> DataFrame:
    agg = train.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_tickers"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.avg((F.col("label") == 1).cast("double")).alias("share_up"),
        F.avg((F.col("label") == 0).cast("double")).alias("share_down"),
    )
    return agg.filter(F.col("n_rows") > 0).select(
        F.col("n_rows").cast("bigint"), F.col("n_tickers").cast("bigint"), "first_ts", "last_ts", "share_up", "share_down"
    )


def _day_counts(rows: DataFrame, ts: str) -> DataFrame:
    """Rows per timestamp with the count of rows before it (one row per day)."""
    daily = rows.groupBy(ts).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))


def ts_at_positions(rows: DataFrame, positions: list[int], ts: str = "ts") -> list:
    """Timestamps of the rows at the given 0-based positions in ts order."""
    if not positions:
        return []
    days = _day_counts(rows, ts)
    wanted = F.array(*[F.lit(p) for p in positions])
    hits = days.select(
        ts, F.filter(wanted, lambda p: (p >= F.col("before")) & (p < F.col("before") + F.col("n"))).alias("ps")
    ).select(ts, F.explode("ps").alias("p"))
    found = {r["p"]: r[ts] for r in hits.collect()}
    return [found.get(p) for p in positions]


def time_split(train: DataFrame, train_fraction: float = 0.8, ts: str = "ts") -> DataFrame:
    """Label rows 'train' (ts at or before the cut-off) or 'test'.

    The cut-off is the ts of the row at position trunc(fraction * n) in ts
    order, so the split never falls inside a timestamp.
    """
    n = train.count()
    if n == 0:
        return train.withColumn("split", F.lit("train"))
    (cutoff,) = ts_at_positions(train, [int(train_fraction * n)], ts)
    cut = F.lit(cutoff).cast("timestamp") if cutoff is not None else None
    split = F.lit("train") if cut is None else F.when(F.col(ts) <= cut, "train").otherwise("test")
    return train.withColumn("split", split)


def symbol_order_split(rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Label rows 'train' or 'test' by a cut-off taken in ticker order.

    The cut-off is the ts at position trunc(fraction * n) of the rows laid end
    to end by ticker, then ts, so it may lie anywhere in time. Prefer
    :func:`time_split`; this one reproduces results that were split this way.
    """
    prior = Window.orderBy("ticker").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    position = int(train_fraction * rows.count())
    spans = sizes.select("ticker", "n", F.coalesce(F.sum("n").over(prior), F.lit(0)).alias("start"))
    span = spans.where((F.col("start") <= position) & (F.col("start") + F.col("n") > position)).first()
    if span is None:
        return rows.withColumn("split", F.lit("train"))
    own = rows.where(F.col("ticker") == span["ticker"]).select("ts").orderBy("ts")
    cutoff = F.lit(own.offset(position - span["start"]).first()["ts"]).cast("timestamp")
    return rows.withColumn("split", F.when(F.col("ts") <= cutoff, "train").otherwise("test"))


def time_series_folds(train_rows: DataFrame, folds: int = 5, ts: str = "ts") -> DataFrame:
    """Expanding folds: fold f tests rows in [b_f, b_(f+1)) and trains on ts < b_f.

    With m rows and s = m // (folds + 1), fold f starts at position
    m - (folds + 1 - f) * s. Rows before the first boundary get NULL.
    """
    m = train_rows.count()
    s = m // (folds + 1)
    if s == 0:
        return train_rows.withColumn("test_fold", F.lit(None).cast("int"))
    starts = [m - (folds + 1 - f) * s for f in range(1, folds + 1)]
    bounds = ts_at_positions(train_rows, starts, ts)
    fold = F.lit(None).cast("int")
    for f in range(folds, 0, -1):
        lo = F.lit(bounds[f - 1]).cast("timestamp")
        cond = F.col(ts) >= lo
        if f < folds:
            cond = cond & (F.col(ts) < F.lit(bounds[f]).cast("timestamp"))
        fold = F.when(cond, F.lit(f)).otherwise(fold)
    return train_rows.withColumn("test_fold", fold.cast("int"))


def fold_boundaries(train_rows: DataFrame, folds: int = 5, ts: str = "ts") -> list:
    m = train_rows.count()
    s = m // (folds + 1)
    if s == 0:
        return []
    return ts_at_positions(train_rows, [m - (folds + 1 - f) * s for f in range(1, folds + 1)], ts)


def scaling_stats(train_rows: DataFrame, features=FEATURES) -> dict:
    """Mean and population deviation per feature over the given rows (0 becomes 1)."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train_rows.agg(*aggs).first()
    stats = {}
    for c in features:
        dev = row[f"s_{c}"]
        stats[c] = (row[f"m_{c}"], 1.0 if dev is None or dev == 0 else dev)
    return stats


def standardize(rows: DataFrame, stats: dict) -> DataFrame:
    """z = (x - mean) / deviation with the given training statistics."""
    cols = []
    for c in rows.columns:
        if c in stats:
            mean, dev = stats[c]
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(dev)).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def anova_f_scores(train_rows: DataFrame, features=FEATURES, label: str = "label") -> DataFrame:
    """One-way ANOVA F of each feature between the label classes.

    One aggregation per class (count, mean, population variance per feature)
    reduces the rows to one line per class; F is formed from those lines.
    NULL when the within-class sum of squares is 0 or one class is missing.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}")]
    per_class = train_rows.groupBy(label).agg(*aggs)
    pairs = ", ".join(f"'{c}', m_{c}, v_{c}" for c in features)
    long = per_class.select(label, "n", F.expr(f"stack({len(features)}, {pairs}) AS (feature, mean, var)"))
    grand = F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    stats = long.groupBy("feature").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("k"),
        grand.alias("grand"),
        F.collect_list(F.struct("n", "mean", "var")).alias("classes"),
    )
    between = F.aggregate("classes", F.lit(0.0), lambda acc, c: acc + c["n"] * F.pow(c["mean"] - F.col("grand"), 2))
    within = F.aggregate("classes", F.lit(0.0), lambda acc, c: acc + c["n"] * c["var"])
    f = F.when((F.col("k") >= 2) & (within > 0), (between / (F.col("k") - 1)) / (within / (F.col("n") - F.col("k"))))
    return stats.select("feature", f.alias("f_score"))


def select_features(scores: DataFrame, k_best: int = 15) -> DataFrame:
    """Top ``k_best`` features by F (NULL last, ties by name), with their rank."""
    order = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("feature"))
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k_best)
