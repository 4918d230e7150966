"""Exact first-order linear recurrences as Spark window functions.

Exponential averages, Wilder smoothing and the ATR all follow
``y[t] = c * y[t-1] + b[t]`` with a constant ``c`` in (0, 1) and ``y[0] = 0``.
Unrolled, ``y[t] = c**t * sum(c**-j * b[j])``, a running sum, but ``c**-t``
overflows a double on long series. So the series is cut into blocks of
``B`` rows, with ``B`` chosen so that ``c**-B`` stays far inside the double
range while ``c**B`` is below 1e-20:

* inside a block, ``local[t] = c**e * sum(c**-e_j * b_j)`` is a running sum
  over the window ``(key, block)`` ordered by time, ``e`` being the 1-based
  row in the block;
* across blocks, ``y[t] = local[t] + c**e * Y``, where ``Y`` is the value at
  the end of the previous block: that block's local end value plus those of
  all blocks before it, damped by ``c**B`` for each block between. They are
  read with range frames over the block number. However small, old terms
  count: a ratio of two recurrences keeps its value on a flat series.

Several recurrences over the same row index share one block column, so they
share one sort; the frame over the block number needs no further sort. No
group is ever held in memory, and everything runs in the JVM. The windows
are partitioned by the key as well, so they reuse the key's exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds on B * -ln(c): the largest power c**-B may reach, and the least decay
# c**B must reach for older history to vanish below double precision.
MAX_EXPONENT = 500.0
MIN_DECAY = 50.0


def block_rows(rates: Sequence[float] | float) -> int:
    """A power-of-two block length valid for every decay rate -ln(c) given."""
    rates = [rates] if isinstance(rates, (int, float)) else list(rates)
    rates = [r for r in rates if r > 0]
    if not rates:
        return 1
    size = 2 ** int(math.floor(math.log2(MAX_EXPONENT / max(rates))))
    if size * min(rates) < MIN_DECAY:
        raise ValueError("decay factors too far apart for one block length")
    return max(size, 1)


def _held_block_rows(df: DataFrame, index: str, rates: Sequence[float]) -> int | None:
    """The length of blocks that ``df`` has already, if it is valid for ``rates``: their order is then used again."""
    prefix = f"__{index}_blk"
    sizes = [int(c.removeprefix(prefix)) for c in df.columns if c.startswith(prefix)]
    return next((s for s in sizes if s * max(rates) <= MAX_EXPONENT and s * min(rates) >= MIN_DECAY), None)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def linear_scans(
    df: DataFrame,
    specs: Sequence[tuple[str, Column, float]],
    index: str,
    key: str | Sequence[str] = "ticker",
    ts: str = "ts",
) -> DataFrame:
    """Add one column per ``(out, b, c)``: y[t] = c*y[t-1] + b[t], y[0] = 0.

    ``index`` names a column holding the 1-based position of the row in its
    series; rows where it is NULL are outside the series and get NULL.
    """
    keys = _keys(key)
    decaying = [(o, b, c) for o, b, c in specs if c > 0]
    for out, b, c in specs:
        if c <= 0:
            df = df.withColumn(out, F.when(F.col(index).isNotNull(), b))
    if not decaying:
        return df
    rates = [-math.log(c) for _, _, c in decaying]
    try:
        size = _held_block_rows(df, index, rates) or block_rows(rates)
    except ValueError:
        for spec in decaying:
            df = linear_scans(df, [spec], index, key, ts)
        return df
    blk, pos = f"__{index}_blk{size}", f"__{index}_pos{size}"
    if blk not in df.columns:
        df = df.withColumn(blk, F.floor((F.col(index) - 1) / F.lit(size))).withColumn(
            pos, (F.col(index) - F.col(blk) * F.lit(size)).cast("double")
        )
    e = F.col(pos)
    in_block = Window.partitionBy(*keys, blk).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    locs = []
    for out, b, c in decaying:
        loc = f"__{out}_loc"
        term = F.when(F.col(index).isNotNull(), b)
        df = df.withColumn(loc, F.pow(F.lit(c), e) * F.sum(F.pow(F.lit(c), -e) * term).over(in_block))
        locs.append((out, c, loc))
    by_block = Window.partitionBy(*keys).orderBy(blk)
    for out, c, loc in locs:
        # Every earlier block's end counts, damped by the blocks between, until its weight leaves the double range.
        ends, weight, back = F.lit(0.0), 1.0, 1
        while weight > 0.0:
            end = F.last(F.when(e == float(size), F.col(loc)), ignorenulls=True).over(by_block.rangeBetween(-back, -back))
            ends, weight, back = ends + F.coalesce(end, F.lit(0.0)) * F.lit(weight), c ** (size * back), back + 1
        df = df.withColumn(f"__{out}_carry", ends)
    for out, c, loc in locs:
        value = F.col(loc) + F.pow(F.lit(c), e) * F.coalesce(F.col(f"__{out}_carry"), F.lit(0.0))
        df = df.withColumn(out, F.when(F.col(index).isNotNull(), value)).drop(loc, f"__{out}_carry")
    return df


def linear_scan(
    df: DataFrame,
    out: str,
    b: Column,
    c: float,
    index: Column | str,
    key: str | Sequence[str] = "ticker",
    ts: str = "ts",
) -> DataFrame:
    """Single-recurrence form of :func:`linear_scans`."""
    if isinstance(index, Column):
        name = f"__{out}_idx"
        df = df.withColumn(name, index)
        return linear_scans(df, [(out, b, c)], name, key, ts).drop(name)
    return linear_scans(df, [(out, b, c)], index, key, ts)


def row_index(key: str | Sequence[str] = "ticker", ts: str = "ts") -> Column:
    return F.row_number().over(Window.partitionBy(*_keys(key)).orderBy(ts))


def drop_blocks(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__") and ("_blk" in c or "_pos" in c)])
