"""Aggregates over the last rows of a series at a constant cost per row.

A sliding frame adds up all its rows anew for every row. Here the series is cut
into blocks as long as the frame. A frame then is the end of one block and the
start of the next: running totals from either side of each block give both parts,
and adding them loses no digits, as subtracting totals of the whole series would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import series_window


def _add(a: Column, b: Column) -> Column:
    return a + b


#: How the two parts of a frame are put together.
MERGE: dict[Callable, Callable] = {F.sum: _add, F.min: F.least, F.max: F.greatest}


def sliding(rows: DataFrame, totals: dict[str, tuple[Callable, Column]], length: int, key: str = "ticker", ts: str = "ts") -> DataFrame:
    """Add each of ``totals`` over a row and the ``length - 1`` rows before it.

    A total is an aggregate function of :data:`MERGE` and a column. Rows with a
    null value do not count. Frames that the series is too short for are null.
    """
    series = series_window(key, ts)
    placed = rows.withColumn("__row", F.row_number().over(series) - 1).withColumn("__block", F.floor(F.col("__row") / length))
    from_start = Window.partitionBy(key, "__block").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_end = Window.partitionBy(key, "__block").orderBy(F.desc(ts)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heads = placed.select("*", *[f(c).over(from_start).alias(f"__head_{name}") for name, (f, c) in totals.items()])
    both = heads.select("*", *[f(c).over(from_end).alias(f"__tail_{name}") for name, (f, c) in totals.items()])
    whole_block = F.col("__row") % length == length - 1

    def joined(name: str, merge: Callable) -> Column:
        head, tail = F.col(f"__head_{name}"), F.lag(f"__tail_{name}", length - 1).over(series)
        return F.when(whole_block, head).when(F.col("__row") >= length, F.coalesce(merge(head, tail), head, tail)).alias(name)

    return both.select(*rows.columns, *[joined(name, MERGE[f]) for name, (f, _) in totals.items()])
