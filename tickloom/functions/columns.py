"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation. Divisions use ``try_divide`` because ANSI mode
raises on a zero divisor; a zero divisor yields NULL, never an infinity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Bars in one trading year, used to annualise returns and deviations.
TRADING_DAYS = 252

# Indicators are rounded to this many decimals before any threshold test, so
# that a value a rounding error away from a threshold compares the same way in
# every engine.
COMPARE_DECIMALS = 8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL stays NULL."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def cmp_value(c: str | Column) -> Column:
    """The value an indicator has when compared with a threshold."""
    return F.round(col(c), COMPARE_DECIMALS)


def is_true(c: Column) -> Column:
    """A predicate where NULL counts as false (safe to negate)."""
    return F.coalesce(c, F.lit(False))


def fixed_text(c: str | Column, places: int) -> Column:
    """Number as text with exactly ``places`` decimals, half away from zero; NULL stays NULL."""
    return F.when(col(c).isNotNull(), F.format_string(f"%.{places}f", F.round(col(c), places)))


def annualize_dev(c: str | Column, periods: int = TRADING_DAYS) -> Column:
    return F.stddev_samp(col(c)) * F.lit(math.sqrt(periods))


def series_window(key: str | list[str], ts: str) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(ts)


def trailing(key: str | list[str], ts: str, n: int) -> WindowSpec:
    """This row and the n - 1 rows before it, counting rows, not days."""
    return series_window(key, ts).rowsBetween(-(n - 1), Window.currentRow)


def running(key: str | list[str], ts: str) -> WindowSpec:
    return series_window(key, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(key: str | list[str], ts: str) -> WindowSpec:
    """All rows strictly before this one."""
    return series_window(key, ts).rowsBetween(Window.unboundedPreceding, -1)
