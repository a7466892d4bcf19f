"""Rounding, exact money sums and NULL-preserving clamps as Spark column expressions.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Money is summed in integer micro-dollars so that totals do not depend on the
# order in which rows reach an aggregate or a window frame.
MICRO = 1_000_000
MICRO_TYPE = "decimal(28,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, the way NumPy rounds doubles.

    ``rint(x * 10**n) / 10**n`` reproduces ``numpy.round``; Spark's ``round`` rounds
    half up and ``bround`` works on the decimal expansion, and both disagree on
    values such as 2.675. Adding 0.0 turns -0.0 into 0.0. NULL stays NULL.
    """
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale + 0.0


def to_micro(c: Column | str) -> Column:
    """A double amount as an exact integer count of micro-units (NULL stays NULL)."""
    return F.rint(_col(c) * float(MICRO)).try_cast(MICRO_TYPE)


def micro_to_cents(total: Column) -> Column:
    """Exact micro-unit total as a double rounded half to even at 2 places."""
    return F.rint(total.cast("double") / 10_000.0) / 100.0 + 0.0


def micro_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Exact sum of an amount in micro-units; NULL when every value is NULL."""
    s = F.sum(to_micro(c))
    return s.over(over) if over is not None else s


def money_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Order-independent sum of a double amount, rounded half to even at 2 places.

    Each value is first fixed to 6 decimals, summed exactly as a decimal and
    rounded once at the end, so the same rows give the same total whatever the
    partitioning or the order inside a window frame. NULL if all values are NULL.
    """
    return micro_to_cents(micro_sum(c, over))


def exact_mean(c: Column | str, places: int = 1) -> Column:
    """Mean of values that carry at most ``places`` decimals, independent of summation order.

    The values are summed exactly as decimals and the total divided once by
    the count, so every partitioning (and every engine doing the same) gives the
    same double. NULL when no value is present.
    """
    x = _col(c).try_cast(f"decimal(38,{places})")
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into ``[lo, hi]`` keeping NULL as NULL (``least``/``greatest`` skip NULL)."""
    x = _col(c)
    out = x
    if lo is not None:
        out = F.when(out < lo, float(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, float(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL: in Spark NaN compares greater than every number."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` or NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))
