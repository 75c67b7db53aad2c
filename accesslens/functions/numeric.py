"""Rounding and division helpers that behave the same in Spark and in SQL engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does on doubles.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` computed in doubles; adding
    0.0 turns a negative zero into zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return (F.signum(c) * F.floor(F.abs(c) * scale + 0.5).cast("double") / scale) + F.lit(0.0)


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round half to even, as NumPy's ``round`` does: ``rint(x * 10^d) / 10^d``."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def exact_mean(col: Column | str) -> Column:
    """Mean over non-null values, summed as decimals so that row order cannot change it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c.cast("decimal(28,10)")).cast("double"), F.count(c))


def ratio_or(num: Column, den: Column, fallback: float | None = 0.0) -> Column:
    """``num / den`` as a double; ``fallback`` when the denominator is 0 or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if fallback is None else F.coalesce(q, F.lit(float(fallback)))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as false, and no rows give 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0.0 over no non-null values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))
