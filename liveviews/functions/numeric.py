"""Numeric helpers: guarded ratios, order-independent sums and note formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of money and measurements are taken in two parts, so that the result
# depends neither on row order nor on partitioning: the first nine fraction
# digits of ordinary values in an exact decimal, and whatever that leaves (further
# digits, NaN, infinities and values from EXACT_BELOW on) as doubles.
EXACT_TYPE = "decimal(24,9)"
EXACT_BELOW = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str, default: float | None = None) -> Column:
    """``numerator / denominator`` as double; ``default`` when the denominator is 0 or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    ratio = F.when(d != F.lit(0.0), n / d)
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def exact_parts(value: Column | str) -> tuple[Column, Column]:
    """The exact decimal part of a double and the rest as a double; both NULL for NULL."""
    v = _col(value)
    ordinary = F.abs(v) < F.lit(EXACT_BELOW)
    whole = F.when(ordinary, v.cast(EXACT_TYPE)).when(v.isNotNull(), F.lit(0).cast(EXACT_TYPE))
    return whole, v - whole.cast("double")


def partial_sum(value: Column | str, name: str) -> list[Column]:
    """Aggregates ``name`` and ``name_rest``, which :func:`total_sum` adds up over further groups."""
    whole, rest = exact_parts(value)
    return [F.sum(whole).alias(name), F.sum(rest).alias(f"{name}_rest")]


def total_sum(name: str, where: Column | None = None) -> Column:
    """Sum over groups of a :func:`partial_sum`, of those ``where`` holds if given."""
    whole, rest = F.col(name), F.col(f"{name}_rest")
    if where is not None:
        whole, rest = F.when(where, whole), F.when(where, rest)
    return F.sum(whole).cast("double") + F.sum(rest)


def exact_sum(value: Column | str, window=None) -> Column:
    """Sum of a double column, as an aggregate or over ``window``; NULL when every value is NULL."""
    sums = [F.sum(part) for part in exact_parts(value)]
    whole, rest = [s.over(window) for s in sums] if window is not None else sums
    return whole.cast("double") + rest


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` of two doubles, by their decimal digits where both are ordinary
    values, so that it has no rounding error of the size of ``a``."""
    ordinary = (F.abs(a) < F.lit(EXACT_BELOW)) & (F.abs(b) < F.lit(EXACT_BELOW))
    digits = "decimal(33,18)"
    return F.when(ordinary, (a.cast(digits) - b.cast(digits)).cast("double")).otherwise(a - b)


def exact_mean(value: Column | str) -> Column:
    """Mean of the non-NULL values, from an exact sum; NULL when there are none."""
    v = _col(value)
    return exact_sum(v) / F.count(v)


def one_decimal(value: Column | str) -> Column:
    """Text with exactly one decimal, rounded half up from the shortest decimal form."""
    return F.format_string("%.1f", _col(value).cast("double"))
