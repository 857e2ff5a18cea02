"""Null-safe arithmetic and equal-width buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(*cols: Column | str) -> Column:
    """Sum reading NULL as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: Column | str) -> Column:
    """First minus the rest, reading NULL as 0."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, parts)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, NULL when the divisor is 0 or NULL (never an error)."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator) / d)


def equal_width_bucket(value: Column | str, min_value, max_value, num_buckets: int) -> Column:
    """Bucket 1..n of equal width; below min is 0, at or above max is n + 1, NULL stays NULL.

    A value on an edge goes to the upper bucket. Bounds may be literals or columns;
    the arithmetic stays in the input's type, so decimals bucket exactly.
    """
    v = _col(value)
    lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
    hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
    n = F.lit(num_buckets)
    inner = F.floor((v - lo) * n / (hi - lo)) + F.lit(1)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v < lo, F.lit(0))
        .when(v >= hi, n + F.lit(1))
        .otherwise(inner)
        .cast("int")
    )
