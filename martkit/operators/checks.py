"""Data-quality checks.

Every check takes DataFrames and returns a lazy DataFrame of its violations: a
passing check returns no rows. ``check_equal_rowcount`` and
``check_fewer_rows_than`` return a comparison table instead, scored by
``failure_count``. Checks aggregate before they compare, so a hot key is
pre-combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.ordering import with_neighbours


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, all columns, once per occurrence."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the list, compared exactly, with their count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each forbidden value present in the column, as ``value_field``."""
    return (
        df.where(F.col(column).isin(list(values)))
        .select(F.col(column).alias("value_field"))
        .distinct()
    )


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key, as ``from_field``; repeats kept."""
    parents = to.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    child = df.select(F.col(column).alias("from_field")).where(F.col("from_field").isNotNull())
    return child.join(parents, child["from_field"] == parents["__parent"], "left_anti")


def check_relationships_where(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Orphan child rows after filtering both sides; returns ``keep`` columns plus ``from_field``."""
    child = df if from_condition is None else df.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    parents = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    child = child.select(*keep, F.col(column).alias("from_field")).where(F.col("from_field").isNotNull())
    return child.join(parents, child["from_field"] == parents["__parent"], "left_anti")


def check_expression_is_true(df: DataFrame, expression: str, column: str | None = None) -> DataFrame:
    """Rows where the expression is false; NULL passes.

    With ``column`` the expression is a suffix applied to it, such as ``'>= 1'``.
    """
    text = f"{column} {expression}" if column else expression
    return df.where(~F.coalesce(F.expr(text), F.lit(True)))


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming the space character by default); NULL passes."""
    value = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(value == F.lit(""))


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows outside the bounds (literals or columns); NULL passes; no bounds, no failures."""
    c = F.col(column)
    fails = []
    if min_value is not None:
        lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
        fails.append(c < lo if inclusive else c <= lo)
    if max_value is not None:
        hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
        fails.append(c > hi if inclusive else c >= hi)
    if not fails:
        return df.limit(0)
    cond = fails[0]
    for f in fails[1:]:
        cond = cond | f
    return df.where(F.coalesce(cond, F.lit(False)))


def check_at_least_one(df: DataFrame, column: str, by: Sequence[str] | None = None) -> DataFrame:
    """Groups with no non-NULL value, with ``n_values`` = 0.

    Ungrouped, an empty table fails with one row; grouped, it passes.
    """
    keys = _by(by)
    if keys:
        return (
            df.groupBy(*keys)
            .agg(F.count(F.col(column)).alias("n_values"))
            .where(F.col("n_values") == 0)
        )
    # one value is enough to pass: stop the scan at the first non-NULL value
    found = df.where(F.col(column).isNotNull()).select(F.lit(1).alias("one")).limit(1)
    return found.agg(F.count(F.lit(1)).alias("n_values")).where(F.col("n_values") == 0)


def check_not_constant(df: DataFrame, column: str, by: Sequence[str] | None = None) -> DataFrame:
    """Groups with exactly one distinct non-NULL value, with ``n_distinct`` = 1."""
    keys = _by(by)
    return (
        df.groupBy(*keys)
        .agg(F.count_distinct(F.col(column)).alias("n_distinct"))
        .where(F.col("n_distinct") == 1)
    )


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by: Sequence[str] | None = None
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside the inclusive bounds."""
    keys = _by(by)
    share = (F.count(F.col(column)) / F.count(F.lit(1))).cast("double")
    return (
        df.groupBy(*keys)
        .agg(share.alias("non_null_proportion"))
        .where((F.col("non_null_proportion") < at_least) | (F.col("non_null_proportion") > at_most))
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column combinations occurring in more than one row; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on one side only, tagged with ``side``. NULL is a value.

    Both columns are counted in one grouping that holds two numbers per value.
    """
    tagged = df.select(F.col(column).alias("value"), F.lit(True).alias("__a")).union(to.select(F.col(field), F.lit(False)))
    counts = tagged.groupBy("value").agg(F.count_if("__a").alias("a_minus_b"), F.count_if(~F.col("__a")).alias("b_minus_a"))
    return (
        counts.where("a_minus_b != b_minus_a")
        .unpivot("value", ["a_minus_b", "b_minus_a"], "side", "num_rows")
        .where("num_rows > 0")
        .select("value", "num_rows", "side")
    )


def _counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _both_counts(df: DataFrame, compare: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Both total row counts as one row, from one tagged union scan (no join)."""
    tagged = df.select(F.lit(True).alias("__a")).unionByName(compare.select(F.lit(False).alias("__a")))
    return tagged.agg(
        F.count_if(F.col("__a")).alias(name_a), F.count_if(~F.col("__a")).alias(name_b)
    )


def check_equal_rowcount(
    df: DataFrame, compare: DataFrame, by: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Row counts per group of both relations, full-joined, with ``diff_count``.

    Grouped, each key ``k`` appears as ``k_a`` and ``k_b``. NULL groups never match
    (``strict`` joins them null-safely and reads a missing side as 0 rows).
    """
    keys = _by(by)
    a = _counts(df, keys, "count_a")
    b = _counts(compare, keys, "count_b")
    for k in keys:
        a = a.withColumnRenamed(k, f"{k}_a")
        b = b.withColumnRenamed(k, f"{k}_b")
    if keys:
        conds = [
            a[f"{k}_a"].eqNullSafe(b[f"{k}_b"]) if strict else a[f"{k}_a"] == b[f"{k}_b"]
            for k in keys
        ]
        joined = a.join(b, conds, "full")
    else:
        joined = _both_counts(df, compare, "count_a", "count_b")
    count_a, count_b = F.col("count_a"), F.col("count_b")
    if strict:
        count_a, count_b = F.coalesce(count_a, F.lit(0)), F.coalesce(count_b, F.lit(0))
    cols = [c for k in keys for c in (f"{k}_a", f"{k}_b")]
    return joined.select(
        *cols,
        count_a.alias("count_a"),
        count_b.alias("count_b"),
        F.abs(count_a - count_b).alias("diff_count"),
    )


def check_fewer_rows_than(
    df: DataFrame, compare: DataFrame, by: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Both row counts and ``row_count_delta``: the excess if larger, 1 if equal, else 0.

    Grouped, a group on one side only scores 0 (NULL counts); ``strict`` joins
    groups null-safely and reads a missing side as 0 rows.
    """
    keys = _by(by)
    a = _counts(df, keys, "count_our_model")
    b = _counts(compare, keys, "count_comparison_model")
    if keys:
        if strict:
            cond = [a[k].eqNullSafe(b[k]) for k in keys]
            joined = a.join(b, cond, "full").select(
                *[F.coalesce(a[k], b[k]).alias(k) for k in keys], "count_our_model", "count_comparison_model"
            )
        else:
            joined = a.join(b, keys, "full")
    else:
        joined = _both_counts(df, compare, "count_our_model", "count_comparison_model")
    ours, theirs = F.col("count_our_model"), F.col("count_comparison_model")
    if strict:
        ours, theirs = F.coalesce(ours, F.lit(0)), F.coalesce(theirs, F.lit(0))
    delta = F.when(ours > theirs, ours - theirs).when(ours == theirs, F.lit(1)).otherwise(F.lit(0))
    return joined.select(
        *keys, ours.alias("count_our_model"), theirs.alias("count_comparison_model"),
        delta.cast("bigint").alias("row_count_delta"),
    )


def _on_one_side(a: DataFrame, b: DataFrame, tag: str) -> DataFrame:
    """Distinct rows of ``a`` or ``b`` that the other lacks, tagged a_minus_b or b_minus_a.

    Each side is computed once and all rows are grouped once. NULLs compare equal.
    """
    both = a.withColumn("__a", F.lit(True)).union(b.withColumn("__a", F.lit(False)))
    sides = both.groupBy(*a.columns).agg(F.min("__a").alias("__all_a"), F.max("__a").alias("__any_a"))
    side = F.when(F.col("__any_a"), "a_minus_b").otherwise("b_minus_a")
    return sides.where(F.col("__all_a") == F.col("__any_a")).select(*a.columns, side.alias(tag))


def check_equality(
    df: DataFrame,
    compare: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Distinct rows on one side only, tagged ``which_diff`` a_minus_b or b_minus_a.

    NULLs compare equal. ``precision`` rounds float and decimal columns first.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        drop = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in df.columns if c.lower() not in drop]
        other = [c for c in compare.columns if c.lower() not in drop]
        if sorted(c.lower() for c in cols) != sorted(c.lower() for c in other):
            raise ValueError("relations have different columns; pass compare_columns")

    def shape(frame: DataFrame) -> DataFrame:
        out = []
        types = dict(frame.dtypes)
        for c in cols:
            col = F.col(c)
            t = types[c]
            if precision is not None and (t in ("double", "float") or t.startswith("decimal")):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return frame.select(*out)

    return _on_one_side(shape(df), shape(compare), "which_diff")


def equality_failures(diff: DataFrame) -> Column:
    """Failure formula of ``check_equality``: rows plus |a-side rows - b-side rows|."""
    a = F.count_if(F.col("which_diff") == "a_minus_b")
    b = F.count_if(F.col("which_diff") == "b_minus_a")
    return F.count(F.lit(1)) + F.abs(a - b)


_UNITS = {"microsecond", "millisecond", "second", "minute", "hour", "day", "week", "month", "quarter", "year"}


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of: dt.datetime,
    by: Sequence[str] | None = None,
    ignore_time_component: bool = False,
) -> DataFrame:
    """Groups whose newest ``field`` is before ``as_of`` minus the interval; empty input passes."""
    if datepart.lower() not in _UNITS:
        raise ValueError(f"unknown datepart {datepart!r}")
    keys = _by(by)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), F.lit(as_of).cast("timestamp_ntz"))
    most_recent = F.max(F.col(field))
    if ignore_time_component:
        threshold = F.to_date(threshold)
        most_recent = F.to_date(most_recent)
    return (
        df.groupBy(*keys)
        .agg(most_recent.alias("most_recent"))
        .withColumn("threshold", threshold)
        .where(F.col("most_recent") < F.col("threshold"))
    )


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Rows that are not their predecessor plus the interval, with ``previous_<column>``.

    Ordered by the column within each ``by`` group; repeats fail; the first row and NULLs pass.
    """
    keys = _by(by)
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col(column))
        framed = df.withColumn(f"previous_{column}", F.lag(F.col(column)).over(w))
    else:
        framed = with_neighbours(df, [column], column).withColumnRenamed("__prev", f"previous_{column}")
    expected = (
        F.timestamp_add(datepart.upper(), F.lit(interval), F.col(f"previous_{column}"))
        if datepart
        else F.col(f"previous_{column}") + F.lit(interval)
    )
    out_cols = list(keep) if keep is not None else [*keys, column]
    return (
        framed.where(F.col(f"previous_{column}").isNotNull() & F.col(column).isNotNull())
        .where(F.col(column) != expected)
        .select(*out_cols, f"previous_{column}")
    )


def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower: Column | str,
    upper: Column | str,
    partition_by: Sequence[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Rows whose range is empty or reversed, has a NULL bound, or overlaps the next one.

    Sorted by (lower, upper) within a partition, ``upper`` must be <=, = or < the next
    lower for gaps 'allowed', 'not_allowed' or 'required'. The last row skips that test.
    Returns the input columns plus ``lower_bound``, ``upper_bound`` and ``next_lower_bound``.
    """
    keys = _by(partition_by)
    op = {"allowed": "<=", "not_allowed": "=", "required": "<"}.get(gaps)
    if op is None:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    lo, hi = _col(lower), _col(upper)
    framed = df.withColumns({"lower_bound": lo, "upper_bound": hi})
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col("lower_bound"), F.col("upper_bound"))
        framed = framed.withColumns(
            {
                "next_lower_bound": F.lead(F.col("lower_bound")).over(w),
                "is_last": F.lead(F.lit(1)).over(w).isNull(),
            }
        )
    else:
        framed = with_neighbours(framed, ["lower_bound", "upper_bound"], "lower_bound").select(
            *framed.columns, F.col("__next").alias("next_lower_bound"), F.col("__is_last").alias("is_last")
        )
    lb, ub, nxt = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    ordered = lb <= ub if zero_length_range_allowed else lb < ub
    follows = {"<=": ub <= nxt, "=": ub == nxt, "<": ub < nxt}[op]
    ok = F.coalesce(ordered, F.lit(False)) & (F.col("is_last") | F.coalesce(follows, F.lit(False)))
    return framed.where(~ok).drop("is_last")


def check_non_negative_total(payments: DataFrame, key: str = "order_id", amount: str = "amount") -> DataFrame:
    """Groups whose amounts, of any status, sum below zero, with ``total_amount``."""
    return (
        payments.groupBy(key)
        .agg(F.sum(F.col(amount)).alias("total_amount"))
        .where(F.col("total_amount") < 0)
    )
