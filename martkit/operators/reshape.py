"""Reshaping, set operations and generators over DataFrames."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star(
    df: DataFrame,
    except_: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
    relation_alias: str | None = None,
) -> DataFrame:
    """All columns in order except those named in ``except_`` (any case), optionally renamed."""
    drop = {c.lower() for c in except_}
    keep = [c for c in df.columns if c.lower() not in drop]
    src = df.alias(relation_alias) if relation_alias else df
    return src.select(*[src[c].alias(f"{prefix}{c}{suffix}") for c in keep])


def nullcheck_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn exactly-empty strings into NULL in string columns; other values are untouched."""
    chosen = set(cols) if cols is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType) and (chosen is None or field.name in chosen):
            c = F.nullif(c, F.lit(""))
        out.append(c.alias(field.name))
    return df.select(*out)


def deduplicate(df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[Column | str]) -> DataFrame:
    """First row per key by ``order_by``; rows holding NULLs are kept like any other.

    ``row_number() == 1`` is planned as a window group limit: each task keeps its
    best row per key before the shuffle, so a hot key arrives pre-reduced.
    """
    w = Window.partitionBy(*[_col(c) for c in partition_by]).orderBy(*[_col(c) for c in order_by])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


#: Rows that one task gets of a table dealt by ``dealt_by_key``.
ROWS_PER_TASK = 250_000


def dealt_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` of about ``rows`` rows, dealt by ``key`` to tasks of about ``ROWS_PER_TASK`` rows.

    Spark merges the partitions of other shuffles up to a number of compressed
    bytes. Rows with keys in sequence compress so well that many million of them
    would be sorted in one task.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(parts, key)


def slugify(value: str) -> str:
    """Lower-case; runs of spaces or dashes to '_'; other symbols dropped; '_' before a leading digit."""
    s = re.sub(r"[ -]+", "_", str(value).lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return "_" + s if s[:1].isdigit() else s


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value: Column | int | float = 1,
    else_value: Column | int | float | None = 0,
    quote_identifiers: bool = True,
    distinct: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One aggregated column per value: ``agg([distinct] case when column cmp value then .. else ..)``.

    Non-matching rows contribute ``else_value`` (0 by default), as conditional
    aggregation does, unlike ``GroupedData.pivot``. Names are ``prefix+value+suffix``,
    slugified unless ``quote_identifiers``. ``extra`` adds further aggregates.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "avg": F.avg}.get(agg)
    if fn is None:
        raise ValueError(f"unsupported aggregate {agg!r}")
    then_c = then_value if isinstance(then_value, Column) else F.lit(then_value)
    else_c = else_value if isinstance(else_value, Column) else F.lit(else_value)
    names, aggs = [], []
    for v in values:
        name = f"{prefix}{v}{suffix}"
        name = name if quote_identifiers else slugify(name)
        if name in names:
            raise ValueError(f"two pivot values give the column name {name!r}")
        names.append(name)
        cell = F.when(ops[cmp](F.col(column), F.lit(v)), then_c).otherwise(else_c)
        if distinct:
            dfn = {"sum": F.sum_distinct, "count": F.count_distinct, "min": F.min, "max": F.max}.get(agg)
            if dfn is None:
                raise ValueError(f"distinct is not supported with {agg!r}")
            aggs.append(dfn(cell).alias(name))
        else:
            aggs.append(fn(cell).alias(name))
    return df.groupBy(*group_by).agg(*aggs, *extra)


def unpivot(
    df: DataFrame,
    cast_to: str | DataType = "string",
    exclude: Sequence[str] | None = None,
    remove: Sequence[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: ``exclude`` columns stay as identifiers, ``remove`` columns are dropped,
    every other column becomes a (name, value cast to ``cast_to``) row. NULLs are kept."""
    ids = list(exclude or [])
    gone = set(ids) | set(remove or [])
    fields = [c for c in df.columns if c not in gone]
    if not fields:
        raise ValueError("no columns left to unpivot")
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return casted.unpivot(ids, fields, field_name, value_name)


def union_relations(
    relations: Sequence[tuple[str, DataFrame]],
    column_override: dict[str, str | DataType] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "_source_relation",
    where: str | Column | None = None,
) -> DataFrame:
    """UNION ALL by column name over the superset of columns, in first-seen order.

    Names match case-insensitively; a column missing from an input is NULL; the
    first-seen type wins unless overridden; ``source_column_name`` (None omits it)
    leads and names each row's relation; ``where`` filters every input first.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    if not relations:
        raise ValueError("nothing to union")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, DataType] = {}
    for _, frame in relations:
        for f in frame.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    if not order:
        raise ValueError("no columns selected")
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    parts = []
    for name, frame in relations:
        if where is not None:
            frame = frame.where(where)
        have = {c.lower(): c for c in frame.columns}
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for c in order:
            dtype = overrides.get(c.lower(), types[c.lower()])
            src = F.col(have[c.lower()]) if c.lower() in have else F.lit(None)
            cols.append(src.cast(dtype).alias(c))
        parts.append(frame.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def relations_by_pattern(
    spark: SparkSession, table_pattern: str, schema_pattern: str | None = None, exclude: str = ""
) -> list[str]:
    """Catalog relations whose names match case-insensitive LIKE patterns, sorted.

    Without ``schema_pattern`` the current database and temporary views are
    searched and bare names are returned; with it, every matching database is
    searched and names come back qualified as ``database.table``.
    """
    rx = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None

    def keep(name: str) -> bool:
        return bool(rx.match(name)) and not (ex and ex.match(name))

    if schema_pattern is None:
        return sorted({t.name for t in spark.catalog.listTables() if keep(t.name)})
    srx = re.compile(like_to_regex(schema_pattern), re.IGNORECASE)
    out = set()
    for db in spark.catalog.listDatabases():
        if srx.match(db.name):
            out |= {f"{db.name}.{t.name}" for t in spark.catalog.listTables(db.name) if not t.isTemporary and keep(t.name)}
    return sorted(out)


def union_by_pattern(
    spark: SparkSession,
    table_pattern: str,
    schema_pattern: str | None = None,
    exclude: str = "",
    source_column_name: str | None = "_source_relation",
) -> DataFrame:
    """Consolidate every catalog relation matching the patterns into one relation."""
    names = relations_by_pattern(spark, table_pattern, schema_pattern, exclude)
    if not names:
        raise ValueError(f"no relation matches {table_pattern!r}")
    return union_relations([(n, spark.table(n)) for n in names], source_column_name=source_column_name)


def column_values(
    df: DataFrame,
    column: str,
    order_by: str = "count(*) desc",
    max_records: int | None = None,
    default: Sequence | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Distinct values of a column (NULL included) with ``n_records``, ranked.

    ``order_by`` is 'count(*) desc' (most frequent first) or a direction on the value
    ('value asc'/'value desc'); ties break on the value, NULL first. ``max_records``
    keeps the top k. ``default`` rows stand in when nothing is found.
    """
    src = df.where(where) if where is not None else df
    counted = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    spec = order_by.strip().lower()
    if spec in ("count(*) desc", "n_records desc"):
        keys = [F.col("n_records").desc(), F.col("value").asc_nulls_first()]
    elif spec in ("count(*) asc", "count(*)", "n_records asc"):
        keys = [F.col("n_records").asc(), F.col("value").asc_nulls_first()]
    elif spec.endswith("desc"):
        keys = [F.col("value").desc_nulls_last()]
    else:
        keys = [F.col("value").asc_nulls_first()]
    ranked = counted.orderBy(*keys)
    if max_records is not None:
        ranked = ranked.limit(max_records)
    if default is not None:
        value_type = counted.schema["value"].dataType.simpleString()
        fallback = df.sparkSession.createDataFrame(
            [(v, None) for v in default], f"value {value_type}, n_records bigint"
        )
        has_rows = ranked.limit(1).count() > 0
        return ranked if has_rows else fallback
    return ranked


def group_by(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Aggregate by the first ``n`` columns."""
    if n < 1 or n > len(df.columns):
        raise ValueError("n must name between 1 and all columns")
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def with_single_value(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Attach the first cell of ``query`` to every row, or ``default`` when it has no rows.

    Only that one cell reaches the driver; a NULL cell stays NULL.
    """
    dtype = query.schema.fields[0].dataType
    rows = query.limit(1).collect()
    value = rows[0][0] if rows else default
    return df.withColumn(name, F.lit(value).cast(dtype))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_SPINE_UNITS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def _boundaries(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    """Number of ``datepart`` boundaries crossed from start to end (both truncated)."""
    if datepart in ("year", "quarter", "month"):
        months = (end.year - start.year) * 12 + (end.month - start.month)
        return {"year": end.year - start.year, "quarter": (end.year * 12 + end.month - 1) // 3
                - (start.year * 12 + start.month - 1) // 3, "month": months}[datepart]
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[datepart]
    epoch = dt.datetime(1970, 1, 5)  # a Monday, so weeks count Monday boundaries
    a = int((start - epoch).total_seconds() // seconds)
    b = int((end - epoch).total_seconds() // seconds)
    return b - a


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """Column ``date_<datepart>``: ``start + i`` units for every i below the boundary count.

    Includes the start, excludes the end. Date inputs at day grain or coarser give dates.
    """
    datepart = datepart.lower()
    if datepart not in _SPINE_UNITS:
        raise ValueError(f"unknown datepart {datepart!r}")
    as_dates = not isinstance(start_date, dt.datetime) and datepart not in ("second", "minute", "hour")

    def norm(v):
        if isinstance(v, str):
            v = dt.datetime.fromisoformat(v)
        return v if isinstance(v, dt.datetime) else dt.datetime(v.year, v.month, v.day)

    start, end = norm(start_date), norm(end_date)
    n = _boundaries(datepart, start, end)
    if n <= 0:
        raise ValueError("the spine is empty: end must lie at least one unit after start")
    ts = F.timestamp_add(datepart.upper(), F.col("id"), F.lit(start).cast("timestamp_ntz"))
    value = F.to_date(ts) if as_dates else ts
    return spark.range(n).select(value.alias(f"date_{datepart}"))
