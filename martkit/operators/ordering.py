"""Previous and next rows in one global order, without a single-task window.

A window with no partition key sorts the whole table in one task. Here rows are
range-partitioned on the ordering columns (equal keys stay together), each range
is ordered in its own task, and only one edge row per range goes through a small
window that links every range to its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame, order_by: Sequence[str], value: str, n_ranges: int | None = None
) -> DataFrame:
    """Add ``__prev`` / ``__next`` (``value`` of the previous / next row in the global
    ascending order of ``order_by``) and ``__is_last``."""
    keys = list(order_by)
    n = n_ranges or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]).withColumn(
        "__range", F.spark_partition_id()
    )
    w = Window.partitionBy("__range").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    ranged = ranged.withColumns(
        {
            "__prev_in": F.lag(F.col(value)).over(w),
            "__next_in": F.lead(F.col(value)).over(w),
            "__first": F.lag(F.lit(1)).over(w).isNull(),
            "__last": F.lead(F.lit(1)).over(w).isNull(),
        }
    )
    edges = ranged.groupBy("__range").agg(
        F.min_by(F.col(value), F.struct(*keys)).alias("__head"),
        F.max_by(F.col(value), F.struct(*keys)).alias("__tail"),
    )
    order = Window.orderBy("__range")  # one row per range: a handful of rows
    edges = edges.select(
        "__range",
        F.lag("__tail").over(order).alias("__prev_edge"),
        F.lead("__head").over(order).alias("__next_edge"),
        F.lead(F.lit(1)).over(order).isNull().alias("__last_range"),
    )
    joined = ranged.join(F.broadcast(edges), "__range")
    return joined.select(
        *df.columns,
        F.when(F.col("__first"), F.col("__prev_edge")).otherwise(F.col("__prev_in")).alias("__prev"),
        F.when(F.col("__last"), F.col("__next_edge")).otherwise(F.col("__next_in")).alias("__next"),
        (F.col("__last") & F.col("__last_range")).alias("__is_last"),
    )
