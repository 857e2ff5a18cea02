"""Exact rank scores over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import ensure_checkpoint_dir


def rows_below(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` as ``value`` with ``below``, the number of rows that have a smaller one.

    Values are counted first and dealt out by range. Running sums within each
    range start from the total of the ranges before it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # range limits are drawn from a sample, so they are kept, not drawn again
    counts = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = counts.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(offsets, "range").select("value", (F.col("offset") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("below"))


def score(rows: DataFrame, column: str, steps: int = 5) -> Column:
    """Score 1 to ``steps`` by the share of ``rows`` with a smaller value: equal values get equal scores.

    Scores rise with the value, so the smallest value of each is all that is
    needed to give them. NULL gets no score.
    """
    total = rows.where(F.col(column).isNotNull()).count()
    level = 1 + F.floor(F.lit(steps) * F.col("below") / F.lit(max(total, 1)))
    starts = rows_below(rows, column).groupBy(level.cast("int").alias("score")).agg(F.min("value").alias("value")).collect()
    found = F.lit(None).cast("int")
    for start in sorted(starts, key=lambda r: r.score):
        found = F.when(F.col(column) >= F.lit(start.value), start.score).otherwise(found)
    return found
