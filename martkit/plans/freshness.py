"""How late data arrives: the evidence behind the lookback windows of the loads.

The incremental loads re-read a few days behind their high-water mark because
rows arrive after the date they carry. These reports measure that lag on the
sources, so a lookback can be chosen from data rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources import read_source


def lag_distribution(lags: DataFrame, lag: str, count_name: str) -> DataFrame:
    """Rows per lag value with the cumulative share of rows at or below it.

    The cumulative share runs over the aggregated rows (one per distinct lag),
    so the final ordered window is small whatever the input size.
    """
    counted = lags.groupBy(lag).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(lag).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(F.lit(1))
    known = F.when(F.col(lag).isNotNull(), F.col(count_name)).otherwise(F.lit(0))
    return counted.select(
        lag,
        count_name,
        F.when(
            F.col(lag).isNotNull(), F.sum(known).over(w) / F.sum(F.col(count_name)).over(total)
        ).alias("share_within"),
    )


def order_insert_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Orders per number of days between their order_date and their first insert commit.

    Orders without an insert change are not counted; those without a date fall under a NULL lateness.
    """
    changes = read_source(spark, root, "order_changes")
    inserts = changes.where(F.lower("op") == F.lit("insert")).groupBy("id").agg(
        F.min("changed_at").alias("inserted_at"),
        F.min_by("order_date", "change_id").alias("order_date"),
    )
    lags = inserts.select(
        F.date_diff(F.to_date("inserted_at"), F.col("order_date")).alias("lateness_days")
    )
    return lag_distribution(lags, "lateness_days", "n_orders")


def payment_capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """Payment captures per number of days between creation and capture by the loader."""
    # a capture delivered again is the same capture
    payments = read_source(spark, root, "payments").dropDuplicates(["id", "batched_at"])
    lags = payments.select(F.date_diff(F.to_date("batched_at"), F.to_date("created")).alias("lag_days"))
    return lag_distribution(lags, "lag_days", "n_captures")
