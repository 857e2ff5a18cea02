"""Marts: the order facts, the customer dimension and the quarterly revenue report.

Payments are aggregated to one row per order before any join, which fixes the
grain and turns every join here into a key-to-key join on ``order_id`` or
``customer_id``; the hot guest account is pre-combined by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans.staging import DATE_FLOOR

AMOUNT = "decimal(30,2)"


def order_payments(stg_payments: DataFrame) -> DataFrame:
    """Per order_id (NULL one group): sum of successful amounts; NULL if none succeeded."""
    ok = F.col("status") == F.lit("success")
    return stg_payments.groupBy("order_id").agg(
        F.sum(F.when(ok, F.col("amount"))).cast(AMOUNT).alias("amount")
    )


def order_status_fact(stg_orders: DataFrame, paid: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per staged order with status, paid amount (0 when none) and the columns ``also``; no date floor."""
    return stg_orders.join(paid, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.coalesce(paid["amount"], F.lit(0)).cast(AMOUNT).alias("amount"),
        *also,
    )


def fct_orders(stg_orders: DataFrame, paid: DataFrame) -> DataFrame:
    """One row per staged order dated after 1900-01-01, with its paid amount; no status."""
    dated = stg_orders.where(F.col("order_date") > F.lit(DATE_FLOOR))
    return order_status_fact(dated, paid).drop("status")


def dim_customers(stg_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Per customer: first and latest order date, order count and lifetime value."""
    per_customer = fct.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("amount").alias("lifetime_value"),
    )
    return stg_customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "first_order_date",
        "most_recent_order_date",
        F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("bigint").alias("number_of_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0)).cast(AMOUNT).alias("lifetime_value"),
    )


def quarterly_revenue_trends(fact: DataFrame) -> DataFrame:
    """Completed orders per calendar quarter: count, revenue and distinct customers."""
    done = fact.where((F.col("status") == F.lit("completed")) & F.col("order_date").isNotNull())
    return (
        done.groupBy(F.trunc("order_date", "quarter").alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("amount").cast(AMOUNT).alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy("quarter")
    )


def approx_quarterly_unique_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As the quarterly report, with distinct customers estimated by HyperLogLog++.

    Each quarter keeps a fixed-size sketch instead of its set of customer ids.
    """
    done = fact.where((F.col("status") == F.lit("completed")) & F.col("order_date").isNotNull())
    return (
        done.groupBy(F.trunc("order_date", "quarter").alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.approx_count_distinct("customer_id", rsd).alias("unique_customers_est"),
        )
        .orderBy("quarter")
    )


def approx_amount_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of paid amounts per order year, by GK sketches.

    Relative rank error is about 1 / ``accuracy``.
    """
    pct = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        fct.groupBy(F.year("order_date").alias("order_year"))
        .agg(pct.alias("q"))
        .select(
            "order_year",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p99"),
        )
    )
