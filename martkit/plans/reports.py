"""Reshaping and enrichment jobs over the mart: pivots, spines, keys, unions and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.arith import safe_add, safe_divide, safe_subtract
from martkit.functions.keys import surrogate_key
from martkit.operators.enrich import bucket_histogram
from martkit.operators.incremental import incremental_filter
from martkit.operators import reshape
from martkit.plans import staging
from martkit.plans.build import customer_history_snapshot
from martkit.plans.project import Project
from martkit.plans.replay import replay_source

AMOUNT = "decimal(30,2)"


def star_except_columns(spark: SparkSession, root: str) -> DataFrame:
    """Payments without batched_at and created (named in any case), each column prefixed 'p_'."""
    return reshape.star(Project(spark, root).source("payments"), except_=["BATCHED_AT", "Created"], prefix="p_")


def empty_strings_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Customers with exactly-empty names turned into NULL."""
    return reshape.nullcheck_table(Project(spark, root).source("shop_customers"))


def deduplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """The latest capture of each payment: by batched_at, then amount, then status, all descending."""
    return staging.latest_captures(Project(spark, root).source("payments"))


def method_pivot(stg_payments: DataFrame) -> DataFrame:
    """Successful amounts per order, one column per accepted payment method, plus the total."""
    ok = stg_payments.where(F.col("status") == F.lit("success"))
    return reshape.pivot(
        ok,
        ["order_id"],
        "payment_method",
        staging.PAYMENT_METHODS,
        agg="sum",
        suffix="_amount",
        then_value=F.col("amount"),
        else_value=F.lit(0).cast("decimal(20,2)"),
        extra=[F.sum("amount").alias("total_amount")],
    ).select(
        "order_id",
        *[F.col(f"{m}_amount").cast(AMOUNT).alias(f"{m}_amount") for m in staging.PAYMENT_METHODS],
        F.col("total_amount").cast(AMOUNT).alias("total_amount"),
    )


def payment_method_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Successful payment amounts per order pivoted by payment method."""
    return method_pivot(Project(spark, root).stg_payments)


def pivot_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per order year, one count column per accepted status."""
    orders = Project(spark, root).stg_orders.withColumn("order_year", F.year("order_date"))
    out = reshape.pivot(orders, ["order_year"], "status", staging.ORDER_STATUSES, agg="sum")
    return out.select("order_year", *[F.col(s).cast("bigint").alias(s) for s in staging.ORDER_STATUSES])


def unpivot_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension measures as (customer_id, field_name, value) rows."""
    dim = Project(spark, root).dim_customers
    return reshape.unpivot(dim, "string", exclude=["customer_id"], remove=["first_name", "last_name"])


def union_order_relations(spark: SparkSession, root: str) -> DataFrame:
    """The order source and its change feed as one relation by column name."""
    p = Project(spark, root)
    return reshape.union_relations(
        [("shop_orders", p.source("shop_orders")), ("order_changes", p.source("order_changes"))],
        source_column_name="_source_relation",
    )


def union_page_view_shards(spark: SparkSession, pattern: str = "page_views_%") -> DataFrame:
    """Every catalog table matching the shard pattern, unioned with its table name."""
    return reshape.union_by_pattern(spark, pattern, source_column_name="_source_relation")


def top_column_values(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent payment methods with their row counts."""
    return reshape.column_values(Project(spark, root).source("payments"), "paymentmethod", max_records=5)


def group_by_leading_columns(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows and cents per (method, status): grouped by the first two columns."""
    payments = Project(spark, root).source("payments").select("paymentmethod", "status", "amount")
    return reshape.group_by(
        payments, 2, F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast("bigint").alias("total_cents")
    )


def attach_single_value(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with the latest date of a placed order attached (default 1970-01-01)."""
    orders = Project(spark, root).stg_orders
    latest = orders.where(F.col("status") == F.lit("placed")).agg(F.max("order_date"))
    return reshape.with_single_value(orders, latest, "latest_placed_date", default=dt.date(1970, 1, 1))


def surrogate_keys_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments keyed by an MD5 over payment_id, order_id and created_at."""
    stg = Project(spark, root).stg_payments
    created = F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")
    return stg.select("payment_id", surrogate_key("payment_id", "order_id", created).alias("surrogate_key"))


def order_measures(pivoted: DataFrame) -> DataFrame:
    """Null-safe sums, differences and ratios of an order's payment measures."""
    return pivoted.select(
        "order_id",
        safe_add("credit_card_amount", "bank_transfer_amount", "gift_card_amount").cast("decimal(38,2)").alias("paid_non_coupon"),
        safe_subtract("total_amount", "coupon_amount").cast("decimal(38,2)").alias("net_of_coupon"),
        safe_divide(F.col("coupon_amount").cast("double"), F.col("total_amount").cast("double")).alias("coupon_share"),
    )


def safe_order_measures(spark: SparkSession, root: str) -> DataFrame:
    """Null-safe measures over the method pivot, where zero card and coupon amounts read as NULL."""
    pivoted = method_pivot(Project(spark, root).stg_payments)
    with_nulls = pivoted.withColumns(
        {c: F.nullif(F.col(c), F.lit(0)) for c in ("credit_card_amount", "coupon_amount")}
    )
    return order_measures(with_nulls)


def order_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders per 50-unit bucket of paid amount between 0 and 500."""
    return bucket_histogram(Project(spark, root).fct_orders, "amount", 0, 500, 10, name="n_orders")


SPINE_START = dt.date(2018, 1, 1)
SPINE_END = dt.date(2025, 1, 15)


def revenue_spine(spark: SparkSession, stg_payments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Successful revenue and payment count per calendar day, zero on days without payments.

    Payments are aggregated to one row per day before the calendar join, so the
    join is day-to-day and the calendar side is bounded by the date range.
    """
    days = reshape.date_spine(spark, "day", start, end + dt.timedelta(days=1))
    ok = stg_payments.where(
        (F.col("status") == F.lit("success"))
        & (F.col("created_at") >= F.lit(dt.datetime.combine(start, dt.time())))
        & (F.col("created_at") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    )
    daily = ok.groupBy(F.to_date("created_at").alias("date_day")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n_payments")
    )
    return days.join(daily, "date_day", "left").select(
        "date_day",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"),
    )


def daily_revenue_spine(spark: SparkSession, root: str) -> DataFrame:
    """Successful payment revenue per day of 2018-01-01..2025-01-15, gap-free."""
    return revenue_spine(spark, Project(spark, root).stg_payments, SPINE_START, SPINE_END)


REPLAY_AT = dt.datetime(2025, 1, 16)


def order_source_replay(spark: SparkSession, root: str) -> DataFrame:
    """The order source as it stood on 2025-01-16 00:00, rebuilt from its change feed."""
    return replay_source(Project(spark, root).source("order_changes"), REPLAY_AT)


INCREMENTAL_FILTER_TARGET_END = dt.date(2024, 6, 30)


def incremental_filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders after the high-water mark (minus 3 days) of a target loaded to 2024-06-30."""
    orders = Project(spark, root).stg_orders
    target = orders.where(F.col("order_date") <= F.lit(INCREMENTAL_FILTER_TARGET_END))
    return incremental_filter(orders, target, "order_date", lookback_days=3)


def customer_name_as_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Each replayed order with its customer's name valid at the order's insert time.

    A range join: equi-join on customer_id, then the validity interval. Each
    customer holds only as many versions as its names changed.
    """
    p = Project(spark, root)
    changes = p.source("order_changes")
    orders = replay_source(changes, REPLAY_AT)
    inserted = (
        changes.where((F.lower("op") == "insert") & (F.col("changed_at") <= F.lit(REPLAY_AT)))
        .groupBy("id")
        .agg(F.min("changed_at").alias("inserted_at"))
    )
    history = customer_history_snapshot(spark, root)
    return names_as_of(orders.join(inserted, "id", "left"), history)


def names_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders (id, user_id, inserted_at) with the history row valid at inserted_at."""
    o = orders.alias("o")
    h = history.alias("h")
    cond = (
        (F.col("o.user_id") == F.col("h.customer_id"))
        & (F.col("h.valid_from") <= F.col("o.inserted_at"))
        & (F.col("h.valid_to").isNull() | (F.col("o.inserted_at") < F.col("h.valid_to")))
    )
    return o.join(h, cond, "left").select(
        F.col("o.id").alias("order_id"),
        F.col("o.user_id").alias("customer_id"),
        F.col("h.first_name").alias("first_name"),
        F.col("h.last_name").alias("last_name"),
    )
