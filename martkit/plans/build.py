"""Production build of the order-analytics models and the project's declared data tests.

Each ``(spark, root)`` function is a job over the raw tables in ``root``: it builds
its model, publishes it (a temp view for the staging models, a stored table
otherwise), runs the model's declared tests and returns the published rows.
Stored tables go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from martkit.operators import checks as chk
from martkit.operators.snapshot import snapshot_run
from martkit.operators.store import StoredTable
from martkit.operators.suite import Check, run_checks
from martkit.plans import marts, staging
from martkit.plans.project import Project
from martkit.session import workspace

log = logging.getLogger("martkit")


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Publish a model as a temp view ('view') or a rebuilt Parquet table ('table').

    A table is fully refreshed on every build, ignoring what was stored before,
    then read back, so later models start from stored rows.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        log.info("built view %s", name)
        return df
    if kind != "table" or not path:
        raise ValueError("a table needs kind='table' and a path")
    store = StoredTable(df.sparkSession, path, df.schema, partition_by)
    store.overwrite(df)
    stored = store.read()
    stored.createOrReplaceTempView(name)
    log.info("built %s %s at %s", kind, name, path)
    return stored


def report(spark: SparkSession, checks: list[Check]) -> list:
    """Run checks in one job and log each result; failures are reported, not raised."""
    rows = run_checks(spark, checks).collect()
    for r in rows:
        log.info("test %s: %s failures (%s)", r.check_name, r.failures, r.status)
    return rows


def _unique_not_null(rel: str, df: DataFrame, column: str) -> list[Check]:
    return [
        Check(f"{rel}.{column}.unique", chk.check_unique(df, column)),
        Check(f"{rel}.{column}.not_null", chk.check_not_null(df, column)),
    ]


# ---------------------------------------------------------------------------
# declared tests of the project


def customer_tests(stg_customers: DataFrame) -> list[Check]:
    return _unique_not_null("stg_customers", stg_customers, "customer_id")


def order_tests(stg_orders: DataFrame, stg_customers: DataFrame) -> list[Check]:
    return _unique_not_null("stg_orders", stg_orders, "order_id") + [
        Check("stg_orders.status.accepted_values",
              chk.check_accepted_values(stg_orders, "status", staging.ORDER_STATUSES)),
        Check("stg_orders.customer_id.relationships",
              chk.check_relationships(stg_orders, "customer_id", stg_customers, "customer_id")),
    ]


def payment_source_tests(payments: DataFrame) -> list[Check]:
    return _unique_not_null("payments", payments, "id") + [
        Check("payments.orderid.not_null", chk.check_not_null(payments, "orderid")),
        Check("payments.paymentmethod.accepted_values",
              chk.check_accepted_values(payments, "paymentmethod", staging.PAYMENT_METHODS)),
    ]


def fct_orders_tests(fct: DataFrame) -> list[Check]:
    return _unique_not_null("fct_orders", fct, "order_id") + [
        Check("fct_orders.customer_id.not_null", chk.check_not_null(fct, "customer_id")),
        Check("fct_orders.amount.not_null", chk.check_not_null(fct, "amount")),
    ]


def order_total_test(stg_payments: DataFrame) -> Check:
    return Check("payments.order_total.non_negative", chk.check_non_negative_total(stg_payments))


def project_checks(p: Project) -> list[Check]:
    return (
        customer_tests(p.stg_customers)
        + order_tests(p.stg_orders, p.stg_customers)
        + payment_source_tests(p.source("payments"))
        + fct_orders_tests(p.fct_orders)
        + [order_total_test(p.stg_payments)]
    )


def _test_rows(spark: SparkSession, checks: list[Check]) -> DataFrame:
    return run_checks(spark, checks).select(F.col("check_name").alias("test_name"), "failures", "status")


def project_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen declared data tests: failures and pass/error per test."""
    return _test_rows(spark, project_checks(Project(spark, root)))


# ---------------------------------------------------------------------------
# model jobs


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers, published as a view, with its key tests reported."""
    p = Project(spark, root)
    staged = materialize(p.stg_customers, "stg_customers", "view")
    report(spark, customer_tests(staged))
    return staged


def stg_orders(spark: SparkSession, root: str, target: str = staging.PROD, as_of: dt.date | None = None) -> DataFrame:
    """Staged orders, published as a view, with the four order tests reported."""
    p = Project(spark, root, target, as_of)
    staged = materialize(p.stg_orders, "stg_orders", "view")
    report(spark, order_tests(staged, p.stg_customers))
    return staged


def limit_in_dev_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders of a development build on 2024-10-31: the last 30 days only."""
    return Project(spark, root, target="dev", as_of=dt.date(2024, 10, 31)).stg_orders


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments on a full load, stored as a table, with the source tests reported."""
    p = Project(spark, root)
    work = workspace(spark, "stg_payments")
    stored = materialize(p.stg_payments, "stg_payments", "table", f"{work}/stg_payments")
    report(spark, payment_source_tests(p.source("payments")))
    return stored


def order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Successful staged payment amounts summed per order."""
    return Project(spark, root).order_payments


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact on a full load, stored as a table, with its tests reported."""
    p = Project(spark, root)
    work = workspace(spark, "fct_orders")
    stored = materialize(p.fct_orders, "fct_orders", "table", f"{work}/fct_orders")
    report(spark, fct_orders_tests(stored))
    return stored


def order_status_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order fact with status, the body shared by the incremental loads."""
    return Project(spark, root).order_status_fact


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension, stored as a table."""
    p = Project(spark, root)
    work = workspace(spark, "dim_customers")
    return materialize(p.dim_customers, "dim_customers", "table", f"{work}/dim_customers")


def quarterly_revenue_trends(spark: SparkSession, root: str) -> DataFrame:
    """Completed-order count, revenue and distinct customers per quarter."""
    return marts.quarterly_revenue_trends(Project(spark, root).order_status_fact)


def approx_quarterly_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly report with distinct customers estimated from sketches."""
    return marts.approx_quarterly_unique_customers(Project(spark, root).order_status_fact)


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of paid order amounts per year."""
    return marts.approx_amount_quantiles(Project(spark, root).fct_orders)


def partitioned_fact_write(spark: SparkSession, root: str) -> DataFrame:
    """The order fact with status stored partitioned by order month, read back."""
    p = Project(spark, root)
    rows = p.order_status_fact.withColumn("order_month", F.trunc("order_date", "month"))
    path = f"{workspace(spark, 'order_status_fact_by_month')}/order_status_fact"
    store = StoredTable(spark, path, rows.schema, partition_by="order_month")
    store.overwrite(rows)
    return store.read()


# ---------------------------------------------------------------------------
# validation split of the staged payments

QUARANTINE_REASONS = ("null_order", "bad_method", "bad_status", "unknown_order")


def quarantine_payments(stg: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Staged payments with ``reason``: NULL when clean, else the first failing rule."""
    known = known_orders.select(F.col("id").alias("__known")).distinct()
    flagged = stg.join(known, stg["order_id"] == known["__known"], "left")
    method_ok = F.coalesce(F.col("payment_method").isin(list(staging.PAYMENT_METHODS)), F.lit(False))
    status_ok = F.coalesce(F.col("status").isin(list(staging.PAYMENT_STATUSES)), F.lit(False))
    reason = (
        F.when(F.col("order_id").isNull(), "null_order")
        .when(~method_ok, "bad_method")
        .when(~status_ok, "bad_status")
        .when(F.col("__known").isNull(), "unknown_order")
    )
    return flagged.select(*stg.columns, reason.alias("reason"))


def quarantine_invalid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Split staged payments into a valid table and a quarantine table with reasons."""
    p = Project(spark, root)
    known = p.source("shop_orders").select("id").unionByName(p.source("order_changes").select("id"))
    work = workspace(spark, "payments_quarantine")
    checked = quarantine_payments(p.stg_payments, known)
    stored = StoredTable(spark, f"{work}/checked", checked.schema)
    stored.overwrite(checked)
    rows = stored.read()
    rows.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{work}/valid")
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{work}/quarantine")
    return rows


# ---------------------------------------------------------------------------
# customer history


def extract_runs(extracts: DataFrame) -> list[tuple[int, dt.datetime]]:
    """(extract_no, extracted_at) of every extract, in order: one small row per extract."""
    rows = extracts.groupBy("extract_no").agg(F.min("extracted_at").alias("at")).orderBy("extract_no")
    return [(r.extract_no, r.at) for r in rows.collect()]


def history_store(spark: SparkSession, path: str) -> StoredTable:
    """The stored customer history, partitioned by valid_to (open rows in the NULL partition)."""
    schema = StructType(
        [
            StructField("customer_id", LongType()),
            StructField("first_name", StringType()),
            StructField("last_name", StringType()),
            StructField("valid_from", TimestampNTZType()),
            StructField("valid_to", TimestampNTZType()),
            StructField("scd_id", StringType()),
        ]
    )
    return StoredTable(spark, path, schema, partition_by="valid_to")


def snapshot_extracts(spark: SparkSession, extracts: DataFrame, store: StoredTable, runs) -> StoredTable:
    for extract_no, at in runs:
        current = extracts.where(F.col("extract_no") == extract_no).select(
            F.col("id").alias("customer_id"), "first_name", "last_name"
        )
        snapshot_run(store, current, "customer_id", ["first_name", "last_name"], at)
        log.info("snapshot of extract %s at %s", extract_no, at)
    return store


def customer_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of customer names after one snapshot run per nightly extract."""
    p = Project(spark, root)
    extracts = p.source("customer_extracts")
    store = history_store(spark, f"{workspace(spark, 'customer_history')}/history")
    snapshot_extracts(spark, extracts, store, extract_runs(extracts))
    return store.read()


# ---------------------------------------------------------------------------
# the whole production build

MODEL_KINDS = (
    ("stg_customers", "view"),
    ("stg_orders", "view"),
    ("stg_payments", "table"),
    ("fct_orders", "table"),
    ("dim_customers", "table"),
    ("order_status_fact", "table"),
    ("quarterly_revenue_trends", "table"),
    ("customer_history_snapshot", "snapshot"),
)


def build_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Build every model in dependency order, then run all declared tests.

    Returns one row per model: its name, stored row count and kind. A failing
    test is reported and does not stop the build.
    """
    p = Project(spark, root)
    work = workspace(spark, "build")
    built: dict[str, DataFrame] = {}
    built["stg_customers"] = materialize(p.stg_customers, "stg_customers", "view")
    built["stg_orders"] = materialize(p.stg_orders, "stg_orders", "view")
    built["stg_payments"] = materialize(p.stg_payments, "stg_payments", "table", f"{work}/stg_payments")
    paid = marts.order_payments(built["stg_payments"])
    built["fct_orders"] = materialize(marts.fct_orders(built["stg_orders"], paid), "fct_orders", "table", f"{work}/fct_orders")
    built["dim_customers"] = materialize(
        marts.dim_customers(built["stg_customers"], built["fct_orders"]), "dim_customers", "table", f"{work}/dim_customers"
    )
    built["order_status_fact"] = materialize(
        marts.order_status_fact(built["stg_orders"], paid), "order_status_fact", "table", f"{work}/order_status_fact"
    )
    built["quarterly_revenue_trends"] = materialize(
        marts.quarterly_revenue_trends(built["order_status_fact"]), "quarterly_revenue_trends", "table",
        f"{work}/quarterly_revenue_trends",
    )
    extracts = p.source("customer_extracts")
    runs = extract_runs(extracts)
    store = history_store(spark, f"{work}/customer_history_snapshot")
    snapshot_extracts(spark, extracts, store, runs[-1:])
    built["customer_history_snapshot"] = store.read()
    log.info("built snapshot customer_history_snapshot")

    tests = (
        customer_tests(built["stg_customers"])
        + order_tests(built["stg_orders"], built["stg_customers"])
        + payment_source_tests(p.source("payments"))
        + fct_orders_tests(built["fct_orders"])
        + [order_total_test(built["stg_payments"])]
    )
    report(spark, tests)

    counts = None
    for name, kind in MODEL_KINDS:
        row = built[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "row_count", F.lit(kind).alias("kind")
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
