"""The data-quality checks the mart runs, each as a job over the raw tables.

Every check job returns its violating rows (or comparison table); ``check_suite``
runs them all in one job, stores each check's violations and reports failures
and severity per check.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import checks as chk
from martkit.operators.reshape import dealt_by_key
from martkit.operators.suite import Check, run_checks
from martkit.plans import marts, staging
from martkit.plans.build import customer_history_snapshot as build_history
from martkit.plans.project import Project
from martkit.operators.enrich import url_breakdown
from martkit.session import workspace

# Payment methods that must never occur.
FORBIDDEN_METHODS = ("paypal", "store_credit")
RECENCY_AS_OF = dt.datetime(2025, 1, 15)


class CheckedProject(Project):
    """The project with its payments deduplicated in tasks of a bounded number of captures."""

    @cached_property
    def stg_payments(self) -> DataFrame:
        captures = self.source("payments")
        return staging.stg_payments(dealt_by_key(captures, "id", captures.count()))


def _views_with_parts(p: Project) -> DataFrame:
    return url_breakdown(p.source("page_views"))


def _known_order_ids(p: Project) -> DataFrame:
    return p.source("shop_orders").select("id").unionByName(p.source("order_changes").select("id"))


def _by_order(p: Project) -> tuple[DataFrame, DataFrame]:
    """Staged orders and paid amounts, both dealt by order to tasks of a bounded number of rows."""
    rows = p.source("shop_orders").count()
    return dealt_by_key(p.stg_orders, "order_id", rows), dealt_by_key(p.order_payments, "order_id", rows)


def _fct_with_status(p: Project) -> DataFrame:
    orders, paid = _by_order(p)
    return marts.fct_orders(orders, paid).join(orders.select("order_id", "status"), "order_id", "left")


# one builder per check: Project -> violations ---------------------------------

def v_unique(p: Project) -> DataFrame:
    """Payment ids landing in more than one row of the raw table, with their row count."""
    return chk.check_unique(p.source("payments"), "id")


def v_not_null(p: Project) -> DataFrame:
    """Raw payments without an order id."""
    return chk.check_not_null(p.source("payments"), "orderid")


def v_accepted_values(p: Project) -> DataFrame:
    """Order states outside the accepted list, compared exactly, with their counts."""
    return chk.check_accepted_values(p.source("shop_orders"), "status", staging.ORDER_STATUSES)


def v_relationships(p: Project) -> DataFrame:
    """Order customer keys that match no customer row (repeats kept)."""
    return chk.check_relationships(p.source("shop_orders"), "user_id", p.source("shop_customers"), "id")


def v_equal_rowcount(p: Project) -> DataFrame:
    """Staged orders against the order fact, counted per status and full-joined."""
    out = chk.check_equal_rowcount(p.stg_orders, _fct_with_status(p), by=["status"])
    return out


def v_fewer_rows_than(p: Project) -> DataFrame:
    """Row counts of the order fact against staged orders, with the delta score."""
    return chk.check_fewer_rows_than(p.fct_orders, p.stg_orders)


def v_equality(p: Project) -> DataFrame:
    """Rows of fct_orders and of the order fact with status found on one side only."""
    cols = ["order_id", "customer_id", "order_date", "amount"]
    sources = _by_order(p)
    return chk.check_equality(marts.fct_orders(*sources), marts.order_status_fact(*sources), compare_columns=cols, precision=2).select(
        "order_id", "customer_id", "order_date", F.col("amount").cast("decimal(30,2)").alias("amount"), "which_diff"
    )


def v_expression_is_true(p: Project) -> DataFrame:
    """Successful staged payments whose amount is not positive."""
    return chk.check_expression_is_true(p.stg_payments, "status <> 'success' or amount > 0")


def v_recency(p: Project) -> DataFrame:
    """Hosts whose newest page view is older than three days before 2025-01-15."""
    return chk.check_recency(_views_with_parts(p), "viewed_at", "day", 3, RECENCY_AS_OF, by=["url_host"])


def v_at_least_one(p: Project) -> DataFrame:
    """Hosts whose page views never carry a customer."""
    return chk.check_at_least_one(_views_with_parts(p), "customer_id", by=["url_host"])


def v_not_constant(p: Project) -> DataFrame:
    """Orders whose staged payments all use one payment method."""
    return chk.check_not_constant(p.stg_payments, "payment_method", by=["order_id"])


def v_not_empty_string(p: Project) -> DataFrame:
    """Customers whose first name is empty after trimming spaces."""
    return chk.check_not_empty_string(p.source("shop_customers"), "first_name").select("id", "first_name")


def v_cardinality_equality(p: Project) -> DataFrame:
    """(order, row count) pairs that differ between the order fact and staged payments."""
    return chk.check_cardinality_equality(marts.fct_orders(*_by_order(p)), "order_id", p.stg_payments, "order_id")


def v_not_null_proportion(p: Project) -> DataFrame:
    """Hosts where under three quarters of the page views carry a latitude."""
    return chk.check_not_null_proportion(_views_with_parts(p), "geo_lat", 0.75, 1.0, by=["url_host"])


def v_not_accepted_values(p: Project) -> DataFrame:
    """Forbidden payment methods (paypal, store_credit) present in the raw table."""
    return chk.check_not_accepted_values(p.source("payments"), "paymentmethod", FORBIDDEN_METHODS)


def v_relationships_where(p: Project) -> DataFrame:
    """Successful staged payments whose order is in neither order table."""
    return chk.check_relationships_where(
        p.stg_payments, "order_id", _known_order_ids(p), "id",
        from_condition=F.col("status") == "success", keep=[F.col("payment_id").alias("id")],
    )


def v_mutually_exclusive_ranges(p: Project, history: DataFrame | None = None) -> DataFrame:
    """Customer history versions overlapping the next version of the same customer."""
    if history is None:
        history = build_history(p.spark, p.root)
    upper = F.coalesce(F.col("valid_to"), F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz"))
    return chk.check_mutually_exclusive_ranges(
        history, F.col("valid_from"), upper, partition_by=["customer_id"]
    ).select("customer_id", "valid_from")


def v_sequential_values(p: Project) -> DataFrame:
    """Extract rows that do not follow the previous extract number of their customer by one."""
    return chk.check_sequential_values(p.source("customer_extracts"), "extract_no", 1, by=["id"])


def v_unique_combination(p: Project) -> DataFrame:
    """(extract_no, id) pairs landing in more than one extract row."""
    return chk.check_unique_combination(p.source("customer_extracts"), ["extract_no", "id"])


def v_accepted_range(p: Project) -> DataFrame:
    """Raw payments whose amount in cents lies outside 0..10,000,000."""
    return chk.check_accepted_range(p.source("payments"), "amount", 0, 10_000_000)


def _job(builder):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return builder(CheckedProject(spark, root))

    job.__doc__ = builder.__doc__
    return job


check_unique = _job(v_unique)
check_not_null = _job(v_not_null)
check_accepted_values = _job(v_accepted_values)
check_relationships = _job(v_relationships)
check_equal_rowcount = _job(v_equal_rowcount)
check_fewer_rows_than = _job(v_fewer_rows_than)
check_equality = _job(v_equality)
check_expression_is_true = _job(v_expression_is_true)
check_recency = _job(v_recency)
check_at_least_one = _job(v_at_least_one)
check_not_constant = _job(v_not_constant)
check_not_empty_string = _job(v_not_empty_string)
check_cardinality_equality = _job(v_cardinality_equality)
check_not_null_proportion = _job(v_not_null_proportion)
check_not_accepted_values = _job(v_not_accepted_values)
check_relationships_where = _job(v_relationships_where)
check_mutually_exclusive_ranges = _job(v_mutually_exclusive_ranges)
check_sequential_values = _job(v_sequential_values)
check_unique_combination = _job(v_unique_combination)
check_accepted_range = _job(v_accepted_range)


def check_non_negative_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose staged payments, of any status, sum below zero."""
    return chk.check_non_negative_total(CheckedProject(spark, root).stg_payments)


SUITE = (
    ("check_unique", v_unique, None, "error"),
    ("check_not_null", v_not_null, None, "error"),
    ("check_accepted_values", v_accepted_values, None, "error"),
    ("check_relationships", v_relationships, None, "error"),
    ("check_equal_rowcount", v_equal_rowcount, lambda v: F.sum(F.coalesce(F.col("diff_count"), F.lit(0))), "error"),
    ("check_fewer_rows_than", v_fewer_rows_than, lambda v: F.sum("row_count_delta"), "error"),
    ("check_equality", v_equality, chk.equality_failures, "error"),
    ("check_expression_is_true", v_expression_is_true, None, "error"),
    ("check_recency", v_recency, None, "warn"),
    ("check_at_least_one", v_at_least_one, None, "error"),
    ("check_not_constant", v_not_constant, None, "error"),
    ("check_not_empty_string", v_not_empty_string, None, "error"),
    ("check_cardinality_equality", v_cardinality_equality, None, "error"),
    ("check_not_null_proportion", v_not_null_proportion, None, "warn"),
    ("check_not_accepted_values", v_not_accepted_values, None, "error"),
    ("check_relationships_where", v_relationships_where, None, "error"),
    ("check_mutually_exclusive_ranges", v_mutually_exclusive_ranges, None, "error"),
    ("check_sequential_values", v_sequential_values, None, "error"),
    ("check_unique_combination", v_unique_combination, None, "error"),
    ("check_accepted_range", v_accepted_range, None, "error"),
)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """All configured checks in one job: failures and pass/warn/error per check.

    Each check's violations are stored under a fresh folder before counting.
    """
    p = CheckedProject(spark, root)
    checks = [
        Check(name, (lambda b=build: b(p)), failures, severity) for name, build, failures, severity in SUITE
    ]
    return run_checks(spark, checks, store_root=workspace(spark, "check_suite"))
