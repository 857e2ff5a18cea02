"""Staging models: rename and type the raw sources, one row per source row or key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.reshape import deduplicate

# Accepted order states, in lifecycle order.
ORDER_STATUSES = ("completed", "shipped", "placed", "returned", "return_pending")
# Accepted payment methods.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
# Accepted payment outcomes.
PAYMENT_STATUSES = ("success", "fail")
# Dates at or before this day are placeholders, not real dates.
DATE_FLOOR = dt.date(1900, 1, 1)
TIMESTAMP_FLOOR = dt.datetime(1900, 1, 1)

PROD = "prod"


def stg_customers(customers: DataFrame) -> DataFrame:
    """customer_id plus both names exactly as stored."""
    return customers.select(
        F.col("id").alias("customer_id"), F.col("first_name"), F.col("last_name")
    )


def limit_in_dev(
    df: DataFrame, column: str, n_days: int = 1000, target: str = PROD, as_of: dt.date | None = None
) -> DataFrame:
    """Outside the production target keep rows with ``column >= as_of - n_days`` (days, not rows)."""
    if target == PROD:
        return df
    as_of = as_of or dt.date.today()
    return df.where(F.col(column) >= F.lit(as_of - dt.timedelta(days=n_days)))


def stg_orders(orders: DataFrame, target: str = PROD, as_of: dt.date | None = None, also: Sequence[str] = ()) -> DataFrame:
    """order_id, customer_id, order_date, status as stored, and the columns ``also``; the last 30 days outside prod."""
    staged = orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("order_date"),
        F.col("status"),
        *also,
    )
    return limit_in_dev(staged, "order_date", 30, target, as_of)


def latest_captures(payments: DataFrame) -> DataFrame:
    """The payment source as it stands: per id the capture with the greatest batched_at.

    Ties go to the larger amount, then the larger status; exact repeats count once.
    """
    return deduplicate(
        payments,
        partition_by=["id"],
        order_by=[F.col("batched_at").desc(), F.col("amount").desc(), F.col("status").desc()],
    )


def cents_to_units(cents) -> F.Column:
    """Integer cents as an exact decimal(20,2) amount."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(20,2)")


def stage_payments(rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Rename, convert cents to units, keep the columns ``also``, and drop payments created at or before 1900-01-01."""
    return rows.where(F.col("created") > F.lit(TIMESTAMP_FLOOR)).select(
        F.col("id").alias("payment_id"),
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        F.col("status"),
        cents_to_units(F.col("amount")).alias("amount"),
        F.col("created").alias("created_at"),
        *also,
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    """Staged payments on a full load: one row per payment id as it currently stands."""
    return stage_payments(latest_captures(payments))
