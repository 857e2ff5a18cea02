"""Declared schemas of the raw source tables and a reader that applies them.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``. Reading with the
declared schema keeps types stable whatever the writer inferred and lets Spark
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # customer master: key id, names as typed by customers
    "shop_customers": _schema(
        ("id", LongType()), ("first_name", StringType()), ("last_name", StringType())
    ),
    # nightly full extracts of the customer source
    "customer_extracts": _schema(
        ("extract_no", IntegerType()),
        ("extracted_at", TimestampNTZType()),
        ("id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
    ),
    # order source
    "shop_orders": _schema(
        ("id", LongType()),
        ("user_id", LongType()),
        ("order_date", DateType()),
        ("status", StringType()),
    ),
    # change feed of the order source
    "order_changes": _schema(
        ("change_id", LongType()),
        ("id", LongType()),
        ("user_id", LongType()),
        ("order_date", DateType()),
        ("status", StringType()),
        ("op", StringType()),
        ("changed_at", TimestampNTZType()),
    ),
    # payment processor landing table, one row per capture
    "payments": _schema(
        ("id", StringType()),
        ("orderid", LongType()),
        ("paymentmethod", StringType()),
        ("status", StringType()),
        ("amount", LongType()),
        ("created", TimestampNTZType()),
        ("batched_at", TimestampNTZType()),
    ),
    # web shop page views
    "page_views": _schema(
        ("view_id", StringType()),
        ("viewed_at", TimestampNTZType()),
        ("customer_id", LongType()),
        ("page_url", StringType()),
        ("referrer_url", StringType()),
        ("geo_lat", DoubleType()),
        ("geo_lon", DoubleType()),
    ),
    # the chain's stores
    "shop_locations": _schema(
        ("store_id", LongType()),
        ("store_code", StringType()),
        ("store_name", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("opened_on", DateType()),
        ("closed_on", DateType()),
    ),
}


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a declared raw table from ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(root, name))
