"""Streaming jobs over the landing tables, each ending in a stored, queryable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from martkit.operators.incremental import load_latest
from martkit.operators.store import StoredTable
from martkit.plans import staging
from martkit.plans.replay import SOURCE_COLUMNS
from martkit.session import workspace
from martkit.sources.tables import SCHEMAS
from martkit.streaming.upserts import run_to_end


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # as a glob, the path may be one file as well as a folder of files
    return reader.parquet(f"{root.rstrip('/')}/{{{name}}}.parquet")


# payments -------------------------------------------------------------------

def capture_order():
    """Latest capture first: batched_at, then amount, then status, all descending."""
    return [F.col("batched_at").desc(), F.col("amount").desc(), F.col("status").desc()]


def captures_store(spark: SparkSession, path: str) -> StoredTable:
    """Payment captures by the quarter in which the payment was created: a micro-batch touches few quarters."""
    return StoredTable(spark, path, StructType([*SCHEMAS["payments"], StructField("created_quarter", DateType())]), "created_quarter")


def with_quarter(captures: DataFrame) -> DataFrame:
    return captures.withColumn("created_quarter", F.trunc("created", "quarter"))


def payments_upsert(spark: SparkSession, stream: DataFrame, work: str) -> StoredTable:
    """Keep the latest capture of every payment id; late older captures never overwrite it."""
    store = captures_store(spark, f"{work}/latest_captures")
    run_to_end(stream, lambda batch, _: load_latest(store, with_quarter(batch), "id", capture_order()), f"{work}/checkpoint")
    return store


def payments_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments kept current from the payment landing stream."""
    work = workspace(spark, "payments_stream")
    store = payments_upsert(spark, read_stream(spark, root, "payments"), work)
    return staging.stage_payments(store.read())


# order changes ---------------------------------------------------------------

def change_order():
    """Latest change first."""
    return [F.col("change_id").desc()]


def changes_store(spark: SparkSession, path: str) -> StoredTable:
    """Order changes by the month of the order date."""
    return StoredTable(spark, path, StructType([*SCHEMAS["order_changes"], StructField("order_month", DateType())]), "order_month")


def with_order_month(changes: DataFrame) -> DataFrame:
    return changes.withColumn("order_month", F.trunc("order_date", "month"))


def order_changes_apply(spark: SparkSession, stream: DataFrame, work: str) -> StoredTable:
    """Keep per order id its latest change, deletes included, so no change regresses an order."""
    store = changes_store(spark, f"{work}/latest_changes")
    run_to_end(stream, lambda batch, _: load_latest(store, with_order_month(batch), "id", change_order()), f"{work}/checkpoint")
    return store


def order_changes_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """The stored copy of the order source after applying the change stream."""
    work = workspace(spark, "order_changes_stream")
    store = order_changes_apply(spark, read_stream(spark, root, "order_changes"), work)
    latest = store.read()
    return latest.where(F.lower("op") != F.lit("delete")).select(*SOURCE_COLUMNS)


# page views per hour -----------------------------------------------------------

SEEN_SCHEMA = StructType(
    [
        StructField("view_id", StringType()),
        StructField("viewed_at", TimestampNTZType()),
        StructField("customer_id", LongType()),
        StructField("view_day", DateType()),
    ]
)
HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("n_views", LongType()),
        StructField("n_customers", LongType()),
        StructField("view_day", DateType()),
    ]
)


class HourlyViews:
    """Exact distinct views and customers per event-time hour, for any lateness.

    Every distinct view is kept once in a table partitioned by its day; a
    micro-batch adds the views not seen before and recounts only the days it
    touched. A repeated delivery is found in its own day's partition however late
    it arrives, and a replayed micro-batch adds nothing, so restarts are exact.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.seen = StoredTable(spark, f"{work}/views_seen", SEEN_SCHEMA, partition_by="view_day")
        self.hourly = StoredTable(spark, f"{work}/hourly", HOURLY_SCHEMA, partition_by="view_day")

    def add(self, batch: DataFrame, _number: int = 0) -> None:
        fresh = batch.select("view_id", "viewed_at", "customer_id").withColumn(
            "view_day", F.to_date("viewed_at")
        ).dropDuplicates(["view_id"])
        days = {r[0] for r in fresh.select("view_day").distinct().collect()}
        if not days:
            return
        if self.seen.exists():
            known = self.seen.read(days).select("view_id")
            fresh = fresh.join(known, "view_id", "left_anti")
        self.seen.append(fresh)
        views = self.seen.read(days)
        counts = views.groupBy(F.date_trunc("hour", "viewed_at").cast("timestamp_ntz").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_views"),
            F.count_distinct("customer_id").alias("n_customers"),
        ).withColumn("view_day", F.to_date("window_start"))
        self.hourly.replace_partitions(counts, days)


def page_views_hourly(spark: SparkSession, stream: DataFrame, work: str) -> StoredTable:
    views = HourlyViews(spark, work)
    run_to_end(stream, views.add, f"{work}/checkpoint")
    return views.hourly


def page_views_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct views and customers per event-time hour, from the page view stream."""
    work = workspace(spark, "page_views_hourly")
    store = page_views_hourly(spark, read_stream(spark, root, "page_views"), work)
    return store.read().drop("view_day")
