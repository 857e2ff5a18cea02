"""Campaign reports: orders credited to campaigns, and daily views per campaign source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from martkit.functions.web import url_parameter
from martkit.operators.asof import attach_latest
from martkit.operators.enrich import UTM_PARAMETERS
from martkit.operators.store import StoredTable
from martkit.plans import marts, staging
from martkit.plans.replay import replay_source
from martkit.plans.web import distinct_views
from martkit.session import workspace
from martkit.sources import read_source

#: The account that all visitors without one share; its views say nothing about who ordered.
GUEST = 1
CREDIT_AS_OF = dt.datetime(2025, 1, 16)


def credited_orders(orders: DataFrame, changes: DataFrame, views: DataFrame) -> DataFrame:
    """``orders`` with the campaign parameters of their customer's last campaign view before the order was inserted.

    They are NULL for the guest account and for orders without such a view, an
    insert change or a customer.
    """
    tagged = views.select("view_id", "viewed_at", "customer_id", *[url_parameter(F.col("page_url"), p).alias(p) for p in UTM_PARAMETERS])
    tagged = tagged.where((F.col("customer_id") != GUEST) & F.coalesce(*UTM_PARAMETERS).isNotNull())
    inserted = changes.where(F.lower("op") == "insert").groupBy(F.col("id").alias("order_id")).agg(F.min("changed_at").alias("ordered_at"))
    timed = orders.join(inserted, "order_id", "left")
    # the guest's orders keep no time, so they are not sorted with anyone's views
    timed = timed.withColumn("ordered_at", F.when(F.col("customer_id") != GUEST, F.col("ordered_at")))
    credited = attach_latest(timed, tagged, "customer_id", "ordered_at", "viewed_at", "view_id")
    return credited.select(*orders.columns, *[F.col(f"event.{p}").alias(p) for p in UTM_PARAMETERS])


def campaign_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per campaign that the ordering customers last came from."""
    changes = read_source(spark, root, "order_changes")
    paid = marts.order_payments(staging.stg_payments(read_source(spark, root, "payments")))
    orders = marts.order_status_fact(staging.stg_orders(replay_source(changes, CREDIT_AS_OF)), paid)
    credited = credited_orders(orders, changes, read_source(spark, root, "page_views"))
    return credited.groupBy(*UTM_PARAMETERS).agg(F.count("*").alias("n_orders"), F.sum("amount").cast(marts.AMOUNT).alias("revenue"))


#: More sources than this are a sign of broken links, not of campaigns.
MAX_SOURCES = 2000


def store_source_pivot(views: DataFrame, path: str) -> StoredTable:
    """Daily views as a stored table with one column per campaign source found.

    Sources differ in ways that column names may not (case, spaces), so the
    columns are numbered and the table's note lists the source of each. Every day
    with views has a row, with 0 where a source had none.
    """
    per_day = (
        distinct_views(views)
        .groupBy(F.to_date("viewed_at").alias("view_date"), url_parameter(F.col("page_url"), "utm_source").alias("source"))
        .agg(F.count("*").alias("n"))
        .persist()
    )
    found = [r.source for r in per_day.where("source IS NOT NULL").select("source").distinct().orderBy("source").limit(MAX_SOURCES + 1).collect()]
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} campaign sources")
    names = [f"source_{i}" for i in range(len(found))]
    # values are numbered by a join, not compared one column at a time
    numbers = views.sparkSession.createDataFrame(list(zip(found, names, strict=True)), "source string, name string")
    wide = per_day.join(F.broadcast(numbers), "source", "left").groupBy("view_date").pivot("name", names or ["none"]).agg(F.sum("n")).na.fill(0)
    schema = StructType([StructField("view_date", DateType()), *[StructField(n, LongType()) for n in names]])
    store = StoredTable(views.sparkSession, path, schema)
    store.overwrite(wide.select("view_date", *names), {"sources": found})
    per_day.unpersist()
    return store


def source_views(store: StoredTable) -> DataFrame:
    """The stored pivot in long form: one row per day and source."""
    pairs = [F.struct(F.lit(v).alias("utm_source"), F.col(f"source_{i}").alias("n_views")) for i, v in enumerate(store.note["sources"])]
    none = F.array().cast("array<struct<utm_source: string, n_views: bigint>>")
    return store.read().select("view_date", F.inline(F.array(*pairs) if pairs else none))


def campaign_source_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views per campaign source, from a stored table that grows a column with each new source."""
    path = f"{workspace(spark, 'source_pivot')}/daily_views"
    return source_views(store_source_pivot(read_source(spark, root, "page_views"), path))
