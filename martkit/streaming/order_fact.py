"""The order fact kept current from two streams: order changes and payment captures.

Both streams feed one query, so a micro-batch may hold changes, captures or both,
in any order. An order's row keeps its latest change and the sum of its
successful payments; a payment that comes before its order waits in a row without
a change. For each payment the latest capture is stored. A newer one takes the
amount of the one before it back from the order that had it and gives its own
amount to its own order.

Orders are written before captures, each together with the number of the
micro-batch. If a run stops between the two, the repeated micro-batch finds the
captures as they were and the orders already done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from martkit.operators.incremental import load_latest
from martkit.operators.store import StoredTable
from martkit.plans import marts, staging
from martkit.plans.replay import latest_changes
from martkit.session import workspace
from martkit.sources import SCHEMAS
from martkit.streaming.jobs import capture_order, captures_store, read_stream, with_quarter
from martkit.streaming.upserts import run_to_end

#: Orders are stored in ranges of so many ids; since ids grow, a micro-batch touches few ranges of a large table.
IDS_PER_RANGE = 1_000_000
ORDER_COLUMNS = ("change_id", "user_id", "order_date", "status", "deleted")
ORDERS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("change_id", LongType()),
        StructField("user_id", LongType()),
        StructField("order_date", DateType()),
        StructField("status", StringType()),
        StructField("deleted", BooleanType()),
        StructField("cents", LongType()),
        StructField("id_range", IntegerType()),
    ]
)


def paid_differences(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``id`` of an order and the ``cents`` by which its paid amount changes.

    ``new`` holds captures, any number per payment; ``stored`` the captures known
    so far, one per payment.
    """
    counts = (F.col("status") == "success") & (F.col("created") > F.lit(staging.TIMESTAMP_FLOOR))
    capture = F.struct("batched_at", "amount", "status", "orderid", F.when(counts, F.col("amount")).otherwise(0).alias("cents"))
    latest = new.groupBy("id").agg(F.max(capture).alias("new"))
    known = stored.select("id", capture.alias("old"))
    rank = lambda c: F.struct(*[F.col(f"{c}.{k}") for k in ("batched_at", "amount", "status")])
    replaced = latest.join(known, "id", "left").where(F.col("old").isNull() | (rank("new") > rank("old")))
    moves = F.array(
        F.struct(F.col("new.orderid").alias("id"), F.col("new.cents").alias("cents")),
        F.struct(F.col("old.orderid").alias("id"), (-F.col("old.cents")).alias("cents")),
    )
    return replaced.select(F.inline(moves)).where("id IS NOT NULL").groupBy("id").agg(F.sum("cents").alias("cents"))


class OrderFact:
    """The stored orders and captures below ``work``, together with the query's progress."""

    def __init__(self, spark: SparkSession, work: str):
        self.work = work
        self.orders = StoredTable(spark, f"{work}/orders", ORDERS_SCHEMA, "id_range")
        self.captures = captures_store(spark, f"{work}/latest_captures")

    def run(self, changes: DataFrame, captures: DataFrame) -> None:
        """Take in everything that both streams hold now."""
        kinds = {"change": SCHEMAS["order_changes"], "capture": SCHEMAS["payments"]}
        tagged = [
            stream.select(*[F.struct("*").alias(k) if k == kind else F.lit(None).cast(schema).alias(k) for k, schema in kinds.items()])
            for kind, stream in (("change", changes), ("capture", captures))
        ]
        run_to_end(tagged[0].union(tagged[1]), self.add, f"{self.work}/checkpoint")

    def add(self, batch: DataFrame, number: int) -> None:
        batch = batch.persist()  # read several times; lost blocks are computed anew
        captures = with_quarter(batch.where("capture IS NOT NULL").select("capture.*"))
        if self.orders.note.get("batch") != number:
            self._change_orders(batch.where("change IS NOT NULL").select("change.*"), captures, number)
        if self.captures.note.get("batch") != number:
            load_latest(self.captures, captures, "id", capture_order(), {"batch": number})
        batch.unpersist()

    def _change_orders(self, changes: DataFrame, captures: DataFrame, number: int) -> None:
        order = F.struct(*ORDER_COLUMNS)
        changed = latest_changes(changes).select("id", order.alias("order"), F.lit(0).cast("long").alias("cents"))
        paid = paid_differences(captures, self.captures.read()).select("id", F.lit(None).alias("order"), "cents")
        incoming = changed.union(paid).withColumn("id_range", F.floor(F.col("id") / IDS_PER_RANGE).cast("int")).persist()
        ranges = [r[0] for r in incoming.select("id_range").distinct().collect()]
        stored = self.orders.read(ranges).select("id", F.when(F.col("change_id").isNotNull(), order).alias("order"), "cents", "id_range")
        # orders compare by their first field, the change id; a missing one never wins
        merged = stored.union(incoming).groupBy("id", "id_range").agg(F.max("order").alias("order"), F.sum("cents").alias("cents"))
        self.orders.replace_partitions(merged.select("id", "order.*", "cents", "id_range"), ranges, {"batch": number})
        incoming.unpersist()

    def rows(self) -> DataFrame:
        """The order fact with status: orders that exist and are not deleted."""
        return self.orders.read().where("NOT deleted").select(
            F.col("id").alias("order_id"),
            F.col("user_id").alias("customer_id"),
            "order_date",
            "status",
            staging.cents_to_units(F.col("cents")).cast(marts.AMOUNT).alias("amount"),
        )


def order_fact_stream(spark: SparkSession, root: str) -> DataFrame:
    """The order fact with status after both streams, order changes and payments, were taken in."""
    fact = OrderFact(spark, workspace(spark, "order_fact_stream"))
    fact.run(read_stream(spark, root, "order_changes"), read_stream(spark, root, "payments"))
    return fact.rows()
