"""Event-time batch loads of staged payments, and what a high-water-mark ingest of them misses."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from martkit.operators.batches import batch_start, batch_starts, process_batches, run_batches
from martkit.operators.store import StoredTable
from martkit.plans import loads, staging
from martkit.session import workspace
from martkit.sources import SCHEMAS, read_source

VERSION_SCHEMA = StructType([*SCHEMAS["payments"], StructField("replaced_at", TimestampNTZType()), StructField("created_month", DateType())])
BATCH_SCHEMA = StructType([*[f for f in loads.STG_PAYMENTS_SCHEMA if f.name != "created_month"], StructField("batch", TimestampNTZType())])


class PaymentSource:
    """Staged payments as of any run time: captures with the time at which a later one replaced them, stored by month."""

    def __init__(self, payments: DataFrame, path: str):
        self.versions = StoredTable(payments.sparkSession, path, VERSION_SCHEMA, "created_month")
        if not self.versions.exists():
            in_order = Window.partitionBy("id").orderBy("batched_at", "amount", "status")
            timed = payments.withColumn("replaced_at", F.lead("batched_at").over(in_order))
            self.versions.overwrite(timed.withColumn("created_month", F.trunc("created", "month")))

    def created_in(self, start: dt.datetime, end: dt.datetime, run: dt.datetime) -> DataFrame:
        """Payments created from ``start`` until before ``end``, as captured before ``run``."""
        months = [m.date() for m in batch_starts(start, end, "month")]
        current = (F.col("batched_at") < F.lit(run)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.lit(run)))
        inside = (F.col("created") >= F.lit(start)) & (F.col("created") < F.lit(end))
        return staging.stage_payments(self.versions.read(months).where(current & inside))


def run_payment_batches(store: StoredTable, source: PaymentSource, size: str, begin: dt.datetime, run: dt.datetime) -> list[dt.datetime]:
    """One run: its own batch and the three before it, or all from ``begin`` on a first run; returns those processed."""

    def rows_of(start: dt.datetime) -> DataFrame:
        rows = source.created_in(start, batch_start(start, size, 1), run)
        return rows.withColumn("batch", F.lit(start).cast("timestamp_ntz"))

    # a first run that was stopped half-way is still a first run
    first = not store.exists() or store.note.get("first") == run.isoformat()
    if not store.exists():
        store.overwrite(store.read(), {"first": run.isoformat()})
    return process_batches(store, rows_of, run_batches(run, begin, size, first), f"run {run}")


#: Begin and last run of each target, by size of its batches.
PAYMENT_TARGETS = {
    "hour": (dt.datetime(2024, 12, 28), dt.datetime(2024, 12, 30)),
    "month": (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)),
    "year": (dt.datetime(2018, 1, 1), dt.datetime(2025, 1, 1)),
}


def payment_batch_loads(spark: SparkSession, root: str, targets: dict[str, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Rows of each target after a run at every batch start after its begin, up to its last run."""
    work = workspace(spark, "payment_batches")
    source = PaymentSource(read_source(spark, root, "payments"), f"{work}/captures")
    found = []
    for size, (begin, last) in targets.items():
        store = StoredTable(spark, f"{work}/by_{size}", BATCH_SCHEMA, "batch")
        for run in batch_starts(begin, last, size)[1:]:
            run_payment_batches(store, source, size, begin, run)
        found.append(store.read().drop("batch").select(F.lit(size).alias("batch_size"), "*"))
    return reduce(DataFrame.union, found)


def inc_microbatch_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments loaded in hour, month and year batches, each run redoing three earlier ones."""
    return payment_batch_loads(spark, root, PAYMENT_TARGETS)


def missed_captures(payments: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Captures that monthly high-water-mark runs pass over, with the run and its mark.

    No run is replayed. A capture is new to the first run after it came in. The
    mark only ever rises, so before a run it is the greatest ``created`` among
    what earlier runs saw, and a payment is in the target from the first run on
    that saw it above the mark.
    """
    rank = F.struct("batched_at", "amount", "status")
    arrived = F.add_months(F.trunc("batched_at", "month"), 1)
    seen = payments.dropDuplicates(["id", "batched_at"]).withColumn("run", F.greatest(arrived, F.lit(first_run))).where(F.col("run") <= F.lit(last_run))
    latest = seen.groupBy("id", "run").agg(F.max_by("created", rank).alias("created")).where(F.col("created") > F.lit(staging.TIMESTAMP_FLOOR))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    marks = seen.select("run").distinct().join(latest.groupBy("run").agg(F.max("created").alias("newest")), "run", "left")
    marks = F.broadcast(marks.select("run", F.max("newest").over(earlier).alias("high_water_mark")))
    loaded = (
        latest.join(marks, "run").where("high_water_mark IS NULL OR created > high_water_mark").groupBy("id").agg(F.min("run").alias("loaded"))
    )
    missed = seen.join(marks, "run").where("created <= high_water_mark").join(loaded, "id", "left")
    return missed.select(
        F.col("run").cast("timestamp_ntz").alias("run_at"), "high_water_mark", "id", "batched_at", "created", "status", "amount",
        F.coalesce(F.col("loaded") <= F.col("run"), F.lit(False)).alias("in_target"),
    )


def payments_missed_by_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Payment captures that the monthly ingest never sees, per run."""
    return missed_captures(read_source(spark, root, "payments"), loads.PAYMENT_FIRST_RUN, loads.PAYMENT_LAST_RUN)
