"""Scheduled incremental loads of the order facts and the staged payments.

A load run happens at a run time: it takes the order fact rows that held then, of
the order dates that it loads, and applies its strategy to the stored target. Runs
are idempotent given the source, so a failed run is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martkit.operators import incremental as inc
from martkit.operators.batches import batch_starts, process_batches, run_batches
from martkit.operators.drift import measure_drift
from martkit.operators.store import StoredTable
from martkit.plans import marts, staging
from martkit.session import workspace
from martkit.sources import SCHEMAS, read_source

log = logging.getLogger("martkit")

ORDER_FACT_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("status", StringType()),
        StructField("amount", DecimalType(30, 2)),
    ]
)
MERGE_FACT_SCHEMA = StructType(ORDER_FACT_SCHEMA.fields + [StructField("updated_at", TimestampNTZType())])
FCT_ORDERS_SCHEMA = StructType([f for f in ORDER_FACT_SCHEMA.fields if f.name != "status"])
STG_PAYMENTS_SCHEMA = StructType(
    [
        StructField("payment_id", StringType()),
        StructField("order_id", LongType()),
        StructField("payment_method", StringType()),
        StructField("status", StringType()),
        StructField("amount", DecimalType(20, 2)),
        StructField("created_at", TimestampNTZType()),
        StructField("created_month", DateType()),
    ]
)

LOOKBACK_DAYS = 3
# Replayed sources hold one row per order id and staged payments one per payment id,
# so the loads below skip the merge's repeated-key check.
# the three columns a matched row takes from the batch in the column-limited merge
MERGE_UPDATE_COLUMNS = ("status", "amount", "updated_at")


def daily_run_times(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of every day from ``first`` to ``last`` inclusive."""
    days = (last - first).days
    return [dt.datetime.combine(first + dt.timedelta(days=i), dt.time()) for i in range(days + 1)]


def monthly_run_times(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of the first day of every month from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


VERSION_SCHEMA = StructType(
    [
        *ORDER_FACT_SCHEMA,
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
    ]
)


def order_versions(changes: DataFrame) -> DataFrame:
    """Every state of every order with the time it held: from its commit until a later change of the order was committed.

    A change counts as later by its ``change_id``; one that is committed after a
    later change was never visible. Deletions end a state and begin none.
    """
    later = Window.partitionBy("id").orderBy("change_id").rowsBetween(1, Window.unboundedFollowing)
    timed = changes.dropDuplicates(["change_id"]).withColumn("valid_to", F.min("changed_at").over(later))
    held = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))
    return timed.where(held & (F.lower("op") != "delete")).withColumnRenamed("changed_at", "valid_from")


class OrderFactSource:
    """Order fact rows as of any run time.

    The change feed is turned into order states with their validity once, joined
    to the paid amounts (which do not depend on the run) and stored by order date,
    so a run reads only the order dates that it loads.
    """

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.versions = StoredTable(spark, f"{work}/order_versions", VERSION_SCHEMA, partition_by="order_date")
        if not self.versions.exists():
            paid = marts.order_payments(staging.stg_payments(read_source(spark, root, "payments")))
            versions = order_versions(read_source(spark, root, "order_changes"))
            fact = marts.order_status_fact(staging.stg_orders(versions, also=["valid_from", "valid_to"]), paid, also=["valid_from", "valid_to"])
            self.versions.overwrite(fact)

    def order_status_fact(self, as_of: dt.datetime, since: dt.date | None = None) -> DataFrame:
        """The order fact with status at ``as_of``; with ``since``, of orders dated that day or later."""
        days = None if since is None else [d for d in self.versions.partitions() if d is not None and d >= since]
        valid = (F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of)))
        return self.versions.read(days).where(valid).drop("valid_from", "valid_to")

    def fct_orders(self, as_of: dt.datetime, since: dt.date | None = None) -> DataFrame:
        dated = self.order_status_fact(as_of, since).where(F.col("order_date") > F.lit(staging.DATE_FLOOR))
        return dated.drop("status")


def _store(spark: SparkSession, path: str, schema: StructType) -> StoredTable:
    return StoredTable(spark, path, schema, partition_by="order_date")


def _watermark(store: StoredTable):
    """Latest order_date in the target: the targets are partitioned by it, so the
    maximum comes from the partition folders holding data."""
    return store.max_partition_value()


def run_append(store: StoredTable, src: OrderFactSource, run: dt.datetime) -> None:
    mark = _watermark(store)
    if mark is None:
        inc.load_full(store, src.order_status_fact(run))
    else:
        inc.load_append(store, src.order_status_fact(run, mark + dt.timedelta(days=1)))


def run_delete_insert(store: StoredTable, src: OrderFactSource, run: dt.datetime) -> None:
    mark = _watermark(store)
    if mark is None:
        inc.load_full(store, src.order_status_fact(run))
    else:
        inc.load_delete_insert(store, src.order_status_fact(run, mark - dt.timedelta(days=LOOKBACK_DAYS)), "order_id")


def run_merge_update_columns(store: StoredTable, src: OrderFactSource, run: dt.datetime) -> None:
    mark = _watermark(store)
    since = None if mark is None else mark - dt.timedelta(days=LOOKBACK_DAYS)
    rows = src.order_status_fact(run, since).withColumn("updated_at", F.lit(run).cast("timestamp_ntz"))
    if mark is None:
        inc.load_full(store, rows)
    else:
        inc.load_merge_columns(store, rows, "order_id", MERGE_UPDATE_COLUMNS, check_keys=False)


def run_fct_orders_merge(store: StoredTable, src: OrderFactSource, run: dt.datetime, note: dict | None = None) -> None:
    mark = _watermark(store)
    if mark is None:
        inc.load_full(store, src.fct_orders(run), note)
    else:
        batch = src.fct_orders(run, mark - dt.timedelta(days=LOOKBACK_DAYS - 1))
        inc.load_merge(store, batch, "order_id", check_keys=False, note=note)


def run_insert_overwrite(store: StoredTable, src: OrderFactSource, run: dt.datetime) -> None:
    if _watermark(store) is None:
        inc.load_full(store, src.order_status_fact(run))
    else:
        inc.load_insert_overwrite(store, src.order_status_fact(run, run.date() - dt.timedelta(days=LOOKBACK_DAYS)))


def run_replace_where(store: StoredTable, src: OrderFactSource, run: dt.datetime) -> None:
    if _watermark(store) is None:
        inc.load_full(store, src.order_status_fact(run))
    else:
        # the predicate is on the partition column, so whole partitions are replaced
        since = run.date() - dt.timedelta(days=LOOKBACK_DAYS)
        replaced = [d for d in store.partitions() if d is not None and d >= since]
        store.replace_partitions(src.order_status_fact(run, since), replaced)


def replace_days(store: StoredTable, src: OrderFactSource, days: list[dt.datetime], as_of: dt.datetime, label: str) -> list[dt.datetime]:
    """Make each listed day of the target hold exactly the source's rows of that day, one day at a time."""
    if not days:
        return []
    rows = src.order_status_fact(as_of, min(days).date())
    return process_batches(
        store, lambda day: rows.where(F.col("order_date") == F.lit(day.date())), days, label, lambda day: day.date()
    )


def run_microbatch(store: StoredTable, src: OrderFactSource, run: dt.datetime, begin: dt.date) -> None:
    start = dt.datetime.combine(begin, dt.time())
    if store.exists():
        replace_days(store, src, run_batches(run, start, "day", first=False, lookback=LOOKBACK_DAYS), run, f"run {run}")
    else:  # nothing is stored yet, so the days of a first run are written together
        store.overwrite(src.order_status_fact(run, begin).where(F.col("order_date") <= F.lit(run.date())))


def run_schedule(runner, store: StoredTable, src: OrderFactSource, runs: Iterable[dt.datetime], **kw) -> StoredTable:
    for run in runs:
        runner(store, src, run, **kw)
        log.info("load run at %s done on %s", run, store.path)
    return store


# ---------------------------------------------------------------------------
# jobs over the order change feed: 76 daily runs, 2024-11-02 to 2025-01-16

FIRST_RUN = dt.date(2024, 11, 2)
LAST_RUN = dt.date(2025, 1, 16)
MICROBATCH_BEGIN = dt.date(2024, 11, 1)


STRATEGIES = {
    "append": (run_append, ORDER_FACT_SCHEMA),
    "delete_insert": (run_delete_insert, ORDER_FACT_SCHEMA),
    "merge_columns": (run_merge_update_columns, MERGE_FACT_SCHEMA),
    "fct_merge": (run_fct_orders_merge, FCT_ORDERS_SCHEMA),
    "insert_overwrite": (run_insert_overwrite, ORDER_FACT_SCHEMA),
    "replace_where": (run_replace_where, ORDER_FACT_SCHEMA),
    "microbatch": (run_microbatch, ORDER_FACT_SCHEMA),
}


def scheduled_load(
    spark: SparkSession, root: str, strategy: str, runs: list[dt.datetime], **kw
) -> DataFrame:
    """The target of one load strategy after the given runs over the order change feed."""
    runner, schema = STRATEGIES[strategy]
    work = workspace(spark, f"inc_{strategy}")
    src = OrderFactSource(spark, root, work)
    store = _store(spark, f"{work}/target", schema)
    run_schedule(runner, store, src, runs, **kw)
    return store.read()


def _scheduled(spark: SparkSession, root: str, strategy: str, **kw) -> DataFrame:
    return scheduled_load(spark, root, strategy, daily_run_times(FIRST_RUN, LAST_RUN), **kw)


def inc_append_orders(spark: SparkSession, root: str) -> DataFrame:
    """Append-only order fact after the daily runs: later and late rows are never revisited."""
    return _scheduled(spark, root, "append")


def inc_delete_insert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delete-and-insert order fact after the daily runs (inclusive three-day lookback)."""
    return _scheduled(spark, root, "delete_insert")


def inc_merge_update_columns(spark: SparkSession, root: str) -> DataFrame:
    """Order fact merged on order_id, matched rows taking only status, amount, updated_at."""
    return _scheduled(spark, root, "merge_columns")


def fct_orders_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """fct_orders kept current by a full-row merge over a strict three-day lookback."""
    return _scheduled(spark, root, "fct_merge")


def inc_insert_overwrite_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact whose last three days by the clock are replaced partition by partition."""
    return _scheduled(spark, root, "insert_overwrite")


def inc_replace_where_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact whose rows within three days of the clock are replaced by predicate."""
    return _scheduled(spark, root, "replace_where")


def inc_microbatch_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact loaded in daily event-time batches, redoing the run day and three before."""
    return _scheduled(spark, root, "microbatch", begin=MICROBATCH_BEGIN)


#: Strategy and arguments of each order load whose drift is measured.
MEASURED_LOADS = {
    "inc_append_orders": ("append", {}),
    "inc_merge_update_columns": ("merge_columns", {}),
    "inc_delete_insert_orders": ("delete_insert", {}),
    "inc_insert_overwrite_orders": ("insert_overwrite", {}),
    "inc_replace_where_orders": ("replace_where", {}),
    "inc_microbatch_orders": ("microbatch", {"begin": MICROBATCH_BEGIN}),
}


def load_drift(spark: SparkSession, root: str, runs: list[dt.datetime], source_as_of: dt.datetime) -> DataFrame:
    """Drift of every order load from the source at ``source_as_of``, after the given runs.

    The loads share one stored source and run side by side, each on its own target.
    """
    work = workspace(spark, "load_drift")
    src = OrderFactSource(spark, root, work)

    def load(name: str) -> DataFrame:
        strategy, arguments = MEASURED_LOADS[name]
        runner, schema = STRATEGIES[strategy]
        return run_schedule(runner, _store(spark, f"{work}/{name}", schema), src, runs, **arguments).read()

    with ThreadPoolExecutor(len(MEASURED_LOADS)) as pool:
        targets = dict(zip(MEASURED_LOADS, pool.map(load, MEASURED_LOADS), strict=True))
    return measure_drift(targets, src.order_status_fact(source_as_of), "order_id", "amount")


def load_strategy_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each order load's target has drifted from its source after the daily runs."""
    return load_drift(spark, root, daily_run_times(FIRST_RUN, LAST_RUN), dt.datetime.combine(LAST_RUN, dt.time()))


BACKFILL_START = dt.date(2024, 11, 10)
BACKFILL_END = dt.date(2024, 11, 24)
BACKFILL_SOURCE_AS_OF = dt.datetime(2025, 1, 16)


class MicrobatchTarget:
    """A microbatch target for scheduled runs and explicit backfills."""

    def __init__(self, spark: SparkSession, root: str, name: str = "microbatch_backfill"):
        work = workspace(spark, name)
        self.src = OrderFactSource(spark, root, work)
        self.store = _store(spark, f"{work}/target", ORDER_FACT_SCHEMA)

    def run(self, runs: list[dt.datetime], begin: dt.date = MICROBATCH_BEGIN) -> None:
        run_schedule(run_microbatch, self.store, self.src, runs, begin=begin)

    def backfill(self, start: dt.date, end: dt.date, source_as_of: dt.datetime, retry_only: bool = True) -> list[dt.date]:
        """Replace the days ``start`` to ``end`` with the source at ``source_as_of``; returns the days processed.

        Days that an earlier call finished with the same source are skipped if
        ``retry_only``; replacing them again gives the same table.
        """
        first, last = (dt.datetime.combine(d, dt.time()) for d in (start, end))
        label = f"backfill at {source_as_of}" + ("" if retry_only else f", repeated after change {self.store.version}")
        days = batch_starts(first, last, "day")
        return [d.date() for d in replace_days(self.store, self.src, days, source_as_of, label)]


def microbatch_backfill_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The microbatch target after an explicit backfill of 2024-11-10..24 at the latest source."""
    target = MicrobatchTarget(spark, root)
    target.run(daily_run_times(FIRST_RUN, LAST_RUN))
    target.backfill(BACKFILL_START, BACKFILL_END, BACKFILL_SOURCE_AS_OF)
    return target.store.read()


FULL_REFRESH_AT = dt.datetime(2025, 1, 16)


def full_refresh(store: StoredTable, rows: DataFrame) -> None:
    """Discard the stored state and load every row, as a first run would."""
    inc.load_full(store, rows)


def marts_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the column-limited merge target at 2025-01-16 00:00."""
    work = workspace(spark, "full_refresh")
    src = OrderFactSource(spark, root, work)
    store = _store(spark, f"{work}/target", MERGE_FACT_SCHEMA)
    rows = src.order_status_fact(FULL_REFRESH_AT).withColumn(
        "updated_at", F.lit(FULL_REFRESH_AT).cast("timestamp_ntz")
    )
    full_refresh(store, rows)
    return store.read()


# ---------------------------------------------------------------------------
# high-water-mark ingest of the staged payments: monthly runs, 2018-02 to 2025-03

PAYMENT_FIRST_RUN = dt.date(2018, 2, 1)
PAYMENT_LAST_RUN = dt.date(2025, 3, 1)


def payments_as_of(payments: DataFrame, run: dt.datetime) -> DataFrame:
    """The payment source as it stood at ``run``: captures loaded before it, latest per id."""
    return staging.latest_captures(payments.where(F.col("batched_at") < F.lit(run)))


#: Landing table columns, the months in which earlier captures of the payment say that it was created, and the month of arrival.
CAPTURE_SCHEMA = StructType(
    [*SCHEMAS["payments"], StructField("known_months", ArrayType(DateType())), StructField("arrived_month", DateType())]
)


class PaymentArrivals:
    """The payment landing table stored by month of arrival, so that a run reads only what came in since the last."""

    def __init__(self, payments: DataFrame, path: str):
        self.captures = StoredTable(payments.sparkSession, path, CAPTURE_SCHEMA, "arrived_month")
        if not self.captures.exists():
            earlier = Window.partitionBy("id").orderBy("batched_at").rowsBetween(Window.unboundedPreceding, -1)
            known = F.collect_set(F.trunc("created", "month").cast("date")).over(earlier)
            self.captures.overwrite(payments.withColumns({"known_months": known, "arrived_month": F.trunc("batched_at", "month")}))

    def between(self, since: dt.datetime | None, run: dt.datetime) -> DataFrame:
        """Captures of the months from ``since``, or from the first, until ``run``."""
        first = since.date().replace(day=1) if since else dt.date.min
        return self.captures.read([m for m in self.captures.partitions() if m and first <= m <= run.date()])


def run_payment_ingest(store: StoredTable, payments: DataFrame | PaymentArrivals, run: dt.datetime) -> None:
    """One high-water-mark run at ``run``, unless the target records it as done.

    The run's time and the new mark are recorded in the same step as its rows, so
    a stopped run leaves neither.

    After a run every payment whose latest capture came before it is either
    loaded or at or below the high-water mark for good, so only captures that
    arrived since can enter the next batch: a run reads those, not the whole
    landing table. With ``PaymentArrivals`` it also searches the target only in
    months under which earlier captures of the batch's payments can be stored.
    """
    since, mark = (dt.datetime.fromisoformat(v) if v else None for v in (store.note.get("run"), store.note.get("mark")))
    if since is not None and run <= since:
        return
    arrivals = isinstance(payments, PaymentArrivals)
    if arrivals:
        payments = payments.between(since if mark else None, run)
    window = payments.where(F.col("batched_at") < F.lit(run))
    if mark is not None:
        window = window.where(F.col("batched_at") >= F.lit(since))
    source = staging.latest_captures(window)
    if mark is not None:
        source = source.where(F.col("created") > F.lit(mark))
    # the batch is read for its mark and then written: keep it so its deduplication
    # runs once (lost blocks are recomputed from lineage)
    known = F.col("known_months") if arrivals else F.lit(None).cast("array<date>")
    staged = staging.stage_payments(source.withColumn("known_months", known), also=["known_months"])
    staged = staged.withColumn("created_month", F.trunc("created_at", "month")).persist()
    found = staged.agg(F.max("created_at").alias("newest"), F.flatten(F.collect_set("known_months")).alias("months")).first()
    newest, batch = found.newest or mark, staged.drop("known_months")
    note = {"run": run.isoformat(), "mark": newest.isoformat() if newest else None}
    try:
        if mark is None:
            inc.load_full(store, batch, note)
        else:
            inc.load_merge(store, batch, "payment_id", check_keys=False, note=note, within=set(found.months) if arrivals else None)
    finally:
        staged.unpersist()


def payment_store(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, STG_PAYMENTS_SCHEMA, partition_by="created_month")


def payment_ingest_runs(spark: SparkSession, root: str, runs: list[dt.datetime]) -> DataFrame:
    """Staged payments after the given high-water-mark runs."""
    work = workspace(spark, "payments_ingest")
    payments = PaymentArrivals(read_source(spark, root, "payments"), f"{work}/captures")
    store = payment_store(spark, f"{work}/stg_payments")
    for run in runs:
        run_payment_ingest(store, payments, run)
    return store.read().drop("created_month")


def payments_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments after monthly high-water-mark runs merged on payment_id."""
    return payment_ingest_runs(spark, root, monthly_run_times(PAYMENT_FIRST_RUN, PAYMENT_LAST_RUN))
