"""The nightly production run: every stored model continues from its last state.

A run takes in what arrived since the run before, model by model. Each stored
table records the run that changed it in the same step as the rows, so a run that
stopped anywhere is simply started again: finished models are passed over, and the
others start from the state that the run before left.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from martkit.operators import incremental as inc
from martkit.operators.store import StoredTable
from martkit.plans import build, loads, marts, staging
from martkit.plans.replay import SOURCE_COLUMNS
from martkit.session import workspace
from martkit.sources import read_source
from martkit.streaming.jobs import change_order, changes_store, with_order_month

log = logging.getLogger("martkit")

LOG_SCHEMA = StructType(
    [
        StructField("run_at", TimestampNTZType()),
        StructField("model", StringType()),
        StructField("row_count", LongType()),
        StructField("total_amount", DecimalType(30, 2)),
    ]
)


class NightlyBuild:
    """The stored models below ``work``, built from the raw tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.spark = spark
        self.customers, self.changes, self.payments, self.extracts = (
            read_source(spark, root, n) for n in ("shop_customers", "order_changes", "payments", "customer_extracts")
        )
        self.stg_payments = loads.payment_store(spark, f"{work}/stg_payments")
        self.order_source = changes_store(spark, f"{work}/order_source")
        self.fct_orders = StoredTable(spark, f"{work}/fct_orders", loads.FCT_ORDERS_SCHEMA, "order_date")
        dim = marts.dim_customers(staging.stg_customers(self.customers), self.fct_orders.read())
        self.dim_customers = StoredTable(spark, f"{work}/dim_customers", dim.schema)
        self.history = build.history_store(spark, f"{work}/customer_history")
        self.log = StoredTable(spark, f"{work}/runs", LOG_SCHEMA)

    def _update_order_source(self, run: dt.datetime) -> None:
        """Apply the order changes committed since the run before."""
        seen = self.order_source.note.get("run")
        new = self.changes.where(F.col("changed_at") <= F.lit(run))
        if seen:
            new = new.where(F.col("changed_at") > F.lit(dt.datetime.fromisoformat(seen)))
        inc.load_latest(self.order_source, with_order_month(new), "id", change_order(), {"run": run.isoformat()})

    def _update_fct_orders(self, run: dt.datetime) -> None:
        """Merge the orders dated less than three days before the latest stored one, or all of them on a first run."""
        mark = self.fct_orders.max_partition_value()
        since = staging.DATE_FLOOR if mark is None else mark - dt.timedelta(days=loads.LOOKBACK_DAYS)
        months = [m for m in self.order_source.partitions() if m is not None and m >= since.replace(day=1)]
        latest = self.order_source.read(months).where((F.lower("op") != "delete") & (F.col("order_date") > F.lit(since)))
        orders = staging.stg_orders(latest.select(*SOURCE_COLUMNS))
        payments = self.stg_payments.read().join(orders.select("order_id"), "order_id", "left_semi")
        batch = marts.fct_orders(orders, marts.order_payments(payments))
        inc.load_merge(self.fct_orders, batch, "order_id", check_keys=False, note={"run": run.isoformat()})

    def _update_dim_customers(self, run: dt.datetime) -> None:
        dim = marts.dim_customers(staging.stg_customers(self.customers), self.fct_orders.read())
        self.dim_customers.overwrite(dim, {"run": run.isoformat()})

    def run(self, run: dt.datetime) -> None:
        """Bring every model to ``run``, then test the data and log the tables' sizes; a finished run changes nothing."""

        def pending(store: StoredTable) -> bool:
            return store.note.get("run", "") < run.isoformat()

        if not pending(self.log):
            return
        loads.run_payment_ingest(self.stg_payments, self.payments, run)
        for store, update in (
            (self.order_source, self._update_order_source),
            (self.fct_orders, self._update_fct_orders),
            (self.dim_customers, self._update_dim_customers),
        ):
            if pending(store):
                update(run)
        taken = [(number, at) for number, at in build.extract_runs(self.extracts) if at < run]
        build.snapshot_extracts(self.spark, self.extracts, self.history, taken)
        self.test(run)
        self.log.append(self._sizes(run), {"run": run.isoformat()})

    def test(self, run: dt.datetime) -> list:
        """The declared data tests over the stored state; failures are reported and stop nothing."""
        orders = staging.stg_orders(self.order_source.read().where(F.lower("op") != "delete").select(*SOURCE_COLUMNS))
        customers = staging.stg_customers(self.customers)
        tests = (
            build.customer_tests(customers)
            + build.order_tests(orders, customers)
            + build.payment_source_tests(self.payments.where(F.col("batched_at") < F.lit(run)))
            + build.fct_orders_tests(self.fct_orders.read())
            + [build.order_total_test(self.stg_payments.read())]
        )
        return build.report(self.spark, tests)

    def _sizes(self, run: dt.datetime) -> DataFrame:
        amounts = {
            "stg_payments": (self.stg_payments, F.sum("amount")),
            "fct_orders": (self.fct_orders, F.sum("amount")),
            "dim_customers": (self.dim_customers, F.sum("lifetime_value")),
            "customer_history_snapshot": (self.history, F.lit(None)),
        }
        sizes = [
            store.read().agg(F.count("*").alias("row_count"), total.cast(marts.AMOUNT).alias("total_amount"))
            .select(F.lit(run).cast("timestamp_ntz").alias("run_at"), F.lit(model).alias("model"), "row_count", "total_amount")
            for model, (store, total) in amounts.items()
        ]
        return reduce(DataFrame.union, sizes)


FIRST_NIGHT, LAST_NIGHT = dt.date(2024, 12, 27), dt.date(2025, 1, 1)


def daily_incremental_build(spark: SparkSession, root: str) -> DataFrame:
    """Rows and total amount of each stored model after each of six nightly runs."""
    nightly = NightlyBuild(spark, root, workspace(spark, "nightly"))
    for run in loads.daily_run_times(FIRST_NIGHT, LAST_NIGHT):
        nightly.run(run)
    return nightly.log.read()
