"""Laws the marts and loads must keep, on the tables with odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.plans import loads
from martkit.plans.project import Project
from martkit.plans.replay import latest_changes, replay_source
from martkit.sources import read_source
from tests.compare import diff


def test_lifetime_value_sums_to_fact_total_of_known_customers(spark, data_dir):
    p = Project(spark, f"{data_dir}/odd")
    dim_total = p.dim_customers.agg(F.sum("lifetime_value")).first()[0]
    known = p.fct_orders.join(p.stg_customers.select("customer_id"), "customer_id", "left_semi")
    fact_total = known.agg(F.sum("amount")).first()[0]
    assert dim_total == fact_total
    assert p.dim_customers.count() == p.stg_customers.count()


def test_fact_keeps_every_staged_order_once(spark, data_dir):
    p = Project(spark, f"{data_dir}/odd")
    assert p.order_status_fact.count() == p.stg_orders.count()
    assert p.order_status_fact.select("order_id").distinct().count() == p.stg_orders.count()


def test_full_refresh_twice_equals_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once = [tuple(r) for r in loads.marts_full_refresh(spark, root).collect()]
    twice = [tuple(r) for r in loads.marts_full_refresh(spark, root).collect()]
    assert not diff(once, twice)


def test_replay_then_later_changes_equals_later_replay(spark, data_dir):
    changes = read_source(spark, f"{data_dir}/odd", "order_changes")
    t1, t2 = dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 16)
    earlier = latest_changes(changes, t1).select("id", "change_id", "user_id", "order_date", "status",
                                                 F.when(F.col("deleted"), "delete").otherwise("update").alias("op"),
                                                 F.lit(t1).cast("timestamp_ntz").alias("changed_at"))
    later = changes.where((F.col("changed_at") > F.lit(t1)) & (F.col("changed_at") <= F.lit(t2)))
    combined = replay_source(earlier.unionByName(later), t2)
    direct = replay_source(changes, t2)
    assert not diff([tuple(r) for r in combined.collect()], [tuple(r) for r in direct.collect()])
