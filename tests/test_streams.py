"""Streaming jobs: any batching and a restart give the batch result."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martkit.operators.store import StoredTable
from martkit.plans import marts, staging
from martkit.plans.replay import replay_source
from martkit.session import workspace
from martkit.sources import SCHEMAS, read_source
from martkit.streaming import jobs
from martkit.streaming.order_fact import OrderFact
from tests.compare import diff


def _landing(spark, df, path, parts, mode="overwrite"):
    df.repartition(parts).write.mode(mode).parquet(path)


def _stream(spark, name, path):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(path)


def test_payments_upsert_in_small_batches_with_restart(spark, data_dir):
    root = f"{data_dir}/odd"
    payments = read_source(spark, root, "payments")
    work = workspace(spark, "test_payments_stream")
    landing = f"{work}/landing"
    first, second = payments.randomSplit([0.5, 0.5], seed=3)
    _landing(spark, first, landing, 3)
    jobs.payments_upsert(spark, _stream(spark, "payments", landing), work)
    _landing(spark, second, landing, 3, mode="append")
    store = jobs.payments_upsert(spark, _stream(spark, "payments", landing), work)
    got = staging.stage_payments(store.read())
    want = staging.stg_payments(payments)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_order_changes_apply_never_regresses(spark, data_dir):
    root = f"{data_dir}/odd"
    changes = read_source(spark, root, "order_changes")
    work = workspace(spark, "test_changes_stream")
    landing = f"{work}/landing"
    # newest changes first, so older changes arrive late and must be ignored
    late_first = changes.orderBy(F.col("change_id").desc())
    _landing(spark, late_first, landing, 4)
    store = jobs.order_changes_apply(spark, _stream(spark, "order_changes", landing), work)
    got = store.read().where(F.lower("op") != "delete").select("id", "user_id", "order_date", "status")
    want = replay_source(changes)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_hourly_counts_match_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    views = read_source(spark, root, "page_views")
    work = workspace(spark, "test_hourly_stream")
    landing = f"{work}/landing"
    # random file order: some views arrive long after later hours were counted
    first, second = views.randomSplit([0.5, 0.5], seed=5)
    _landing(spark, first, landing, 3)
    jobs.page_views_hourly(spark, _stream(spark, "page_views", landing), work)
    _landing(spark, second.unionByName(first.limit(50)), landing, 3, mode="append")
    store = jobs.page_views_hourly(spark, _stream(spark, "page_views", landing), work)
    got = store.read().drop("view_day")
    want = views.groupBy(F.date_trunc("hour", "viewed_at").cast("timestamp_ntz").alias("w")).agg(
        F.count_distinct("view_id"), F.count_distinct("customer_id"))
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_stream_jobs_read_a_file_and_a_folder_alike(spark, data_dir):
    work = workspace(spark, "test_layouts")
    for name, job in (
        ("payments", jobs.payments_stream_upsert),
        ("order_changes", jobs.order_changes_stream_apply),
        ("page_views", jobs.page_views_hourly_stream),
    ):
        from_file = [tuple(r) for r in job(spark, f"{data_dir}/sf0.001").collect()]
        read_source(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(f"{work}/{name}.parquet")
        assert from_file
        assert not diff([tuple(r) for r in job(spark, work).collect()], from_file)


def test_order_fact_from_two_streams_equals_the_batch_fact(spark, data_dir, monkeypatch):
    root = f"{data_dir}/odd"
    changes, payments = (read_source(spark, root, n) for n in ("order_changes", "payments"))
    # made up for the test: newer captures that move a payment to another order or fail it, and older ones that come too late
    late = payments.where("status = 'success'").limit(40).selectExpr(
        "id", "IF(pmod(hash(id), 2) = 0, orderid + 1, orderid) AS orderid", "paymentmethod",
        "IF(pmod(hash(id), 3) = 0, 'fail', status) AS status", "amount + 5 AS amount", "created",
        "batched_at + IF(pmod(hash(id), 5) = 0, INTERVAL '-90' DAY, INTERVAL '90' DAY) AS batched_at")
    payments = payments.unionByName(late)
    work = workspace(spark, "test_order_fact")
    parts = {n: df.randomSplit([0.5, 0.5], seed=7) for n, df in (("order_changes", changes), ("payments", payments))}
    for name, (first, _) in parts.items():
        _landing(spark, first, f"{work}/{name}", 2)

    def run():
        fact = OrderFact(spark, work)
        fact.run(_stream(spark, "order_changes", f"{work}/order_changes"), _stream(spark, "payments", f"{work}/payments"))
        return fact.rows()

    run()
    for name, (_, second) in parts.items():
        _landing(spark, second, f"{work}/{name}", 1, mode="append")
    publish, stopped = StoredTable._publish, []

    def stop_once(self, *args):
        if self.path.endswith("latest_captures") and not stopped:  # after the orders were changed, before the captures are
            stopped.append(self.path)
            raise RuntimeError("stopped for the test")
        publish(self, *args)

    monkeypatch.setattr(StoredTable, "_publish", stop_once)
    with pytest.raises(StreamingQueryException):
        run()
    got = run()
    want = marts.order_status_fact(staging.stg_orders(replay_source(changes)), marts.order_payments(staging.stg_payments(payments)))
    assert stopped and not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
