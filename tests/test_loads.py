"""Scheduled loads against a run-by-run pandas simulation, on a short schedule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martkit.operators.drift import measure_drift
from martkit.operators.store import StoredTable
from martkit.plans import loads
from martkit.session import workspace
from martkit.sources import read_source
from tests import brute
from tests.compare import diff

# a short stretch of daily runs with late, moved, deleted and re-dated orders
RUNS = loads.daily_run_times(dt.date(2024, 11, 26), dt.date(2024, 12, 5)) + [dt.datetime(2025, 1, 16)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("strategy", sorted(loads.STRATEGIES))
def test_strategy_matches_simulation(spark, data_dir, scale, strategy):
    root = f"{data_dir}/{scale}"
    got = loads.scheduled_load(spark, root, strategy, RUNS, **(
        {"begin": dt.date(2024, 11, 20)} if strategy == "microbatch" else {}))
    changes = brute.read(root, "order_changes")
    paid = brute.order_payments(brute.stg_payments(brute.read(root, "payments")))
    want = brute.simulate(strategy, changes, paid, RUNS, begin=dt.date(2024, 11, 20))
    cols = got.columns
    problem = diff([tuple(r) for r in got.collect()], [tuple(r[c] for c in cols) for r in want])
    assert not problem, problem


def test_payment_ingest_matches_simulation(spark, data_dir):
    root = f"{data_dir}/odd"
    runs = loads.monthly_run_times(dt.date(2024, 6, 1), dt.date(2025, 2, 1))
    got = loads.payment_ingest_runs(spark, root, runs)
    want = brute.payment_ingest(brute.read(root, "payments"), runs)
    cols = got.columns
    problem = diff([tuple(r) for r in got.collect()], [tuple(r[c] for c in cols) for r in want])
    assert not problem, problem


def test_payment_run_reads_new_arrivals_and_finds_payments_that_changed_their_date(spark, monkeypatch):
    day = lambda month, d=10: dt.datetime(2024, month, d)
    rows = [  # made up for the test: "moved" is captured again with a later date of creation
        ("moved", 1, "coupon", "success", 100, day(1), day(1, 11)),
        ("early", 2, "coupon", "success", 200, day(2), day(2, 11)),
        ("moved", 1, "coupon", "success", 300, day(3), day(3, 11)),
        ("new", 3, "coupon", "success", 400, day(3), day(3, 12)),
    ]
    work = workspace(spark, "test_arrivals")
    payments = loads.PaymentArrivals(spark.createDataFrame(rows, loads.SCHEMAS["payments"]), f"{work}/captures")
    store = loads.payment_store(spark, f"{work}/target")
    read, months = StoredTable.read, []
    monkeypatch.setattr(StoredTable, "read", lambda self, values=None: months.append((self, values)) or read(self, values))
    for run in loads.monthly_run_times(dt.date(2024, 2, 1), dt.date(2024, 4, 1)):
        months.clear()
        loads.run_payment_ingest(store, payments, run)
    assert all(values is not None and dt.date(2024, 2, 1) not in values for table, values in months if table is store)
    assert [sorted(values) for table, values in months if table is not store] == [[dt.date(2024, 3, 1)]]
    assert sorted((r.payment_id, int(r.amount)) for r in store.read().collect()) == [("early", 2), ("moved", 3), ("new", 4)]


def test_rerunning_a_run_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once = loads.scheduled_load(spark, root, "delete_insert", RUNS)
    twice = loads.scheduled_load(spark, root, "delete_insert", RUNS + RUNS[-1:])
    assert not diff([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])


def test_backfill_is_idempotent_and_resumable(spark, data_dir):
    root = f"{data_dir}/odd"
    begin = dt.date(2024, 11, 20)
    at = dt.datetime(2025, 1, 16)
    start, end = dt.date(2024, 11, 22), dt.date(2024, 11, 28)
    changes = brute.read(root, "order_changes")
    paid = brute.order_payments(brute.stg_payments(brute.read(root, "payments")))
    want = brute.backfill(brute.simulate("microbatch", changes, paid, RUNS, begin=begin), changes, paid, start, end, at)

    def rows(target):
        cols = target.store.read().columns
        return [tuple(r) for r in target.store.read().collect()], [tuple(w[c] for c in cols) for w in want]

    once = loads.MicrobatchTarget(spark, root, "test_backfill_once")
    once.run(RUNS, begin)
    assert once.backfill(start, end, at) == [start + dt.timedelta(days=i) for i in range(7)]
    assert not diff(*rows(once))
    assert once.backfill(start, end, at) == []  # finished days are not redone
    once.backfill(start, end, at, retry_only=False)  # redoing them changes nothing
    assert not diff(*rows(once))

    stopped = loads.MicrobatchTarget(spark, root, "test_backfill_stopped")
    stopped.run(RUNS, begin)
    stopped.backfill(start, start + dt.timedelta(days=2), at)  # a run stopped after three days
    stopped.backfill(start, end, at)
    assert not diff(*rows(stopped))


def test_payment_ingest_stopped_at_any_change_ends_like_an_unbroken_one(spark, data_dir, monkeypatch):
    payments = read_source(spark, f"{data_dir}/odd", "payments")
    runs = loads.monthly_run_times(dt.date(2024, 10, 1), dt.date(2025, 1, 1))
    publish, broken = StoredTable._publish, []

    def stop_before_third(self, *args):
        if self.version == 2 and not broken:  # all rows of the run are written, nothing is published yet
            broken.append(self)
            raise RuntimeError("stopped for the test")
        publish(self, *args)

    stores = [loads.payment_store(spark, f"{workspace(spark, 'test_ingest')}/target") for _ in range(2)]
    for run in runs:
        loads.run_payment_ingest(stores[0], payments, run)
    monkeypatch.setattr(StoredTable, "_publish", stop_before_third)
    with pytest.raises(RuntimeError):
        for run in runs:
            loads.run_payment_ingest(stores[1], payments, run)
    again = loads.payment_store(spark, stores[1].path)
    assert again.version == 2
    for run in runs:
        loads.run_payment_ingest(again, payments, run)
    assert not diff([tuple(r) for r in again.read().collect()], [tuple(r) for r in stores[0].read().collect()])


def test_drift_counts_every_kind_of_difference(spark):
    columns = "order_id long, status string, amount decimal(30,2)"
    table = lambda rows: spark.createDataFrame([(i, s, Decimal(a)) for i, s, a in rows], columns)
    source = table([(1, "placed", 10), (2, None, 20), (3, "shipped", 30)])
    targets = {
        "same": source,
        "empty": source.limit(0),
        "other": table([(1, "placed", 10), (1, "shipped", 10), (2, "", 20), (9, "placed", 5), (9, "placed", 5)]),
    }
    got = {tuple(r)[0]: tuple(r)[1:] for r in measure_drift(targets, source, "order_id", "amount").collect()}
    assert got == {"same": (3, 0, 0, 0, 0, 0), "empty": (0, 3, 0, 0, 0, -60), "other": (5, 1, 1, 2, 2, -10)}


def test_drift_of_all_loads_matches_simulation(spark, data_dir):
    root, runs = f"{data_dir}/odd", RUNS[:4]
    got = {r.load: r for r in loads.load_drift(spark, root, runs, RUNS[-1]).collect()}
    changes = brute.read(root, "order_changes")
    paid = brute.order_payments(brute.stg_payments(brute.read(root, "payments")))
    source = {r["order_id"]: r for r in brute.order_rows(brute.replay(changes, RUNS[-1]), paid)}
    for name, (strategy, arguments) in loads.MEASURED_LOADS.items():
        target = brute.simulate(strategy, changes, paid, runs, **arguments)
        keys = {r["order_id"] for r in target}
        outdated = {r["order_id"] for r in target if r["order_id"] in source and any(source[r["order_id"]][c] != r[c] for c in ("customer_id", "order_date", "status", "amount"))}
        want = (len(target), len(source.keys() - keys), len(keys - source.keys()), len(outdated))
        assert tuple(got[name])[1:5] == want, name
        assert got[name].amount_gap == sum(r["amount"] for r in target) - sum(r["amount"] for r in source.values())
    assert len(got) == 6


def test_a_full_refresh_discards_what_was_stored(spark):
    store = StoredTable(spark, f"{workspace(spark, 'test_refresh')}/t", spark.createDataFrame([], "k int, d date").schema, partition_by="d")
    day = dt.date(2024, 1, 1)
    loads.full_refresh(store, spark.createDataFrame([(1, day), (2, None)], "k int, d date"))
    loads.full_refresh(store, spark.createDataFrame([(3, None)], "k int, d date"))
    assert [tuple(r) for r in store.read().collect()] == [(3, None)]
