"""Payment loads against run-by-run simulations."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.operators.batches import batch_start, batch_starts, run_batches
from martkit.operators.store import StoredTable
from martkit.plans import payment_loads
from martkit.session import workspace
from martkit.sources import read_source
from tests import brute
from tests.compare import diff

T = dt.datetime


def test_batches_of_every_size():
    assert batch_start(T(2024, 3, 5, 7, 8, 9), "hour") == T(2024, 3, 5, 7)
    assert batch_start(T(2024, 3, 5, 7), "day", -5) == T(2024, 2, 29)
    assert batch_start(T(2024, 1, 31), "month", -2) == T(2023, 11, 1)
    assert batch_start(T(2024, 5, 1), "year", 1) == T(2025, 1, 1)
    assert batch_starts(T(2024, 11, 20), T(2025, 1, 1), "month") == [T(2024, 11, 1), T(2024, 12, 1), T(2025, 1, 1)]
    assert run_batches(T(2024, 3, 3), T(2024, 3, 1), "day", first=False) == [T(2024, 3, d) for d in (1, 2, 3)]


def _simulated_batches(payments: pd.DataFrame, targets) -> list[tuple]:
    found = []
    for size, (begin, last) in targets.items():
        target: dict = {}
        for k, run in enumerate(batch_starts(begin, last, size)[1:]):
            starts = run_batches(run, begin, size, first=k == 0)
            end = batch_start(starts[-1], size, 1)
            rows = brute.stg_payments_unfiltered(payments[payments["batched_at"] < pd.Timestamp(run)])
            for start in starts:
                target[start] = []
            for r in rows:
                if r["created_at"] is not None and starts[0] <= r["created_at"] < end:
                    target[batch_start(r["created_at"].to_pydatetime(), size)].append(r)
        found += [(size, *r.values()) for rows in target.values() for r in rows]
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payment_batches_match_simulation(spark, data_dir, scale):
    targets = {"hour": (T(2024, 12, 20, 8), T(2024, 12, 20, 14)), "month": (T(2024, 6, 1), T(2024, 12, 1)), "year": (T(2018, 1, 1), T(2022, 1, 1))}
    got = payment_loads.payment_batch_loads(spark, f"{data_dir}/{scale}", targets)
    want = _simulated_batches(brute.read(f"{data_dir}/{scale}", "payments"), targets)
    assert len(want) > 50 and not diff([tuple(r) for r in got.collect()], want)


def test_a_failed_batch_is_retried_alone(spark, data_dir, monkeypatch):
    payments = read_source(spark, f"{data_dir}/odd", "payments")
    work = workspace(spark, "test_failed_batch")
    source = payment_loads.PaymentSource(payments, f"{work}/captures")
    store = StoredTable(spark, f"{work}/target", payment_loads.BATCH_SCHEMA, "batch")
    begin, run = T(2024, 9, 1), T(2024, 12, 1)
    replace = StoredTable.replace_partitions

    def fail_october(self, rows, partitions, note=None):
        if partitions == [T(2024, 10, 1)]:
            raise RuntimeError("failed for the test")
        replace(self, rows, partitions, note)

    with monkeypatch.context() as patched:
        patched.setattr(StoredTable, "replace_partitions", fail_october)
        with pytest.raises(RuntimeError):
            payment_loads.run_payment_batches(store, source, "month", begin, run)
    again = StoredTable(spark, store.path, payment_loads.BATCH_SCHEMA, "batch")
    assert T(2024, 10, 1) not in again.partitions() and T(2024, 9, 1) in again.partitions()
    assert payment_loads.run_payment_batches(again, source, "month", begin, run) == [T(2024, 10, 1)]
    assert again.partitions() >= {T(2024, 9, 1), T(2024, 10, 1), T(2024, 11, 1)}
    assert payment_loads.run_payment_batches(again, source, "month", begin, run) == []
    assert again.read().groupBy("payment_id").count().where(F.col("count") > 1).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missed_captures_match_replayed_runs(spark, data_dir, scale):
    payments = brute.read(f"{data_dir}/{scale}", "payments")
    runs = [T(2024, m, 1) for m in (8, 9, 10, 11)]
    want, before, mark = [], T(1, 1, 1), None
    for k, run in enumerate(runs):
        target = {r["payment_id"]: r for r in brute.payment_ingest(payments, runs[: k + 1])}
        captures = payments.drop_duplicates(["id", "batched_at"])
        new = [r for r in captures.itertuples(index=False) if before <= r.batched_at.to_pydatetime() < run]
        for r in new:
            if mark is not None and not pd.isna(r.created) and r.created <= mark:
                amount = None if pd.isna(r.amount) else int(r.amount)
                want.append((run, mark, r.id, r.batched_at, r.created, r.status, amount, r.id in target))
        before, mark = run, max((r["created_at"] for r in target.values()), default=None)
    got = payment_loads.missed_captures(read_source(spark, f"{data_dir}/{scale}", "payments"), runs[0].date(), runs[-1].date())
    assert (want or scale == "odd") and not diff([tuple(r) for r in got.collect()], want)
