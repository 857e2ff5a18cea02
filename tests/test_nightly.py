"""The nightly build: sizes as simulated, and the same end however often it is stopped."""

from __future__ import annotations

import datetime as dt

from martkit.operators.store import StoredTable
from martkit.plans import loads, nightly
from martkit.session import workspace
from tests import brute
from tests.compare import diff

RUNS = loads.daily_run_times(dt.date(2024, 12, 27), dt.date(2024, 12, 28))


def _simulated_orders(root: str) -> tuple[list[dict], list[tuple]]:
    changes, payments = brute.read(root, "order_changes"), brute.read(root, "payments")
    target, sizes = {}, []
    for k, run in enumerate(RUNS):
        staged = brute.payment_ingest(payments, RUNS[: k + 1])
        paid: dict = {}
        for r in staged:
            if r["status"] == "success" and r["amount"] is not None:
                paid[r["order_id"]] = paid.get(r["order_id"], 0) + r["amount"]
        dates = [r["order_date"] for r in target.values()]
        floor = max(dates) - dt.timedelta(days=3) if dates else dt.date(1900, 1, 1)
        for r in brute.order_rows(brute.replay(changes, run), paid):
            if r["order_date"] is not None and r["order_date"] > floor:
                target[r["order_id"]] = {c: v for c, v in r.items() if c != "status"}
        sizes += [(run, "stg_payments", len(staged), sum(r["amount"] or 0 for r in staged)), (run, "fct_orders", len(target), sum(r["amount"] for r in target.values()))]
    return list(target.values()), sizes


def test_a_build_stopped_at_every_change_ends_like_the_simulation(spark, data_dir, monkeypatch):
    root, work = f"{data_dir}/odd", workspace(spark, "test_nightly")
    publish, stops = StoredTable._publish, set()

    def stop_once(self, *args):
        if (self.path, self.version) not in stops:  # the rows are written, the change is not published
            stops.add((self.path, self.version))
            raise RuntimeError("stopped for the test")
        publish(self, *args)

    monkeypatch.setattr(StoredTable, "_publish", stop_once)
    finished = False
    while not finished:
        build = nightly.NightlyBuild(spark, root, work)  # each attempt starts from what is stored
        try:
            for run in RUNS:
                build.run(run)
            finished = True
        except RuntimeError:
            assert len(stops) < 40
    assert len(stops) >= 6 * len(RUNS)
    orders, sizes = _simulated_orders(root)
    columns = build.fct_orders.columns
    assert not diff([tuple(r) for r in build.fct_orders.read().collect()], [tuple(r[c] for c in columns) for r in orders])
    logged = build.log.read().collect()
    assert not diff([tuple(r) for r in logged if r.model in ("stg_payments", "fct_orders")], sizes)
    assert len(logged) == 4 * len(RUNS)
    version = build.fct_orders.version
    build.run(RUNS[-1])
    assert build.fct_orders.version == version and build.log.read().count() == len(logged)
