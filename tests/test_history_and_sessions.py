"""Type 2 snapshots, sessionization and stored-table partition writes."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.operators import incremental as inc
from martkit.operators.checks import check_mutually_exclusive_ranges
from martkit.operators.sessions import sessionize
from martkit.operators.snapshot import snapshot_run
from martkit.operators.store import StoredTable
from martkit.plans.build import history_store
from martkit.session import workspace

T1, T2, T3 = dt.datetime(2024, 12, 26, 2), dt.datetime(2024, 12, 27, 2), dt.datetime(2024, 12, 28, 2)
SCHEMA = "customer_id bigint, first_name string, last_name string"


def test_snapshot_three_extracts(spark):
    store = history_store(spark, f"{workspace(spark, 'test_history')}/h")
    base = [(1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", None), (3, "Cy", None)]
    changed = [(1, "Ann", "Lee "), (2, None, "Kim"), (3, "Cy", None), (4, "Di", "Ray")]
    reverted = [(1, "Ann", "Lee"), (2, None, "Kim"), (4, "Di", "Ray")]
    for rows_, at in ((base, T1), (changed, T2), (reverted, T3)):
        assert snapshot_run(store, spark.createDataFrame(rows_, SCHEMA), "customer_id", ["first_name", "last_name"], at)
    assert not snapshot_run(store, spark.createDataFrame(reverted, SCHEMA), "customer_id", ["first_name", "last_name"], T3)
    got = sorted(((r.customer_id, r.first_name, r.last_name, r.valid_from, r.valid_to)
                  for r in store.read().collect()), key=str)
    assert got == sorted([
        (1, "Ann", "Lee", T1, T2), (1, "Ann", "Lee", T3, None), (1, "Ann", "Lee ", T2, T3),
        (2, "Bo", "Kim", T1, T2), (2, None, "Kim", T2, None),
        (3, "Cy", None, T1, None),
        (4, "Di", "Ray", T2, None),
    ], key=str)
    history = store.read()
    assert history.select("scd_id").distinct().count() == history.count()
    upper = F.coalesce(F.col("valid_to"), F.lit(dt.datetime(9999, 12, 31)))
    assert check_mutually_exclusive_ranges(history, F.col("valid_from"), upper, ["customer_id"]).count() == 0


def _sessions_by_hand(events, gap=dt.timedelta(minutes=30)):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessionize_matches_hand_count_with_hot_key_and_hour_edges(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 11, 1, 22, 0)
    events = []
    for _ in range(400):  # one hot key with dense events across many hour edges
        events.append((1, base + dt.timedelta(minutes=rnd.randint(0, 60 * 30))))
    for k in range(2, 30):
        for _ in range(rnd.randint(1, 8)):
            events.append((k, base + dt.timedelta(minutes=rnd.randint(0, 600))))
    # exactly 30 minutes apart across an hour edge stays one session
    events += [(99, dt.datetime(2024, 11, 2, 0, 45)), (99, dt.datetime(2024, 11, 2, 1, 15)),
               (99, dt.datetime(2024, 11, 2, 1, 45, 1))]
    df = spark.createDataFrame(events, "customer_id bigint, viewed_at timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, "customer_id", "viewed_at").collect())
    assert got == _sessions_by_hand(events)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 24 * 60)), min_size=1, max_size=40))
def test_sessionize_property(spark, offsets):
    base = dt.datetime(2024, 1, 1)
    events = [(k, base + dt.timedelta(minutes=m)) for k, m in offsets]
    df = spark.createDataFrame(events, "customer_id bigint, viewed_at timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, "customer_id", "viewed_at").collect())
    assert got == _sessions_by_hand(events)


def test_replace_partitions_empties_and_keeps_others(spark):
    path = f"{workspace(spark, 'test_store')}/t"
    store = StoredTable(spark, path, spark.createDataFrame([], "k int, d date").schema, partition_by="d")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    store.overwrite(spark.createDataFrame([(1, d1), (2, d2), (3, d3), (4, None)], "k int, d date"))
    new = spark.createDataFrame([(5, d2)], "k int, d date")
    store.replace_partitions(new, {d1, d2})
    assert sorted(tuple(r) for r in store.read().collect()) == [(3, d3), (4, None), (5, d2)]
    assert store.max_partition_value() == d3
    store.replace_partitions(spark.createDataFrame([], "k int, d date"), {d3})
    assert store.max_partition_value() == d2
    fresh = StoredTable(spark, path, store.schema, partition_by="d")
    assert fresh.max_partition_value() == d2


def test_pure_strategies(spark):
    schema = "k int, d date, s string"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    target = spark.createDataFrame([(1, d1, "a"), (2, d1, "b"), (None, d1, "n")], schema)
    batch = spark.createDataFrame([(2, d2, None), (3, d2, "c")], schema)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    merged = rows(inc.merge(target, batch, "k"))
    assert merged == rows(inc.delete_insert(target, batch, "k"))
    assert merged == sorted([(1, d1, "a"), (None, d1, "n"), (2, d2, None), (3, d2, "c")], key=str)
    cols = rows(inc.merge_columns(target, batch, "k", ["s"]))
    assert cols == sorted([(1, d1, "a"), (2, d1, None), (None, d1, "n"), (3, d2, "c")], key=str)
    assert rows(inc.insert_overwrite(target, batch, "d")) == rows(target.unionByName(batch))
    pred = F.col("d") >= F.lit(d1)
    assert rows(inc.replace_where(target, batch, pred)) == rows(batch)
    assert rows(inc.append(target, batch)) == rows(target.unionByName(batch))
    assert inc.incremental_filter(batch, target, "d", 0).count() == 2
    assert inc.incremental_filter(batch, target.limit(0), "d").count() == 2
    try:
        inc.replace_where(target, batch, F.col("d") > F.lit(d2))
        raise AssertionError("rows outside the predicate must be refused")
    except ValueError:
        pass
