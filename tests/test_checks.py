"""Data-quality checks: each finds its injected faults and passes clean rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from martkit.operators import checks as C
from martkit.operators import reshape
from martkit.operators.suite import Check, run_checks
from martkit.plans import quality
from martkit.sources import read_source


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert rows(C.check_unique(df, "k")) == [(1, 2)]
    assert rows(C.check_not_null(df, "k")) == [(None,), (None,)]


def test_accepted_and_not_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), (None,), ("b",)], "v string")
    assert rows(C.check_accepted_values(df, "v", ["a", "b"])) == [("A", 1), ("a ", 1)]
    assert rows(C.check_not_accepted_values(df, "v", ["b", "z"])) == [("b",)]


def test_relationships_and_where(spark):
    child = spark.createDataFrame([(1, "ok"), (9, "ok"), (9, "ok"), (None, "ok"), (8, "skip")], "k int, s string")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert rows(C.check_relationships(child, "k", parent, "id")) == [(8,), (9,), (9,)]
    got = C.check_relationships_where(child, "k", parent, "id", from_condition=F.col("s") == "ok")
    assert rows(got) == [(9,), (9,)]


def test_expression_is_true_null_passes(spark):
    df = spark.createDataFrame([(1, 2), (3, 1), (None, 1)], "a int, b int")
    assert rows(C.check_expression_is_true(df, "a < b")) == [(3, 1)]
    assert rows(C.check_expression_is_true(df, "< b", column="a")) == [(3, 1)]


def test_not_empty_string_trims_spaces_only(spark):
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, "\t"), (4, None), (5, "x")], "id int, s string")
    assert rows(C.check_not_empty_string(df, "s")) == [(1, ""), (2, "  ")]
    assert rows(C.check_not_empty_string(df, "s", trim_whitespace=False)) == [(1, "")]


def test_accepted_range_inclusive_and_columns(spark):
    df = spark.createDataFrame([(-1, 0), (0, 0), (10, 5), (11, 5), (None, 5)], "v int, lo int")
    assert rows(C.check_accepted_range(df, "v", 0, 10)) == [(-1, 0), (11, 5)]
    assert rows(C.check_accepted_range(df, "v", 0, 10, inclusive=False)) == [(-1, 0), (0, 0), (10, 5), (11, 5)]
    assert rows(C.check_accepted_range(df, "v", F.col("lo"))) == [(-1, 0)]
    assert rows(C.check_accepted_range(df, "v")) == []


def test_at_least_one_grouped_and_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "g string, v int")
    assert rows(C.check_at_least_one(df, "v", by=["g"])) == [("a", 0)]
    empty = df.limit(0)
    assert rows(C.check_at_least_one(empty, "v")) == [(0,)]
    assert rows(C.check_at_least_one(empty, "v", by=["g"])) == []


def test_not_constant(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)], "g string, v int")
    assert rows(C.check_not_constant(df, "v", by=["g"])) == [("a", 1)]


def test_not_null_proportion_bounds_inclusive(spark):
    data = [("x", 1 if i < 5 else None) for i in range(10)] + [("y", 1 if i < 9 else None) for i in range(10)]
    df = spark.createDataFrame(data, "g string, v int")
    assert rows(C.check_not_null_proportion(df, "v", 0.5, by=["g"])) == []
    assert rows(C.check_not_null_proportion(df, "v", 0.6, 0.85, by=["g"])) == [("x", 0.5), ("y", 0.9)]


def test_unique_combination_nulls_group(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (None, "a")], "m int, p string")
    assert rows(C.check_unique_combination(df, ["m", "p"])) == [(None, "a", 2)]


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(1,), (2,), (2,), (None,)], "w int")
    assert rows(C.check_cardinality_equality(a, "v", b, "w")) == sorted(
        [(1, 2, "a_minus_b"), (2, 1, "a_minus_b"), (1, 1, "b_minus_a"), (2, 2, "b_minus_a")], key=str)


def test_cardinality_equality_counts_without_sorting_the_values(spark, capsys):
    a = spark.createDataFrame([(1,), (None,)], "v int")
    C.check_cardinality_equality(a, "v", a, "v").explain()
    assert "Sort" not in capsys.readouterr().out


def test_equal_rowcount_and_fewer_rows(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "s string")
    b = spark.createDataFrame([("x",), ("z",), (None,)], "s string")
    got = rows(C.check_equal_rowcount(a, b, by=["s"]))
    assert got == sorted([("x", "x", 2, 1, 1), ("y", None, 1, None, None), (None, "z", None, 1, None),
                          (None, None, 1, None, None), (None, None, None, 1, None)], key=str)
    strict = C.check_equal_rowcount(a, b, by=["s"], strict=True)
    assert sum(r.diff_count for r in strict.collect()) == 3
    assert rows(C.check_equal_rowcount(a, b)) == [(4, 3, 1)]
    assert rows(C.check_fewer_rows_than(b, a)) == [(3, 4, 0)]
    assert rows(C.check_fewer_rows_than(a, a)) == [(4, 4, 1)]
    assert rows(C.check_fewer_rows_than(a, b)) == [(4, 3, 1)]


def test_equality_precision_and_sets(spark):
    a = spark.createDataFrame([("1", 1.00001, "x"), ("2", 2.0, "y"), ("2", 2.0, "y")], "id string, f double, o string")
    b = spark.createDataFrame([("1", 1.00002, "z"), ("2", 2.0, "y")], "id string, f double, o string")
    assert rows(C.check_equality(a, b, exclude_columns=["o"], precision=4)) == []
    assert len(rows(C.check_equality(a, b, exclude_columns=["o"], precision=8))) == 2
    with pytest.raises(ValueError):
        C.check_equality(a, b, compare_columns=["id"], exclude_columns=["o"])
    with pytest.raises(ValueError):
        C.check_equality(a, b.drop("o"))


def test_recency_by_group_and_dates(spark):
    as_of = dt.datetime(2025, 1, 15)
    df = spark.createDataFrame(
        [("a", dt.datetime(2025, 1, 14)), ("b", dt.datetime(2025, 1, 11, 23)), ("c", dt.datetime(2025, 1, 12))],
        "g string, t timestamp_ntz",
    )
    assert [r.g for r in C.check_recency(df, "t", "day", 3, as_of, by=["g"]).collect()] == ["b"]
    yday = spark.createDataFrame([(dt.datetime(2025, 1, 14, 0, 0),)], "t timestamp_ntz")
    assert C.check_recency(yday, "t", "day", 1, dt.datetime(2025, 1, 15, 12)).count() == 1
    assert C.check_recency(yday, "t", "day", 1, dt.datetime(2025, 1, 15, 12), ignore_time_component=True).count() == 0
    assert C.check_recency(yday.limit(0), "t", "day", 1, as_of).count() == 0


def test_sequential_values_numeric_and_hours(spark):
    df = spark.createDataFrame([("n", 15), ("n", 5), ("n", 10), ("n", 17), ("m", 3), ("m", 8), ("m", 8)], "g string, v int")
    assert rows(C.check_sequential_values(df, "v", 5, by=["g"])) == sorted([("n", 17, 15), ("m", 8, 8)], key=str)
    ts = spark.createDataFrame([("n", dt.datetime(2024, 5, 2, h)) for h in (7, 8, 11, 12)], "g string, t timestamp_ntz")
    got = C.check_sequential_values(ts, "t", 1, "hour", by=["g"]).collect()
    assert [r.t.hour for r in got] == [11]


def test_mutually_exclusive_ranges(spark):
    # shifts per person: ann's meet, bo's overlap, cy has one of no length, di has no start
    shifts = [("ann", 8, 12), ("ann", 12, 13), ("ann", 13, 20), ("bo", 6, 15), ("bo", 14, 18), ("cy", 9, 9), ("cy", 9, 11), ("di", None, 10)]
    df = spark.createDataFrame(shifts, "k string, lo int, hi int")
    got = rows(C.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"]).select("k", "lo", "hi"))
    assert got == sorted([("bo", 6, 15), ("cy", 9, 9), ("di", None, 10)], key=str)
    no_length = C.check_mutually_exclusive_ranges(df.where("k = 'cy'"), "lo", "hi", ["k"], zero_length_range_allowed=True)
    assert no_length.count() == 0
    meeting = df.where("k = 'ann'")
    assert C.check_mutually_exclusive_ranges(meeting, "lo", "hi", ["k"], gaps="not_allowed").count() == 0
    assert C.check_mutually_exclusive_ranges(meeting, "lo", "hi", ["k"], gaps="required").count() == 2


def test_non_negative_total(spark):
    df = spark.createDataFrame([(1, -5.0), (1, 5.0), (2, -1.0), (None, -2.0), (3, 0.0)], "order_id int, amount double")
    assert rows(C.check_non_negative_total(df)) == [(2, -1.0), (None, -2.0)]


def test_suite_reports_severity_and_thresholds(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    checks = [
        Check("dupes", C.check_unique(df, "k")),
        Check("nulls", C.check_not_null(df, "k"), severity="warn"),
        Check("many_nulls", C.check_not_null(df, "k"), error_if="> 5", warn_if="> 0"),
        Check("clean", C.check_unique(df.where("k is null"), "k")),
        Check("filtered", C.check_not_null(df, "k"), where="k is not null"),
    ]
    got = {r.check_name: (r.failures, r.status) for r in run_checks(spark, checks).collect()}
    assert got == {
        "dupes": (1, "error"), "nulls": (1, "warn"), "many_nulls": (1, "warn"),
        "clean": (0, "pass"), "filtered": (0, "pass"),
    }


def test_ungrouped_orderings_span_ranges(spark):
    # enough rows that the global order spreads over several ranges
    seq = spark.createDataFrame([(v,) for v in list(range(0, 400, 2)) + [250, 401, 403]], "v int")
    got = rows(C.check_sequential_values(seq, "v", 2))
    assert got == sorted([(250, 250), (401, 398)], key=str)
    ranges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(150, 152), (500, 499)], "lo int, hi int")
    bad = rows(C.check_mutually_exclusive_ranges(ranges, "lo", "hi").select("lo", "hi"))
    assert bad == sorted([(150, 151), (150, 152), (500, 499)], key=str)


def test_ungrouped_sequential_matches_by_hand(spark):
    import random

    rnd = random.Random(11)
    values = [rnd.randint(0, 300) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    ordered = sorted(values)
    want = sorted(((b, a) for a, b in zip(ordered, ordered[1:]) if b != a + 1), key=str)
    assert rows(C.check_sequential_values(df, "v", 1)) == want


def test_fewer_rows_than_grouped_strict(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("y",), (None,), (None,)], "g string")
    loose = {(r.g, r.row_count_delta) for r in C.check_fewer_rows_than(a, b, by=["g"]).collect()}
    assert loose == {("x", 1), (None, 0), ("y", 0)}
    strict = {(r.g, r.row_count_delta) for r in C.check_fewer_rows_than(a, b, by=["g"], strict=True).collect()}
    assert strict == {("x", 1), (None, 0), ("y", 0)}
    strict_b = {(r.g, r.row_count_delta) for r in C.check_fewer_rows_than(b, a, by=["g"], strict=True).collect()}
    assert strict_b == {("x", 0), (None, 1), ("y", 1)}


def test_equality_of_order_facts_is_dealt_to_tasks_of_bounded_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 50)
    root = f"{data_dir}/sf0.001"
    orders = read_source(spark, root, "shop_orders").count()
    assert quality.check_equality(spark, root).rdd.getNumPartitions() >= orders / 50


def test_more_payments_and_orders_give_more_tasks_not_larger_ones(spark, data_dir, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 100)
    project = quality.CheckedProject(spark, f"{data_dir}/sf0.001")
    for rows, check, key in (("payments", quality.v_expression_is_true, "id"), ("shop_orders", quality.v_equal_rowcount, "order_id")):
        tasks = -(-project.source(rows).count() // 100)
        plan = check(project)._jdf.queryExecution().executedPlan().toString()
        assert tasks > 4 and re.search(rf"hashpartitioning\({key}#\d+L?, {tasks}\), REPARTITION_BY_NUM", plan)
