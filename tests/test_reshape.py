"""Reshaping operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators import reshape as R


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_star_excludes_any_case_and_renames(spark):
    df = spark.createDataFrame([(4, "oak", 2.5, True)], "shelf int, Wood string, width double, painted boolean")
    out = R.star(df, except_=["WOOD", "painted"], prefix="p_", suffix="_x")
    assert out.columns == ["p_shelf_x", "p_width_x"]
    assert R.star(df).columns == df.columns


def test_nullcheck_table_only_exact_empty_strings(spark):
    df = spark.createDataFrame([("", " ", 1), ("\t", "x", None), (None, "", 3)], "a string, b string, n int")
    assert rows(R.nullcheck_table(df)) == [(None, " ", 1), ("\t", "x", None), (None, None, 3)]
    assert rows(R.nullcheck_table(df, cols=["b"])) == [("", " ", 1), ("\t", "x", None), (None, None, 3)]


def test_deduplicate_keeps_rows_with_nulls(spark):
    df = spark.createDataFrame(
        [(70, "placed", 10), (70, "shipped", 30), (70, "packed", 20), (None, "lost", 4), (81, None, 9), (81, "placed", None)],
        "parcel int, state string, seq int",
    )
    out = R.deduplicate(df, ["parcel"], [F.col("seq").desc()])
    assert sorted(rows(out), key=str) == sorted([(70, "shipped", 30), (None, "lost", 4), (81, None, 9)], key=str)


def test_pivot_fills_else_value_and_slugs(spark):
    sales = [("north", "app"), ("north", "app"), ("north", "chef's table"), ("south", "till"), ("south", None)]
    df = spark.createDataFrame(sales, "store string, channel string")
    out = R.pivot(df, ["store"], "channel", ["app", "till", "chef's table"], quote_identifiers=False)
    assert out.columns == ["store", "app", "till", "chefs_table"]
    assert sorted(rows(out)) == [("north", 2, 0, 1), ("south", 0, 1, 0)]
    with pytest.raises(ValueError):
        R.pivot(df, ["store"], "channel", ["a b", "a-b"], quote_identifiers=False)


def test_pivot_count_with_else_null(spark):
    df = spark.createDataFrame([("north", "till"), ("south", "till"), ("south", "app")], "store string, channel string")
    out = R.pivot(df, ["store"], "channel", ["till", "app"], agg="count", else_value=None)
    assert sorted(rows(out)) == [("north", 1, 0), ("south", 1, 1)]


def test_slugify():
    assert R.slugify("Blue's Big-Bag") == "blues_big_bag"
    assert R.slugify("1st place") == "_1st_place"


def test_unpivot_keeps_nulls_and_lowercase_booleans(spark):
    df = spark.createDataFrame([(4, True, None, 12), (9, None, "harbour", 0)], "store int, open boolean, area string, seats int")
    out = R.unpivot(df, exclude=["store"], remove=["seats"])
    assert sorted(rows(out), key=str) == sorted([(4, "open", "true"), (4, "area", None), (9, "open", None), (9, "area", "harbour")], key=str)


def test_union_relations_resolves_types_and_fills_nulls(spark):
    till = spark.createDataFrame([(11, "soup", "2x")], "sale int, dish string, amount string")
    app = spark.createDataFrame([(12, 3, "ring twice")], "sale int, AMOUNT int, Note string")
    out = R.union_relations([("till", till), ("app", app)], source_column_name="_src")
    assert out.columns == ["_src", "sale", "dish", "amount", "Note"]
    assert dict(out.dtypes)["amount"] == "string"
    assert rows(out) == [("till", 11, "soup", "2x", None), ("app", 12, None, "3", "ring twice")]
    assert R.union_relations([("till", till)], exclude=["DISH"], source_column_name=None).columns == ["sale", "amount"]
    with pytest.raises(ValueError):
        R.union_relations([("till", till)], include=["sale"], exclude=["dish"])
    with pytest.raises(ValueError):
        R.union_relations([("till", till)], include=["nothing"])


def test_union_by_pattern_uses_like_semantics(spark):
    for depot, name in enumerate(["stock_lyon", "Stock_Turin", "stock9bern", "stock", "restock_graz"]):
        spark.createDataFrame([(depot, 12.5)], "depot int, tons double").createOrReplaceTempView(name)
    out = R.union_by_pattern(spark, "STOCK_%", source_column_name="src")
    # '_' stands for any one character; names match in any case
    assert sorted((r.depot, r.src.lower()) for r in out.collect()) == [(0, "stock_lyon"), (1, "stock_turin"), (2, "stock9bern")]
    assert R.like_to_regex("a_b%") == "^a.b.*$"


def test_column_values_ranks_and_limits(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), (None,), ("c",)], "v string")
    assert rows(R.column_values(df, "v")) == [(None, 2), ("a", 2), ("b", 1), ("c", 1)]
    assert rows(R.column_values(df, "v", max_records=1)) == [(None, 2)]
    assert rows(R.column_values(df, "v", where=F.col("v") == "zzz", default=["none"])) == [("none", None)]


def test_group_by_first_columns(spark):
    df = spark.createDataFrame([("x", "s", 1), ("x", "s", 2), ("x", None, 3)], "m string, s string, n int")
    out = R.group_by(df, 2, F.sum("n").alias("t"))
    assert sorted(rows(out), key=str) == sorted([("x", "s", 3), ("x", None, 3)], key=str)


def test_with_single_value_default_only_without_rows(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    none_row = spark.createDataFrame([(None,)], "v date")
    no_rows = spark.createDataFrame([], "v date")
    assert rows(R.with_single_value(df, none_row, "x", dt.date(1970, 1, 1))) == [(1, None), (2, None)]
    assert rows(R.with_single_value(df, no_rows, "x", dt.date(1970, 1, 1))) == [(1, dt.date(1970, 1, 1)), (2, dt.date(1970, 1, 1))]


def test_generate_series(spark):
    assert [r[0] for r in R.generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        R.generate_series(spark, 0)


def test_date_spine_counts_boundaries(spark):
    days = [r[0] for r in R.date_spine(spark, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 10)).collect()]
    assert days == [dt.date(2024, 1, d) for d in range(1, 10)]
    months = [r[0] for r in R.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 3, 1)).collect()]
    assert months == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    hours = R.date_spine(spark, "hour", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 3))
    assert hours.count() == 3 and hours.columns == ["date_hour"]
    with pytest.raises(ValueError):
        R.date_spine(spark, "day", dt.date(2024, 1, 2), dt.date(2024, 1, 2))


def test_union_by_pattern_excludes(spark):
    base = spark.createDataFrame([(1, "a")], "user_id int, event string")
    base.createOrReplaceTempView("clicks_20240101")
    base.createOrReplaceTempView("clicks_archive")
    out = R.union_by_pattern(spark, "clicks_%", exclude="%archive", source_column_name="src")
    assert [r.src for r in out.collect()] == ["clicks_20240101"]
