"""Column expressions on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions.arith import equal_width_bucket, safe_add, safe_divide, safe_subtract
from martkit.functions.geo import haversine
from martkit.functions.keys import surrogate_key
from martkit.functions.web import url_host, url_parameter, url_path


def test_surrogate_key_digests(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    got = [r[0] for r in df.select(surrogate_key("c1", "c2", "c3")).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_surrogate_key_legacy_nulls_and_types(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    row = df.select(surrogate_key("a", "b", nulls_as_empty=True).alias("k"), F.md5(F.lit("1-")).alias("e")).first()
    assert row.k == row.e
    with pytest.raises(ValueError):
        surrogate_key()


def test_safe_arithmetic(spark):
    # card, coupon and refund amounts of four invented orders
    df = spark.createDataFrame([(40, 10, -8), (None, 25, None), (12, None, 4), (None, None, None)], "card int, coupon int, refund int")
    rows = df.select(
        safe_add("card", "coupon", "refund").alias("paid"),
        safe_subtract("card", "coupon").alias("gap"),
        safe_divide("card", "coupon").alias("ratio"),
    ).collect()
    assert [tuple(r) for r in rows] == [(42, 30, 4.0), (25, -25, None), (16, 12, None), (0, 0, None)]
    zero = spark.createDataFrame([(5, 0)], "n int, d int").select(safe_divide("n", "d")).first()[0]
    assert zero is None


def test_equal_width_bucket_edges(spark):
    # three buckets of width 30 from 0 to 90; 0 lies below, 4 at or above the end
    amounts = ["-0.01", "0.00", "29.99", "30.00", "60.00", "89.99", "90.00", "1000.00", None]
    df = spark.createDataFrame([(Decimal(a) if a else None,) for a in amounts], "amount decimal(12,2)")
    got = [r[0] for r in df.select(equal_width_bucket("amount", 0, 90, 3)).collect()]
    assert got == [0, 1, 1, 2, 3, 3, 4, 4, None]


def test_equal_width_bucket_column_bounds(spark):
    df = spark.createDataFrame([(50.0, 0.0, 500.0), (49.99, 0.0, 500.0), (500.0, 0.0, 500.0)], "v double, lo double, hi double")
    got = [r[0] for r in df.select(equal_width_bucket("v", F.col("lo"), F.col("hi"), 10)).collect()]
    assert got == [2, 1, 11]


def test_haversine_miles_and_km(spark):
    # a quarter of a meridian is a quarter of the circumference: 3961 * pi / 2 miles
    df = spark.createDataFrame([(0.0, 33.0, 90.0, 33.0), (None, 2.0, 1.0, 1.0)], "a double, b double, c double, d double")
    rows = df.select(
        haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "mi").alias("mi"),
        haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "km").alias("km"),
    ).collect()
    assert round(rows[0].mi) == 6222 and round(rows[0].km) == 10013
    assert rows[1].mi is None and rows[1].km is None
    with pytest.raises(ValueError):
        haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "nm")


def test_haversine_same_point_and_antipode(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - 3961 * 3.141592653589793) < 1e-6


# URLs of an invented noodle shop: protocol cut where it is lower case, host up to "/" or "?", path between them
URLS = [
    ("https://order.noodles.test/lunch/ramen?page=2", "order.noodles.test", "lunch/ramen"),
    ("http://noodles.test:8080/cart/", "noodles.test:8080", "cart/"),
    ("noodles.test/stores/north#map", "noodles.test", "stores/north#map"),
    ("https://noodles.test/?ref=flyer", "noodles.test", ""),
]


def test_url_host_and_path(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URLS], "u string")
    rows = df.select(url_host(F.col("u")), url_path(F.col("u"))).collect()
    assert [r[0] for r in rows] == [h for _, h, _ in URLS]
    assert [r[1] for r in rows] == [p for _, _, p in URLS]


def test_url_parameter(spark):
    # made-up URLs: a value ends at "&", an empty value reads as missing
    df = spark.createDataFrame(
        [("noodles.test/cart?ref=flyer&page=3",), ("noodles.test/cart?page=",), ("noodles.test/cart",)], "u string"
    )
    rows = df.select(url_parameter(F.col("u"), "ref"), url_parameter(F.col("u"), "page")).collect()
    assert [tuple(r) for r in rows] == [("flyer", "3"), (None, None), (None, None)]


def test_enrichment_operators(spark):
    from martkit.operators import enrich

    df = spark.createDataFrame([(1, None, 4, 0.0, 7.0, 0.0, 8.0)],  # one degree apart on the equator
                               "a int, b int, c int, la double, lo double, lb double, lob double")
    out = enrich.safe_measures(df, add={"s": ["a", "b", "c"]}, subtract={"d": ["c", "b", "a"]},
                               divide={"q": ("a", "b"), "r": ("c", "a")}).first()
    assert (out.s, out.d, out.q, out.r) == (5, 3, None, 4.0)
    assert round(enrich.geo_distances(df, "la", "lo", "lb", "lob", "km").first().distance_km) == 111
    keyed = enrich.surrogate_keys(df, ["a", "b"]).first().surrogate_key
    assert len(keyed) == 32
    hist = enrich.bucket_histogram(spark.createDataFrame([(v,) for v in (-1, 0, 49, 50, 500)], "v int"), "v", 0, 500, 10)
    assert sorted(tuple(r) for r in hist.collect()) == [(0, 1), (1, 2), (2, 1), (11, 1)]
