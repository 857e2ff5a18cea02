"""Nearest open store: the grid search agrees with a comparison of every view with every store."""

from __future__ import annotations

import datetime as dt
import math
import random

from martkit.plans import web
from martkit.plans.sql import sql_text
from martkit.sources import read_source
from tests.compare import diff, duck


def test_grid_search_matches_reference_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    views = read_source(spark, root, "page_views").where("geo_lat is not null and geo_lon is not null")
    got = web.nearest_open_store(web.distinct_views(views), read_source(spark, root, "shop_locations"))
    want = duck(root).execute(sql_text("nearest_store_per_view")).fetchall()
    assert not diff([tuple(r) for r in got.collect()], want)


def test_grid_search_far_stores_poles_and_antimeridian(spark):
    rnd = random.Random(5)
    # made-up stores and visitors spread over the globe, some near the poles and the antimeridian
    stores = [(1, 10.0, 179.9, dt.date(2020, 1, 1), None), (2, -10.0, -179.9, dt.date(2020, 1, 1), None),
              (3, 89.5, 0.0, dt.date(2020, 1, 1), dt.date(2024, 6, 1)), (4, -45.0, 60.0, dt.date(2024, 1, 1), None),
              (5, 0.0, 0.0, dt.date(2030, 1, 1), None)]
    stores += [(10 + i, rnd.uniform(-60, 60), rnd.uniform(-180, 180), dt.date(2020, 1, 1), None) for i in range(15)]
    store_df = spark.createDataFrame(
        stores, "store_id bigint, latitude double, longitude double, opened_on date, closed_on date")
    views = [(f"v{i}", dt.datetime(2024, rnd.randint(1, 12), 1), rnd.uniform(-89, 89), rnd.uniform(-180, 180))
             for i in range(120)]
    views += [("edge", dt.datetime(2024, 3, 1), 9.0, -179.95), ("pole", dt.datetime(2024, 3, 1), 89.9, 100.0),
              ("early", dt.datetime(2019, 3, 1), 0.0, 0.0)]
    view_df = spark.createDataFrame(views, "view_id string, viewed_at timestamp_ntz, geo_lat double, geo_lon double")
    by_grid = [tuple(r) for r in web.nearest_open_store(view_df, store_df).collect()]

    def km(lat1, lon1, lat2, lon2):
        p, q, d = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
        return 2 * web.RADIUS_KM * math.asin(math.sqrt(h))

    want = {}
    for view, at, lat, lon in views:
        near = [(km(lat, lon, s[1], s[2]), s[0]) for s in stores if s[3] <= at.date() and (s[4] is None or at.date() < s[4])]
        if near:
            want[view] = min(near)
    assert {r[0]: r[1] for r in by_grid} == {v: s for v, (_, s) in want.items()}
    assert all(abs(r[2] - want[r[0]][0]) < 1e-6 for r in by_grid)
    assert "early" not in {r[0] for r in by_grid}  # no store open yet
    assert dict((r[0], r[1]) for r in by_grid)["edge"] in (1, 2)
