"""Web analytics over page views: URL parts, campaign attribution, distances, sessions."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.geo import EARTH_RADIUS_MI, KM_PER_MILE, haversine
from martkit.operators.enrich import url_attribution, url_breakdown
from martkit.operators.sessions import sessionize
from martkit.session import ensure_checkpoint_dir
from martkit.sources import read_source


def page_view_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every page view with the host and path of its URL."""
    views = read_source(spark, root, "page_views")
    return url_breakdown(views.select("view_id", "page_url"))


def utm_attribution_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views counted per combination of utm_source, utm_medium and utm_campaign."""
    return url_attribution(read_source(spark, root, "page_views"))


def store_distance_miles(spark: SparkSession, root: str) -> DataFrame:
    """Distance in miles and km from each page view's visitor to the chain's first store."""
    views = read_source(spark, root, "page_views")
    stores = read_source(spark, root, "shop_locations")
    first = stores.orderBy("store_id").select("latitude", "longitude").limit(1).collect()
    lat2, lon2 = (first[0].latitude, first[0].longitude) if first else (None, None)
    lat2c, lon2c = F.lit(lat2).cast("double"), F.lit(lon2).cast("double")
    return views.select(
        "view_id",
        haversine(F.col("geo_lat"), F.col("geo_lon"), lat2c, lon2c, "mi").alias("distance_mi"),
        haversine(F.col("geo_lat"), F.col("geo_lon"), lat2c, lon2c, "km").alias("distance_km"),
    )


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per view_id: repeated deliveries are identical, so any copy will do."""
    return views.dropDuplicates(["view_id"])


def nearest_store_per_view(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct located page view, the nearest store open that day."""
    # repeats are identical rows, so dropping unlocated views first keeps the
    # filter below the deduplicating shuffle
    views = read_source(spark, root, "page_views").where(F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull())
    return nearest_open_store(distinct_views(views), read_source(spark, root, "shop_locations"))


def page_view_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each known customer's page views, split by 30 minutes of inactivity."""
    known = read_source(spark, root, "page_views").where(F.col("customer_id").isNotNull())
    return sessionize(distinct_views(known), "customer_id", "viewed_at", gap_minutes=30)


def page_view_sessions_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each known customer on each landing host, with the paths they entered and left by."""
    known = read_source(spark, root, "page_views").where(F.col("customer_id").isNotNull())
    views = url_breakdown(distinct_views(known))
    return sessionize(views, ["customer_id", "url_host"], "viewed_at", ends=["view_id", "url_path"]).select(
        "customer_id", "url_host", "session_start", "session_end", "n_views",
        F.col("entry.url_path").alias("entry_path"), F.col("exit.url_path").alias("exit_path"),
    )


def approx_top_landing_urls(spark: SparkSession, root: str, k: int = 20, heavy_share: float = 0.01) -> DataFrame:
    """The k most viewed (host, path) pairs, plus every pair holding more than
    ``heavy_share`` of all views, with their view counts.

    Counts come from a partial-then-final aggregation, so they are exact. At most
    k + 1 / heavy_share pairs are returned, however many pairs exist.
    """
    parts = page_view_url_parts(spark, root)
    counted = parts.groupBy("url_host", "url_path").agg(F.count(F.lit(1)).alias("n_views_est"))
    total = parts.count()
    top = counted.orderBy(F.col("n_views_est").desc(), "url_host", "url_path").limit(k)
    heavy = counted.where(F.col("n_views_est") > F.lit(heavy_share * total))
    return top.unionByName(heavy).distinct()


# Radius of the distance definition in km.
RADIUS_KM = EARTH_RADIUS_MI * KM_PER_MILE


def _open_on(day, opened, closed):
    return (opened <= day) & (closed.isNull() | (day < closed))


def days_with_open_store(stores: DataFrame, days: DataFrame) -> DataFrame:
    """The days (column ``day``) on which at least one store is open.

    Openings count +1 and closings -1 on their dates; a running sum over the
    distinct event dates gives the number of open stores from each date on.
    """
    events = stores.select(F.col("opened_on").alias("d"), F.lit(1).alias("delta")).unionByName(
        stores.where(F.col("closed_on").isNotNull()).select(F.col("closed_on").alias("d"), F.lit(-1).alias("delta"))
    ).groupBy("d").agg(F.sum("delta").alias("delta"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)  # one row per event date
    steps = events.select("d", F.sum("delta").over(running).alias("n_open"))
    nxt = Window.orderBy("d")
    spans = steps.select("d", F.lead("d").over(nxt).alias("until"), "n_open").where(F.col("n_open") > 0)
    cond = (days["day"] >= spans["d"]) & (spans["until"].isNull() | (days["day"] < spans["until"]))
    return days.join(F.broadcast(spans), cond, "left_semi")


def _lower_bound_km(lat, lon, columns: int):
    """Shortest distance from a point to anything outside the 3x3 block of grid cells around it.

    The globe has ``columns`` cells of 360 / columns degrees along each parallel;
    three columns or fewer leave nothing to the east or west of the block.
    """
    c = 360 / columns
    row, col = F.floor((lat + 90) / c), F.floor((lon + 180) / c)
    south, north = (row - 1) * c - 90, (row + 2) * c - 90
    west, east = (col - 1) * c - 180, (col + 2) * c - 180
    far = F.lit(1e9)
    d_lat = F.least(F.when(south > -90, lat - south).otherwise(far), F.when(north < 90, north - lat).otherwise(far))
    phi_max = F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(90.0))
    by_lat = F.lit(RADIUS_KM) * F.radians(d_lat)
    if columns <= 3:
        return by_lat
    d_lon = F.least(lon - west, east - lon, F.lit(180.0))
    return F.least(by_lat, F.lit(2 * RADIUS_KM) * F.asin(F.cos(F.radians(phi_max)) * F.sin(F.radians(d_lon) / 2)))


def nearest_open_store(views: DataFrame, stores: DataFrame) -> DataFrame:
    """Per view with a position: the nearest store open on the view's date and its distance in km.

    Exact for any number of stores, as equi-joins on grid cells. Views are first
    reduced to distinct positions and days. Each level joins those still
    unresolved to the stores in their 3x3 block of cells; one is resolved once its
    best candidate is closer than anything outside the block can be, otherwise the
    cell size doubles. The first cells hold about one store each, so few levels
    are needed and few positions reach the coarse ones. Cells wrap around at 180
    degrees. Views on days without an open store are left out.
    """
    ensure_checkpoint_dir(views.sparkSession)
    stores = stores.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = views.where(F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull()).select(
        "view_id", "geo_lat", "geo_lon", F.to_date("viewed_at").alias("day")
    )
    places = located.select("geo_lat", "geo_lon", "day").distinct()
    pending = places.join(days_with_open_store(stores, places.select("day").distinct()), "day", "left_semi")
    shifts = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    columns, found = max(2, int(360 / math.sqrt(360 * 180 / max(stores.count(), 1)))), []
    while True:
        c, last = 360 / columns, columns <= 2
        row, col = F.floor((F.col("latitude") + 90) / c), F.floor((F.col("longitude") + 180) / c)
        near = F.array_distinct(F.array(*[F.struct((row + a).alias("row"), F.pmod(col + b, F.lit(columns)).alias("col")) for a, b in shifts]))
        cells = stores.withColumn("cell", F.explode(near)).select("*", "cell.row", "cell.col").drop("cell")
        here = pending.withColumns(
            {"row": F.floor((F.col("geo_lat") + 90) / c), "col": F.pmod(F.floor((F.col("geo_lon") + 180) / c), F.lit(columns))}
        )
        distance = haversine(F.col("geo_lat"), F.col("geo_lon"), F.col("latitude"), F.col("longitude"), "km")
        best = (
            here.join(cells, ["row", "col"])
            .where(_open_on(F.col("day"), F.col("opened_on"), F.col("closed_on")))
            .groupBy("geo_lat", "geo_lon", "day")
            .agg(F.min(F.struct(distance.alias("d"), F.col("store_id"))).alias("best"))
        )
        sure = F.lit(last) | (F.col("best.d") < _lower_bound_km(F.col("geo_lat"), F.col("geo_lon"), columns))
        judged = (
            pending.join(best, ["geo_lat", "geo_lon", "day"], "left")
            .withColumn("sure", F.coalesce(F.col("best").isNotNull() & sure, F.lit(False)))
            .checkpoint()
        )
        found.append(judged.where("sure").select("geo_lat", "geo_lon", "day", "best.store_id", F.col("best.d").alias("distance_km")))
        pending = judged.where("NOT sure").select("geo_lat", "geo_lon", "day")
        if last or pending.isEmpty():
            break
        columns //= 2
    resolved = reduce(DataFrame.unionByName, found)
    return located.join(resolved, ["geo_lat", "geo_lon", "day"]).select("view_id", "store_id", "distance_km")
