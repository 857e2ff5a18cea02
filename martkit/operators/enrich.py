"""Enrichment operators: table-to-table jobs built from the column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.arith import equal_width_bucket, safe_add, safe_divide, safe_subtract
from martkit.functions.geo import haversine
from martkit.functions.keys import surrogate_key
from martkit.functions.web import url_host, url_parameter, url_path

# Campaign parameters read from page URLs.
UTM_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def surrogate_keys(df: DataFrame, field_list: Sequence[str], name: str = "surrogate_key",
                   nulls_as_empty: bool = False) -> DataFrame:
    """Add an MD5 key over the fields (cast to string, joined by '-')."""
    return df.withColumn(name, surrogate_key(*field_list, nulls_as_empty=nulls_as_empty))


def safe_measures(
    df: DataFrame,
    add: Mapping[str, Sequence[str]] | None = None,
    subtract: Mapping[str, Sequence[str]] | None = None,
    divide: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Derive measures from nullable columns: NULL reads as 0 in sums and differences;
    a quotient is NULL for a zero or NULL divisor. Each mapping is name -> inputs."""
    cols = {}
    for name, fields in (add or {}).items():
        cols[name] = safe_add(*fields)
    for name, fields in (subtract or {}).items():
        cols[name] = safe_subtract(*fields)
    for name, (num, den) in (divide or {}).items():
        cols[name] = safe_divide(num, den)
    return df.withColumns(cols) if cols else df


def bucket_histogram(df: DataFrame, column: str, min_value, max_value, num_buckets: int,
                     name: str = "n_rows") -> DataFrame:
    """Rows per equal-width bucket of a column (0 below min, n + 1 at or above max)."""
    bucket = equal_width_bucket(F.col(column), min_value, max_value, num_buckets).alias("bucket")
    return df.groupBy(bucket).agg(F.count(F.lit(1)).alias(name))


def geo_distances(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, unit: str = "mi",
                  name: str | None = None) -> DataFrame:
    """Add the haversine distance between two coordinate pairs of each row."""
    dist = haversine(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2), unit)
    return df.withColumn(name or f"distance_{unit}", dist)


def url_breakdown(df: DataFrame, field: str = "page_url") -> DataFrame:
    """Add ``url_host`` and ``url_path`` to a table of URLs."""
    return df.withColumns({"url_host": url_host(F.col(field)), "url_path": url_path(F.col(field))})


def url_attribution(df: DataFrame, field: str = "page_url", parameters: Sequence[str] = UTM_PARAMETERS,
                    name: str = "n_views") -> DataFrame:
    """Rows per combination of URL parameters (NULL a value of its own)."""
    cols = [url_parameter(F.col(field), p).alias(p) for p in parameters]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
