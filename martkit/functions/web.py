"""URL parsing by plain string rules, as column expressions.

The rules cut strings rather than parse URLs: ports, fragments and case stay,
nothing is decoded, and a URL without a scheme still has a host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before the host is cut out, in the order they are removed.
HOST_SCHEMES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before the path is cut out.
PATH_SCHEMES = ("http://", "https://")


def _strip(url: Column, prefixes: tuple[str, ...]) -> Column:
    for prefix in prefixes:
        url = F.replace(url, F.lit(prefix), F.lit(""))
    return url


def url_host(url: Column) -> Column:
    """Text before the first '/' and then before the first '?', schemes removed."""
    rest = _strip(url, HOST_SCHEMES)
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Text after the first '/', cut at the first '?'; no leading slash.

    A URL with a query but no '/' has the empty path; one with neither is its own path.
    """
    rest = _strip(url, PATH_SCHEMES)
    slash = F.instr(rest, "/")
    path = (
        F.when(slash > 0, F.substr(rest, slash + F.lit(1)))
        .when(F.instr(rest, "?") > 0, F.lit(""))
        .otherwise(rest)
    )
    return F.split_part(path, F.lit("?"), F.lit(1))


def url_parameter(url: Column, name: str) -> Column:
    """Value after the first '<name>=' up to the next '&'; NULL when absent or empty."""
    marker = f"{name}="
    pos = F.instr(url, marker)
    value = F.split_part(F.substr(url, pos + F.lit(len(marker))), F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))
