"""Great-circle distance between coordinate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the mile-to-kilometre factor of the distance definition.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Haversine distance in miles ('mi') or kilometres ('km'); NULL if any input is NULL.

    The asin argument is capped at 1 against rounding, without turning NULL into 1.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(capped)
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
