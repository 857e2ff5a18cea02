"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for NULL fields; keys built elsewhere with the same marker stay comparable.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*fields: Column | str, nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields cast to string and joined by '-'.

    NULL fields become the fixed marker, or '' when ``nulls_as_empty`` is set.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    marker = F.lit("" if nulls_as_empty else NULL_MARKER)
    parts = [
        F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), marker)
        for f in fields
    ]
    return F.md5(F.concat_ws("-", *parts))
