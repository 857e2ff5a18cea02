"""The order source reconstructed from its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_COLUMNS = ("id", "user_id", "order_date", "status")


def latest_changes(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per order id, its change with the greatest change_id among those committed by ``as_of``.

    Keeps deleted ids with ``deleted`` = true, so a later, older change cannot revive
    them. Repeated deliveries of a change are identical and collapse in the max.
    ``max_by`` is a partial aggregate: each task reduces its rows per id first.
    """
    rows = changes if as_of is None else changes.where(F.col("changed_at") <= F.lit(as_of))
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct("change_id", *SOURCE_COLUMNS[1:], "op"), F.col("change_id")).alias("c")
    )
    return latest.select(
        "id",
        F.col("c.change_id").alias("change_id"),
        *[F.col(f"c.{c}").alias(c) for c in SOURCE_COLUMNS[1:]],
        (F.lower(F.col("c.op")) == F.lit("delete")).alias("deleted"),
    )


def replay_source(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The order source as it stood at ``as_of``: one row per id whose last change is not a delete."""
    return latest_changes(changes, as_of).where(~F.col("deleted")).select(*SOURCE_COLUMNS)
