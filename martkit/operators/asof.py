"""As-of join: each row with the latest event of its key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, tie: str, slice_by: str = "hour") -> DataFrame:
    """``rows`` with a struct column ``event``: the latest of ``events`` for the same ``key``, or NULL.

    The latest event is the one with the greatest ``event_time`` up to the row's
    ``time``, then the greatest ``tie``. Rows without a key or time get none.

    Time is cut into slices. Within a slice, rows and events of a key are sorted
    together; what held at the start of a slice comes from the last event of each
    earlier one. No task sees more of a busy key than one slice of it, or one row
    for each slice.
    """
    rest = [c for c in events.columns if c not in (key, event_time, tie)]
    event = F.struct(event_time, tie, *rest)
    known = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("k"), F.date_trunc(slice_by, event_time).alias("slice"), F.col(event_time).alias("at"), event.alias("event")
    )
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(timed).select(
        F.col(key).alias("k"), F.date_trunc(slice_by, time).alias("slice"), F.col(time).alias("at"), F.struct("*").alias("row")
    )
    slices = asked.select("k", "slice").distinct()

    last = known.groupBy("k", "slice").agg(F.max("event").alias("event"))
    steps = last.select("k", "slice", "event", F.lit(False).alias("asked")).union(
        slices.select("k", "slice", F.lit(None).alias("event"), F.lit(True))
    )
    steps = steps.groupBy("k", "slice").agg(F.max("event").alias("event"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("k").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    carried = steps.withColumn("event", F.max("event").over(earlier)).where("asked AND event IS NOT NULL")

    nothing = F.lit(None).cast(asked.schema["row"].dataType).alias("row")
    inside = known.join(slices, ["k", "slice"], "left_semi")
    merged = (
        asked.select("k", "slice", "at", F.lit(None).cast(known.schema["event"].dataType).alias("event"), "row")
        .union(inside.select("k", "slice", "at", "event", nothing))
        .union(carried.select("k", "slice", F.col("slice").alias("at"), "event", nothing))
    )
    # at equal times events come first; a carried event is older than any in the slice, so the maximum is right
    so_far = Window.partitionBy("k", "slice").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("event", F.max("event").over(so_far)).where("row IS NOT NULL").select("row.*", "event")
    return found.unionByName(rows.where(~F.coalesce(timed, F.lit(False))), allowMissingColumns=True)
