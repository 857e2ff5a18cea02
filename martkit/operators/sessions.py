"""Sessionization by inactivity gap that stays parallel for a hot key.

Events of one key that fall into the same bucket, a stretch of time no wider than
the gap, always share a session. So events are first reduced to one row per key
and bucket, which Spark combines before the shuffle; only these rows are then put
in order to see where a session begins. No task sorts single events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame, keys: str | Sequence[str], ts: str, gap_minutes: int = 30, ends: Sequence[str] = ()
) -> DataFrame:
    """Sessions per key: a new one starts when the gap to the previous event exceeds the limit.

    A gap of exactly ``gap_minutes`` stays in the session. Returns the keys,
    session_start, session_end and n_views. With ``ends``, the structs ``entry`` and
    ``exit`` hold the time and these columns of the first and the last event; events
    at the same moment are ordered by these columns.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    event = F.struct(ts, *ends) if ends else F.col(ts)

    def time(edge: str):
        return F.col(f"{edge}.{ts}") if ends else F.col(edge)

    minute = F.hour(ts) * 60 + F.minute(ts)
    buckets = events.groupBy(*keys, F.to_date(ts).alias("__day"), F.floor(minute / gap_minutes).alias("__part")).agg(
        F.min(event).alias("entry"), F.max(event).alias("exit"), F.count(F.lit(1)).alias("n_views")
    )
    in_order = Window.partitionBy(*keys).orderBy("__day", "__part")
    before = F.lag(time("exit")).over(in_order)
    begins = before.isNull() | (time("entry") > before + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    started = buckets.withColumn("__start", F.when(begins, time("entry")))
    sessions = (
        started.withColumn("session_start", F.last("__start", ignorenulls=True).over(in_order))
        .groupBy(*keys, "session_start")
        .agg(F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("n_views").alias("n_views"))
    )
    return sessions.select(*keys, "session_start", time("exit").alias("session_end"), "n_views", *(["entry", "exit"] if ends else []))
