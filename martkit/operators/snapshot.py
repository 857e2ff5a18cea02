"""Type 2 history of a keyed source (check strategy).

A key with no open row opens one at ``as_of``. A null-safe change in any check
column closes the open row at ``as_of`` and opens another. Unchanged keys and
keys missing from the extract keep their open row.

The stored history is partitioned by ``valid_to``: closed rows sit in the
partition of the run that closed them and are never rewritten; open rows sit in
the NULL partition. A run rewrites the open partition and adds its own, so its cost follows the open rows and the changes, not the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.keys import surrogate_key
from martkit.operators.store import StoredTable


def scd2_snapshot(
    open_rows: DataFrame,
    current: DataFrame,
    unique_key: str,
    check_cols: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """Next state of the open rows plus the rows this run closes.

    ``open_rows`` are the history rows with NULL ``valid_to``; ``current`` holds one
    row per key (exact repeats are removed here; two different rows for one key are
    an error of the source).
    """
    cur = current.dropDuplicates()
    cols = [c for c in current.columns]
    ts = F.lit(as_of).cast("timestamp_ntz")
    h = open_rows.alias("h")
    c = cur.withColumn("__seen", F.lit(True)).alias("c")
    j = h.join(c, F.col(f"h.{unique_key}") == F.col(f"c.{unique_key}"), "full")
    in_h = F.col(f"h.{unique_key}").isNotNull()
    in_c = F.col("c.__seen").isNotNull()
    changed = in_h & in_c & ~_all(F.col(f"h.{k}").eqNullSafe(F.col(f"c.{k}")) for k in check_cols)

    def version(prefix: str, valid_from, valid_to, scd_id):
        return F.struct(
            *[F.col(f"{prefix}.{k}").alias(k) for k in cols],
            valid_from.cast("timestamp_ntz").alias("valid_from"),
            valid_to.cast("timestamp_ntz").alias("valid_to"),
            scd_id.alias("scd_id"),
        )

    kept_or_closed = F.when(
        in_h,
        version("h", F.col("h.valid_from"), F.when(changed, ts), F.col("h.scd_id")),
    )
    opened = F.when(
        in_c & (~in_h | changed),
        version("c", ts, F.lit(None), surrogate_key(F.col(f"c.{unique_key}"), ts)),
    )
    return (
        j.select(F.explode(F.array(kept_or_closed, opened)).alias("v"))
        .where(F.col("v").isNotNull())
        .select("v.*")
    )


def _all(conds):
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def snapshot_run(
    store: StoredTable,
    current: DataFrame,
    unique_key: str,
    check_cols: Sequence[str],
    as_of: dt.datetime,
) -> bool:
    """Apply one snapshot run to the stored history; returns False if it was already applied.

    Snapshots move forward in time, and the table records the last one, so
    rerunning a snapshot after a failure changes nothing.
    """
    last = store.note.get("as_of")
    if last is not None and dt.datetime.fromisoformat(last) >= as_of:
        return False
    nxt = scd2_snapshot(store.read([None]), current, unique_key, check_cols, as_of)
    # closed rows go to their own partition, the open ones are replaced
    store.replace_partitions(nxt, [None], {"as_of": as_of.isoformat()})
    return True
