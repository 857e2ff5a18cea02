"""Incremental loads: how a stored table takes in a new batch.

Each strategy has two layers. The pure function ``(target, batch) -> next state``
states the semantics on DataFrames. The ``load_*`` function applies the same
semantics to a ``StoredTable`` partitioned by a date column. It looks up the
partitions that hold keys of the batch (reading the key and partition columns
only), rewrites those, and adds the batch's other rows to theirs.

Watermarks (the target's latest date) reach the driver as one value and come back
as literals, so the batch filter is pushed into the source scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.reshape import deduplicate
from martkit.operators.store import Note, StoredTable


# ---------------------------------------------------------------------------
# batch selection


def high_water_mark(target: DataFrame | None, column: str):
    """``max(column)`` of the target as a Python value; None for an absent or empty target."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def incremental_filter(
    source: DataFrame,
    target: DataFrame | None,
    column: str,
    lookback_days: int = 3,
    inclusive: bool = False,
) -> DataFrame:
    """Rows of ``source`` after the target's latest ``column`` minus a lookback.

    Strict ``>`` unless ``inclusive``. NULL never qualifies. An absent or empty
    target (no watermark) takes every source row, as a first run does.
    """
    mark = high_water_mark(target, column)
    if mark is None:
        return source
    cutoff = F.lit(mark) - F.expr(f"INTERVAL {int(lookback_days)} DAYS") if lookback_days else F.lit(mark)
    if isinstance(mark, dt.date) and not isinstance(mark, dt.datetime):
        cutoff = F.lit(mark - dt.timedelta(days=lookback_days))
    c = F.col(column)
    return source.where(c >= cutoff if inclusive else c > cutoff)


# ---------------------------------------------------------------------------
# pure strategies


def _unique_keys(batch: DataFrame, key: Sequence[str]) -> None:
    dup = batch.groupBy(*key).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"batch repeats key {[dup[0][k] for k in key]}; merge needs unique keys")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert every batch row; nothing is updated or removed."""
    return target.unionByName(batch)


def merge(target: DataFrame, batch: DataFrame, unique_key: str | Sequence[str]) -> DataFrame:
    """Upsert: batch rows replace target rows with the same key in every column.

    NULL keys never match. Nothing is deleted.
    """
    key = _keys(unique_key)
    return target.join(batch.select(*key), key, "left_anti").unionByName(batch)


def merge_columns(
    target: DataFrame,
    batch: DataFrame,
    unique_key: str | Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert where matched rows take only ``update_columns`` from the batch.

    New keys are inserted with every column; an update to NULL sticks.
    """
    key = _keys(unique_key)
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    b = batch.withColumn("__in_b", F.lit(True)).alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in key]
    joined = t.join(b, cond, "full")
    matched_or_new = F.col("b.__in_b").isNotNull()
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c))
        elif c in update_columns:
            cols.append(F.when(matched_or_new, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("t.__in_t").isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*cols)


def delete_insert(target: DataFrame, batch: DataFrame, unique_key: str | Sequence[str]) -> DataFrame:
    """Delete every target row whose key is in the batch, then insert the whole batch."""
    key = _keys(unique_key)
    return target.join(batch.select(*key).distinct(), key, "left_anti").unionByName(batch)


def insert_overwrite(target: DataFrame, batch: DataFrame, partition_by: str) -> DataFrame:
    """Replace exactly the partitions present in the batch; other partitions stay."""
    parts = batch.select(partition_by).distinct()
    kept = target.join(parts, target[partition_by].eqNullSafe(parts[partition_by]), "left_anti")
    return kept.unionByName(batch)


def replace_where(target: DataFrame, batch: DataFrame, predicate: Column) -> DataFrame:
    """Delete target rows matching the predicate (NULL never matches), then insert the batch.

    Batch rows outside the predicate are an error: they would not be replaced next time.
    """
    outside = batch.where(~F.coalesce(predicate, F.lit(False))).limit(1).collect()
    if outside:
        raise ValueError("batch holds rows outside the replace predicate")
    return target.where(~F.coalesce(predicate, F.lit(False))).unionByName(batch)


# ---------------------------------------------------------------------------
# the same strategies on a stored table partitioned by a date column


def load_full(store: StoredTable, rows: DataFrame, note: Note = None) -> None:
    """First run or full refresh: the stored table becomes exactly ``rows``."""
    store.overwrite(rows, note)


def load_append(store: StoredTable, batch: DataFrame, note: Note = None) -> None:
    store.append(batch, note)


def _hit_partitions(store: StoredTable, batch: DataFrame, key: list[str], within: set | None = None) -> set:
    """Partitions, of those in ``within`` or all, with stored rows whose key is in the batch; only partition values reach the driver."""
    p = store.partition_by
    if within is not None and not within & store.partitions():
        return set()
    hits = store.read(within).select(*key, p).join(batch.select(*key), key, "left_semi")
    return {r[0] for r in hits.select(p).distinct().collect()}


def load_merge(
    store: StoredTable,
    batch: DataFrame,
    unique_key: str | Sequence[str],
    check_keys: bool = True,
    note: Note = None,
    within: set | None = None,
) -> None:
    """Full-row upsert; ``check_keys=False`` when the batch is unique by construction.

    A caller that knows which partitions can hold keys of the batch names them in
    ``within``, and the others are not searched.
    """
    key = _keys(unique_key)
    if check_keys:
        _unique_keys(batch, key)
    hit = _hit_partitions(store, batch, key, within)
    store.replace_partitions(merge(store.read(hit), batch, key), hit, note)


def load_merge_columns(
    store: StoredTable,
    batch: DataFrame,
    unique_key: str | Sequence[str],
    update_columns: Sequence[str],
    check_keys: bool = True,
    note: Note = None,
) -> None:
    """Upsert where matched rows keep every column but ``update_columns`` (and stay put)."""
    key = _keys(unique_key)
    if check_keys:
        _unique_keys(batch, key)
    if store.partition_by in update_columns:
        raise ValueError("the partition column cannot be an update column")
    hit = _hit_partitions(store, batch, key)
    store.replace_partitions(merge_columns(store.read(hit), batch, key, update_columns), hit, note)


def load_delete_insert(
    store: StoredTable, batch: DataFrame, unique_key: str | Sequence[str], note: Note = None
) -> None:
    key = _keys(unique_key)
    hit = _hit_partitions(store, batch, key)
    store.replace_partitions(delete_insert(store.read(hit), batch, key), hit, note)


def load_insert_overwrite(store: StoredTable, batch: DataFrame, note: Note = None) -> None:
    """The batch's partitions are replaced, nothing else."""
    store.overwrite_partitions(batch, note)


def load_replace_where(
    store: StoredTable, batch: DataFrame, predicate: Column, check_batch: bool = True, note: Note = None
) -> None:
    """Delete stored rows matching the predicate, then insert the batch.

    Only partitions holding matching rows are rewritten.
    """
    hit = F.coalesce(predicate, F.lit(False))
    if check_batch and batch.where(~hit).limit(1).count():
        raise ValueError("batch holds rows outside the replace predicate")
    parts = {r[0] for r in store.read().where(hit).select(store.partition_by).distinct().collect()}
    store.replace_partitions(store.read(parts).where(~hit).unionByName(batch), parts, note)


def load_latest(store: StoredTable, batch: DataFrame, unique_key: str, order_by: Sequence[Column], note: Note = None) -> None:
    """Keep per key the row that ranks first by ``order_by`` among stored and new rows.

    Loading a batch again, or an older one after it, changes nothing. The rows
    are reduced per key before they are compared with the stored ones.
    """
    newest = deduplicate(batch, [unique_key], order_by)
    hit = _hit_partitions(store, newest, [unique_key]) if store.exists() else set()
    rows = deduplicate(store.read(hit).unionByName(newest), [unique_key], order_by) if hit else newest
    store.replace_partitions(rows, hit, note)
