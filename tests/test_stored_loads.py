"""Stored loads equal their pure strategies, batch after batch."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.operators import incremental as inc
from martkit.operators.store import StoredTable
from martkit.session import workspace
from tests.compare import diff

SCHEMA = "k int, d date, s string"
DAYS = [None] + [dt.date(2024, 1, i) for i in range(1, 6)]

rows_strategy = st.lists(
    st.tuples(st.integers(0, 12), st.sampled_from(DAYS), st.sampled_from(["a", "b", None])), max_size=12
)


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def _rows(df):
    return [tuple(r) for r in df.collect()]


@settings(max_examples=6, deadline=None)
@given(first=rows_strategy, batches=st.lists(rows_strategy, min_size=1, max_size=3))
def test_stored_keyed_loads_equal_pure_results(spark, first, batches):
    first = _unique(first)
    for name, stored_load, pure in (
        ("merge", lambda s, b: inc.load_merge(s, b, "k"), lambda t, b: inc.merge(t, b, "k")),
        ("delete_insert", lambda s, b: inc.load_delete_insert(s, b, "k"), lambda t, b: inc.delete_insert(t, b, "k")),
        ("merge_columns", lambda s, b: inc.load_merge_columns(s, b, "k", ["s"]),
         lambda t, b: inc.merge_columns(t, b, "k", ["s"])),
    ):
        store = StoredTable(spark, f"{workspace(spark, 'prop_' + name)}/t",
                            spark.createDataFrame([], SCHEMA).schema, partition_by="d")
        store.overwrite(spark.createDataFrame(first, SCHEMA))
        expected = spark.createDataFrame(first, SCHEMA)
        for batch_rows in batches:
            batch = spark.createDataFrame(_unique(batch_rows), SCHEMA)
            stored_load(store, batch)
            expected = spark.createDataFrame(_rows(pure(expected, batch)), SCHEMA)
            assert not diff(_rows(store.read()), _rows(expected)), name


@settings(max_examples=6, deadline=None)
@given(first=rows_strategy, batch_rows=rows_strategy, cutoff=st.sampled_from(DAYS[1:]))
def test_stored_replace_where_and_overwrite_equal_pure_results(spark, first, batch_rows, cutoff):
    schema = spark.createDataFrame([], SCHEMA).schema
    pred = F.col("d") >= F.lit(cutoff)
    batch = spark.createDataFrame(batch_rows, SCHEMA).where(pred)
    target = spark.createDataFrame(first, SCHEMA)

    store = StoredTable(spark, f"{workspace(spark, 'prop_replace')}/t", schema, partition_by="d")
    store.overwrite(target)
    inc.load_replace_where(store, batch, pred)
    assert not diff(_rows(store.read()), _rows(inc.replace_where(target, batch, pred)))

    store = StoredTable(spark, f"{workspace(spark, 'prop_overwrite')}/t", schema, partition_by="d")
    store.overwrite(target)
    inc.load_insert_overwrite(store, batch)
    assert not diff(_rows(store.read()), _rows(inc.insert_overwrite(target, batch, "d")))
