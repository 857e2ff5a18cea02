"""How far copies of a table have drifted from it, in one keyed pass over all copies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def measure_drift(targets: Mapping[str, DataFrame], source: DataFrame, key: str, amount: str) -> DataFrame:
    """Per target: its rows, and how its keys and its total differ from ``source``, which has one row per key.

    ``missing`` keys are in the source only, ``deleted`` ones in the target only;
    an ``outdated`` key has a row that differs in any column of the source, a
    ``repeated`` one has several rows; ``amount_gap`` is the target's total minus
    the source's. A target equal to its source has 0 in all of these.
    """
    columns = [c for c in source.columns if c != key]
    labelled = reduce(DataFrame.union, (df.select(F.lit(name).alias("load"), key, F.struct(*columns).alias("have")) for name, df in targets.items()))
    current = source.select(key, F.struct(*columns).alias("want"))
    per_key = (
        labelled.join(current, key, "left")
        .groupBy("load", key)
        .agg(
            F.count("*").alias("n"),
            F.max(F.col("want").isNotNull()).alias("known"),
            F.max(~F.col("have").eqNullSafe(F.col("want"))).alias("differs"),
            F.sum(f"have.{amount}").alias("total"),
        )
    )
    found = per_key.groupBy("load").agg(
        F.sum("n").alias("target_rows"),
        F.count_if(F.expr("known")).alias("matched"),
        F.count_if(F.expr("NOT known")).alias("deleted"),
        F.count_if(F.expr("known AND differs")).alias("outdated"),
        F.count_if(F.expr("n > 1")).alias("repeated"),
        F.sum("total").alias("total"),
    )
    whole = source.agg(F.count("*").alias("source_rows"), F.coalesce(F.sum(amount), F.lit(0)).alias("source_total"))
    names = source.sparkSession.createDataFrame([(n,) for n in targets], "load string")  # a target without rows is reported too
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return names.join(found, "load", "left").join(F.broadcast(whole)).select(
        "load",
        zero("target_rows").cast("long").alias("target_rows"),
        (F.col("source_rows") - zero("matched")).alias("missing"),
        *[zero(c).alias(c) for c in ("deleted", "outdated", "repeated")],
        (zero("total") - F.col("source_total")).cast("decimal(30,2)").alias("amount_gap"),
    )
