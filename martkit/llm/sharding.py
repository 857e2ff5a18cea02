"""Documents dealt into shards of near equal size, equal texts kept together.

Longest-processing-time scheduling: groups, largest first, each go to the shard
with the least bytes so far, found through a heap. Only a bounded list is
scheduled: groups under a thousandth of a shard are first bundled by hash, which
leaves at most ``PARTS`` large groups and ``BUNDLES`` bundles per shard at any
table size, and moves the balance by less than one such part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

SHARDS = 40
ROW_OVERHEAD = 16
PARTS, BUNDLES = 1000, 250
#: Rows of a shard are numbered in this many independent runs.
RUNS = 512


def least_loaded(sizes: Iterable[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """(unit, shard) for every (unit, size): largest first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((unit, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    Size is the text's UTF-8 bytes plus a fixed overhead; a null text counts as
    an empty one and shares its group. Slots number a shard's rows from 0 without
    gaps. A group larger than a fair shard still stays whole and gets a shard
    that nothing else is added to while others have less. Repeated rows get a
    slot each. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.save(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("group"),
            (F.rand(11) * RUNS).cast("int").alias("run"),
        )
    )
    groups = scratch.save(rows.groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES)).cast("string")
    units = (
        groups.withColumn("unit", F.when(F.col("size") * shards * PARTS >= total, F.col("group")).otherwise(bundle))
        .groupBy("unit")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    plan = docs.sparkSession.createDataFrame(least_loaded([(r.unit, r.size) for r in units], shards), "unit string, shard int")
    alone = F.broadcast(plan.where(F.length("unit") == 32).select(F.col("unit").alias("group"), F.col("shard").alias("own_shard")))
    bundled = F.broadcast(plan.where(F.length("unit") < 32))
    placed = (
        rows.join(alone, "group", "left")
        .withColumn("unit", F.when(F.col("own_shard").isNull(), bundle))
        .join(bundled, "unit", "left")
        .select("doc_id", "size", "text_crc32", "run", F.coalesce("own_shard", "shard").alias("shard"))
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    first = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(first), ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents of ``root`` in shards of near equal bytes."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
