"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors with a fast pseudo-rotation (random signs and a
Hadamard transform, three times) and files a vector under its nearest signed
axis. A query looks at several axes per table, nearest first, and everything
filed there is ranked by its exact inner product. Equal vectors are filed once
with their smallest ids, which are all that a list of k nearest can show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

NEAREST = 20
QUERY_EVERY = 20
#: A query looks at this share of a table's signed axes. On vectors without near
#: copies that finds 95% of the nearest among 500 rows and 99% among 50,000.
TABLES, PROBED_SHARE, ROTATIONS = 8, 1 / 8, 3
#: Filed vectors, and queries, that one task compares at a time.
PART_ROWS = 4000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pair = rows.reshape(n, -1, 2, half)
        rows = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, longest: float, lifted: bool, as_query: bool, seed: int = 3) -> np.ndarray:
    """Numbers of the signed axes nearest to each vector, per table, nearest first.

    A filed vector gets one axis per table, a query ``PROBED_SHARE`` of them. Where
    lengths differ (``lifted``), a filed vector is scaled by the longest one and
    completed to unit length by a further component, which is zero for a query;
    nearness in angle then orders vectors as the inner product does.
    """
    n, size = vectors.shape
    width = 1 << (size + lifted - 1).bit_length()
    lengths = np.linalg.norm(vectors, axis=1)
    turned = np.zeros((n, width))
    turned[:, :size] = vectors / (longest if lifted and not as_query else lengths[:, None])
    if lifted and not as_query:
        turned[:, size] = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
    axes = max(1, int(2 * width * PROBED_SHARE)) if as_query else 1
    rng = np.random.default_rng(seed)
    found = []
    for _ in range(TABLES):
        rows = turned
        for _ in range(ROTATIONS):
            rows = hadamard(rows * rng.choice([-1.0, 1.0], width))
        found.append(np.argsort(np.concatenate([-rows, rows], axis=1), axis=1, kind="stable")[:, :axes])
    return np.stack(found, axis=1)


def _filed(vectors: DataFrame, longest: float, lifted: bool, as_query: bool) -> DataFrame:
    """``group``, ``vector`` and a ``bucket`` number, once per table and axis looked at."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                rows = np.stack(part["vector"].to_list()).astype(np.float64)
                axes = nearest_axes(rows, longest, lifted, as_query)
                buckets = axes + (np.arange(TABLES) << 24)[None, :, None] + (size << 32)
                yield pd.DataFrame({"group": part["group"], "vector": part["vector"], "buckets": list(buckets.reshape(len(part), -1))})

    kind = vectors.schema["vector"].dataType.simpleString()
    listed = vectors.select("group", "vector").mapInPandas(run, f"group long, vector {kind}, buckets array<long>")
    return listed.select("group", "vector", F.explode("buckets").alias("bucket"))


def _best_in_part(key: tuple, queries: pd.DataFrame, filed: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The ``nearest`` best filed vectors for every query that looks at this part of a bucket."""
    if queries.empty or filed.empty:
        return pd.DataFrame({"query": [], "group": [], "score": []})
    filed = filed.sort_values("group")
    left = np.stack(queries["vector"].to_list()).astype(np.float64)
    right = np.stack(filed["vector"].to_list()).astype(np.float64)
    groups, count = filed["group"].to_numpy(), min(nearest, len(filed))
    found = []
    for low in range(0, len(left), 1000):
        some = left[low : low + 1000]
        best = np.argsort(-(some @ right.T), axis=1, kind="stable")[:, :count]
        exact = np.einsum("qd,qkd->qk", some, right[best])
        found.append((np.repeat(queries["group"].to_numpy()[low : low + 1000], count), groups[best].ravel(), exact.ravel()))
    query, group, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pd.DataFrame({"query": query, "group": group, "score": score})


def _dealt(queries: DataFrame, filed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides cut into parts of bounded size: every ``asked`` part of a bucket meets every filed ``part`` once."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    sizes = F.broadcast(parts(queries, "asked_parts").join(parts(filed, "parts"), "bucket"))
    own, every = (lambda n: F.pmod(F.xxhash64("group"), n)), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    left = queries.join(sizes, "bucket").withColumn("asked", own("asked_parts")).withColumn("part", every("parts"))
    right = filed.join(sizes, "bucket").withColumn("part", own("parts")).withColumn("asked", every("asked_parts"))
    left, right = (t.select("bucket", F.col("asked").cast("long").alias("asked"), F.col("part").cast("long").alias("part"), "group", "vector") for t in (left, right))
    return left, right


def _compared(queries: DataFrame, filed: DataFrame, nearest: int) -> DataFrame:
    """``query``, ``group`` and ``score`` of the best pairs within equal ``bucket``, in parts of bounded size."""
    left, right = (t.groupBy("bucket", "asked", "part") for t in _dealt(queries, filed))
    return left.cogroup(right).applyInPandas(lambda key, a, b: _best_in_part(key, a, b, nearest), "query long, group long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other rows by inner product for every row of ``vectors`` that ``is_query`` holds for.

    ``vectors`` has ``vec_id`` and ``embedding``; returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, equal scores by smaller id. Rows without an
    id and null, empty, zero or partly null or non-finite vectors take no part.
    Vectors of different lengths are not compared. A row repeated with the same
    id and vector counts once.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    by_vector = Window.partitionBy("vector")
    rows = scratch.save(usable.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("is_query")).dropDuplicates(["vec_id", "vector"]))
    heads = rows.withColumn("place", F.row_number().over(by_vector.orderBy("vec_id"))).where(F.col("place") <= nearest + 1)
    groups = scratch.save(heads.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("group", F.col("ids")[0]))
    asked = scratch.save(rows.where("is_query").join(groups.select("vector", "group"), "vector").select(F.col("vec_id").alias("query_id"), "group"))
    queries = groups.join(asked.select("group").distinct(), "group", "left_semi").select("group", "vector")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    low, high = groups.agg(F.min(length), F.max(length)).first()
    lifted = low is not None and low < 0.99 * high
    filed, looked = (_filed(t, high or 1.0, lifted, as_query) for t, as_query in ((groups, False), (queries, True)))
    pairs = scratch.save(_compared(looked, filed, nearest + 1))

    def answers(pairs: DataFrame) -> DataFrame:
        best = Window.partitionBy("query").orderBy(F.desc("score"), "group")
        some = pairs.groupBy("query", "group").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best))
        listed = some.where(F.col("place") <= nearest + 1).join(groups.select("group", "ids"), "group")
        entry = F.struct((-F.col("score")).alias("order"), F.col("vec_id"), F.col("score"))
        return listed.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query").agg(F.array_sort(F.collect_list(entry)).alias("found"))

    found = scratch.save(answers(pairs))
    short = scratch.save(queries.join(found.where(F.size("found") > nearest), queries.group == F.col("query"), "left_anti"))
    if not short.isEmpty():  # too few candidates met: these queries are compared with every vector
        size = F.size("vector").cast("long").alias("bucket")
        rest = answers(_compared(short.select("group", "vector", size), groups.select("group", "vector", size), nearest + 1))
        found = found.join(short.select(F.col("group").alias("query")), "query", "left_anti").union(rest)
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, nearest)
    return (
        asked.join(found, asked.group == found["query"])
        .select("query_id", F.posexplode(others).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)
