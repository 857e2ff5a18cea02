"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``).

    Each pass merges every node into its smallest neighbour and rewrites the
    links between what is left, so the link table shrinks to nothing in about as
    many passes as the logarithm of the longest chain. A node with very many
    links is combined before the shuffle and never gathered in one task.
    """
    links = scratch.save(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        ends = links.select(F.col("b").alias("child"), F.col("a").alias("near")).union(links.select("a", "b"))
        parents = scratch.save(ends.groupBy("child").agg(F.min("near").alias("parent")).where("parent < child"))
        roots = scratch.save(
            roots.join(parents, roots.root == parents.child, "left").select("node", F.coalesce("parent", "root").alias("root"))
        )
        for end in ("a", "b"):
            links = links.join(parents, links[end] == parents.child, "left").withColumn(end, F.coalesce("parent", end)).select("a", "b")
        links = scratch.save(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return roots
