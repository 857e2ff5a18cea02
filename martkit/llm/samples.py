"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus``: splits ids the same way everywhere."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % modulus


def labelled_texts(
    docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int
) -> list[tuple[str, object]]:
    """Up to ``per_class`` texts of every label, as (text, label), in a fixed order.

    ``labels`` has ``doc_id`` and ``label``. Ids with no label or with two
    different ones are left out, as are texts over ``max_chars`` characters, so
    the driver holds at most ``per_class * max_chars`` characters per label.
    """
    agreed = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
    )
    # A first cut by hash value leaves about three times the wanted rows of each label, however many it has.
    counts = agreed.groupBy("label").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n")
    agreed = agreed.join(F.broadcast(counts), "label").where(share <= 3_000_000 * per_class)
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        agreed.select("doc_id", "label", F.row_number().over(by_hash).alias("place"))
        .where(F.col("place") <= per_class)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").where((F.length("text") > 0) & (F.length("text") <= max_chars))
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: r.doc_id)]
