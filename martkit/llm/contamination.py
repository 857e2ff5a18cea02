"""Benchmark items found inside documents by containment MinHash.

An item is far shorter than the documents that may quote it, so the resemblance
of whole texts says nothing. Items are partitioned by size instead. Each size
class fixes how many of an item's shingle hashes (its sketch) are looked up among
the shingles of every document: one more than the number of shingles that a
quotation at the threshold can lack, so none is missed. A sketch takes the shingles
that the fewest items hold, the smallest hashes among those, so a prompt that many
items share leads to no candidates. Documents with a hit are read again and
compared by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75


def shingles(text: str) -> Column:
    """Distinct hashes of the runs of five lower-cased words of a text column.

    Shorter texts have their whole word sequence as one shingle; null, empty and
    blank texts have an empty list. The word list is bound as a lambda variable
    so that it is made once per text, not once per shingle.
    """

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
        return F.when(F.size(words) > 0, F.array_distinct(runs))

    words = F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), "")
    return F.flatten(F.filter(F.transform(F.array(words), hashed), lambda s: s.isNotNull()))


def with_shingles(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``shingles`` of every text that has words."""
    return texts.where("text IS NOT NULL").select(key, shingles("text").alias("shingles"))


def find_contained(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_shingles``, ``found`` and ``containment`` of every quoted item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    An item of fewer than five words is found only in a document of the same
    words. Repeated rows count once; rows without an id are not reported.
    """
    scratch = Scratch(docs.sparkSession, "contained")
    known = scratch.save(with_shingles(items.where("item_id IS NOT NULL"), "item_id").where(F.size("shingles") > 0).distinct())
    size_class = F.pow(2, F.ceil(F.log2(F.size("shingles"))))
    sketch_size = (F.floor(size_class * (100 - CONTAINED_PERCENT) / 100) + 1).cast("int")
    entry = F.xxhash64("item_id", "shingles").alias("entry")  # an id may come with several texts
    placed = known.select("item_id", entry, sketch_size.alias("wanted"), F.explode("shingles").alias("shingle"))
    holders = placed.groupBy("shingle").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("item_id", "entry").orderBy("holders", "shingle")
    ranked = placed.join(holders, "shingle").withColumn("place", F.row_number().over(rarest))
    sketches = scratch.save(ranked.where("place <= wanted").select("item_id", "shingle").distinct())
    hits = with_shingles(docs.where("doc_id IS NOT NULL"), "doc_id").select("doc_id", F.explode("shingles").alias("shingle"))
    candidates = scratch.save(hits.join(sketches, "shingle").select("doc_id", "item_id").distinct())
    texts = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = F.size(F.array_intersect("shingles", "item"))
    return (
        with_shingles(texts, "doc_id")
        .join(candidates, "doc_id")
        .join(known.select("item_id", F.col("shingles").alias("item")), "item_id")
        .select("doc_id", "item_id", F.size("item").alias("item_shingles"), found.alias("found"))
        .where(F.col("found") * 100 >= F.col("item_shingles") * CONTAINED_PERCENT)
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.max("found").alias("found"))
        .withColumn("containment", F.col("found") / F.col("item_shingles"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that quote an item, all columns kept."""
    quoting = Scratch(docs.sparkSession, "quoting").save(find_contained(docs, items).select("doc_id").distinct())
    return docs.join(quoting, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item of ``root`` quoted in one of its documents."""
    return find_contained(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
