"""Rare spellings grouped under the frequent word that they are one edit away from.

Asymmetric chunks find the pairs: the shorter word of a pair is cut into two
disjoint chunks, of which one edit leaves at least one whole; the longer word
offers the grams found at the same places or, since an inserted character moves
what follows, shifted by one. Where a chunk agrees, what is left of both words
again differs by one edit, so it is cut and matched in the same way. Candidates
thus agree in about three quarters of their characters, which keeps the groups
small in any vocabulary. Each candidate is then verified by its edit distance.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

LETTERS = "[a-zÀ-ÿ]+"
MIN_CHARS = 7
MIN_TIMES = 2
#: How many times as frequent a word must be to count as the form of another.
FORM_TIMES = 10


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, one row per run of Latin letters, with A to Z in lower case; null texts have none."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _halves(rest: Column, size: Column, shift: int) -> list[tuple[Column, Column, Column]]:
    """Both chunks of a word's part, each with what it leaves over and the size of that.

    ``size`` is the part's length in the shorter word of a pair; ``shift`` tells
    how many characters more this word has there.
    """
    half = F.floor(size / 2).cast("int")
    end = half + shift
    return [
        (F.substr(rest, F.lit(1), half), F.substr(rest, half + 1), size - half),
        (F.substr(rest, end + 1), F.substr(rest, F.lit(1), end), half),
    ]


def _keys(word: Column, shift: int) -> list[Column]:
    """What a word has in common with any neighbour that is ``shift`` characters shorter, one key per place of the edit."""
    size, keys = F.length(word) - shift, []
    for chunk, rest, left in _halves(word, size, shift):
        for inner, _, _ in _halves(rest, left, shift):
            keys.append(F.xxhash64(size, F.lit(len(keys)), chunk, inner))
    return keys


def neighbouring_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``n``, ``other``, ``other_n``) of ``words`` (``word``, ``n``) one edit apart, each in both directions."""
    word = F.col("word")
    chunks = words.select(F.explode(F.array(*_keys(word, 0))).alias("key"), "word", "n")
    grams = words.select(F.explode(F.array(*_keys(word, 0), *_keys(word, 1))).alias("key"), word.alias("other"), F.col("n").alias("other_n"))
    ordered = (F.length("word") < F.length("other")) | ((F.length("word") == F.length("other")) & (word < F.col("other")))
    pairs = chunks.join(grams, "key").where(ordered & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``: where ``forms`` (``word``, ``form``) lead to, step after step.

    Every step reaches a word ``FORM_TIMES`` as frequent, so chains are short, and each pass halves them.
    """
    roots = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left")
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
        roots = scratch.save(moved.select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The distinct values of ``words`` (column ``word``, one row per occurrence) with their usual spelling.

    Words of at least ``MIN_CHARS`` characters that occur at least ``MIN_TIMES``
    take part. Returns ``word``; ``form``, its most frequent neighbour (ties: the
    smallest), null unless that is ``FORM_TIMES`` as frequent; ``root``, the last
    of the forms that follow from there, or the word itself; ``n``; ``n_near``,
    the number of neighbours; and ``form_n``. Null words are left out. An empty
    table gives no rows.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= MIN_CHARS).groupBy("word").agg(F.count("*").alias("n"))
    counts = scratch.save(counts.where(F.col("n") >= MIN_TIMES))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = neighbouring_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= FORM_TIMES * F.col("n")
    near = scratch.save(
        near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"))
    )
    roots = _last_forms(near.where("form IS NOT NULL").select("word", "form"), scratch)
    return (
        counts.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
    )


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents of ``root``."""
    return spelling_variants(document_words(spark.read.parquet(f"{root}/documents.parquet")))
