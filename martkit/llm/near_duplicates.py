"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

One-permutation hashing reads every shingle once: its hash picks one of
``BINS`` bins and each bin keeps its smallest hash. Optimal densification fills
an empty bin from a filled one chosen by that bin's own random order. Bands of
bins hash into buckets; within a bucket each document is compared with one
centre only (a star), so a bucket of n documents gives n - 1 candidate pairs. A
second round draws a few more centres in buckets whose documents are not yet in one
component. What is still apart after that is compared in full by the smallest hashes
of each set, crowded buckets part by part, so that no link is left to the choice of
centres. Every candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.scratch import Scratch
from martkit.llm.words import WHITESPACE, blocks, mix, split_words

SHINGLE_WORDS = 5
#: Links need 100 * common >= LINK_PERCENT * united shingles.
LINK_PERCENT = 75
#: 21 bands of 3 bins: a pair just at the threshold shares no bucket with probability 0.00001.
BANDS, BAND_BINS, BINS = 21, 3, 64
#: Centres that a bucket gets in each star round.
CENTRES = (1, 4)
#: Buckets with more rows are compared in parts of about this size.
BUCKET_ROWS = 2000
#: Smallest hashes of a set that stand for it where a whole bucket is compared; smaller sets are compared exactly.
LOWEST = 256
#: Standard deviations by which a pair's sketches may agree less than those of sets at the threshold do on average.
TOLERANCE = 4.5
#: Bits a wanted document gets in the bitmap that finds it again, and the bitmap's least and greatest size (1 and 16 MB).
BITS_EACH, FILTER_BITS = 16, (1 << 23, 1 << 27)
_BIN_SHIFT = np.uint64(64 - 6)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: For every bin, the order in which an empty bin looks for a filled one.
_DONORS = np.argsort(np.random.default_rng(20).random((BINS, BINS)), axis=1)


def shingle_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.

    Words are runs of anything but ASCII white space, ASCII letters lower-cased.
    A text of fewer than five words has its whole word sequence as one shingle.
    """
    words = split_words([t.lower() for t in texts], WHITESPACE)
    counts = words.per_text()
    ends = np.cumsum(counts)
    rolled = words.key[: max(0, len(words.key) - SHINGLE_WORDS + 1)].copy()
    for k in range(1, SHINGLE_WORDS):
        rolled = mix(rolled * _STEP + words.key[k : k + len(rolled)])
    sets = []
    for end, count in zip(ends, counts, strict=True):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[end - count : end - SHINGLE_WORDS + 1]))
        elif count:
            whole = np.array([count], dtype=np.uint64)
            for key in words.key[end - count : end]:
                whole = mix(whole * _STEP + key)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` smallest hashes, without gaps, for each non-empty shingle set."""
    bins = np.zeros((len(sets), BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), BINS), dtype=bool)
    for row, hashes in enumerate(sets):
        place = (hashes >> _BIN_SHIFT).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        bins[row, place[first]], filled[row, place[first]] = hashes[first], True
    original, todo = bins.copy(), ~filled
    for donors in _DONORS.T:
        if not todo.any():
            break
        usable = todo & filled[:, donors]
        bins[usable] = original[:, donors][usable]
        todo &= ~usable
    return bins


def band_buckets(bins: np.ndarray) -> np.ndarray:
    """``BANDS`` bucket keys for each signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(bins), BANDS)).copy()
    for k in range(BAND_BINS):
        keys = mix(keys * _STEP + bins[:, k : BANDS * BAND_BINS : BAND_BINS])
    return keys.view(np.int64)


def may_link(left: np.ndarray, right: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Whether sketches agree well enough for a link; ``smaller`` is the size of the smaller set.

    The fewer shingles fill the bins, the less an agreement says and the more is let through.
    """
    level = LINK_PERCENT / 100
    spread = np.sqrt(level * (1 - level) / np.minimum(smaller, BINS))
    return (left == right).mean(axis=1) >= level - TOLERANCE * spread


def _may_link(left: str, right: str, smaller: Column) -> Column:
    @F.pandas_udf("boolean")
    def judge(left: pd.Series, right: pd.Series, smaller: pd.Series) -> pd.Series:
        return pd.Series(may_link(_stacked(left), _stacked(right), smaller.to_numpy()))

    return judge(left, right, smaller)


def _stacked(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(-1, BINS)


def _digest(hashes: np.ndarray) -> bytes | None:
    return blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (128-bit digest of the shingle set), ``buckets`` and ``sketch`` per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            for low, high in blocks(texts):
                sets = shingle_sets(texts[low:high])
                bins = signatures(sets)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[low:high].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "node": [_digest(s) for s in sets],
                        "buckets": [b if len(s) else None for b, s in zip(band_buckets(bins), sets, strict=True)],
                        "sketch": [b.tobytes() if len(s) else None for b, s in zip(bins.astype(np.uint8), sets, strict=True)],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, node binary, buckets array<long>, sketch binary")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``shingles``, the whole shingle set, for the ``wanted`` (``node``, ``first_id``).

    A bitmap of bounded size, in which every wanted id sets one bit, keeps most other
    texts from being hashed and sent on; the join then leaves exactly the wanted.
    """
    size = min(max(1 << (BITS_EACH * wanted.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])

    def bit_of(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(size)).alias("bit")

    bits = wanted.select(bit_of("first_id")).groupBy(F.shiftright("bit", 6).alias("at"))
    found = bits.agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).collect()
    bitmap = np.zeros(size // 64, dtype=np.int64)
    bitmap[[r.at for r in found]] = [r.bits for r in found]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            batch = batch[(bitmap[bit >> 6] >> (bit & 63)) & 1 == 1]
            texts = [(t or "").encode() for t in batch["text"]]
            for low, high in blocks(texts):
                sets = shingle_sets(texts[low:high])
                yield pd.DataFrame({"node": [_digest(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    hashed = docs.where("doc_id IS NOT NULL").select("text", bit_of("doc_id"))
    # Copies have equal sets, so any of them will do, and one shuffle by node serves the join and the choice.
    return hashed.mapInPandas(run, "node binary, shingles array<long>").join(wanted, "node", "left_semi").dropDuplicates(["node"])


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach the threshold."""
    left, right = (
        sets.select(F.col("node").alias(end), F.col("shingles").alias(name)).join(pairs.select(end).distinct(), end, "left_semi")
        for end, name in (("a", "left"), ("b", "right"))
    )
    common = F.size(F.array_intersect("left", "right"))
    united = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= LINK_PERCENT * united).select("a", "b")


def _alike_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of one bucket that are in different components and may be linked.

    Up to the smaller of two sets' last known hashes, both are known in full, and
    their common share there estimates the resemblance of the whole sets.
    """
    rows = rows.sort_values("size")
    size, node, sketch = rows["size"].to_numpy(), rows["node"].to_numpy(), _stacked(rows["sketch"])
    root = pd.factorize(rows["root"])[0]
    ends = np.searchsorted(size, size * 100 // LINK_PERCENT, side="right")
    known = np.array([len(x) for x in rows["lowest"]])
    distinct, rank = np.unique(np.concatenate(rows["lowest"].to_list()).view(np.uint32), return_inverse=True)
    lowest = np.full((len(rows), LOWEST), len(distinct), dtype=np.int32)
    lowest[np.arange(LOWEST) < known[:, None]] = rank
    # A set known in full reaches beyond every hash.
    reach = np.where(size <= LOWEST, len(distinct) - 1, lowest[np.arange(len(rows)), known - 1])
    found, own = [], np.zeros(len(distinct) + 1, dtype=bool)
    for i, end in enumerate(ends):
        near = i + 1 + np.flatnonzero(root[i + 1 : end] != root[i])
        near = near[may_link(sketch[near], sketch[i], size[i])]
        if not len(near):
            continue
        mine = lowest[i, : known[i]]
        own[mine] = True
        shared = np.minimum(reach[near], reach[i])
        common = own[lowest[near]].sum(axis=1)
        united = np.searchsorted(mine, shared, side="right") + (lowest[near] <= shared[:, None]).sum(axis=1) - common
        own[mine] = False
        level, whole = LINK_PERCENT / 100, size[near] <= LOWEST
        slack = np.where(whole, 0, TOLERANCE * np.sqrt(level * (1 - level) / united))
        found += [(min(node[i], node[j]), max(node[i], node[j])) for j in near[common >= (level - slack) * united]]
    return pd.DataFrame(found, columns=["a", "b"])


def remaining_pairs(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs (``a``, ``b``) among ``members`` whose bucket still spans several components.

    A crowded bucket, as a passage shared by many texts makes, is cut into parts, and
    every part meets every other in a group of its own.
    """
    rows = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    ready = rows.join(counts.where("low != high").select("bucket", "n"), "bucket")
    parts = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), parts)
    lowest = F.transform(F.slice("shingles", 1, LOWEST), lambda h: F.shiftright(h, 32).cast("int"))
    met = ready.join(sets.select("node", lowest.alias("lowest")), "node").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    keys = ["bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return met.select(*keys, "node", "size", "root", "sketch", "lowest").groupBy("bucket", "low", "high").applyInPandas(_alike_in_bucket, "a binary, b binary").distinct()


def bucket_members(groups: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``first_id``, ``size`` and ``sketch`` of the sets that share a bucket, one row per bucket.

    Most buckets hold one set. So sets meet there by a short key alone, and only
    those with company are given their sketch.
    """
    named = groups.where("first_id IS NOT NULL").withColumn("key", F.xxhash64("node"))
    placed = named.select("key", F.explode("buckets").alias("bucket"))
    shared = placed.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1").select("bucket", "key")
    return shared.join(named.select("key", "node", "first_id", "size", "sketch"), "key").drop("key")


def near_duplicate_links(docs: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of every shingle set linked to a different one."""
    found = scratch.save(bucket_members(groups))
    members = found.drop("first_id")
    sets = scratch.save(full_sets(docs, scratch.save(found.select("node", "first_id").distinct())))

    roots, tried, links = None, None, None
    for turn, drawn in enumerate(CENTRES):
        labelled = members.withColumn("root", F.col("node")) if roots is None else members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        orders = [F.xxhash64("node", "bucket", F.lit(k)) if turn else F.xxhash64("node") for k in range(drawn)]
        firsts = F.array(*[F.min(F.struct(order, "node", "size", "root", "sketch")) for order in orders])
        centres = (
            labelled.groupBy("bucket")
            .agg(firsts.alias("firsts"), F.min("root").alias("low"), F.max("root").alias("high"))
            .where("low != high")
            .selectExpr("bucket", "array_distinct(transform(firsts, c -> struct(c.node, c.size, c.root, c.sketch))) AS centres")
        )
        # Centres leave their bucket once all others have been compared with them; settled buckets leave whole.
        compared = scratch.save(labelled.join(centres, "bucket"))
        members = compared.where("NOT exists(centres, c -> c.node = node)").select("bucket", "node", "size", "sketch")
        smaller = F.least("size", "centre.size")
        pairs = (
            compared.withColumn("centre", F.explode("centres"))
            .where("root != centre.root")
            .where(100 * smaller >= LINK_PERCENT * F.greatest("size", "centre.size"))
            .where(_may_link("sketch", "centre.sketch", smaller))
            .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
            .distinct()
        )
        pairs = scratch.save(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = scratch.save(confirmed_links(pairs, sets))
        tried = pairs if tried is None else tried.union(pairs)
        links = found if links is None else links.union(found)
        roots = connected_components(links, scratch)
    rest = scratch.save(remaining_pairs(members, roots, sets).join(tried, ["a", "b"], "left_anti"))
    found = scratch.save(confirmed_links(rest, sets))
    return roots if found.isEmpty() else connected_components(links.union(found), scratch)


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (the document stands for its component). Equal
    shingle sets are linked. Null, empty and blank texts have no shingles and
    stand alone. Repeated rows get equal results.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    marks = scratch.save(fingerprints(docs))
    same = [F.first(c).alias(name) for c, name in (("n_shingles", "size"), ("buckets", "buckets"), ("sketch", "sketch"))]
    groups = scratch.save(
        marks.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), *same)
    )
    roots = near_duplicate_links(docs, groups, scratch)
    groups = groups.select("node", "first_id", "copies")
    linked = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).where("copies > 1 OR root != node OR first_id IS NULL")
    linked = linked.union(groups.join(roots.where("root = node"), "node").select("node", "first_id", "copies", "root").where("copies = 1"))
    heads = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = scratch.save(linked.join(heads, "root").select("node", "component_id"))
    return (
        marks.drop("buckets", "sketch")
        .join(classes, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each component, all columns kept.

    A document repeated with the same id and text is left once. Rows without an
    id cannot be named as copies and stay.
    """
    judged = Scratch(docs.sparkSession, "kept").save(near_duplicate_components(docs))
    repeated = judged.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    other = judged.where("NOT kept").select("doc_id").union(repeated).distinct()
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(other, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents of ``root``."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
