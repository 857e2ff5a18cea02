"""Lines that many documents share, removed from all of them but one.

Most lines of a corpus occur once and need no exact comparison. Line hashes are
dealt out to tasks that hold two Bloom filters, one for hashes seen once and one
for hashes seen twice; a third sighting makes a line suspect. The filters have a
fixed size and never leave their task, so memory does not grow with the corpus;
a crowded filter only suspects more lines. Suspected lines alone are then counted
exactly by digest, and only documents that lose lines are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

SPACE = b" \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Bits of each of a task's two filters (16 MB); 13 million lines a task leave one line in a hundred wrongly suspected.
FILTER_BITS = 1 << 27
PROBES = 3
#: Bits a member gets in a bitmap that all tasks read, and the most such a bitmap may have (64 MB).
MEMBER_BITS, BITMAP_BITS = 16, 1 << 29
#: A line is joined apart from the others if its share of all suspected lines is above one in so many.
HOT_SHARE = 10_000


def line_digests(text: bytes) -> list[bytes | None]:
    """A 128-bit digest for each line, stripped and with A to Z in lower case; None for lines too short to count."""
    found: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE).lower()
        long_enough = len(key) >= MIN_CHARS and (key.isascii() or len(key.decode()) >= MIN_CHARS)
        found.append(blake2b(key, digest_size=16).digest() if long_enough else None)
    return found


class Bloom:
    """A Bloom filter over 64-bit hashes."""

    def __init__(self) -> None:
        self._bytes = np.zeros(FILTER_BITS >> 3, dtype=np.uint8)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return (hashes + np.arange(PROBES, dtype=np.uint64)[:, None] * step) & np.uint64(FILTER_BITS - 1)

    def add(self, hashes: np.ndarray) -> None:
        places = self._places(hashes)
        np.bitwise_or.at(self._bytes, places >> np.uint64(3), np.left_shift(1, places & np.uint64(7)).astype(np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return ((self._bytes[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def seen_thrice(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The hashes that come up three times over all batches, and a few others by mistake."""
    once, twice = Bloom(), Bloom()
    for batch in batches:
        hashes, times = np.unique(batch, return_counts=True)
        before = once.holds(hashes)
        twice_before = twice.holds(hashes)
        yield hashes[times + before + twice_before >= MIN_DOCUMENTS]
        once.add(hashes)
        twice.add(hashes[times + before >= 2])


def suspected_lines(docs: DataFrame) -> DataFrame:
    """``hash`` of every line that may be in three documents or more."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = b"".join(d for t in batch["text"] for d in set(line_digests(t.encode())) - {None})
            hashes, times = np.unique(np.frombuffer(own, dtype=np.int64)[::2], return_counts=True)
            # Three sightings settle a line, so a line that is everywhere sends no more than that.
            yield pd.DataFrame({"hash": np.repeat(hashes, np.minimum(times, MIN_DOCUMENTS))})

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in seen_thrice(batch["hash"].to_numpy().view(np.uint64) for batch in batches):
            yield pd.DataFrame({"hash": found.view(np.int64)})

    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("text")
    return named.mapInPandas(hashed, "hash long").repartition("hash").mapInPandas(filtered, "hash long").distinct()


def bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit set for each ``hash``, in as many bits as a multiple of their number asks for, up to a limit.

    Beyond the limit the bitmap fills up and lets more through, which costs time but changes no result.
    """
    size = 1 << 15
    wanted = MEMBER_BITS * hashes.count()
    while size < min(wanted, BITMAP_BITS):
        size *= 2
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    rows = hashes.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits")).collect()
    found = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for row in rows:
        found[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return found.reshape(-1)


def _in_bitmap(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & (8 * len(found) - 1)
    return (found[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _may_hold(found: np.ndarray, hashes: Column) -> Column:
    @F.pandas_udf("boolean")
    def judge(values: pd.Series) -> pd.Series:
        return pd.Series(_in_bitmap(found, values.to_numpy()))

    return judge(hashes)


def lines_to_drop(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id`` and the ``digests`` of the lines that it loses."""
    suspects = bitmap(scratch.save(suspected_lines(docs)))

    def confirmable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [list(set(line_digests(t.encode())) - {None}) for t in batch["text"]]
            digests = [d for digests in own for d in digests]
            rows = pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(d) for d in own]), "digest": digests})
            yield rows[_in_bitmap(suspects, np.frombuffer(b"".join(digests), dtype=np.int64)[::2])]

    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    lines = scratch.save(named.mapInPandas(confirmable, "doc_id long, digest binary").distinct())
    shared = lines.groupBy("digest").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= MIN_DOCUMENTS)
    shared = scratch.save(shared)
    # Fewer than HOT_SHARE lines can each have more than that share, so these fit in every task.
    hot = F.broadcast(shared.where(F.col("n") * HOT_SHARE > lines.count()).select("digest", "keeper"))
    rest = lines.join(hot, "digest", "left_anti").join(shared.select("digest", "keeper"), "digest")
    lost = lines.join(hot, "digest").union(rest.select("digest", "doc_id", "keeper")).where("doc_id < keeper")
    return lost.groupBy("doc_id").agg(F.collect_list("digest").alias("digests"))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that other documents hold too.

    A line of at least ``MIN_CHARS`` characters found in ``MIN_DOCUMENTS`` documents
    stays only in the one with the largest id. Lines are compared without the white
    space around them and without regard to the case of A to Z. Returns ``doc_id``,
    the ``text`` that is left, ``n_lines`` before and ``n_dropped``. A null text is
    an empty one, which has one empty line. Rows without an id neither lose lines nor
    count; rows that repeat an id are one document. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lost = scratch.save(lines_to_drop(docs, scratch))
    changed = _may_hold(bitmap(lost.select(F.xxhash64("doc_id").alias("hash"))), F.xxhash64("doc_id"))

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, digests in zip(batch["text"], batch["digests"], strict=True):
                drop = set() if digests is None else {bytes(d) for d in digests}
                lines = text.split("\n")
                kept = [x for x, d in zip(lines, line_digests(text.encode()), strict=True) if d not in drop]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"]).assign(doc_id=batch["doc_id"])

    whole = texts.where(~changed).select(
        "doc_id", "text", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")
    )
    some = texts.where(changed).join(lost, "doc_id", "left").mapInPandas(rewritten, "doc_id long, text string, n_lines long, n_dropped long")
    return whole.union(some)


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of the text that line removal leaves, for every document of ``root``."""
    left = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
