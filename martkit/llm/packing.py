"""Tokenized examples packed into training sequences of bounded length.

Vector bin packing: a sequence has limits on its tokens, its segments and its
loss-bearing tokens. The open sequence takes, among the examples that still fit,
the one whose demands have the largest dot product with what is left of the
limits, so an example is drawn to a sequence with room where it needs it. What no
example fits is filled by cutting one. Each task packs the texts it reads, block
by block, so neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.tokens import WordEncoder

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 0
#: A block is packed once it holds so many tokens or texts.
BLOCK_TOKENS, BLOCK_TEXTS = 1_000_000, 200_000
#: Texts are taken out of a batch in parts of about this size.
PART_BYTES = 500_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


def pack(lengths: Sequence[int], loss_from: Sequence[int], limits: Limits) -> list[tuple[int, int, int, int, int]]:
    """Pieces (example, start, length, sequence, offset) holding every token of every example once.

    Tokens of example ``i`` from position ``loss_from[i]`` on bear loss.
    """
    full = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    whole = min(limits.tokens, limits.loss_tokens)
    pieces, sequence = [], 0
    # What is left of examples is filed by its demands: equal ones are scored once, however many there are.
    kinds: dict[tuple[int, int], int] = {}
    rests: list[list[tuple[int, int]]] = []

    def file(example: int, start: int, size: int) -> int:
        loss = min(size, max(0, start + size - loss_from[example]))
        kind = kinds.setdefault((size, loss), len(kinds))
        if kind == len(rests):
            rests.append([])
        rests[kind].append((example, start))
        return kind

    for i, length in enumerate(lengths):
        done = length - length % whole
        for start in range(0, done, whole):
            pieces.append((i, start, whole, sequence, 0))
            sequence += 1
        if done < length:
            file(i, done, length - done)
    need = np.array([(size, 1, loss) for size, loss in kinds], dtype=np.int64).reshape(-1, 3)
    waiting = np.ones(len(need), dtype=bool)
    offset, room = 0, full.copy()
    while waiting.any():
        fits = np.flatnonzero(waiting & (need <= room).all(axis=1))
        if len(fits):
            pull = need[fits] / full**2
            best = (pull @ room).argmax()
            lead, kind = pull[best] - pull, fits[best]
            # Equal ones follow until another kind has the larger product with the room that is left.
            lost = lead @ need[kind]
            turns = ((lead @ room)[lost > 0] / lost[lost > 0]).min(initial=len(rests[kind])) + 1
            used = need[kind] > 0
            times = int(min(turns, len(rests[kind]), (room[used] // need[kind][used]).min()))
            size = int(need[kind, 0])
            for _ in range(times):
                pieces.append((*rests[kind].pop(), size, sequence, offset))
                offset += size
            room = room - times * need[kind]
        else:
            kind = np.where(waiting, need[:, 0], -1).argmax()
            size, _, loss = need[kind].tolist()
            taken = min(int(room[0]), size - loss + int(room[2]))
            example, start = rests[kind].pop()
            pieces.append((example, start, taken, sequence, offset))
            rest = file(example, start + taken, size - taken)
            if rest == len(need):
                need = np.vstack([need, [size - taken, 1, min(loss, size - taken)]])
                waiting = np.append(waiting, True)
            waiting[rest] = True
            room = np.zeros_like(full)
        waiting[kind] = bool(rests[kind])
        if not room.all():
            sequence, offset, room = sequence + 1, 0, full.copy()
    return pieces


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> WordEncoder:
    return WordEncoder(ranks)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``PART_BYTES`` of text, or one longer text more."""
    sizes = [pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False) for c in ("text", "prompt")]
    part = np.cumsum(sum(sizes), dtype=np.int64) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for low, high in zip(edges, edges[1:], strict=False):
        yield batch.slice(low, high - low)


def pack_examples(
    examples: DataFrame, ranks_path: str, limits: Limits = Limits(), prompt: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Pack the ``text`` of every row, closed by an end token, into sequences.

    With ``prompt``, that column's tokens come first and bear no loss. One row
    per piece: ``doc_id``, ``start`` and ``length`` in the example's tokens,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and the token ``ids`` if asked for. Null texts are empty and give their end
    token. Repeated rows are packed each. An empty table gives an empty result.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base = _encoder(ranks), TaskContext.get().partitionId() << 40
        held: list[tuple[object, np.ndarray, int]] = []
        n_held = 0

        def packed() -> pa.RecordBatch:
            nonlocal base
            rows = pack([len(ids) for _, ids, _ in held], [loss for _, _, loss in held], limits)
            example, start, length, sequence, offset = np.array(rows, dtype=np.int64).T
            sequence = sequence + base
            base = int(sequence.max()) + 1
            cut = [held[e][1][s : s + n] for e, s, n, _, _ in rows]
            docs = pa.array([held[e][0] for e in example], pa.int64())
            sums = pa.array([crc32(ids.tobytes()) for ids in cut], pa.int64())
            sizes = pa.array([len(held[e][1]) for e in example], pa.int64())
            table = [docs, pa.array(start), pa.array(length), sums, sizes, pa.array(sequence), pa.array(offset)]
            if keep_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                table.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(cut).astype(np.int32))))
            return pa.RecordBatch.from_arrays(table, columns)

        for batch in batches:
            for part in _parts(batch):
                ids, texts, prompts = (part.column(c).to_pylist() for c in ("doc_id", "text", "prompt"))
                before = encoder.encode([p or "" for p in prompts]) if prompt else [np.zeros(0, dtype="<u4")] * len(ids)
                for doc, head, body in zip(ids, before, encoder.encode([t or "" for t in texts]), strict=True):
                    held.append((doc, np.concatenate([head, body, np.array([END_OF_TEXT], dtype="<u4")]), len(head)))
                    n_held += len(held[-1][1])
                if n_held >= BLOCK_TOKENS or len(held) >= BLOCK_TEXTS:
                    yield packed()
                    held.clear()
                    n_held = 0
        if held:
            yield packed()

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    schema = ", ".join(f"{c} {'array<int>' if c == 'ids' else 'long'}" for c in columns)
    source = examples.select(F.col("doc_id").cast("long"), "text", (F.col(prompt) if prompt else F.lit("")).cast("string").alias("prompt"))
    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of ``root`` packed into sequences; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_examples(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/{RANKS}")
