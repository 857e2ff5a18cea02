"""Words of many texts as flat numpy arrays, with hashed subword features.

The classifiers and the near-duplicate search run inside Spark tasks on batches
of texts. Working on one byte array per block, instead of one Python string per
word, keeps a task's cost near the cost of reading its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: A block's arrays take about a hundred times its bytes at their peak.
BLOCK_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def byte_class(members: str | bytes) -> np.ndarray:
    """A 256-entry table that is True for the given single-byte characters."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members.encode("latin-1") if isinstance(members, str) else members, dtype=np.uint8)] = True
    return table


#: Space and the ASCII control characters that separate words (tab to carriage return).
WHITESPACE = byte_class(b" \t\n\v\f\r")
#: Everything that is neither an ASCII letter nor part of a multi-byte character.
NOT_LETTER = ~byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _power_table(base: np.uint64, name: str, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(1 << size.bit_length(), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= BLOCK_BYTES + 1:  # tables for one longer text are not kept
            _powers[name] = table
    return table


@dataclass
class Words:
    """The words of ``n_texts`` texts in order; ``text[i]`` is the text that word ``i`` is from."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    key: np.ndarray
    n_texts: int
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding at most ``limit`` bytes, or one longer text."""
    low, held = 0, 0
    for i, text in enumerate(texts):
        if i > low and held + len(text) + 1 > limit:
            yield low, i
            low, held = i, 0
        held += len(text) + 1
    if low < len(texts):
        yield low, len(texts)


def split_words(texts: Sequence[bytes], separators: np.ndarray) -> Words:
    """Cut texts into runs of bytes outside ``separators`` and hash each run to 64 bits.

    ``separators`` must hold the newline, which is put between the texts.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~separators[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, "base", len(data))[: len(data)], out=sums[1:])
    key = mix((sums[end] - sums[start]) * _power_table(_INVERSE, "inverse", len(data))[start])
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end - start, text, key, len(texts), offsets)


@dataclass
class Vocabulary:
    """Distinct words of a block: ``index[i]`` numbers word ``i`` of the block."""

    index: np.ndarray
    feature: np.ndarray
    owner: np.ndarray
    size: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per distinct word, the sum of its features' weights."""
        return np.bincount(self.owner, weights=weights[self.feature], minlength=self.size)

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.size)


def vocabulary(words: Words, orders: Sequence[int], bits: int) -> Vocabulary:
    """Distinct words with hashed features: the word itself and its character n-grams.

    N-grams are taken over the bytes of the word between two boundary marks, so
    a prefix and a suffix are features of their own.
    """
    _, first, index = np.unique(words.key, return_index=True, return_inverse=True)
    size = len(first)
    length = words.length[first]
    ends = np.cumsum(length + 2)
    owner = np.repeat(np.arange(size), length + 2)
    marked = np.ones(int(ends[-1]) if size else 0, dtype=np.uint64)
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    marked[np.repeat(ends - length - 1, length) + place] = words.data[np.repeat(words.start[first], length) + place]
    shift = np.uint64(64 - bits)
    features, owners = [words.key[first] >> shift], [np.arange(size)]
    rolled, reach = marked, 1
    for order in sorted(orders):
        while reach < order and len(rolled) > 1:
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + marked[reach:]
            reach += 1
        if reach < order:
            break
        whole = np.flatnonzero(owner[: len(rolled)] == owner[reach - 1 :])
        features.append(mix(rolled[whole] + np.uint64(order)) >> shift)
        owners.append(owner[whole])
    return Vocabulary(index, np.concatenate(features).astype(np.int64), np.concatenate(owners), size)


class Lexicon:
    """Features of the distinct words of many blocks, each word stored once.

    A model that passes over its texts again and again keeps them as word numbers
    and gets a block's ``Vocabulary`` back when it needs it.
    """

    def __init__(self) -> None:
        self._numbers: dict[int, int] = {}
        self._new: list[np.ndarray] = []
        self._features, self._ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def number(self, words: Words, known: Vocabulary) -> np.ndarray:
        """The numbers of a block's distinct words, in the order of ``known``."""
        features = known.feature[np.argsort(known.owner, kind="stable")].astype(np.int32)
        ends = np.cumsum(known.counts())
        numbers = []
        for key, own in zip(np.unique(words.key).tolist(), np.split(features, ends[:-1]), strict=True):
            if key not in self._numbers:
                self._numbers[key] = len(self._numbers)
                self._new.append(own.copy())
            numbers.append(self._numbers[key])
        return np.array(numbers, dtype=np.int32)

    def vocabulary(self, numbers: np.ndarray, index: np.ndarray) -> Vocabulary:
        if self._new:
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(x) for x in self._new])])
            self._features = np.concatenate([self._features, *self._new])
            self._new = []
        start = self._ends[numbers]
        sizes = self._ends[numbers + 1] - start
        place = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        return Vocabulary(index, self._features[place], np.repeat(np.arange(len(numbers)), sizes), len(numbers))
