"""Token ids of many texts, each distinct word encoded once."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence

import numpy as np
import regex
import tiktoken

from martkit.llm.words import WHITESPACE, blocks, split_words

CACHED_WORDS = 500_000
END_MARK = "<|endoftext|>"
#: How byte-level BPE cuts a text before merging: contractions, letters, digits, signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is not one of the ASCII separators; texts with it are encoded whole.
OTHER_SPACE = regex.compile(r"[^\S \t\n\v\f\r]")


class WordEncoder:
    """Encodes texts by the merge ranks of a byte-level BPE vocabulary, through a cache of words.

    The cut before merging never joins a word with the white space after it,
    so a text's ids are the ids of its words, each taken with the white space
    before it. The end-of-text mark gets its own id, the one after the ranks.
    """

    def __init__(self, ranks: bytes) -> None:
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=merges, special_tokens={END_MARK: len(merges)})
        self._forget()

    def _forget(self) -> None:
        #: Keys of known words in order; word i has the ids from _start[i] on, _size[i] of them.
        self._known = np.zeros(0, dtype=np.uint64)
        self._start, self._size = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype="<u4")

    def _learn(self, keys: np.ndarray, ids: list[np.ndarray]) -> None:
        """Add new words, whose ``keys`` are in order, to the flat arrays that hold all known ones."""
        at, size = np.searchsorted(self._known, keys), np.array([len(x) for x in ids], dtype=np.int32)
        self._start = np.insert(self._start, at, len(self._ids) + np.cumsum(size) - size)
        self._size = np.insert(self._size, at, size)
        self._known = np.insert(self._known, at, keys)
        self._ids = np.concatenate([self._ids, *ids])

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._encoding.encode(t, allowed_special="all"), dtype="<u4") for t in texts]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        result: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(texts)
        odd = [i for i, t in enumerate(texts) if OTHER_SPACE.search(t) or END_MARK in t or t[-1:].isspace()]
        for i, ids in zip(odd, self._plain([texts[i] for i in odd]), strict=True):
            result[i] = ids
        whole = set(odd)
        even = [i for i in range(len(texts)) if i not in whole]
        encoded = [texts[i].encode() for i in even]
        for low, high in blocks(encoded):
            for i, ids in zip(even[low:high], self._by_word(encoded[low:high]), strict=True):
                result[i] = ids
        return result

    def _by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        words = split_words(texts, WHITESPACE)
        if not len(words.start):
            return [np.zeros(0, dtype="<u4")] * len(texts)
        end = words.start + words.length
        first = np.flatnonzero(np.diff(words.text, prepend=-1))
        begin = np.concatenate([[0], end[:-1]])
        begin[first] = words.offsets[words.text[first]]
        space = words.start - begin
        before = words.data[np.maximum(words.start - 1, 0)].astype(np.uint64)
        # One space or none before a word is the rule; longer runs are told apart by their own bytes.
        key = words.key + np.where(space > 0, before, 0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for i in np.flatnonzero(space > 1):
            key[i] ^= np.uint64(hash(words.data[begin[i] : words.start[i]].tobytes()) & (2**64 - 1))
        distinct, at, index = np.unique(key, return_index=True, return_inverse=True)
        if len(self._known) > CACHED_WORDS:
            self._forget()
        place = np.searchsorted(self._known, distinct)
        new = np.flatnonzero(self._known.take(place, mode="clip") != distinct) if len(self._known) else np.arange(len(distinct))
        if len(new):
            raw = words.data.tobytes()
            self._learn(distinct[new], self._plain([raw[begin[i] : end[i]].decode() for i in at[new]]))
        word = np.searchsorted(self._known, distinct)[index]
        taken = self._size[word]
        ends = np.cumsum(taken)
        ids = self._ids[np.repeat(self._start[word] - ends + taken, taken) + np.arange(int(ends[-1]))]
        per_text = np.bincount(words.text, weights=taken, minlength=len(texts)).astype(np.int64)
        return np.split(ids, np.cumsum(per_text)[:-1])
