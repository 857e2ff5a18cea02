"""Language of each word of a text, and of the text, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its hashed features: the word
itself (a lexicon entry), its affixes and its inner character n-grams. Learned
transitions tie neighbouring words together, so short ambiguous words take the
language around them and code-switched text is cut where the evidence turns.
Forward-backward gives each word a distribution over the languages; a text's
language is the one with the largest expected number of its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.samples import id_remainder, labelled_texts
from martkit.llm.words import NOT_LETTER, blocks, split_words, vocabulary

ORDERS = (2, 3, 4)
BITS = 16
UNKNOWN = "und"
#: Long texts are labelled in chains of this many words, each read with some words before and after it.
CHAIN_WORDS, AROUND_WORDS = 250, 25
SAMPLE_PER_CLASS = 400
SAMPLE_CHARS = 8_000
LETTER = regex.compile(r"\p{L}")


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior label probabilities of every word, and expected transition counts.

    ``evidence`` stacks the label scores of the words of all chains, which have
    the given ``lengths``. Chains advance together, one word a step, longest
    first, so a step is one small matrix product over the chains still running.
    """
    order = np.argsort(-lengths, kind="stable")
    begin, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    running = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), side="left")
    local = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    expected = np.zeros_like(transitions)
    for t, n in enumerate(running):
        at = begin[:n] + t
        state = local[at] if t == 0 else (ahead[at - 1] @ moves) * local[at]
        ahead[at] = state / state.sum(axis=1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        later = behind[at] * local[at]
        state = later @ moves.T
        scale = (ahead[at - 1] * state).sum(axis=1, keepdims=True)
        expected += moves * (ahead[at - 1].T @ (later / scale))
        behind[at - 1] = state / state.sum(axis=1, keepdims=True)
    posterior = ahead * behind
    return posterior / posterior.sum(axis=1, keepdims=True), expected


def overlapping_chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts of the given word counts into chains that overlap by the words around them.

    Returns the word numbers of all chains, the chains' lengths, and which of these
    words a chain labels; every word is labelled by exactly one chain.
    """
    end = np.repeat(np.cumsum(lengths), lengths)
    begin = end - np.repeat(lengths, lengths)
    cuts = np.flatnonzero((np.arange(len(end)) - begin) % CHAIN_WORDS == 0)
    low = np.maximum(cuts - AROUND_WORDS, begin[cuts])
    high = np.minimum(cuts + CHAIN_WORDS + AROUND_WORDS, end[cuts])
    size = high - low
    word = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
    first = np.repeat(cuts, size)
    return word, size, (word >= first) & (word < first + CHAIN_WORDS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def label_words(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The text number and the language distribution of every word."""
        words = split_words(texts, NOT_LETTER)
        known = vocabulary(words, ORDERS, BITS)
        evidence = np.stack([known.sums(w) for w in self.weights], axis=1)[known.index]
        word, lengths, labelled = overlapping_chains(words.per_text())
        return words.text, forward_backward(evidence[word], lengths, self.transitions)[0][labelled]

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its expected share of the words; no letters give ``und`` and 0."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        wanted = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        encoded = [texts[i].lower().encode() for i in wanted]
        for low, high in blocks(encoded):
            text, posterior = self.label_words(encoded[low:high])
            share = np.stack([np.bincount(text, weights=p, minlength=high - low) for p in posterior.T], axis=1)
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
            for i, best, row in zip(wanted[low:high], share.argmax(axis=1), share, strict=True):
                names[i], scores[i] = self.languages[best], min(1.0, row[best])
        return names, scores


def code_switched(texts: Sequence[str], labels: Sequence[int], rng: np.random.Generator, span: int = 12) -> tuple[list[bytes], list[np.ndarray]]:
    """Training chains: all words of the texts in runs of up to ``span``, in random order, three runs a chain."""
    runs = []
    for text, label in zip(texts, labels, strict=True):
        found = regex.findall(r"[A-Za-z\u0080-\U0010FFFF]+", text.lower())
        runs += [(found[i : i + span], label) for i in range(0, len(found), span)]
    picked = [runs[i] for i in rng.permutation(len(runs))]
    chains = [picked[i : i + 3] for i in range(0, len(picked), 3)]
    return [" ".join(w for run, _ in c for w in run).encode() for c in chains], [np.repeat([y for _, y in c], [len(run) for run, _ in c]) for c in chains]


def train(texts: Sequence[str], labels: Sequence[str], epochs: int = 5, rate: float = 0.3, decay: float = 1e-5, seed: int = 7) -> LanguageModel:
    """Maximise the likelihood of the words' languages in chains that switch between texts."""
    languages = sorted(set(labels))
    k, rng = len(languages), np.random.default_rng(seed)
    weights, transitions = np.zeros((k, 1 << BITS)), np.zeros((k, k))
    if k < 2:
        return LanguageModel(languages, weights, transitions)
    chains, truth = code_switched(texts, [languages.index(y) for y in labels], rng)
    parts = []
    for low, high in blocks(chains, 60_000):
        words = split_words(chains[low:high], NOT_LETTER)
        parts.append((vocabulary(words, ORDERS, BITS), words.per_text(), np.concatenate(truth[low:high])))
    seen, seen_moves = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    for _ in range(epochs):
        for i in rng.permutation(len(parts)):
            known, lengths, y = parts[i]
            evidence = np.stack([known.sums(w) for w in weights], axis=1)[known.index]
            slope, moves = forward_backward(evidence, lengths, transitions)
            slope[np.arange(len(y)), y] -= 1
            inside = np.ones(len(y), dtype=bool)
            inside[np.cumsum(lengths) - lengths] = False
            at = np.flatnonzero(inside)
            np.subtract.at(moves, (y[at - 1], y[at]), 1)
            for c in range(k):
                per_word = np.bincount(known.index, weights=slope[:, c], minlength=known.size) / len(lengths)
                gradient = np.bincount(known.feature, weights=per_word[known.owner], minlength=1 << BITS) + decay * weights[c]
                seen[c] += gradient**2
                weights[c] -= rate * gradient / np.sqrt(seen[c])
            moves /= len(lengths)
            seen_moves += moves**2
            transitions -= rate * moves / np.sqrt(seen_moves)
    return LanguageModel(languages, weights, transitions)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the ``lang`` of ``docs``; documents whose id has remainder 0 are held out."""
    labels = docs.where(id_remainder("doc_id", 5) != 0).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_texts(docs, labels, SAMPLE_PER_CLASS, SAMPLE_CHARS)
    return train([t for t, _ in sample], [y for _, y in sample])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = model.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language for every document of ``root``.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when no document carries a language. Repeated rows are predicted each.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return predict_language(docs, fit_language_model(docs)).select(
        "doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
