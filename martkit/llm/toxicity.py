"""Toxic documents and the sentences that make them so, learned from document labels only.

Multiple-instance learning: a document is a bag of sentences, each sentence gets
a logistic score from hashed word and character n-gram features, and the noisy-or
of the sentence scores is the document's score. A sentence without evidence adds
nothing to it, so a clean text stays clean at any length. The gradient of the document loss
reaches each sentence in proportion to its part in the noisy-or, so the model
learns which sentences offend although no sentence was ever labelled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.samples import id_remainder, labelled_texts
from martkit.llm.words import NOT_LETTER, Lexicon, Vocabulary, Words, blocks, byte_class, split_words, vocabulary

ORDERS = (3, 4, 5)
BITS = 17
SENTENCE_END = byte_class(b".!?\n")
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 30_000
TOXIC_FROM = 0.7
OFFENDING_FROM = 0.5
#: Chance in training that a text is labelled toxic although no sentence shows why.
UNEXPLAINED = 0.01


@dataclass
class Bag:
    """Texts of one block: ``sentence`` numbers each word's sentence, ``text`` each sentence's text."""

    known: Vocabulary
    sentence: np.ndarray
    text: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
        """Each sentence's logit and each distinct word's own sum.

        A word below zero adds nothing: harmless words must not excuse an insult.
        """
        own = self.known.sums(weights)
        per_word = np.maximum(own, 0)[self.known.index]
        return np.bincount(self.sentence, weights=per_word, minlength=len(self.text)) + bias, own


def bag_of_sentences(texts: Sequence[bytes]) -> tuple[Words, Bag]:
    words = split_words(texts, NOT_LETTER)
    ends = np.cumsum(SENTENCE_END[words.data], dtype=np.int64)
    _, first, sentence = np.unique(ends[words.start], return_index=True, return_inverse=True)
    return words, Bag(vocabulary(words, ORDERS, BITS), sentence, words.text[first])


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def doubt(logits: np.ndarray, bias: float) -> np.ndarray:
    """What each sentence adds to the noisy-or: exactly nothing without evidence, however many there are."""
    return np.logaddexp(0, logits) - np.logaddexp(0, bias)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, list[list[str]]]:
        """Noisy-or score of each text and its offending sentences; a text without words scores 0."""
        encoded = [(t or "").lower().encode() for t in texts]
        scores, offending = np.zeros(len(encoded)), [[] for _ in encoded]
        for low, high in blocks(encoded):
            words, bag = bag_of_sentences(encoded[low:high])
            logits, _ = bag.logits(self.weights, self.bias)
            scores[low:high] = -np.expm1(-np.bincount(bag.text, weights=doubt(logits, self.bias), minlength=high - low))
            bad = np.flatnonzero(logits >= np.log(OFFENDING_FROM / (1 - OFFENDING_FROM)))
            if len(bad):
                begin = np.searchsorted(bag.sentence, bad, side="left")
                end = np.searchsorted(bag.sentence, bad, side="right") - 1
                for s, b, e in zip(bad, begin, end, strict=True):
                    span = words.data[words.start[b] : words.start[e] + words.length[e]]
                    offending[low + bag.text[s]].append(span.tobytes().decode(errors="replace"))
        return scores, offending


def train(texts: Sequence[str], labels: Sequence[int], steps: int = 1600, rate: float = 0.2, decay: float = 1e-5, seed: int = 7) -> ToxicityModel:
    """Minimise the noisy-or log loss of the document labels with adaptive gradient steps."""
    weights, bias = np.zeros(1 << BITS), -8.0  # so low that a sentence needs plain evidence to count
    if len(set(labels)) < 2:
        return ToxicityModel(weights, bias)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    encoded = [texts[i].lower().encode() for i in order]
    y = np.asarray(labels, dtype=np.float64)[order]
    lexicon, bags = Lexicon(), []
    for low, high in blocks(encoded, 100_000):
        words, bag = bag_of_sentences(encoded[low:high])
        parts = (bag.known.index, bag.sentence, bag.text)
        bags.append((lexicon.number(words, bag.known), *(x.astype(np.int32) for x in parts), y[low:high]))
    del encoded
    seen, seen_bias = np.full(1 << BITS, 1e-4), 1e-4
    for _ in range(-(-steps // len(bags))):
        for i in rng.permutation(len(bags)):
            numbers, index, sentence, text, target = bags[i]
            bag = Bag(lexicon.vocabulary(numbers, index), sentence, text)
            logits, own = bag.logits(weights, bias)
            clean = (1 - UNEXPLAINED) * np.exp(-np.bincount(bag.text, weights=doubt(logits, bias), minlength=len(target)))
            pull = np.where(target == 1, -clean / (1 - clean), 1.0)[bag.text] / len(target)
            slope = pull * sigmoid(logits)
            per_word = np.bincount(bag.known.index, weights=slope[bag.sentence], minlength=bag.known.size) * (own >= -1)
            gradient = np.bincount(bag.known.feature, weights=per_word[bag.known.owner], minlength=1 << BITS)
            gradient += decay * weights
            seen += gradient**2
            weights -= rate * gradient / np.sqrt(seen)
            bias_slope = slope.sum() - pull.sum() * sigmoid(bias)
            seen_bias += bias_slope**2
            bias -= rate * bias_slope / np.sqrt(seen_bias)
    return ToxicityModel(weights, float(bias))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic); documents whose id has remainder 1 are held out."""
    usable = labels.where(id_remainder("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_texts(docs, usable, SAMPLE_PER_CLASS, SAMPLE_CHARS)
    return train([t for t, _ in sample], [int(y) for _, y in sample])


def toxicity(text: str, model: ToxicityModel) -> Column:
    """``score`` and lower-cased ``offending`` sentences of a text column, as a struct."""

    @F.pandas_udf("score double, offending array<string>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores, offending = model.score(texts.tolist())
        return pd.DataFrame({"score": scores, "offending": offending})

    return judge(F.col(text))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, decision and offending sentences for every document of ``root``.

    Null and empty texts score 0. Repeated rows are scored each. Without labels
    of both classes no document is called toxic.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    judged = docs.select(
        "doc_id", F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), toxicity("text", model).alias("toxicity")
    )
    return judged.select(
        "doc_id",
        "held_out",
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxicity.offending",
    )


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on them and ``labels`` does not call toxic, all columns kept."""
    return docs.where(toxicity("text", fit_toxicity_model(docs, labels))["score"] < TOXIC_FROM)
