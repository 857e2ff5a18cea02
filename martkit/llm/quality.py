"""Quality classifier on learned subword embeddings.

A document is the average of the vectors of its words' hashed features (the word
itself and its character n-grams); a softmax layer turns the average into class
probabilities. Vectors and layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled texts; scoring runs over whole
texts in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.samples import id_remainder, labelled_texts
from martkit.llm.words import WHITESPACE, Vocabulary, Words, blocks, split_words, vocabulary

ORDERS = (3, 4)
BITS = 16
#: Keys of marker words: every document has one, and one more for each word that repeats the word before it.
DOCUMENT, REPEAT = np.uint64(1) << np.uint64(63), np.uint64(3) << np.uint64(62)
SAMPLE_PER_CLASS = 1200
SAMPLE_CHARS = 20_000
KEEP_FROM = 0.3


@dataclass
class QualityModel:
    """Softmax over averaged feature vectors, reduced to one weight per feature for two classes."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of the good class for each text; texts without words get the bias alone."""
        encoded = [(t or "").encode() for t in texts]
        scores = np.empty(len(encoded))
        for low, high in blocks(encoded):
            words, known = document_features(encoded[low:high])
            total = np.bincount(words.text, weights=known.sums(self.weights)[known.index], minlength=high - low)
            count = np.bincount(words.text, weights=known.counts()[known.index], minlength=high - low)
            scores[low:high] = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -40, 40)))
        return scores


def document_features(texts: Sequence[bytes]) -> tuple[Words, Vocabulary]:
    """Words split at white space, case and punctuation kept, with markers for repeated words."""
    words = split_words(texts, WHITESPACE)
    again = np.flatnonzero((words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    words.key[again], words.length[again] = REPEAT, 0
    return words, vocabulary(words, ORDERS, BITS)


def train(texts: Sequence[str], labels: Sequence[int], dim: int = 8, steps: int = 500, batch: int = 32, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer by stochastic gradient descent, the classes weighted equally."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, dim)).astype(np.float32) / dim
    layer, bias = np.zeros((dim, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    worded = [i for i, t in enumerate(texts) if t.strip(" \t\n\v\f\r")]
    y = np.asarray([labels[i] for i in worded], dtype=np.int64)
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS), 4.0 * float(np.mean(y) * 2 - 1) if len(y) else 0.0)
    class_weight = len(y) / (2 * np.maximum(np.bincount(y, minlength=2), 1))
    bags = [_bag(texts[i].encode()) for i in worded]
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(-(-steps * batch // len(bags)))])
    for turn in range(steps):
        chosen = order[turn * batch : (turn + 1) * batch]
        feature = np.concatenate([bags[i][0] for i in chosen])
        share = np.concatenate([bags[i][1] for i in chosen])
        sizes = np.array([len(bags[i][0]) for i in chosen])
        hidden = np.add.reduceat(vectors[feature] * share[:, None], np.cumsum(sizes) - sizes, axis=0)
        out = hidden @ layer + bias
        p = np.exp(out - out.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(chosen)), y[chosen]] -= 1
        error = (p * class_weight[y[chosen], None]).astype(np.float32)
        step = rate * (1 - turn / steps)
        back = np.repeat(error @ layer.T, sizes, axis=0) * share[:, None]
        layer -= step * hidden.T @ error / len(chosen)
        bias -= step * error.mean(0)
        for d in range(dim):
            vectors[:, d] -= step * np.bincount(feature, weights=back[:, d], minlength=1 << BITS)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct features with their share of all its features."""
    _, known = document_features([text])
    times = np.bincount(known.index, minlength=known.size)[known.owner]
    counts = np.bincount(known.feature, weights=times, minlength=1)
    feature = np.flatnonzero(counts)
    return feature.astype(np.int32), (counts[feature] / max(counts.sum(), 1)).astype(np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``labels`` (doc_id, quality); documents whose id has remainder 0 are held out."""
    usable = labels.where(id_remainder("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    sample = labelled_texts(docs, usable, SAMPLE_PER_CLASS, SAMPLE_CHARS)
    return train([t for t, _ in sample], [int(y) for _, y in sample])


def quality_score(text: str, model: QualityModel) -> Column:
    """Score of a text column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(F.col(text))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document of ``root``.

    Null and empty texts get the score of a document without words. Repeated rows
    are scored each. Without labels of both classes every document gets one score.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        quality_score("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on them and ``labels`` accepts, all columns kept."""
    return docs.where(quality_score("text", fit_quality_model(docs, labels)) >= KEEP_FROM)
