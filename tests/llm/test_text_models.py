"""Text classifiers: held-out accuracy on invented texts, and defined results for odd texts."""

from __future__ import annotations

import random

import numpy as np

from martkit.llm import language, quality, toxicity
from martkit.llm.samples import labelled_texts

# invented vocabularies for the tests
NORTH = ["skarn", "fjell", "brygg", "holme", "vintr", "skogn"]
SOUTH = ["paloma", "ribera", "camino", "soleada", "verano", "olivar"]


def sentences(rnd, words, n, extra=()):
    return " ".join(" ".join(rnd.choices(words, k=6)) + "." for _ in range(n)) + " ".join(extra)


def test_quality_separates_held_out_texts():
    rnd = random.Random(1)
    good = [sentences(rnd, NORTH + SOUTH, 4) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in rnd.choices(NORTH + SOUTH, k=24)) for _ in range(60)]
    model = quality.train(good[:40] + bad[:40] + ["  "], [1] * 40 + [0] * 40 + [0])
    assert (model.score(good[40:]) > 0.5).all() and (model.score(bad[40:]) < 0.5).all()
    odd = model.score([None, "", " \n", "x" * 3_000_000])
    assert odd[0] == odd[1] == odd[2] and np.isfinite(odd).all()
    assert len(set(quality.train(["a"], [1]).score(["b", "c"]))) == 1


def test_toxicity_finds_the_offending_sentence_from_document_labels():
    rnd = random.Random(2)
    clean = [sentences(rnd, NORTH, 8) for _ in range(80)]
    toxic = [sentences(rnd, NORTH, 4) + " holme grumpfel skarn. " + sentences(rnd, NORTH, 3) for _ in range(80)]
    model = toxicity.train(clean[:60] + toxic[:60], [0] * 60 + [1] * 60)
    scores, offending = model.score(clean[60:] + toxic[60:] + [None, "", "..."])
    assert (scores[:20] < 0.5).all() and (scores[20:40] > 0.5).all()
    assert all(len(found) == 1 and "grumpfel" in found[0] for found in offending[20:40])
    assert not scores[40:].any()
    book = sentences(rnd, NORTH, 20_000)
    for judge in (model, toxicity.train(clean, [0] * 80)):
        scores, offending = judge.score([book, clean[0]])
        assert (scores < 0.5).all() and offending == [[], []]


def test_language_labels_words_of_switched_text():
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices(words, k=40)) for words in (NORTH, SOUTH) for _ in range(40)]
    model = language.train(texts, ["no"] * 40 + ["so"] * 40)
    names, scores = model.predict(["skarn fjell brygg", "Paloma RIBERA", None, "", "12 ... 7", "skarn " * 3 + "paloma " * 9])
    assert names == ["no", "so", "und", "und", "und", "so"]
    assert list(scores[2:5]) == [0, 0, 0] and (scores <= 1).all()
    _, posterior = model.label_words([b"skarn fjell paloma ribera"])
    assert posterior.argmax(axis=1).tolist() == [0, 0, 1, 1]


def test_chains_of_a_long_text_label_it_as_one_chain_would(monkeypatch):
    rng = np.random.default_rng(8)
    evidence, moves, lengths = rng.normal(size=(903, 3)), rng.normal(size=(3, 3)), np.array([1, 0, 700, 2, 200])
    whole = language.forward_backward(evidence, lengths[lengths > 0], moves)[0]
    word, chains, labelled = language.overlapping_chains(lengths)
    assert word[labelled].tolist() == list(range(903)) and chains.max() <= language.CHAIN_WORDS + 2 * language.AROUND_WORDS
    assert np.abs(language.forward_backward(evidence[word], chains, moves)[0][labelled] - whole).max() < 1e-6


def test_every_word_of_a_training_text_is_learned_from():
    texts = [" ".join(f"{letter}{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(700)) for letter in "xy"]
    chains, labels = language.code_switched(texts, [0, 1], np.random.default_rng(1))
    assert sorted(w for c in chains for w in c.decode().split()) == sorted(w for t in texts for w in t.split())
    assert sum(map(len, labels)) == 1400


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(4)
    evidence, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    want, total = np.zeros((4, 3)), 0.0
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(evidence[i, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += weight
        for i, y in enumerate(path):
            want[i, y] += weight
    assert np.allclose(language.forward_backward(evidence, np.array([4]), moves)[0], want / total)


def test_sample_is_bounded_and_leaves_out_contradictions(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(50)] + [(None, "no id", "x"), (7, None, "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(3, 0), (None, 1), (4, None)], "doc_id long, label int")
    found = labelled_texts(docs, labels, per_class=10, max_chars=100)
    assert len(found) == 20 and ("text 3", 1) not in found
    assert labelled_texts(docs.limit(0), labels, 10, 100) == []
