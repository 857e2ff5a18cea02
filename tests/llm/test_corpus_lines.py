"""Line removal, spelling variants and the filter audit against brute force on small invented rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from martkit.llm import line_dedup
from martkit.llm.filter_audit import audit_filters
from martkit.llm.line_dedup import drop_shared_lines, seen_thrice
from martkit.llm.spelling import document_words, spelling_variants

LONG = "a line that is long enough to count"


def test_three_sightings_are_never_missed(monkeypatch):
    monkeypatch.setattr(line_dedup, "FILTER_BITS", 1 << 12)  # crowded filters suspect more, never less
    rng = np.random.default_rng(1)
    batches = [rng.integers(0, 3000, 700).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(6)]
    found = set(np.concatenate(list(seen_thrice(iter(batches)))).tolist())
    values, times = np.unique(np.concatenate(batches), return_counts=True)
    assert set(values[times >= 3].tolist()) <= found
    monkeypatch.undo()
    found = np.concatenate(list(seen_thrice(iter(batches))))
    assert set(found.tolist()) == set(values[times >= 3].tolist())


def _line_key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def _without_shared_lines(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(_line_key(line)) >= 20:
                holders[_line_key(line)].add(doc)
    keeper = {k: max(d) for k, d in holders.items() if len(d) >= 3}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or keeper.get(_line_key(x), doc) == doc]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_shared_lines_stay_in_the_largest_id_only(spark, monkeypatch):
    rnd = random.Random(3)
    pool = [f"{LONG} {i} Ünï" for i in range(12)] + ["short", "", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ", "ÄÖÜ äöü ÄÖÜ äöü Ä"]
    dress = lambda x: rnd.choice(["", " ", "\t"]) + rnd.choice([x, x.replace("a", "A")]) + rnd.choice(["", "\r"])
    rows = [(i, "\n".join(dress(x) for x in rnd.choices(pool, k=rnd.randint(1, 4)))) for i in range(25)]
    rows += [(i, LONG.upper()) for i in range(30, 60)]  # one line in a large part of all documents
    rows += [(70, None), (71, ""), (72, "\n\n"), (None, LONG), (None, LONG), rows[0], (3, LONG), (80, "x" * 300_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, n_lines long")
    order = lambda found: sorted(map(tuple, found), key=str)
    want = order(_without_shared_lines(rows))
    assert order(drop_shared_lines(docs).collect()) == want and sum(w[3] for w in want) > 40
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 5)
    assert order(drop_shared_lines(docs).collect()) == want
    assert drop_shared_lines(docs.limit(0)).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return (len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rnd = random.Random(4)
    counts = {"stepwise": 900, "stepwisse": 90, "steppwisse": 9}  # the last leads to the first through the second
    for base in ("abcdefgh", "aaaaaaaa", "größenwahn", "abababab", "straße und"):
        counts[base] = 200
        for _ in range(14):
            word = base
            for _ in range(rnd.randint(1, 2)):
                at = rnd.randrange(len(word))
                word = word[:at] + rnd.choice(["", "a", "b", "ß", word[at] + "a"]) + word[at + 1 :]
            counts.setdefault(word, rnd.choice([1, 2, 3, 15, 20]))
    words = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 3)], "word string, n int")
    got = spelling_variants(words.select("word", F.explode(F.array_repeat(F.lit(0), F.col("n"))).alias("form"))).collect()
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if x != w and _one_edit(w, x)] for w in counts}
    form = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}
    want = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        want[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert len({v[1] for v in want.values()}) < len(want) and any(want[v[0]][0] for v in want.values() if v[0])
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ABC x1y ÀÉ"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in document_words(docs).collect()] == ["Été", "abc", "x", "y", "ÀÉ"]


def _failed(text, earlier):
    words = "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": earlier,
    }


def test_filter_audit_equals_applying_the_filters_in_order(spark):
    rnd = random.Random(5)
    texts = [None, "", " \t", "#", "É" * 30]
    for _ in range(40):
        words = [rnd.choice(["w", "W", "ünder", "a#b"][: rnd.randint(1, 4)]) + str(rnd.randrange(rnd.choice([5, 900]))) for _ in range(rnd.choice([3, 49, 50, 70]))]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    texts += rnd.choices(texts, k=15)
    rows = [(i, t, rnd.choice(["s1", "s1", "s2", None, ""])) for i, t in enumerate(texts)]
    rows += [rows[7], (None, texts[6], "s1")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 60, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, part long")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    good, toxic = ({r[0] for r in labels if r[k] == 1 and r[0] is not None} for k in (1, 2))
    want, removed = {}, defaultdict(int)
    for part in {r[2] or "" for r in rows}:
        own = [(d, _failed(t or "", d is not None and first[t or ""] < d)) for d, t, s in rows if (s or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if x[1][letter]]
                left = [x for x in left if not x[1][letter]]
                fails = [x for x in own if x[1][letter]]
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), sum(sum(f.values()) == 1 for _, f in fails),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone),
                )
                removed[part, letter] += len(gone)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, table).collect()}
    assert got == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert audit_filters(docs.limit(0), table).count() == 0
