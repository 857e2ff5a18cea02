"""Searches over texts and vectors against brute force on small invented rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from martkit.llm import contamination, near_duplicates, neighbours
from martkit.llm.contamination import drop_contaminated, find_contained
from martkit.llm.licences import find_licences
from martkit.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from martkit.llm.neighbours import nearest_neighbours


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def edited(rnd, words, share):
    return [f"w{rnd.randrange(10**6)}" if rnd.random() < share else w for w in words]


def smallest_reachable(sets):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_components_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", "  ", "one two", "One  two", "one two three"]
    for _ in range(12):  # groups of copies edited more and less, so that links lie around the threshold
        base = [f"w{rnd.randrange(10**6)}" for _ in range(80)]
        texts += [" ".join(edited(rnd, base, share)) for share in (0, 0, 0.01, 0.02, 0.03, 0.05)]
    rows = [(i, t, "kept column") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[20], (None, "one two", "x")], "doc_id long, text string, node string")
    sets = [shingle_set(t) for t in texts]
    label = smallest_reachable(sets)
    got = near_duplicate_components(docs).where("doc_id IS NOT NULL").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(set(label))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_texts_around_one_passage_link_only_where_the_rest_agrees(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 20)  # so that buckets of the passage are cut into parts
    rnd = random.Random(9)
    passage, texts = [f"p{i}" for i in range(60)], []
    for _ in range(80):
        own = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice((12, 30, 300)))]
        texts += [" ".join(passage + edited(rnd, own, share)) for share in (0, 0.04)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = smallest_reachable([shingle_set(t) for t in texts])
    assert len(set(want)) > 40
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()} == dict(enumerate(want))


def test_shingle_sets_are_shuffled_once_and_sketches_only_for_shared_buckets(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2} of a few words") for i in range(6)] + [(2, "text 1 of a few words")], "doc_id long, text string")
    marks = near_duplicates.fingerprints(docs)
    groups = marks.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.lit(9).alias("size"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"))
    wanted = groups.select("node", "first_id").where("first_id < 4").localCheckpoint()
    plan = lambda table: table._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sets = near_duplicates.full_sets(docs, wanted)
        assert plan(sets).count("Exchange hashpartitioning") == 2  # the sets and the wanted nodes
        assert sets.count() == 2
        members = near_duplicates.bucket_members(groups.localCheckpoint())
        assert not any("sketch" in line for line in plan(members).splitlines() if "Generate explode" in line)
        assert members.count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quoted_items_are_found_inside_long_documents(spark):
    rnd = random.Random(6)
    word = lambda: f"w{rnd.randrange(10**5)}"
    items = [" ".join(word() for _ in range(rnd.randint(8, 50))) for _ in range(20)]
    docs = [" ".join([*(word() for _ in range(rnd.randint(5, 900))), items[i % 20].upper(), word()]) for i in range(30)]
    docs += [" ".join(word() for _ in range(300)) for _ in range(10)] + [None, "", items[0][: len(items[0]) // 3]]
    table = spark.createDataFrame(list(enumerate(docs)) + [(0, docs[0]), (None, items[1])], "doc_id long, text string")
    asked = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "a b c d e f")], "item_id long, text string")
    want = {(d, i) for d, t in enumerate(docs) for i, s in enumerate(items) if 4 * len(shingle_set(s) & shingle_set(t)) >= 3 * len(shingle_set(s))}
    found = find_contained(table, asked).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) == 30
    assert {r.doc_id for r in drop_contaminated(table, asked).collect()} == {None, *range(30, 43)}


def test_items_that_share_a_prompt_meet_only_documents_that_quote_them(spark, monkeypatch):
    rnd, saved = random.Random(3), []
    words = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    prompt = words(12)
    items = [f"{prompt} {words(20)}" for _ in range(40)]
    docs = [f"{words(30)} {prompt} {words(30)}" for _ in range(60)] + [f"{words(9)} {items[7]}"]
    save = contamination.Scratch.save
    monkeypatch.setattr(contamination.Scratch, "save", lambda self, table: saved.append(save(self, table)) or saved[-1])
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    asked = spark.createDataFrame([*enumerate(items), (7, words(30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_contained(table, asked).collect()] == [(60, 7)]
    candidates = next(t for t in saved if t.columns == ["doc_id", "item_id"])
    assert candidates.count() == 1


def test_neighbours_by_inner_product(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(600, 24)) * rng.uniform(0.5, 2, size=(600, 1))
    points[100:160] = points[0]  # many equal vectors: ties go to smaller ids
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1010, [0.0] * 24), (1020, [float("nan")] * 24), (1030, []), (None, [1.0] * 24), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 10 == 0, nearest=5).collect()
    hits = 0
    for query in range(0, 600, 10):
        scores = points @ points[query]
        order = [int(i) for i in np.lexsort((np.arange(600), -np.round(scores, 9))) if i != query][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in mine)
        hits += len({m[1] for m in mine} & set(order))
    assert hits >= 0.9 * 300
    few = nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0, nearest=5)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]


def test_a_crowded_bucket_is_compared_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 50)
    rows = spark.range(400).selectExpr("7L AS bucket", "id AS group", "array(1.0D) AS vector")
    left, right = neighbours._dealt(rows, rows.where("group < 300"))
    keys = ["bucket", "asked", "part"]
    assert all(r["count"] < 100 for side in (left, right) for r in side.groupBy(keys).count().collect())
    pairs = left.join(right.withColumnRenamed("group", "other"), keys).select("group", "other")
    assert pairs.count() == pairs.distinct().count() == 400 * 300


def test_licence_notices_are_named_and_ordinary_text_is_not(spark):
    # invented documents around common notice sentences
    rnd = random.Random(8)
    plain = [" ".join(f"w{rnd.randrange(300)}" for _ in range(30)) for _ in range(60)]
    docs = [(i, t) for i, t in enumerate(plain)] + [
        (100, f"{plain[0]}\nReleased under the MIT License.\n{plain[1]}"),
        (101, "Licensed under the Apache License, Version 2.0"),
        (102, "she showed her driving license at the desk"),
        (103, None),
        (104, ""),
    ]
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found if r.family != "unknown"} == {(100, 1, "mit"), (101, 0, "apache-2.0")}


def test_licences_are_named_in_many_wordings(spark):
    # common ways to name a licence, and invented sentences that only sound alike
    lgpl = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation"
    want = {
        "Licensed under the GNU General Public License v2": "gpl", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "MIT License": "mit", lgpl: "lgpl",
        "This file is made available under the Eclipse Public License 2.0": "unknown", "Distributed under the Boost Software License, Version 1.0.": "unknown",
        "ISC License": "unknown", "Licensed under the EUPL License": "unknown", "Released under the Quillfeather License": "unknown",
        "The hotel released the room into the public domain of guests": None, "The officer asked for my license and the papers of the car": None,
    }
    rnd = random.Random(8)
    plain = [" ".join(f"w{rnd.randrange(300)}" for _ in range(30)) for _ in range(60)]
    found = find_licences(spark.createDataFrame(list(enumerate([*want, *plain])), "doc_id long, text string")).collect()
    named = {(r.doc_id, r.family) for r in found}
    assert named == {(i, family) for i, family in enumerate(want.values()) if family}


def test_wrapped_licence_notices_are_found_whole(spark):
    # the usual opening lines of three licences, set in invented text
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
    gpl = " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by"
    rnd = random.Random(8)
    plain = [" ".join(f"w{rnd.randrange(300)}" for _ in range(30)) for _ in range(60)]
    docs = [*enumerate(plain), (100, f"{plain[0]}\n{mit}\n{plain[1]}"), (101, bsd), (102, f"{gpl}\n\nReleased under the MIT License"), (None, mit), (None, mit)]
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.paragraph, r.family, r.text) for r in found) == [
        (0, 0, "mit", mit), (0, 0, "mit", mit), (100, 1, "mit", mit), (101, 0, "bsd", bsd), (102, 0, "gpl", gpl), (102, 3, "mit", "Released under the MIT License")
    ]
