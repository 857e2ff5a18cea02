"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of each
paragraph. It is trained on each family's names in the usual wordings of a grant, on
longer notice texts, on licences of no listed family as the class "unknown", and on
paragraphs of the corpus as the class "none". The probability from which a paragraph
counts as a notice is calibrated on corpus paragraphs and on licences that were both
kept out of the training. A named family is confirmed by comparing the paragraph with
the family's names and notices; what reads like a licence but matches none is "unknown".

A paragraph is a line. Lines are also read joined where a line break falls between
two neighbouring words of a notice, as it does in notices wrapped to a width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

NONE, UNKNOWN = "none", "unknown"
#: Names of licence families, as grants and file headers give them.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License"],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL-3.0-or-later", "GPL-2.0-only", "GPLv3", "GPLv2"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL-3.0-or-later", "LGPL-2.1-only"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0-or-later", "AGPL-3.0-only"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD 3-Clause License"],
    "mpl": ["Mozilla Public License", "MPL-2.0", "MPL 2.0"],
    "cc-by": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public-domain": ["CC0-1.0", "CC0 1.0 Universal"],
}
#: Licences of no listed family: every third is kept out of the training to calibrate on.
OTHER_NAMES = [
    "Eclipse Public License", "Boost Software License", "ISC License", "zlib License", "European Union Public Licence", "Artistic License",
    "PostgreSQL License", "Microsoft Public License", "Python Software Foundation License", "SIL Open Font License", "Academic Free License",
    "Common Development and Distribution License", "EPL-2.0", "BSL-1.0", "EUPL-1.2",
]
#: Wordings in which a licence is named.
GRANTS = [
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "SPDX-License-Identifier: {}",
    "is free software: you can redistribute it and/or modify it under the terms of the {}",
]
#: Notices that say more than a name; people's names and years are left out.
NOTICES = {
    "apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "agpl": ["is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "public-domain": ["Released into the public domain", "Dedicated to the public domain", "To the extent possible under law, the author has waived all copyright under CC0"],
    "all-rights-reserved": ["All rights reserved", "No part of this publication may be reproduced without written permission"],
}
#: Ordinary sentences that use licence words without granting anything.
LOOKALIKES = [
    "the driver showed a license to the officer",
    "a fishing licence costs ten pounds a year",
    "the bar lost its license after the fire",
    "all seats were reserved for the public",
    "a permission slip is free of charge for any person",
    "the general public was let under the new work",
    "version 2 of the program was released in spring",
    "the prisoners were released into the yard",
    "the beach lies in the public domain of the town",
    "the rights of the tenants were reserved by the court",
]
CORPUS_PARAGRAPHS = 2000
#: Paragraphs that may be notices themselves are no examples of ordinary text.
MAYBE_NOTICE = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|\bcc[ 0-]"
#: A notice of no known family has to grant a licence or call one by its name.
NAMES_LICENCE = r"(?i:licen[cs]ed under|spdx-license)|\w Licen[cs]e\b|\w LICEN[CS]E\b"
#: Share of the word pairs of a name or notice that a paragraph must hold to confirm the family.
CONFIRMED_FROM = 0.8
#: Characters at a line's ends in which its first and last word are looked up; longer than any word of a notice.
EDGE_CHARS = 80


def split_words(text: Column) -> Column:
    """Lower-cased words of a text; punctuation is dropped."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?=\s|$)"), "")


def word_ngrams(text: Column) -> Column:
    """Words and word pairs of a text."""

    def joined(words: Column) -> Column:
        pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", F.element_at(words, i + 1), w))
        return F.concat(words, pairs)

    return F.flatten(F.transform(F.array(split_words(text)), joined))


def wrapped_runs(lines: Column, pairs: Sequence[str]) -> Column:
    """Runs of neighbouring ``lines`` whose breaks all fall inside one of the word ``pairs``.

    A list of ``paragraph`` (the first line's number), ``lines`` (how many) and ``text``.
    """

    def runs(goes_on: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(goes_on) - 1)
        here, before = (lambda i: F.get(goes_on, i)), (lambda i: F.coalesce(F.get(goes_on, i - 1), F.lit(False)))
        first, last = F.filter(numbers, lambda i: here(i) & ~before(i)), F.filter(numbers, lambda i: ~here(i) & before(i))
        return F.zip_with(first, last, lambda a, b: _unit(a, b - a + 1, F.array_join(F.slice(lines, a + 1, b - a + 1), "\n")))

    def edges(line: Column) -> Column:
        first = F.get(split_words(F.substring(line, 1, EDGE_CHARS)), F.lit(0))
        last = F.try_element_at(split_words(F.right(F.rtrim(line), F.lit(EDGE_CHARS))), F.lit(-1))
        return F.struct(first.alias("first"), last.alias("last"))

    def goes_on(ends: Column) -> Column:
        return F.transform(ends, lambda end, i: F.concat_ws(" ", end["last"], F.get(ends, i + 1)["first"]).isin(*pairs))

    return F.flatten(F.transform(F.transform(F.array(F.transform(lines, edges)), goes_on), runs))


def _unit(paragraph: Column, lines: Column, text: Column) -> Column:
    return F.struct(paragraph.alias("paragraph"), lines.alias("lines"), text.alias("text"))


def paragraphs(docs: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """The columns of ``docs`` with every non-blank line and every wrapped run in place of the text.

    Adds ``paragraph`` (the number of the first line, from 0), ``lines`` (how many) and ``ngrams``.
    """

    def units(lines: Column) -> Column:
        return F.concat(F.transform(lines, lambda line, i: _unit(i, F.lit(1), line)), wrapped_runs(lines, pairs))

    listed = F.flatten(F.transform(F.array(F.split("text", r"\r?\n")), units))
    found = docs.where("text IS NOT NULL").select(*[c for c in docs.columns if c != "text"], F.explode(listed).alias("unit"))
    return found.select("*", "unit.*").drop("unit").where(F.trim("text") != "").withColumn("ngrams", word_ngrams(F.col("text")))


def without_fragments(named: DataFrame) -> DataFrame:
    """Leaves out runs that match no more than one of their lines, and lines that match less than their run."""
    lines, runs = named.where("lines = 1").alias("line"), named.where("lines > 1").alias("run")
    inside = "line.row = run.row AND line.paragraph >= run.paragraph AND line.paragraph < run.paragraph + run.lines"
    same = f"(line.family = run.family OR run.family = '{UNKNOWN}')"
    runs = runs.join(lines, F.expr(f"{inside} AND {same} AND line.matched >= run.matched"), "left_anti").alias("run")
    return lines.join(runs, F.expr(f"{inside} AND line.matched < run.matched"), "left_anti").union(runs).drop("matched")


def notices(spark: SparkSession) -> DataFrame:
    """``family``, ``text`` and ``ngrams`` of every name and notice of a known family."""
    rows = [(family, text) for known in (NAMES, NOTICES) for family, texts in known.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").withColumn("ngrams", word_ngrams(F.col("text")))


def notice_pairs(spark: SparkSession) -> list[str]:
    """All pairs of neighbouring words in the names and notices, and in the wording of file headers."""
    texts = notices(spark).select("text").union(spark.createDataFrame([(g.format(""),) for g in GRANTS], "text string"))
    pairs = texts.select(F.explode(word_ngrams(F.col("text"))).alias("n")).where("n LIKE '% %'").distinct()
    return [r[0] for r in pairs.collect()] + ["the gnu"]


def ordinary_paragraphs(docs: DataFrame) -> DataFrame:
    """``text`` and ``held_out`` of at most ``CORPUS_PARAGRAPHS`` paragraphs, one of a text, from anywhere in it.

    A first cut by hash leaves about three times the wanted texts, however many there are.
    """
    marked = docs.where("text IS NOT NULL").withColumn("mark", F.xxhash64("doc_id", "text"))
    few = marked.where(F.pmod("mark", F.lit(1_000_000)) * F.lit(docs.count()) <= 3_000_000 * CORPUS_PARAGRAPHS)
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: F.trim(line) != "")
    chosen = few.select("mark", lines.alias("lines")).where(F.size("lines") > 0)
    one = F.get("lines", F.pmod(F.shiftright("mark", 20), F.size("lines")).cast("int"))
    sample = chosen.select("mark", one.alias("text")).where(~F.col("text").rlike(MAYBE_NOTICE)).orderBy("mark", "text").limit(CORPUS_PARAGRAPHS)
    return sample.select("text", (F.pmod("mark", F.lit(2)) == 0).alias("held_out"))


def fit_licence_model(docs: DataFrame, scratch: Scratch) -> tuple[PipelineModel, float]:
    """The paragraph classifier and the probability from which a paragraph counts as a notice.

    That probability lies halfway between what ordinary paragraphs reach and what
    licences reach that the classifier has never seen.
    """
    spark = docs.sparkSession
    ordinary = scratch.save(ordinary_paragraphs(docs).withColumn("ngrams", word_ngrams(F.col("text"))))
    granted = [(family, grant.format(name)) for family, names in NAMES.items() for name in names for grant in GRANTS]
    other = [(UNKNOWN, grant.format(name)) for i, name in enumerate(OTHER_NAMES) if i % 3 for grant in GRANTS]
    unseen = [(UNKNOWN, grant.format(name)) for name in OTHER_NAMES[::3] for grant in GRANTS]
    # A notice is also learned without its first words, as quotations often are.
    told = [(family, " ".join(text.split()[cut:])) for family, texts in NOTICES.items() for text in texts for cut in (0, 0, 1)]
    plain = [(NONE, text) for text in LOOKALIKES] * 3
    examples = spark.createDataFrame(granted + other + told + plain, "family string, text string")
    training = examples.select("family", word_ngrams(F.col("text")).alias("ngrams")).union(ordinary.where("NOT held_out").select(F.lit(NONE), "ngrams"))
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
            CountVectorizer(inputCol="ngrams", outputCol="features", binary=True, vocabSize=20_000, minDF=2.0),
            LogisticRegression(maxIter=60, regParam=0.002, family="multinomial"),
        ]
    ).fit(scratch.save(training.coalesce(1)))
    highest = classify(ordinary.where("held_out"), model).agg(F.percentile_approx("score", 0.999)).first()[0] or 0.0
    new = spark.createDataFrame(unseen, "family string, text string").select("text", word_ngrams(F.col("text")).alias("ngrams"))
    lowest = classify(new, model).agg(F.percentile_approx("score", 0.05)).first()[0]
    return model, min(0.9, max(0.3, highest, (highest + lowest) / 2))


def classify(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds the likeliest ``family`` other than "none" and ``score``, the probability of being a notice at all."""
    labels = model.stages[0].labels
    others = [i for i, name in enumerate(labels) if name != NONE]
    features = model.stages[1].transform(texts)
    chances = model.stages[2].transform(features).withColumn("chances", vector_to_array("probability"))
    best = F.array_max(F.array(*[F.struct(F.col("chances")[i].alias("chance"), F.lit(labels[i]).alias("family")) for i in others]))
    score = (1 - F.col("chances")[labels.index(NONE)]).alias("score")
    return chances.withColumn("best", best).select(*[c for c in texts.columns if c not in ("family", "score")], "best.family", score)


def find_licences(docs: DataFrame) -> DataFrame:
    """Every paragraph of ``docs`` that reads like a licence notice.

    A notice wrapped over several lines is one row with the number of its first line.
    Returns ``doc_id``, ``paragraph``, ``text``, ``family``, ``score`` and
    ``likeness``, the largest share of a notice of that family found in the
    paragraph. Null and empty texts have no paragraphs; repeated rows are
    reported each; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "licences")
    docs, pairs = docs.select("doc_id", "text"), notice_pairs(docs.sparkSession)
    model, least = fit_licence_model(docs, scratch)
    # Names of one word have no pairs and are compared by that word.
    pairs_of = F.when(F.size("ngrams") > 1, F.filter("ngrams", lambda n: n.contains(" "))).otherwise(F.col("ngrams"))
    templates = notices(docs.sparkSession).groupBy("family").agg(F.collect_list(pairs_of).alias("templates"))
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    named = classify(paragraphs(numbered, pairs), model).where(F.col("score") >= least)
    likeness = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "ngrams")) / F.size(F.array_distinct(t))))
    matched = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "ngrams"))))
    compared = named.join(F.broadcast(templates), "family", "left")
    confirmed = compared.withColumn("likeness", F.coalesce(likeness, F.lit(0.0))).withColumn("matched", F.coalesce(matched, F.lit(0)))
    confirmed = confirmed.where((F.col("likeness") >= CONFIRMED_FROM) | F.col("text").rlike(NAMES_LICENCE))
    family = F.when(F.col("likeness") >= CONFIRMED_FROM, F.col("family")).otherwise(UNKNOWN).alias("family")
    found = scratch.save(confirmed.select("row", "doc_id", "paragraph", "lines", "text", family, "score", "likeness", "matched"))
    return without_fragments(found).drop("row", "lines")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents of ``root``."""
    return find_licences(spark.read.parquet(f"{root}/documents.parquet"))
