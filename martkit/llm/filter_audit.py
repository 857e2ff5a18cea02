"""What each quality filter removes, in every order in which the filters can be applied.

Whether a document fails a filter does not depend on the order, so the corpus is
reduced to counts per part and set of failed filters: the cells, 32 a part at
most for five filters. Each cell then folds over all orders at once with
higher-order SQL functions, and the results of a part's cells are added up
element by element. The texts are read once, whatever the number of orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.scratch import Scratch

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SIGNS = "[#$%&*|]"
WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure condition by letter, for the filters that need the text alone."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def wordy(found: Column) -> Column:
        few = F.size(found) < MIN_WORDS
        repetitive = 100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * F.size(found)
        return F.struct(few.alias("few"), repetitive.alias("repetitive"))

    # The word list is bound as a lambda variable so that it is made once per text.
    judged = F.transform(F.array(words), wordy)[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": judged["few"],
        "B": judged["repetitive"],
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SIGNS),
    }


def _bits(failures: list[Column]) -> Column:
    """An integer whose bit ``i`` tells whether the ``i``-th condition holds."""
    return reduce(lambda a, b: a + b, (F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures)))


def failed_filters(docs: DataFrame, part: str, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (bits of A to E) for every row of ``docs``.

    E fails where a smaller id has the same text. Each text's smallest id is joined
    back on text and id together, so a text with very many copies is no hot key.
    """
    text = F.coalesce("text", F.lit(""))
    rows = scratch.save(
        docs.select(
            "doc_id",
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            _bits(list(text_filters(text).values())).alias("failed"),
        )
    )
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    later = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(later, 1 << 4).otherwise(0)).alias("failed")
    )


def fold_cell(cell: Column, orders: Column) -> Column:
    """One struct of counts for each step of each order, for the documents of one cell.

    A step's filter removes the cell if it fails it and none before it in the order did.
    """
    failed, n = cell["failed"], cell["n"]

    def steps(order: Column) -> Column:
        def step(state: Column, bit: Column) -> Column:
            gone = failed.bitwiseAND(state["seen"]) != 0
            fails = failed.bitwiseAND(bit) != 0
            here = fails & ~gone
            values = {
                "kept": F.when(~fails & ~gone, n),
                "removed": F.when(here, n),
                "redundant": F.when(fails & gone, n),
                "unique_fails": F.when(failed == bit, n),
                "good_lost": F.when(here, cell["good"]),
                "toxic_lost": F.when(here, cell["toxic"]),
            }
            counts = F.struct(*[F.coalesce(v, F.lit(0).cast("long")).alias(k) for k, v in values.items()])
            return F.struct(state["seen"].bitwiseOR(bit).alias("seen"), F.concat(state["done"], F.array(counts)).alias("done"))

        counts = ", ".join(f"{c}: bigint" for c in COUNTS)
        start = F.struct(F.lit(0).alias("seen"), F.array().cast(f"array<struct<{counts}>>").alias("done"))
        return F.aggregate(order, start, step, lambda state: state["done"])

    return F.flatten(F.transform(orders, steps))


def _added(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Counts per part of ``docs``, order of the filters A to E, and step of the order.

    ``part`` names the column that divides the documents; null and empty values
    are one part. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; an id
    labelled more than once counts if any of its rows says so. Null texts are
    empty. Repeated rows count each, and are no copies of one another. Rows
    without an id never fail E and have no labels. An empty table gives no rows.
    ``shapley`` is what the step's filter removes, added up over all orders.
    """
    scratch = Scratch(docs.sparkSession, "filter-audit")
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cells = (
        failed_filters(docs, part, scratch)
        .join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    names = ["".join(p) for p in permutations("ABCDE")]
    orders = F.lit([[1 << "ABCDE".index(letter) for letter in name] for name in names])
    empty = F.struct(F.lit(0).alias("failed"), *[F.lit(0).cast("long").alias(c) for c in ("n", "good", "toxic")])
    totals = scratch.save(
        cells.groupBy("part")
        .agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # 32 at most
        .select("part", F.aggregate("cells", fold_cell(empty, orders), lambda sums, cell: _added(sums, fold_cell(cell, orders))).alias("sums"))
    )
    steps = totals.select("part", F.posexplode("sums").alias("at", "sum")).select(
        "part",
        F.element_at(F.lit(names), (F.col("at") / 5).cast("int") + 1).alias("filter_order"),
        (F.col("at") % 5 + 1).alias("step"),
        *[F.col(f"sum.{c}").alias(c) for c in COUNTS],
    )
    letter = F.substr("filter_order", "step", F.lit(1))
    shapley = steps.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return steps.withColumn("letter", letter).join(shapley, ["part", "letter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Five text filters in all 120 orders over the documents of ``root``, by source."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
