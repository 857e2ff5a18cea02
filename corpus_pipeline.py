"""Raw documents to packed training sequences, in stages that each store their result.

A stage is a function of the session, the documents that its predecessor kept and
the folder of the input tables. Every stage but the last returns documents with
the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martkit.llm.contamination import drop_contaminated
from martkit.llm.near_duplicates import drop_near_duplicates
from martkit.llm.packing import RANKS, pack_examples
from martkit.llm.quality import keep_good
from martkit.llm.scratch import Scratch
from martkit.llm.toxicity import keep_clean


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_clean(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_examples(docs, f"{os.environ['TOKENIZER_DIR']}/{RANKS}", keep_ids=True)


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces with their token ids."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
