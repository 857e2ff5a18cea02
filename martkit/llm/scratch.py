"""Intermediate tables of one job, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.session import workspace


class Scratch:
    """Writes tables below a fresh folder and reads them back.

    A written table cuts the lineage: when executors are lost, later stages read
    it again from shared storage instead of repeating the work behind it.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = workspace(spark, name)
        self._count = 0

    def save(self, table: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count}"
        table.write.parquet(path)
        return self._spark.read.schema(table.schema).parquet(path)
