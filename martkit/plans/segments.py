"""Customer segments by value and number of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.ranks import score
from martkit.operators.store import StoredTable
from martkit.plans.project import Project
from martkit.session import workspace


def segment_customers(customers: DataFrame) -> DataFrame:
    """``value_score`` and ``order_score`` from 1 (lowest fifth) to 5 among customers with orders; NULL for the others."""
    buyers = customers.where("number_of_orders > 0")
    scores = {"value_score": score(buyers, "lifetime_value"), "order_score": score(buyers, "number_of_orders")}
    return customers.select(
        "customer_id", "number_of_orders", "lifetime_value", *[F.when(F.col("number_of_orders") > 0, s).alias(name) for name, s in scores.items()]
    )


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with scores for lifetime value and number of orders."""
    dim = Project(spark, root).dim_customers.select("customer_id", "number_of_orders", "lifetime_value")
    stored = StoredTable(spark, f"{workspace(spark, 'segments')}/customers", dim.schema)
    stored.overwrite(dim)
    return segment_customers(stored.read())
