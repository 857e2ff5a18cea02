"""The order-analytics project: its sources, staged models and marts, built lazily.

``Project`` reads each raw table once with its declared schema and exposes the
staged models and marts as lazy DataFrames, so every job composes the same plan
and Catalyst prunes what a job does not use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import marts, staging
from martkit.sources import read_source


class Project:
    def __init__(self, spark: SparkSession, root: str, target: str = staging.PROD, as_of: dt.date | None = None):
        self.spark = spark
        self.root = root
        self.target = target
        self.as_of = as_of

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.source("shop_customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.source("shop_orders"), self.target, self.as_of)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.source("payments"))

    @cached_property
    def order_payments(self) -> DataFrame:
        return marts.order_payments(self.stg_payments)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.order_payments)

    @cached_property
    def order_status_fact(self) -> DataFrame:
        return marts.order_status_fact(self.stg_orders, self.order_payments)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.fct_orders)
