"""martkit: analytics-mart building blocks on Apache Spark.

Staging, marts, incremental table maintenance, type 2 history, reshaping,
enrichment and data-quality checks, each a plain function over DataFrames
built from native Spark expressions.
"""

__version__ = "0.1.0"
