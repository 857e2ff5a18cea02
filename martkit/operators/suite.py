"""Run a set of checks as one job and report failures and severity per check."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

log = logging.getLogger("martkit")

RESULT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


@dataclass
class Check:
    """One configured check.

    ``violations`` is a DataFrame, or a function building it (called inside the
    runner, so checks that must first build their input do so in parallel).
    ``failures`` turns the violation rows into a failure count (default: the row
    count). ``severity`` is 'error' or 'warn'; ``error_if`` and ``warn_if`` are
    conditions on the count such as '!= 0' or '> 10'.
    """

    name: str
    violations: DataFrame | Callable[[], DataFrame]
    failures: Callable[[DataFrame], Column] | None = None
    severity: str = "error"
    error_if: str = "!= 0"
    warn_if: str = "!= 0"
    where: str | Column | None = field(default=None)


def _status(check: Check) -> Column:
    error = F.expr(f"failures {check.error_if}")
    warn = F.expr(f"failures {check.warn_if}")
    if check.severity == "error":
        return F.when(error, "error").when(warn, "warn").otherwise("pass")
    if check.severity == "warn":
        return F.when(warn, "warn").otherwise("pass")
    raise ValueError(f"severity must be 'error' or 'warn', not {check.severity!r}")


def check_frame(check: Check) -> DataFrame:
    """One row: the check's name, failure count and status."""
    violations = _violations(check)
    rows = violations if check.where is None else violations.where(check.where)
    agg = check.failures(rows) if check.failures else F.count(F.lit(1))
    counted = rows.agg(F.coalesce(agg, F.lit(0)).cast("bigint").alias("failures"))
    return counted.select(F.lit(check.name).alias("check_name"), "failures", _status(check).alias("status"))


STORE_THREADS = 8


def _violations(check: Check) -> DataFrame:
    return check.violations() if callable(check.violations) else check.violations


def _store(spark: SparkSession, check: Check, path: str) -> Check:
    _violations(check).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return Check(check.name, stored, check.failures, check.severity, check.error_if, check.warn_if, check.where)


def run_checks(
    spark: SparkSession, checks: Sequence[Check], store_root: str | None = None
) -> DataFrame:
    """Evaluate every check in one Spark job; optionally store each one's violations first.

    With ``store_root`` each check's violations are written to
    ``<store_root>/<name>`` and counted from the stored rows, so they are computed once.
    """
    checks = list(checks)
    if store_root:
        # the stores are independent Spark jobs: submit them together so small
        # checks fill the cores while large ones run
        with ThreadPoolExecutor(max_workers=max(1, min(STORE_THREADS, len(checks)))) as pool:
            checks = list(pool.map(lambda c: _store(spark, c, f"{store_root}/{c.name}"), checks))
    frames = [check_frame(check) for check in checks]
    if not frames:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
