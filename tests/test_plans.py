"""Physical plans: no Python in the hot path, filters reach the scan, hot keys pre-reduced."""

from __future__ import annotations

import datetime as dt

from martkit.plans import build, marts, reports, web
from martkit.plans.project import Project


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_and_reports_use_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    p = Project(spark, root)
    frames = [
        p.dim_customers, p.fct_orders, marts.quarterly_revenue_trends(p.order_status_fact),
        reports.payment_method_pivot(spark, root), web.page_view_sessions(spark, root),
        web.nearest_store_per_view(spark, root), web.utm_attribution_counts(spark, root),
        reports.daily_revenue_spine(spark, root), reports.surrogate_keys_payments(spark, root),
    ]
    for df in frames:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dev_limit_and_floor_reach_the_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    dev = Project(spark, root, target="dev", as_of=dt.date(2024, 10, 31)).stg_orders
    assert "GreaterThanOrEqual(order_date,2024-10-01)" in plan(dev)
    fct = Project(spark, root).fct_orders
    assert "GreaterThan(order_date,1900-01-01)" in plan(fct)


def test_latest_capture_is_reduced_before_the_shuffle(spark, data_dir):
    df = Project(spark, f"{data_dir}/sf0.001").stg_payments
    assert "WindowGroupLimit" in plan(df)


def test_column_pruning_on_wide_scan(spark, data_dir):
    df = build.order_payments(spark, f"{data_dir}/sf0.001")
    scans = [line for line in plan(df).split("\n") if "FileScan parquet" in line]
    assert scans and all("paymentmethod" not in line for line in scans)
