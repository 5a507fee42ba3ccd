"""Physical plans stay on the JVM and never form cross products.

Every batch job runs on the smallest tables and its executed plan is inspected: no Python
evaluation, no Cartesian product or nested-loop join. Exchanges into a single partition
appear only where the data there is bounded: global aggregates (one partial row per task)
and windows over per-month, per-cluster or per-genre rows.
"""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from storelens.plans import jobs

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith(("_", "streaming_"))
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF", "InPandas")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cross_product_or_python(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scans(spark):
    plan = executed_plan(jobs.monthly_sales(spark, data_dir("sf0.001")))
    assert "LessThanOrEqual(InvoiceDate,2024-12-31T00:00)" in plan
    assert "ReadSchema: struct<InvoiceId:bigint,CustomerId:bigint,InvoiceDate:timestamp_ntz>" in plan
    assert "ReadSchema: struct<CustomerId:bigint>" in plan
    assert "ReadSchema: struct<TrackId:bigint>" in plan


def test_top_tracks_limit_each_month_before_the_shuffle(spark):
    plan = executed_plan(jobs.top_tracks_per_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
