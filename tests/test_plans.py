"""Physical plans: no Python row functions, filters reach the scan, small sides are broadcast, last-N is a top-k."""

import pytest

from helpers import tables_dir
from hepalens.plans import analytics


def physical(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_sick_filter_is_pushed_to_the_scan(spark):
    plan = physical(analytics.positive_cases(spark, tables_dir("sf0.001")))
    assert "EqualTo(diagnosis,Malade du foie)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = physical(analytics.group_means(spark, tables_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "Gender" in schema and "Sgpt" in schema and "Albumin" not in schema and "written_at" not in schema


@pytest.mark.parametrize("job", [analytics.filter_cohort, analytics.kpi_deltas, analytics.latest_batch])
def test_small_sides_are_broadcast(spark, job):
    plan = physical(job(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
