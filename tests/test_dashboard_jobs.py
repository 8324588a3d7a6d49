"""Dashboard jobs whose rows are not fixed by SQL alone: positions, series, union, exports, preview."""

import pytest
from pyspark.sql import functions as F

from helpers import duck, tables_dir
from helpers import rows_of, rows_of_sql
from hepalens.plans import analytics, dashboard, training

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_arrival_positions_are_dense_and_follow_write_time(spark, dataset):
    rows = analytics.arrival_position(spark, tables_dir(dataset)).collect()
    log = spark.read.parquet(f"{tables_dir(dataset)}/predictions.parquet")
    assert len(rows) == log.count()
    groups = {}
    for r in rows:
        groups.setdefault((r.job_id, r.batch_id), []).append((r.position, r.written_at))
    for members in groups.values():
        members.sort()
        assert [p for p, _ in members] == list(range(len(members)))
        assert [t for _, t in members] == sorted(t for _, t in members)


@pytest.mark.parametrize("dataset", DATASETS)
def test_indicator_series_covers_latest_batches(spark, dataset):
    folder = tables_dir(dataset)
    series = analytics.indicator_series(spark, folder)
    latest = rows_of_sql(duck(folder), analytics.LATEST_BATCH_SQL)
    assert series.count() == 4 * len(latest)
    by_key = {}
    for r in series.collect():
        by_key.setdefault((r.job_id, r.position), {})[r.indicator] = (r.value, r.stacked)
    for values in by_key.values():
        assert values["Sgpt"][1] == values["Sgpt"][0]
        assert values["Total_Bilirubin"][1] == pytest.approx(values["Total_Bilirubin"][0] + values["Direct_Bilirubin"][0])
    sizes = {}
    for job, pos in by_key:
        sizes.setdefault(job, []).append(pos)
    assert all(sorted(p) == list(range(len(p))) for p in sizes.values())


def test_refresh_lists_every_data_set(spark):
    manifest = {r.dataset: r.n_rows for r in dashboard.dashboard_refresh(spark, tables_dir("sf0.001")).collect()}
    assert {"latest_batch", "cohort_rows", "recent_messages", "batch_kpis", "box_summary"} <= set(manifest)
    assert manifest["recent_messages"] == 100


def test_preview_is_the_first_feature_rows(spark):
    folder = tables_dir("sf0.001")
    rows = training.preview_training_features(spark, folder).collect()
    ids = [r.record_id for r in rows]
    assert len(rows) == 20 and ids == sorted(ids)
    smallest = spark.read.parquet(f"{folder}/lab_results.parquet").filter("Age IS NOT NULL").agg(F.min("record_id")).first()[0]
    assert ids[0] == smallest


def test_command_line_runner_writes_a_job_result(spark, scratch_dir):
    from hepalens.__main__ import main

    main(["hepalens.plans.analytics:cohort_kpis", tables_dir("sf0.001"), f"{scratch_dir}/kpis"])
    written = spark.read.parquet(f"{scratch_dir}/kpis")
    assert rows_of(written) == rows_of(analytics.cohort_kpis(spark, tables_dir("sf0.001")))


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_quartiles_meet_the_rank_bound(spark, dataset):
    folder = tables_dir(dataset)
    log = spark.read.parquet(f"{folder}/predictions.parquet")
    for r in analytics.box_summary_approx(spark, folder).collect():
        values = sorted(x[0] for x in log.select(F.col(r.indicator).cast("double")).dropna().collect())
        n = len(values)
        assert r.n_values == n
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n
        assert r.q1 <= r.median <= r.q3
