"""Streams against batch answers: restart, replayed batches, a failing sink, KPIs and the recent buffer."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from hepalens.plans import model as M
from hepalens.streaming import kpis, recent


def land(table_path, folder, pieces, only=None):
    """Split a table into ``pieces`` files in ``folder`` (a landing folder a stream reads)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        if only is not None and i not in only:
            continue
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def small_model(spark):
    records = spark.read.parquet(f"{tables_dir('sf0.001')}/lab_results.parquet")
    return M.fit_candidate(M.labelled(records), M.random_forest(trees=5, depth=5))


def test_a_micro_batch_rewrites_only_the_blocks_it_touches(spark, scratch_dir):
    folder, schema = f"{scratch_dir}/history", "job_id long, batch_id long, total_cases long, positive_cases long"

    def update(rows, batch_id):
        kpis.update_history(spark, spark.createDataFrame(rows, schema), folder, batch_id, block_batches=10)

    def stored():
        return {(r.job_id, r.batch_id): (r.total_cases, r.positive_cases, r.version) for r in kpis.stored_counts(spark, folder).collect()}

    update([(1, 3, 5, 1), (1, 9, 5, 2), (1, 10, 5, 3), (2, 3, 5, 4)], 0)
    for _ in range(2):  # the second time as a replay
        update([(1, 9, 8, 2), (1, 21, 1, 0)], 1)
        assert stored() == {(1, 3): (5, 1, 1), (1, 9): (8, 2, 1), (1, 10): (5, 3, 0), (2, 3): (5, 4, 0), (1, 21): (1, 0, 1)}
    for version in range(2, 6):
        update([(1, 9, 8 + version, 2)], version)
    assert stored()[1, 9] == (13, 2, 5) and stored()[1, 3] == (5, 1, 5) and stored()[1, 10] == (5, 3, 0)
    # Two versions of a block at most, however many micro-batches there were.
    assert spark.read.parquet(folder).where("job_id = 1 and block = 0").select("version").distinct().count() == 2
    deltas = {(r.job_id, r.batch_id): r.delta_total for r in kpis.current_kpis(spark, folder).collect()}
    assert deltas == {(1, 3): 5, (1, 9): 8, (1, 10): -8, (1, 21): -4, (2, 3): 5}
