"""The monitoring dashboard's data: one refresh, the live union view and the cohort export."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens import spec, workspace
from hepalens.operators import cohorts, distributions, messages, predictions_log
from hepalens.functions.payloads import parse_record, payload_text, record_columns
from hepalens.operators.messages import recent_envelopes, recent_messages, with_positions
from hepalens.sinks.files import export_csv, read_csv, write_table
from hepalens.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "predictions"),
        read_table(spark, tables_dir, "cohort_views"),
        read_table(spark, tables_dir, "lab_messages"),
    )


def default_cohort(predictions: DataFrame, views: DataFrame, view_id: int = spec.DEFAULT_VIEW_ID) -> DataFrame:
    """Scored rows in the default view, without the view column."""
    rows = cohorts.filter_cohorts(predictions, cohorts.single_view(views, view_id))
    return rows.drop("view_id")


def parsed_recent(envelopes: DataFrame, n: int = spec.RECENT_MESSAGES) -> DataFrame:
    """The last ``n`` raw messages with their value decoded and parsed as every message is."""
    recent = with_positions(recent_envelopes(envelopes, n), keep_value=True)
    return recent.withColumn("_r", parse_record(payload_text("value"))).select(
        "position", "topic", "partition", "offset", "timestamp", *record_columns("_r")
    )


def live_union_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-cohort scored rows and the recent raw messages in one table of the scored shape."""
    predictions, views, envelopes = _inputs(spark, tables_dir)
    return cohorts.live_union(default_cohort(predictions, views), parsed_recent(envelopes))


def export_cohort_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default cohort as CSV with a header for download; return the rows read back."""
    predictions, views, _ = _inputs(spark, tables_dir)
    rows = default_cohort(predictions, views).select(*predictions.columns)
    path = workspace.fresh_dir(spark, tables_dir, "exports", "default_cohort")
    export_csv(rows, path)
    schema = T.StructType([predictions.schema[c] for c in predictions.columns])
    return read_csv(spark, path, schema)


def export_recent_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the recent raw messages as CSV with a header for download; return the rows read back."""
    recent = recent_messages(read_table(spark, tables_dir, "lab_messages"))
    path = workspace.fresh_dir(spark, tables_dir, "exports", "recent_messages")
    export_csv(recent, path)
    return read_csv(spark, path, recent.schema)


def base_datasets(predictions: DataFrame, views: DataFrame, envelopes: DataFrame) -> dict[str, DataFrame]:
    """Data sets the others are built from: the latest batches, their default cohort, the recent messages."""
    latest = predictions_log.latest_batches(predictions)
    return {
        "latest_batch": latest,
        "cohort_rows": default_cohort(latest, views),
        "recent_messages": parsed_recent(envelopes),
    }


def derived_datasets(
    base: dict[str, DataFrame], predictions: DataFrame, views: DataFrame, envelopes: DataFrame
) -> dict[str, DataFrame]:
    """Chart and KPI data sets, from the base data sets and the full tables."""
    cohort = base["cohort_rows"]
    return {
        "live_union": cohorts.live_union(cohort, base["recent_messages"]),
        "batch_kpis": cohorts.batch_kpis(predictions, views),
        "diagnosis_shares": distributions.diagnosis_shares(cohort),
        "diagnosis_funnel": distributions.diagnosis_funnel(cohort),
        "mean_profile": cohorts.mean_profile(base["latest_batch"], views),
        "box_summary": distributions.box_summary(cohort),
        "density_profile": distributions.density_profile(cohort),
        "indicator_series": predictions_log.indicator_series(cohort),
        "scatter_frames": predictions_log.scatter_frames(cohort),
        "group_means": distributions.group_means(cohort),
        "message_volume": messages.volume_by_partition(envelopes),
    }


def _write_all(spark: SparkSession, datasets: dict[str, DataFrame], root: str) -> dict[str, str]:
    paths = {name: f"{root}/{name}" for name in datasets}
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: write_table(datasets[name], paths[name]), list(datasets)))
    return paths


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store one dashboard refresh; return its manifest (data set, rows, location).

    Each refresh writes under a new folder so that a page can load a
    consistent snapshot while the next refresh is computed.  The base data
    sets are written first and the charts are built from the written copies,
    so the latest batch, its cohort and the recent messages are computed
    once; independent data sets are written concurrently.
    """
    predictions, views, envelopes = _inputs(spark, tables_dir)
    refresh_id = uuid.uuid4().hex[:12]
    root = workspace.output_dir(spark, tables_dir, "dashboard", refresh_id)
    paths = _write_all(spark, base_datasets(predictions, views, envelopes), root)
    base = {name: spark.read.parquet(path) for name, path in paths.items()}
    paths.update(_write_all(spark, derived_datasets(base, predictions, views, envelopes), root))
    counted = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(refresh_id).alias("refresh_id"), F.lit(name).alias("dataset"), "n_rows", F.lit(path).alias("path")
        )
        counted = one if counted is None else counted.unionByName(one)
    return counted
