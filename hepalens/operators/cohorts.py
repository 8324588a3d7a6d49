"""Saved dashboard cohorts applied to scored rows: membership, KPIs, deltas, profiles.

A cohort view holds an inclusive age range, a gender set and a diagnosis
set.  Views are exploded into (view, gender, diagnosis) combinations and
equi-joined on the scored rows' gender and diagnosis with the age range as
an extra condition.  The view table is small and counted before it is
broadcast (``join_small``), so the scored table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hepalens import spec
from hepalens.functions import formatting as Fmt
from hepalens.functions import labels as L
from hepalens.operators.joins import join_small


def view_combinations(views: DataFrame) -> DataFrame:
    """One row per (view, gender, diagnosis) a view admits; repeated list entries count once."""
    return views.select(
        F.col("view_id").alias("_view_id"),
        F.col("age_min").alias("_age_min"),
        F.col("age_max").alias("_age_max"),
        F.explode(F.array_distinct("genders")).alias("_gender"),
        F.col("diagnoses"),
    ).select(
        "_view_id", "_age_min", "_age_max", "_gender", F.explode(F.array_distinct("diagnoses")).alias("_diagnosis")
    )


def _age_condition(scored: DataFrame, combos: DataFrame):
    return (scored["Age"] >= combos["_age_min"]) & (scored["Age"] <= combos["_age_max"])


def filter_cohorts(scored: DataFrame, views: DataFrame) -> DataFrame:
    """One row per matching (view, scored row): view_id and the scored columns.

    Comparisons are exact; a null in any compared value matches nothing, as
    do an empty list and an inverted range.
    """
    combos = view_combinations(views)
    joined = join_small(
        scored,
        combos,
        keys=[("Gender", "_gender"), ("diagnosis", "_diagnosis")],
        how="inner",
        condition=_age_condition(scored, combos),
    )
    return joined.select(F.col("_view_id").alias("view_id"), *[scored[c] for c in scored.columns])


def cohort_kpis(scored: DataFrame, views: DataFrame) -> DataFrame:
    """Per view: matching rows, sick rows and the sick rate in percent (0 for an empty cohort)."""
    counts = (
        filter_cohorts(scored, views)
        .groupBy("view_id")
        .agg(F.count(F.lit(1)).alias("_total"), F.count_if(L.is_sick("diagnosis")).alias("_positive"))
    )
    joined = views.select("view_id").join(counts, on="view_id", how="left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    positive = F.coalesce(F.col("_positive"), F.lit(0)).cast("bigint")
    return joined.select(
        "view_id",
        total.alias("total_cases"),
        positive.alias("positive_cases"),
        positive_rate(positive, total).alias("positive_rate"),
    )


def positive_rate(positive, total):
    """100 * positive / total as a double; 0 when total is 0."""
    return F.coalesce(
        F.try_divide(F.lit(100.0) * positive.cast("double"), F.when(total != 0, total.cast("double"))),
        F.lit(0.0),
    )


def single_view(views: DataFrame, view_id: int) -> DataFrame:
    return views.filter(F.col("view_id") == F.lit(view_id))


def batch_kpis(scored: DataFrame, views: DataFrame, view_id: int = spec.DEFAULT_VIEW_ID) -> DataFrame:
    """Per (job_id, batch_id) present: the view's total and sick cases and rate, with changes.

    Every batch appears, even when none of its rows match.  The scored table is
    scanned once: a left join against the view's broadcast combinations marks
    matching rows, and one grouped aggregate counts them.  Deltas subtract the
    same job's next lower batch present (0 for its first batch); the window
    runs over the per-batch table, not the rows.
    """
    combos = view_combinations(single_view(views, view_id))
    marked = join_small(
        scored,
        combos,
        keys=[("Gender", "_gender"), ("diagnosis", "_diagnosis")],
        how="left",
        condition=_age_condition(scored, combos),
    )
    match = F.col("_view_id").isNotNull()
    per_batch = marked.groupBy("job_id", "batch_id").agg(
        F.count_if(match).alias("total_cases"),
        F.count_if(match & L.is_sick("diagnosis")).alias("positive_cases"),
    )
    return with_deltas(per_batch)


def daily_kpis(
    scored: DataFrame, views: DataFrame, view_id: int = spec.DEFAULT_VIEW_ID, time_col: str = "written_at"
) -> DataFrame:
    """Per (job_id, day of ``time_col``) present: the view's total and sick cases and sick rate.

    One scan of the scored table, as in ``batch_kpis``; every day with rows
    appears, even when none of them match the view.
    """
    combos = view_combinations(single_view(views, view_id))
    marked = join_small(
        scored,
        combos,
        keys=[("Gender", "_gender"), ("diagnosis", "_diagnosis")],
        how="left",
        condition=_age_condition(scored, combos),
    )
    match = F.col("_view_id").isNotNull()
    per_day = marked.groupBy("job_id", F.to_date(F.col(time_col)).alias("day")).agg(
        F.count_if(match).alias("total_cases"),
        F.count_if(match & L.is_sick("diagnosis")).alias("positive_cases"),
    )
    return per_day.withColumn("positive_rate", positive_rate(F.col("positive_cases"), F.col("total_cases")))


def with_deltas(per_batch: DataFrame) -> DataFrame:
    """Add the positive rate and the changes since the job's previous batch."""
    kpis = per_batch.withColumn("positive_rate", positive_rate(F.col("positive_cases"), F.col("total_cases")))
    previous = Window.partitionBy("job_id").orderBy("batch_id")
    return kpis.select(
        "job_id",
        "batch_id",
        F.col("total_cases").cast("bigint").alias("total_cases"),
        F.col("positive_cases").cast("bigint").alias("positive_cases"),
        "positive_rate",
        (F.col("total_cases") - F.lag("total_cases", 1, 0).over(previous)).cast("bigint").alias("delta_total"),
        (F.col("positive_cases") - F.lag("positive_cases", 1, 0).over(previous))
        .cast("bigint")
        .alias("delta_positives"),
        (F.col("positive_rate") - F.lag("positive_rate", 1, 0.0).over(previous)).alias("delta_rate"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """KPI text as the dashboard shows it: 2-decimal percentages and signed changes."""
    return kpis.select(
        "job_id",
        "batch_id",
        F.col("total_cases").cast("string").alias("total_label"),
        F.concat(Fmt.fixed_half_up(F.col("positive_rate"), 2), F.lit("%")).alias("rate_label"),
        Fmt.signed_integer(F.col("delta_total")).alias("delta_total_label"),
        F.concat(Fmt.signed_half_up(F.col("delta_rate"), 2), F.lit(" pts")).alias("delta_rate_label"),
    )


def mean_profile(
    scored: DataFrame, views: DataFrame, indicators: list[str] = spec.PROFILE_INDICATORS
) -> DataFrame:
    """Per view and indicator: the mean over the cohort (null for an empty cohort)."""
    means = (
        filter_cohorts(scored, views)
        .groupBy("view_id")
        .agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in indicators])
    )
    wide = views.select("view_id").join(means, on="view_id", how="left")
    flat = []
    for c in indicators:
        flat += [F.lit(c), F.col(f"m_{c}")]
    return wide.select("view_id", F.stack(F.lit(len(indicators)), *flat).alias("indicator", "mean"))


def unscored_like(raw_records: DataFrame) -> DataFrame:
    """Raw parsed records in the scored shape: no Result, prediction or diagnosis."""
    return raw_records.select(
        *spec.INPUT_FIELDS,
        F.lit(None).cast("int").alias("Result"),
        F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("string").alias("diagnosis"),
    )


def live_union(cohort_rows: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Bag union of cohort scored rows ('scored') and raw records ('raw'), duplicates kept."""
    scored_part = cohort_rows.select(F.lit("scored").alias("source"), *spec.SCORED_COLUMNS)
    raw_part = unscored_like(raw_records).select(F.lit("raw").alias("source"), *spec.SCORED_COLUMNS)
    return scored_part.unionByName(raw_part)
