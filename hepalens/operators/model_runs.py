"""Comparison of candidate classifiers across training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hepalens import spec
from hepalens.functions import formatting as Fmt

_RUN_KEY = ["run_id", "position"]


def distinct_candidates(runs: DataFrame) -> DataFrame:
    """One row per (run_id, position); rows sharing that pair are copies."""
    return runs.dropDuplicates(_RUN_KEY)


def overfit_verdict(runs: DataFrame, threshold: float = spec.OVERFIT_THRESHOLD) -> DataFrame:
    """Signed gap (train - test) and overfit = gap strictly above the threshold; null when unknown."""
    gap = F.col("train_accuracy") - F.col("test_accuracy")
    return distinct_candidates(runs).select(
        "run_id", "position", "model", gap.alias("gap"), (gap > F.lit(threshold)).alias("overfit")
    )


def best_candidates(runs: DataFrame) -> DataFrame:
    """Per run: the candidate with the highest test accuracy, ties to the lowest position.

    ``max_by`` over a (accuracy, -position) struct is a partial aggregate, so
    a run with many candidates never needs a window over all of them.
    """
    scored = distinct_candidates(runs).filter(F.col("test_accuracy").isNotNull())
    rank_key = F.struct(F.col("test_accuracy"), (-F.col("position")).alias("_p"))
    best = scored.groupBy("run_id").agg(
        F.max_by(F.struct("position", "model", "test_accuracy"), rank_key).alias("_b")
    )
    return best.select("run_id", "_b.position", "_b.model", "_b.test_accuracy")


def comparison_report(runs: DataFrame, threshold: float = spec.OVERFIT_THRESHOLD) -> DataFrame:
    """Per candidate: accuracies and gap as 4-decimal text, verdict and whether it won its run."""
    candidates = distinct_candidates(runs)
    gap = F.col("train_accuracy") - F.col("test_accuracy")
    winners = best_candidates(runs).select(
        F.col("run_id").alias("_run"), F.col("position").alias("_pos"), F.lit(True).alias("_win")
    )
    joined = candidates.join(
        winners,
        on=[candidates["run_id"] == winners["_run"], candidates["position"] == winners["_pos"]],
        how="left",
    )
    verdict = F.when(gap > F.lit(threshold), F.lit("overfit")).when(gap <= F.lit(threshold), F.lit("ok"))
    return joined.select(
        "run_id",
        "position",
        "model",
        Fmt.fixed_half_even(F.col("train_accuracy"), 4).alias("train_text"),
        Fmt.fixed_half_even(F.col("test_accuracy"), 4).alias("test_text"),
        Fmt.fixed_half_even(gap, 4).alias("gap_text"),
        verdict.alias("verdict"),
        F.coalesce(F.col("_win"), F.lit(False)).alias("is_winner"),
    )


def rank_candidates(results: DataFrame) -> DataFrame:
    """Flag the one best candidate of a single comparison (highest test accuracy, lowest position)."""
    order = Window.orderBy(F.desc("test_accuracy"), F.asc("position"))
    return results.withColumn("is_best", F.row_number().over(order) == 1)
