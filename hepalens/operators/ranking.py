"""Area under the ROC curve as a rank-sum statistic, computed without a global sort.

AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N),
which counts a tied positive/negative pair as one half.  Rows are first
reduced to one row per distinct score.  The running count of negatives below
each score is split in two: range-partitioned score buckets are prefixed over
a table with one row per bucket (its size is the bucket count, so it is
broadcast), and scores are ordered only inside their own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hepalens.workspace import checkpointed


def rank_sum_auc(
    scored: DataFrame, score_col: str = "score", label_col: str = "label", buckets: int | None = None
) -> DataFrame:
    """One row: n_positive, n_negative and auc (null when either class is absent).

    ``buckets`` defaults to twice the session's parallelism: enough to keep
    every core busy, few enough that the per-bucket table stays tiny.
    """
    if buckets is None:
        buckets = 2 * scored.sparkSession.sparkContext.defaultParallelism
    rows = scored.filter(F.col(label_col).isin(0, 1))
    # Null scores are dropped after the aggregate, so an expensive score
    # expression is evaluated once per row; the per-score table is small and
    # is read again by the range partitioner's sampling, so a reliable
    # checkpoint computes it once.
    per_score = (
        rows.groupBy(F.col(score_col).alias("_s"))
        .agg(F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) == 0).alias("_neg"))
        .filter(F.col("_s").isNotNull())
    )
    per_score = checkpointed(per_score)
    # Range partitioning puts about the same number of distinct scores in each
    # bucket, in score order; the bucketed table is read twice, so it is fixed
    # by a checkpoint as well.
    bucketed = checkpointed(
        per_score.repartitionByRange(buckets, "_s").withColumn("_b", F.spark_partition_id())
    )
    bucket_neg = bucketed.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_start = bucket_neg.select("_b", F.coalesce(F.sum("_bneg").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_below_in", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    joined = within.join(F.broadcast(bucket_start), on="_b", how="inner")
    below = F.col("_before") + F.col("_below_in")
    totals = joined.agg(
        F.sum("_pos").cast("bigint").alias("n_positive"),
        F.sum("_neg").cast("bigint").alias("n_negative"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + F.col("_neg").cast("double") / 2.0)).alias("_u"),
    )
    denom = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    return totals.select(
        F.coalesce("n_positive", F.lit(0).cast("bigint")).alias("n_positive"),
        F.coalesce("n_negative", F.lit(0).cast("bigint")).alias("n_negative"),
        F.when(denom > 0, F.col("_u") / denom).alias("auc"),
    )


def threshold_sweep(
    scored: DataFrame, score_col: str = "score", label_col: str = "label", steps: int = 20
) -> DataFrame:
    """Confusion counts, precision and recall when "sick" means score above each threshold i / steps.

    Rows are reduced to one row per distinct score first; each distinct score
    then meets the ``steps + 1`` thresholds, and one grouped sum per threshold
    combines the counts map-side.  Ratios with a zero denominator are 0.
    """
    rows = scored.filter(F.col(label_col).isin(0, 1))
    per_score = (
        rows.groupBy(F.col(score_col).alias("_s"))
        .agg(F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) == 0).alias("_neg"))
        .filter(F.col("_s").isNotNull())
    )
    grid = per_score.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    threshold = F.col("_i").cast("double") / F.lit(float(steps))
    above = F.col("_s") > threshold
    counts = grid.groupBy("_i").agg(
        F.sum(F.when(above, F.col("_pos")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(above, F.col("_neg")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~above, F.col("_pos")).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(~above, F.col("_neg")).otherwise(0)).cast("bigint").alias("tn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double"))), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        (F.col("_i").cast("double") / F.lit(float(steps))).alias("threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def calibration_bins(scored: DataFrame, score_col: str = "score", label_col: str = "label", bins: int = 10) -> DataFrame:
    """Per probability bin [i / bins, (i + 1) / bins): rows, mean score and observed share of label 1.

    The top bin includes 1.0.  One grouped aggregate, combined map-side.
    """
    rows = scored.filter(F.col(label_col).isin(0, 1) & F.col(score_col).isNotNull())
    b = F.least(F.floor(F.col(score_col) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col(score_col)).alias("mean_score"),
        F.avg(F.col(label_col).cast("double")).alias("observed_share"),
    )
    return per_bin.select(
        "bin",
        (F.col("bin").cast("double") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1).cast("double") / F.lit(float(bins))).alias("upper"),
        "n_rows",
        "mean_score",
        "observed_share",
    )
