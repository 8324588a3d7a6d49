"""Model-quality metrics over scored rows with known labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hepalens import spec
from hepalens.functions import labels as L


def accuracy_per_job(log: DataFrame) -> DataFrame:
    """Per job: rows, labelled rows (Result 1 or 2) and the share predicted correctly."""
    label = L.training_label("Result")
    return log.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(label).alias("n_labelled"),
        F.avg(F.when(label.isNotNull(), (F.col("prediction") == label).cast("double"))).alias("accuracy"),
    )


def confusion_counts(log: DataFrame) -> DataFrame:
    """One row of tp, fp, fn and tn (sick is positive) over rows with Result 1 or 2."""
    label = L.training_label("Result")
    predicted = F.col("prediction") == F.lit(1.0)
    actual = label == F.lit(1.0)
    labelled = log.filter(label.isNotNull())
    return labelled.agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~F.coalesce(predicted, F.lit(False))).alias("fn"),
        F.count_if(~actual & ~F.coalesce(predicted, F.lit(False))).alias("tn"),
    )


def confusion_matrix(log: DataFrame) -> DataFrame:
    """Exactly four rows (actual, predicted, n_rows), empty cells as 0."""
    counts = confusion_counts(log)
    return counts.select(
        F.stack(
            F.lit(4),
            F.lit(0), F.lit(0), F.col("tn"),
            F.lit(0), F.lit(1), F.col("fp"),
            F.lit(1), F.lit(0), F.col("fn"),
            F.lit(1), F.lit(1), F.col("tp"),
        ).alias("actual", "predicted", "n_rows")
    )


def subgroup_errors(log: DataFrame, years: int = 10) -> DataFrame:
    """Missed sick rows and false alarms by gender and age band, at four levels from all rows to each subgroup.

    Only rows with Result 1 or 2 count.  A null gender is a group of its own at
    the levels that use gender; elsewhere null means that the level has none, as
    ``level`` says.  The rows are counted once per subgroup, and the totals add up
    those few counts.
    """
    label = L.training_label("Result")
    flagged = F.coalesce(F.col("prediction") == F.lit(1.0), F.lit(False))
    age_from = (F.floor(F.col("Age") / F.lit(years)) * years).cast("int").alias("age_from")
    counts = ["n_sick", "n_missed", "n_healthy", "n_false_alarms"]
    finest = log.filter(label.isNotNull()).groupBy("Gender", age_from).agg(
        F.count_if(label == 1).alias("n_sick"),
        F.count_if((label == 1) & ~flagged).alias("n_missed"),
        F.count_if(label == 0).alias("n_healthy"),
        F.count_if((label == 0) & flagged).alias("n_false_alarms"),
    )
    totals = finest.cube("Gender", "age_from").agg(F.grouping_id().alias("_id"), *[F.sum(c).alias(c) for c in counts])
    # Without any rows, the total over all of them would still be one row.
    totals = totals.filter(F.col("n_sick").isNotNull())
    level = F.element_at(F.array(*map(F.lit, ["gender and age", "gender", "age", "all"])), (F.col("_id") + 1).cast("int"))
    miss_rate = F.try_divide(F.col("n_missed"), F.col("n_sick")).alias("miss_rate")
    alarm_rate = F.try_divide(F.col("n_false_alarms"), F.col("n_healthy")).alias("false_alarm_rate")
    return totals.select(
        level.alias("level"), "Gender", "age_from", "n_sick", "n_missed", miss_rate, "n_healthy", "n_false_alarms", alarm_rate
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double"))), F.lit(0.0))


def precision_recall_f1(log: DataFrame) -> DataFrame:
    """Counts, accuracy, precision, recall and F1 for the sick class; 0 for a zero denominator."""
    c = confusion_counts(log)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    with_pr = c.select(
        "tp",
        "fp",
        "fn",
        "tn",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    return with_pr.withColumn("f1", _ratio(F.lit(2.0) * p * r, p + r))


def scoring_drift(log: DataFrame, records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per scoring job and measure: the job's value, the training records' value and the difference.

    Measures are the mean of each lab column (null and NaN skipped) and the
    sick share: predicted sick rows among a job's rows against Result 1 among
    training records with Result 1 or 2.  Both sides are reduced to small
    aggregates first, so the final join is between two small tables.
    """
    columns = columns or spec.LAB_COLUMNS

    def present(c: str):
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)

    flat_job = []
    for c in columns:
        flat_job += [F.lit(c), F.col(f"m_{c}")]
    flat_job += [F.lit("sick_share"), F.col("m_sick")]
    per_job = log.groupBy("job_id").agg(
        *[F.avg(present(c)).alias(f"m_{c}") for c in columns],
        F.avg((F.col("prediction") == F.lit(1.0)).cast("double")).alias("m_sick"),
    ).select("job_id", F.stack(F.lit(len(columns) + 1), *flat_job).alias("measure", "job_value"))

    label = L.training_label("Result")
    training = records.agg(
        *[F.avg(present(c)).alias(f"m_{c}") for c in columns],
        F.avg(label).alias("m_sick"),
    )
    flat_train = []
    for c in columns:
        flat_train += [F.lit(c), F.col(f"m_{c}")]
    flat_train += [F.lit("sick_share"), F.col("m_sick")]
    baseline = training.select(F.stack(F.lit(len(columns) + 1), *flat_train).alias("measure", "training_value"))
    # The baseline has one row per measure, a bound fixed by the column list.
    joined = per_job.join(F.broadcast(baseline), on="measure", how="inner")
    difference = (F.col("job_value") - F.col("training_value")).alias("difference")
    return joined.select("job_id", "measure", "job_value", "training_value", difference)
