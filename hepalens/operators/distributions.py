"""Distribution summaries behind the dashboard charts.

Rows are first reduced to small tables (a value histogram, per-value
weights, per-group counts); quantiles, whiskers and densities are computed
from those.  Where one statistic feeds a second pass (the kernel bandwidth),
it enters as a scalar subquery, evaluated once and inlined as a constant,
so the pass needs no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hepalens import spec
from hepalens.functions import labels as L


def _value(c: str) -> Column:
    return F.col(c).cast("double")


def value_histogram(df: DataFrame, columns: list[str], name_col: str = "indicator") -> DataFrame:
    """(column name, value, count) over the non-null values of ``columns``, one scan.

    Values are taken as doubles; the aggregate combines map-side, so the
    shuffle carries one row per distinct value per partition.
    """
    flat = []
    for c in columns:
        flat += [F.lit(c), _value(c)]
    long = df.select(F.stack(F.lit(len(columns)), *flat).alias(name_col, "_v"))
    return long.filter(F.col("_v").isNotNull()).groupBy(name_col, "_v").agg(F.count(F.lit(1)).alias("_cnt"))


def quantiles_from_histogram(hist: DataFrame, probs: dict[str, float], name_col: str = "indicator") -> DataFrame:
    """Type-7 quantiles per column from a value histogram.

    Position h = p * (n - 1) counts from 0; the result is the value at rank
    floor(h) plus the fraction of the step to the next rank.  Each histogram
    row knows how many values sort before it, so the value at rank r is the
    largest value with fewer than r + 1 values before it.
    """
    by_col = Window.partitionBy(name_col)
    before = by_col.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_n", F.sum("_cnt").over(by_col)).withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0))
    )
    aggs = [F.first("_n").alias("n_values")]
    for name, p in probs.items():
        h = F.lit(p) * (F.col("_n") - 1).cast("double")
        r = F.floor(h)
        r_next = F.least(r + 1, F.col("_n") - 1)
        lo = F.max(F.when(F.col("_before") <= r, F.col("_v")))
        hi = F.max(F.when(F.col("_before") <= r_next, F.col("_v")))
        frac = F.first(h - r)
        aggs.append((lo + frac * (hi - lo)).alias(name))
    return ranked.groupBy(name_col).agg(*aggs)


def box_summary(scored: DataFrame, indicators: list[str] = spec.BOX_INDICATORS) -> DataFrame:
    """Per indicator: count, type-7 quartiles, Tukey whiskers and the outlier count.

    One scan builds a (indicator, value, count) histogram; quartiles, fences,
    whiskers and outliers are computed from it.  Memory follows the number of
    distinct values, not rows; ``box_summary_approx`` covers columns whose
    distinct values are unbounded.  Values beyond the fences are exactly those
    beyond the whiskers.
    """
    hist = value_histogram(scored, indicators)
    quarts = quantiles_from_histogram(hist, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = quarts.withColumn("_lo", F.col("q1") - F.lit(1.5) * iqr).withColumn("_hi", F.col("q3") + F.lit(1.5) * iqr)
    v = F.col("_v")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    joined = hist.join(fences, on="indicator", how="inner")
    return joined.groupBy("indicator").agg(
        F.first("n_values").cast("bigint").alias("n_values"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_cnt"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def box_summary_approx(
    scored: DataFrame, indicators: list[str] = spec.BOX_INDICATORS, accuracy: int = 10_000
) -> DataFrame:
    """Per indicator: exact count and approximate quartiles (rank error at most n / accuracy).

    Each quartile is a value present in the column; the sketches merge
    map-side, so memory stays bounded for any number of rows or values.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = scored.agg(
        *[F.count(_value(c)).alias(f"n_{c}") for c in indicators],
        *[F.percentile_approx(_value(c), probs, accuracy).alias(f"q_{c}") for c in indicators],
    )
    flat = []
    for c in indicators:
        flat += [F.lit(c), F.col(f"n_{c}"), F.col(f"q_{c}")[0], F.col(f"q_{c}")[1], F.col(f"q_{c}")[2]]
    return stats.select(
        F.stack(F.lit(len(indicators)), *flat).alias("indicator", "n_values", "q1", "median", "q3")
    )


def density_profile(scored: DataFrame, column: str = "Total_Bilirubin", points: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max (Silverman bandwidth).

    Values are first reduced to (distinct value, count); each distinct value
    then contributes to every grid point with its count as weight, and a
    grouped sum per point combines the contributions map-side.
    """
    v = _value(column)
    stats = scored.agg(
        F.count(v).alias("n"),
        F.stddev_samp(v).alias("sd"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    spread = F.when(iqr == 0, F.col("sd")).otherwise(F.least(F.col("sd"), iqr / F.lit(1.34)))
    bandwidth = F.lit(0.9) * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = stats.select(
        F.col("n").cast("double").alias("n"), bandwidth.alias("h"), F.col("lo"), F.col("hi")
    )
    n = params.select("n").scalar()
    h = params.select("h").scalar()
    lo = params.select("lo").scalar()
    hi = params.select("hi").scalar()
    step = (hi - lo) / F.lit(float(points - 1))

    weights = scored.filter(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    grid = weights.select("_v", "_w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = lo + F.col("point").cast("double") * step
    z = F.try_divide(x - F.col("_v"), h)
    kernel = F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    sums = grid.groupBy("point").agg(F.sum(F.col("_w") * kernel).alias("_s"))
    defined = (hi > lo) & (h > 0)
    return sums.select(
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        F.when(defined, F.try_divide(F.col("_s"), n * h)).alias("density"),
    )


def group_means(scored: DataFrame, by: str = "Gender") -> DataFrame:
    """Per exact non-null spelling of ``by``: rows, mean bilirubin and mean ALT."""
    return (
        scored.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(_value("Total_Bilirubin")).alias("mean_total_bilirubin"),
            F.avg(_value("Sgpt")).alias("mean_sgpt"),
        )
    )


def diagnosis_counts(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("diagnosis").isNotNull()).groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n_rows"))


def diagnosis_shares(scored: DataFrame) -> DataFrame:
    """Per non-null diagnosis: rows and share of all rows with a diagnosis."""
    counts = diagnosis_counts(scored)
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.select("diagnosis", "n_rows", (F.col("n_rows") / total).alias("share"))


def diagnosis_funnel(scored: DataFrame) -> DataFrame:
    """Diagnoses ranked by row count, ties by code-point order of the text."""
    counts = diagnosis_counts(scored)
    rank = Window.orderBy(F.desc("n_rows"), F.asc("diagnosis"))
    return counts.select(F.row_number().over(rank).cast("int").alias("rank"), "diagnosis", "n_rows")


def positive_cases(scored: DataFrame) -> DataFrame:
    """Rows whose diagnosis is exactly the sick text."""
    return scored.filter(L.is_sick("diagnosis"))
