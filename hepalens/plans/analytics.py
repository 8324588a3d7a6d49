"""Dashboard and audit jobs over the stored predictions log and saved cohort views.

Each job takes the session and a dataset folder holding ``predictions`` and,
where cohorts are involved, ``cohort_views``, and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hepalens import spec
from hepalens.operators import cohorts, distributions, metrics, predictions_log
from hepalens.sources.tables import read_table


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohort_views")


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of bilirubin, ALT and AST (box plots)."""
    return distributions.box_summary(_predictions(spark, tables_dir))


def box_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of bilirubin, ALT and AST for histories too large for exact ones."""
    return distributions.box_summary_approx(_predictions(spark, tables_dir))


def density_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of total bilirubin on a 50-point grid (violin chart)."""
    return distributions.density_profile(_predictions(spark, tables_dir))


def indicator_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four lab indicators per row of each job's latest batch, by arrival position."""
    return predictions_log.indicator_series(_predictions(spark, tables_dir))


def scatter_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bilirubin against ALT with age, gender and a clock-time frame (animated scatter)."""
    return predictions_log.scatter_frames(_predictions(spark, tables_dir))


def filter_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows matching each saved cohort view."""
    return cohorts.filter_cohorts(_predictions(spark, tables_dir), _views(spark, tables_dir))


def positive_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows diagnosed sick."""
    return distributions.positive_cases(_predictions(spark, tables_dir))


def cohort_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, sick and sick-rate per saved cohort over all stored predictions."""
    return cohorts.cohort_kpis(_predictions(spark, tables_dir), _views(spark, tables_dir))


def kpi_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-cohort KPIs per micro-batch and their change since the job's previous batch."""
    return cohorts.batch_kpis(_predictions(spark, tables_dir), _views(spark, tables_dir))


def cohort_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-cohort cases and sick rate per job and day, the KPI followed over time."""
    return cohorts.daily_kpis(_predictions(spark, tables_dir), _views(spark, tables_dir))


def dashboard_kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch KPIs and deltas as dashboard text."""
    return cohorts.kpi_labels(kpi_deltas(spark, tables_dir))


def diagnosis_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per diagnosis (donut chart)."""
    return distributions.diagnosis_shares(_predictions(spark, tables_dir))


def diagnosis_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnoses ranked by count (funnel chart)."""
    return distributions.diagnosis_funnel(_predictions(spark, tables_dir))


def mean_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of four key lab values per saved cohort (radar chart)."""
    return cohorts.mean_profile(_predictions(spark, tables_dir), _views(spark, tables_dir))


def group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bilirubin and ALT per exact gender spelling (treemap)."""
    return distributions.group_means(_predictions(spark, tables_dir))


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole most recent micro-batch of each scoring job."""
    return predictions_log.latest_batches(_predictions(spark, tables_dir))


def arrival_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each micro-batch numbered by write time (x axis of the series charts)."""
    log = _predictions(spark, tables_dir).select("job_id", "batch_id", "written_at", "Age")
    return predictions_log.arrival_positions(log)


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert line per scored row with a severity colour."""
    return predictions_log.alert_feed(_predictions(spark, tables_dir))


def relabel_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis text re-derived from the prediction, 1 being sick."""
    return predictions_log.relabel_diagnosis(_predictions(spark, tables_dir))


def diagnosis_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, how many stored diagnoses contradict their prediction."""
    return predictions_log.diagnosis_consistency(_predictions(spark, tables_dir))


def replayed_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches that were appended to the log more than once."""
    return predictions_log.replayed_batches(_predictions(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of stored predictions against supplied labels, per scoring job."""
    return metrics.accuracy_per_job(_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions counted by actual and predicted class (four cells)."""
    return metrics.confusion_matrix(_predictions(spark, tables_dir))


def subgroup_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed sick patients and false alarms by gender and age decade, to find patients the model serves worse."""
    return metrics.subgroup_errors(read_table(spark, tables_dir, "predictions"))


def scoring_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring job: lab means and sick share against the training records, to spot drift."""
    return metrics.scoring_drift(_predictions(spark, tables_dir), read_table(spark, tables_dir, "lab_results"))


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of stored predictions for the sick class."""
    return metrics.precision_recall_f1(_predictions(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what each job returns, over tables
# registered under their own names.  Tests compare the jobs with them.

_BOX_VALUES = """
    SELECT 'Total_Bilirubin' AS indicator, CAST(Total_Bilirubin AS DOUBLE) AS x FROM predictions
    UNION ALL SELECT 'Sgpt', CAST(Sgpt AS DOUBLE) FROM predictions
    UNION ALL SELECT 'Sgot', CAST(Sgot AS DOUBLE) FROM predictions
"""

BOX_SUMMARY_SQL = f"""
WITH v AS ({_BOX_VALUES}),
q AS (
  SELECT indicator, count(x) AS n_values, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v WHERE x IS NOT NULL GROUP BY indicator
),
w AS (
  SELECT q.indicator,
         min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q JOIN v ON v.indicator = q.indicator WHERE x IS NOT NULL GROUP BY q.indicator
)
SELECT q.indicator, CAST(n_values AS BIGINT) AS n_values, q1, median, q3, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM v WHERE v.indicator = q.indicator
             AND (x < lower_whisker OR x > upper_whisker)) AS BIGINT) AS n_outliers
FROM q JOIN w ON w.indicator = q.indicator
"""

DENSITY_PROFILE_SQL = """
WITH v AS (SELECT CAST(Total_Bilirubin AS DOUBLE) AS x FROM predictions WHERE Total_Bilirubin IS NOT NULL),
s AS (
  SELECT count(*) AS n, stddev_samp(x) AS sd, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
         min(x) AS lo, max(x) AS hi FROM v
),
p AS (
  SELECT n, lo, hi,
         0.9 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END) * pow(n, -0.2) AS h FROM s
),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 49 AS gx, n, h, lo, hi
      FROM p, range(0, 50) t(i))
SELECT point, gx AS x,
       CASE WHEN hi > lo AND h > 0
            THEN sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2) / sqrt(2 * pi())) / (n * h) END AS density
FROM g, v GROUP BY point, gx, n, h, lo, hi
"""

SCATTER_FRAMES_SQL = """
SELECT CAST(Total_Bilirubin AS DOUBLE) AS x, Sgpt AS y, Age, Gender, diagnosis,
       strftime(written_at, '%H:%M:%S') AS frame
FROM predictions
"""

_MATCHES = """
  SELECT v.view_id, p.* FROM predictions p JOIN cohort_views v
    ON p.Age >= v.age_min AND p.Age <= v.age_max
   AND list_contains(v.genders, p.Gender) AND list_contains(v.diagnoses, p.diagnosis)
"""

FILTER_COHORT_SQL = _MATCHES

POSITIVE_CASES_SQL = "SELECT * FROM predictions WHERE diagnosis = 'Malade du foie'"

COHORT_KPIS_SQL = f"""
WITH m AS ({_MATCHES}),
c AS (SELECT view_id, count(*) AS t, count(*) FILTER (WHERE diagnosis = 'Malade du foie') AS p
      FROM m GROUP BY view_id)
SELECT v.view_id, CAST(coalesce(t, 0) AS BIGINT) AS total_cases, CAST(coalesce(p, 0) AS BIGINT) AS positive_cases,
       CASE WHEN coalesce(t, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(p AS DOUBLE) / CAST(t AS DOUBLE) END AS positive_rate
FROM cohort_views v LEFT JOIN c ON c.view_id = v.view_id
"""

KPI_DELTAS_SQL = f"""
WITH m AS (SELECT * FROM ({_MATCHES}) WHERE view_id = 1),
b AS (SELECT DISTINCT job_id, batch_id FROM predictions),
c AS (SELECT job_id, batch_id, count(*) AS t, count(*) FILTER (WHERE diagnosis = 'Malade du foie') AS p
      FROM m GROUP BY job_id, batch_id),
k AS (
  SELECT b.job_id, b.batch_id, CAST(coalesce(t, 0) AS BIGINT) AS total_cases,
         CAST(coalesce(p, 0) AS BIGINT) AS positive_cases,
         CASE WHEN coalesce(t, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(p AS DOUBLE) / CAST(t AS DOUBLE) END AS positive_rate
  FROM b LEFT JOIN c ON c.job_id = b.job_id AND c.batch_id = b.batch_id
)
SELECT job_id, batch_id, total_cases, positive_cases, positive_rate,
       CAST(total_cases - coalesce(lag(total_cases) OVER w, 0) AS BIGINT) AS delta_total,
       CAST(positive_cases - coalesce(lag(positive_cases) OVER w, 0) AS BIGINT) AS delta_positives,
       positive_rate - coalesce(lag(positive_rate) OVER w, 0.0) AS delta_rate
FROM k WINDOW w AS (PARTITION BY job_id ORDER BY batch_id)
"""

DIAGNOSIS_SHARES_SQL = """
SELECT diagnosis, CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM predictions WHERE diagnosis IS NOT NULL GROUP BY diagnosis
"""

DIAGNOSIS_FUNNEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, diagnosis) AS INTEGER) AS rank,
       diagnosis, CAST(count(*) AS BIGINT) AS n_rows
FROM predictions WHERE diagnosis IS NOT NULL GROUP BY diagnosis
"""

MEAN_PROFILE_SQL = f"""
WITH m AS ({_MATCHES}),
a AS (SELECT view_id, avg(CAST(Total_Bilirubin AS DOUBLE)) AS tb, avg(CAST(Sgpt AS DOUBLE)) AS sgpt,
             avg(CAST(Sgot AS DOUBLE)) AS sgot, avg(CAST(Albumin AS DOUBLE)) AS alb FROM m GROUP BY view_id),
w AS (SELECT v.view_id, tb, sgpt, sgot, alb FROM cohort_views v LEFT JOIN a ON a.view_id = v.view_id)
SELECT view_id, 'Total_Bilirubin' AS indicator, tb AS mean FROM w
UNION ALL SELECT view_id, 'Sgpt', sgpt FROM w
UNION ALL SELECT view_id, 'Sgot', sgot FROM w
UNION ALL SELECT view_id, 'Albumin', alb FROM w
"""

GROUP_MEANS_SQL = """
SELECT Gender, CAST(count(*) AS BIGINT) AS n_rows, avg(CAST(Total_Bilirubin AS DOUBLE)) AS mean_total_bilirubin,
       avg(CAST(Sgpt AS DOUBLE)) AS mean_sgpt
FROM predictions WHERE Gender IS NOT NULL GROUP BY Gender
"""

LATEST_BATCH_SQL = """
SELECT p.* FROM predictions p
JOIN (SELECT job_id, max(batch_id) AS batch_id FROM predictions GROUP BY job_id) l
  ON l.job_id = p.job_id AND l.batch_id = p.batch_id
"""

ALERT_FEED_SQL = """
SELECT job_id, batch_id, Age, Gender, prediction, diagnosis,
       CASE WHEN prediction = 1.0 THEN 'red' ELSE 'green' END AS severity
FROM predictions
"""

RELABEL_DIAGNOSIS_SQL = """
SELECT job_id, batch_id, prediction,
       CASE WHEN prediction = 1.0 THEN 'Malade du foie' ELSE 'Non malade du foie' END AS diagnosis
FROM predictions
"""

DIAGNOSIS_CONSISTENCY_CHECK_SQL = """
WITH c AS (
  SELECT job_id, coalesce((diagnosis = 'Malade du foie' AND prediction = 1.0)
                          OR (diagnosis = 'Non malade du foie' AND NOT (prediction = 1.0)), false) AS ok
  FROM predictions
)
SELECT job_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_mismatched,
       count(*) FILTER (WHERE NOT ok) / count(*) AS mismatch_share
FROM c GROUP BY job_id
"""

_DISTINCT_ROWS = "SELECT *, count(*) AS n FROM predictions GROUP BY ALL"

REPLAYED_BATCH_AUDIT_SQL = f"""
WITH d AS ({_DISTINCT_ROWS})
SELECT job_id, batch_id, CAST(sum(n) AS BIGINT) AS stored_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS write_count
FROM d GROUP BY job_id, batch_id HAVING max(n) > 1
"""

PREDICTION_ACCURACY_SQL = """
WITH l AS (SELECT *, CASE Result WHEN 1 THEN 1 WHEN 2 THEN 0 END AS label FROM predictions)
SELECT job_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(label) AS BIGINT) AS n_labelled,
       avg(CASE WHEN label IS NOT NULL THEN CAST(prediction = label AS DOUBLE) END) AS accuracy
FROM l GROUP BY job_id
"""

_CONFUSION = """
  SELECT CASE Result WHEN 1 THEN 1 ELSE 0 END AS actual,
         CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END AS predicted
  FROM predictions WHERE Result IN (1, 2)
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_CONFUSION}),
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p))
SELECT cells.actual, cells.predicted,
       CAST((SELECT count(*) FROM c WHERE c.actual = cells.actual AND c.predicted = cells.predicted) AS BIGINT)
         AS n_rows
FROM cells
"""

PRECISION_RECALL_F1_SQL = f"""
WITH c AS ({_CONFUSION}),
k AS (
  SELECT CAST(count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS BIGINT) AS tn
  FROM c
),
r AS (
  SELECT *, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM k
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

DASHBOARD_KPI_LABELS_SQL = f"""
WITH k AS ({KPI_DELTAS_SQL}),
f AS (
  -- each rate as the exact fraction num / den
  SELECT *, CASE WHEN total_cases = 0 THEN 0 ELSE 100 * positive_cases END AS num,
         CASE WHEN total_cases = 0 THEN 1 ELSE total_cases END AS den
  FROM k
),
d AS (
  SELECT *, coalesce(lag(num) OVER w, 0) AS pnum, coalesce(lag(den) OVER w, 1) AS pden
  FROM f WINDOW w AS (PARTITION BY job_id ORDER BY batch_id)
),
r AS (
  -- half-up rounding to hundredths with integer arithmetic
  SELECT *, (200 * num + den) // (2 * den) AS rate_c,
         num * pden - pnum * den AS dnum, den * pden AS dden
  FROM d
)
SELECT job_id, batch_id, CAST(total_cases AS VARCHAR) AS total_label,
       printf('%d.%02d', rate_c // 100, rate_c % 100) || '%' AS rate_label,
       CASE WHEN delta_total < 0 THEN '-' ELSE '+' END || CAST(abs(delta_total) AS VARCHAR) AS delta_total_label,
       CASE WHEN dnum < 0 THEN '-' ELSE '+' END
         || printf('%d.%02d', ((200 * abs(dnum) + dden) // (2 * dden)) // 100,
                   ((200 * abs(dnum) + dden) // (2 * dden)) % 100) || ' pts' AS delta_rate_label
FROM r
"""

EXPORT_COHORT_CSV_SQL = f"SELECT * EXCLUDE (view_id) FROM ({_MATCHES}) WHERE view_id = 1"

_DRIFT_COLUMNS = spec.LAB_COLUMNS


def _drift_sql() -> str:
    present = "CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    job = "\nUNION ALL\n".join(
        f"SELECT job_id, '{c}' AS measure, avg({present.format(c=c)}) AS job_value FROM predictions GROUP BY job_id"
        for c in _DRIFT_COLUMNS
    )
    job += ("\nUNION ALL\nSELECT job_id, 'sick_share', avg(CASE WHEN prediction = 1.0 THEN 1.0 ELSE 0.0 END) "
            "FROM predictions GROUP BY job_id")
    train = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS measure, avg({present.format(c=c)}) AS training_value FROM lab_results" for c in _DRIFT_COLUMNS
    )
    train += ("\nUNION ALL\nSELECT 'sick_share', avg(CASE Result WHEN 1 THEN 1.0 WHEN 2 THEN 0.0 END) "
              "FROM lab_results")
    return f"""
WITH j AS ({job}), t AS ({train})
SELECT j.job_id, j.measure, j.job_value, t.training_value, j.job_value - t.training_value AS difference
FROM j JOIN t ON t.measure = j.measure
"""


SCORING_DRIFT_SQL = _drift_sql()

COHORT_TREND_SQL = f"""
WITH m AS (SELECT * FROM ({_MATCHES}) WHERE view_id = 1),
d AS (SELECT DISTINCT job_id, CAST(written_at AS DATE) AS day FROM predictions),
c AS (SELECT job_id, CAST(written_at AS DATE) AS day, count(*) AS t,
             count(*) FILTER (WHERE diagnosis = 'Malade du foie') AS p
      FROM m GROUP BY ALL)
SELECT d.job_id, d.day, CAST(coalesce(t, 0) AS BIGINT) AS total_cases, CAST(coalesce(p, 0) AS BIGINT) AS positive_cases,
       CASE WHEN coalesce(t, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(p AS DOUBLE) / CAST(t AS DOUBLE) END AS positive_rate
FROM d LEFT JOIN c ON c.job_id = d.job_id AND c.day = d.day
"""

SUBGROUP_ERROR_RATES_SQL = """
WITH r AS (
  SELECT Gender, CAST(floor(Age / 10.0) * 10 AS INT) AS age_from, Result = 1 AS sick,
         coalesce(prediction = 1.0, false) AS flagged
  FROM predictions WHERE Result IN (1, 2)
),
c AS (
  SELECT grouping(Gender, age_from) AS g, Gender, age_from,
         count(*) FILTER (WHERE sick) AS n_sick, count(*) FILTER (WHERE sick AND NOT flagged) AS n_missed,
         count(*) FILTER (WHERE NOT sick) AS n_healthy, count(*) FILTER (WHERE NOT sick AND flagged) AS n_false_alarms
  FROM r GROUP BY CUBE (Gender, age_from)
)
SELECT CASE g WHEN 0 THEN 'gender and age' WHEN 1 THEN 'gender' WHEN 2 THEN 'age' ELSE 'all' END AS level,
       Gender, age_from, n_sick, n_missed, CASE WHEN n_sick > 0 THEN n_missed / n_sick END AS miss_rate,
       n_healthy, n_false_alarms, CASE WHEN n_healthy > 0 THEN n_false_alarms / n_healthy END AS false_alarm_rate
FROM c
"""
