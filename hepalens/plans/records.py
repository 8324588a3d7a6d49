"""Jobs over labelled lab records (``lab_results``) and uploaded CSV lines (``upload_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hepalens import spec, workspace
from hepalens.functions import labels as L
from hepalens.functions import splits as S
from hepalens.operators import records as R
from hepalens.sinks import messages as M
from hepalens.sources.csv_records import parse_uploaded_lines, profile_uploaded_lines
from hepalens.sources.messages import read_envelopes
from hepalens.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lab_results")


def lab_column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value of every lab column: the mean of its present values (truncated for integers)."""
    return R.lab_column_means(_records(spark, tables_dir))


def impute_lab_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with missing lab values replaced by the table's fill values."""
    records = _records(spark, tables_dir)
    filled = R.fill_missing(records, R.lab_column_means(records))
    return filled.select("record_id", *spec.RECORD_FIELDS)


def encode_gender_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender as stored and the 0/1 flag the models use."""
    return _records(spark, tables_dir).select("record_id", "Gender", L.gender_flag("Gender").alias("gender_flag"))


def remap_result_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result as stored and the label (2 becomes 0, anything else unchanged)."""
    return _records(spark, tables_dir).select("record_id", "Result", L.remap_result("Result").alias("label"))


def reject_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records feature preparation drops, with the reason."""
    records = _records(spark, tables_dir)
    return R.reject_incomplete(R.fill_missing(records, R.lab_column_means(records)))


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every feature slot."""
    records = _records(spark, tables_dir)
    return R.feature_moments(R.fill_missing(records, R.lab_column_means(records)))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test assignment of every record, by the md5 bucket of its id."""
    return _records(spark, tables_dir).select("record_id", S.split_name("record_id").alias("split"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw Result and per remapped label."""
    return R.label_distribution(_records(spark, tables_dir))


def value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed range of every numeric field and the distinct gender spellings."""
    return R.value_ranges(_records(spark, tables_dir))


def duplicate_training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records exported more than once, with their split."""
    return R.duplicate_records(_records(spark, tables_dir))


def read_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV training files read with the declared record schema."""
    return parse_uploaded_lines(read_table(spark, tables_dir, "upload_lines"))


def upload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file and column: header, empty cells and unreadable cells, before they become nulls in training."""
    return profile_uploaded_lines(read_table(spark, tables_dir, "upload_lines"))


def publish_records_as_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every record as a JSON message to envelope files; return key and value as stored."""
    path = workspace.fresh_dir(spark, tables_dir, "topics", "lab-panels-published")
    M.publish_to_envelopes(spark, M.serialize_records(_records(spark, tables_dir)), path, topic="lab-panels")
    return read_envelopes(spark, path).select("key", "value")


def publish_records_to_topic(spark: SparkSession, tables_dir: str, bootstrap_servers: str, topic: str) -> None:
    """Publish every record as a JSON message to a Kafka topic."""
    M.publish_to_kafka(M.serialize_records(_records(spark, tables_dir)), bootstrap_servers, topic)


# Reference SQL (DuckDB dialect) stating what each job returns, over tables
# registered under their own names.  Tests compare the jobs with them.

_LAB = spec.LAB_COLUMNS
_INT_LAB = set(spec.INT_LAB_COLUMNS)


def _present_sql(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


LAB_COLUMN_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({_present_sql(c)}) AS mean, "
    + (f"CAST(trunc(avg({_present_sql(c)})) AS DOUBLE)" if c in _INT_LAB else f"avg({_present_sql(c)})")
    + f" AS fill_value, CAST(count({_present_sql(c)}) AS BIGINT) AS n_values FROM lab_results"
    for c in _LAB
)


def _filled_sql() -> str:
    fills = ",\n  ".join(
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN "
        + (f"CAST(trunc(m_{c}) AS INTEGER)" if c in _INT_LAB else f"CAST(m_{c} AS FLOAT)")
        + f" ELSE {c} END AS {c}"
        for c in _LAB
    )
    means = ", ".join(f"avg({_present_sql(c)}) AS m_{c}" for c in _LAB)
    return f"""
SELECT record_id, Age, Gender,
  {fills},
  Result
FROM lab_results, (SELECT {means} FROM lab_results) m
"""


IMPUTE_LAB_MEANS_SQL = (
    "SELECT record_id, Age, Gender, Total_Bilirubin, Direct_Bilirubin, Alkphos, Sgpt, Sgot, "
    f"Total_Proteins, Albumin, A_G_Ratio, Result FROM ({_filled_sql()})"
)

ENCODE_GENDER_FLAG_SQL = """
SELECT record_id, Gender, CASE WHEN Gender = 'Female' THEN 0 ELSE 1 END AS gender_flag FROM lab_results
"""

REMAP_RESULT_LABEL_SQL = """
SELECT record_id, Result, CASE WHEN Result = 2 THEN 0 ELSE Result END AS label FROM lab_results
"""

REJECT_INCOMPLETE_RECORDS_SQL = f"""
SELECT record_id, coalesce(
  CASE WHEN Age IS NULL THEN 'missing Age' END,
  {", ".join(f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 'missing {c}' END" for c in _LAB)}
) AS reason
FROM ({_filled_sql()})
WHERE Age IS NULL OR {" OR ".join(f"{c} IS NULL OR isnan(CAST({c} AS DOUBLE))" for c in _LAB)}
"""

_SLOTS = spec.FEATURE_SLOTS

FEATURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS slot, '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std FROM k"
    for i, c in enumerate(_SLOTS)
)
FEATURE_MOMENTS_SQL = (
    f"WITH k AS (SELECT *, CASE WHEN Gender = 'Female' THEN 0 ELSE 1 END AS Gender_numeric "
    f"FROM ({_filled_sql()}) WHERE Age IS NOT NULL)\n" + FEATURE_MOMENTS_SQL
)

SPLIT_TRAIN_TEST_SQL = """
SELECT record_id,
       CASE WHEN CAST(concat('0x', substr(md5(concat('42:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM lab_results
"""

LABEL_DISTRIBUTION_SQL = """
SELECT 'raw' AS stage, Result AS value, CAST(count(*) AS BIGINT) AS n_rows FROM lab_results GROUP BY Result
UNION ALL
SELECT 'remapped', CASE WHEN Result = 2 THEN 0 ELSE Result END, CAST(count(*) AS BIGINT)
FROM lab_results GROUP BY 2
"""

_NUMERIC_FIELDS = ["Age"] + _LAB + ["Result"]

VALUE_RANGES_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, min({_present_sql(c)}) AS min_value, max({_present_sql(c)}) AS max_value, "
        f"CAST(NULL AS VARCHAR[]) AS distinct_values FROM lab_results"
        for c in _NUMERIC_FIELDS
    )
    + "\nUNION ALL\nSELECT 'Gender', NULL, NULL, list_sort(list(DISTINCT Gender) FILTER (WHERE Gender IS NOT NULL)) "
    "FROM lab_results"
)

DUPLICATE_TRAINING_RECORDS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM lab_results GROUP BY ALL)
SELECT record_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CASE WHEN CAST(concat('0x', substr(md5(concat('42:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM d GROUP BY record_id HAVING sum(n) > 1
"""
