"""Fill values, gender encoding, dropped rows and standardization on small known rows."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hepalens.operators import records as R
from hepalens.plans import model as M

SCHEMA = "record_id long, Age int, Gender string, Total_Bilirubin float, Sgpt int, One double"

# Four made-up records: one female, one missing bilirubin, one missing gender and
# ALT, one without an age.
ROWS = [
    (1, 20, "Female", 1.0, 10, 1.0),
    (2, 40, "Male", None, 11, 1.0),
    (3, 60, None, 3.0, None, 1.0),
    (4, None, "female", 8.0, 11, 1.0),
]


def _small_pipeline():
    return Pipeline(
        stages=[
            Imputer(inputCols=["Total_Bilirubin", "Sgpt"], outputCols=["Total_Bilirubin", "Sgpt"]),
            SQLTransformer(statement="SELECT *, CASE WHEN Gender = 'Female' THEN 0.0D ELSE 1.0D END AS g FROM __THIS__"),
            VectorAssembler(inputCols=["Age", "g", "Total_Bilirubin", "Sgpt", "One"], outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        ]
    )


def test_fill_encode_drop_and_scale(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = _small_pipeline().fit(df)
    out = model.transform(df).select("record_id", vector_to_array("features").alias("f")).orderBy("record_id").collect()
    expected = {
        1: [-1, -1.154701, -1.091089, -0.577350, 0],
        2: [0, 0.577350, 0.872872, 1.154701, 0],
        3: [1, 0.577350, 0.218218, -0.577350, 0],
    }
    assert [r.record_id for r in out] == [1, 2, 3]
    for r in out:
        assert r.f == pytest.approx(expected[r.record_id], abs=1e-6)


def test_integer_fill_is_truncated_and_counts_dropped_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    means = {r.column_name: r for r in R.lab_column_means(df, ["Total_Bilirubin", "Sgpt"]).collect()}
    assert means["Total_Bilirubin"].fill_value == pytest.approx(4.0)
    assert means["Sgpt"].mean == pytest.approx(32 / 3)
    assert means["Sgpt"].fill_value == 10.0
    filled = R.fill_missing(df, R.lab_column_means(df, ["Total_Bilirubin", "Sgpt"]), ["Total_Bilirubin", "Sgpt"])
    got = {r.record_id: (r.Total_Bilirubin, r.Sgpt) for r in filled.collect()}
    assert got[2] == (4.0, 11) and got[3] == (3.0, 10)
    assert dict(filled.dtypes)["Sgpt"] == "int" and dict(filled.dtypes)["Total_Bilirubin"] == "float"


def test_nan_is_missing_and_rejects_have_reasons(spark):
    df = spark.createDataFrame(
        [(1, 30, "Male", float("nan"), 5, 1.0), (2, 50, "Male", 2.0, 7, 1.0), (3, None, "Male", 1.0, 1, 1.0)], SCHEMA
    )
    means = {r.column_name: r for r in R.lab_column_means(df, ["Total_Bilirubin", "Sgpt"]).collect()}
    assert means["Total_Bilirubin"].mean == pytest.approx(1.5)
    assert means["Total_Bilirubin"].n_values == 2
    filled = R.fill_missing(df, R.lab_column_means(df, ["Total_Bilirubin", "Sgpt"]), ["Total_Bilirubin", "Sgpt"])
    assert not any(math.isnan(r.Total_Bilirubin) for r in filled.collect())
    from hepalens.spec import LAB_COLUMNS

    full = spark.createDataFrame([(3, None, "Male") + (1.0,) * 8], "record_id long, Age int, Gender string, " + ", ".join(f"{c} double" for c in LAB_COLUMNS))
    assert [(r.record_id, r.reason) for r in R.reject_incomplete(full).collect()] == [(3, "missing Age")]


def test_all_null_column_is_reported(spark):
    from hepalens.spec import LAB_COLUMNS

    cols = ", ".join(f"{c} float" for c in LAB_COLUMNS)
    df = spark.createDataFrame([(1, 30, "Male") + (None,) * 8], f"record_id long, Age int, Gender string, {cols}")
    with pytest.raises(Exception):
        M.fit_preprocessing(df.withColumn("Result", F.lit(1))).transform(df).count()


def test_empty_table_gives_null_means(spark):
    df = spark.createDataFrame([], SCHEMA)
    rows = R.lab_column_means(df, ["Total_Bilirubin", "Sgpt"]).collect()
    assert [(r.mean, r.n_values) for r in rows] == [(None, 0), (None, 0)]
