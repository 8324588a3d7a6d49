"""Column encodings, label mapping and exact number formatting."""

from pyspark.sql import functions as F
from hepalens.functions import labels as L
from hepalens.functions import splits as S


def test_gender_flag_only_exact_female_is_zero(spark):
    df = spark.createDataFrame(
        [("Female",), ("female",), (" Female",), ("F",), ("",), ("unknown",), (None,), ("Male",)], "Gender string"
    )
    got = [r.flag for r in df.select(L.gender_flag("Gender").alias("flag")).collect()]
    assert got == [0, 1, 1, 1, 1, 1, 1, 1]


def test_result_remap_and_training_label(spark):
    df = spark.createDataFrame([(1,), (2,), (0,), (3,), (None,)], "Result int")
    rows = df.select(L.remap_result("Result").alias("r"), L.training_label("Result").alias("t")).collect()
    assert [r.r for r in rows] == [1, 0, 0, 3, None]
    assert [r.t for r in rows] == [1.0, 0.0, None, None, None]


def test_diagnosis_and_severity(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (2.0,), (None,)], "prediction double")
    rows = df.select(L.diagnosis_of("prediction").alias("d"), L.severity_of("prediction").alias("s")).collect()
    assert [r.d for r in rows] == ["Malade du foie", "Non malade du foie", "Non malade du foie", "Non malade du foie"]
    assert [r.s for r in rows] == ["red", "green", "green", "green"]


def test_split_is_stable_and_near_seventy_percent(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "record_id")
    share = df.agg(F.avg(S.is_training("record_id").cast("double"))).first()[0]
    assert 0.68 < share < 0.72
    again = df.repartition(7).select("record_id", S.split_name("record_id").alias("s"))
    once = df.select("record_id", S.split_name("record_id").alias("s"))
    assert again.exceptAll(once).count() == 0
