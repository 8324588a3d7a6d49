"""The profile of uploaded CSV files, against the reader that trains from them."""

import csv

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, sorted_rows, tables_dir
from hepalens import spec
from hepalens.plans import records
from hepalens.sources.csv_records import profile_uploaded_lines


def header_cells(line):
    return next(csv.reader([line.removesuffix("\r").removeprefix("\ufeff")]), [])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_profile_agrees_with_the_reader(spark, dataset):
    folder = tables_dir(dataset)
    lines = spark.read.parquet(f"{folder}/upload_lines.parquet")
    headers = {r.file_name: header_cells(r.line) for r in lines.where("line_no = 1").collect()}
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in spec.RECORD_FIELDS]
    read = {r.file_name: r for r in records.read_training_csv(spark, folder).groupBy("file_name").agg(F.count("*").alias("rows"), *nulls).collect()}
    report = records.upload_quality_report(spark, folder).collect()
    assert len(report) == 11 * lines.select("file_name").distinct().count()
    assert any(r.n_empty for r in report) and any(r.n_invalid for r in report)
    for r in report:
        assert r.column_name == spec.RECORD_FIELDS[r.position - 1]
        cells = headers.get(r.file_name, [])
        assert r.header_name == ((cells[r.position - 1] if r.position <= len(cells) else "") or None)
        assert r.header_fits == (r.header_name == r.column_name)
        of_file = read.get(r.file_name)
        assert r.n_rows == (of_file["rows"] if of_file else 0)
        assert r.n_empty + r.n_invalid == (of_file[r.column_name] if of_file else 0)


def test_kinds_of_cells(spark):
    # Lines made up for this test.
    names = ",".join(spec.RECORD_FIELDS)
    lines = [
        ("a", 1, '\ufeff"Age",Sex,' + ",".join(spec.RECORD_FIELDS[2:]) + "\r"),
        ("a", 2, "50,Male,0.7,0.1,187,16,18,6.8,3.3,0.9,1\r"),
        ("a", 3, '45.0,"",n/a,,187\r'),
        ("a", 4, "\r"),
        ("a", 5, "# a comment"),
        ("a", 5, "# a comment"),
        ("empty", 1, names),
        ("no header", 2, "50,F"),
        ("null", 1, None),
    ]
    rows = {(r.file_name, r.column_name): r for r in profile_uploaded_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    found = {k: (r.header_name, r.header_fits, r.n_rows, r.n_empty, r.n_invalid) for k, r in rows.items()}
    assert found["a", "Age"] == ("Age", True, 4, 0, 3)
    assert found["a", "Gender"] == ("Sex", False, 4, 3, 0)
    assert found["a", "Total_Bilirubin"] == ("Total_Bilirubin", True, 4, 2, 1)
    assert found["a", "Direct_Bilirubin"] == ("Direct_Bilirubin", True, 4, 3, 0)
    assert found["empty", "Result"] == ("Result", True, 0, 0, 0)
    assert found["no header", "Age"] == (None, False, 1, 0, 0)
    assert found["null", "Age"] == (None, False, 0, 0, 0)
    assert len(found) == 44


def test_subgroup_totals_keep_null_genders_apart(spark):
    from hepalens.operators.metrics import subgroup_errors

    rows = [(None, 50, 1, 0.0), (None, 50, 1, 1.0), ("F", 50, 2, 1.0), ("F", -1, 1, None), ("F", 20, 3, 1.0)]
    log = spark.createDataFrame(rows, "Gender string, Age int, Result int, prediction double")
    expected = [
        ("all", None, None, 3, 2, 2 / 3, 1, 1, 1.0),
        ("gender", None, None, 2, 1, 0.5, 0, 0, None),
        ("gender", "F", None, 1, 1, 1.0, 1, 1, 1.0),
        ("age", None, 50, 2, 1, 0.5, 1, 1, 1.0),
        ("age", None, -10, 1, 1, 1.0, 0, 0, None),
        ("gender and age", None, 50, 2, 1, 0.5, 0, 0, None),
        ("gender and age", "F", 50, 0, 0, None, 1, 1, 1.0),
        ("gender and age", "F", -10, 1, 1, 1.0, 0, 0, None),
    ]
    assert rows_of(subgroup_errors(log)) == sorted_rows(expected)
    assert subgroup_errors(log.limit(0)).count() == 0
