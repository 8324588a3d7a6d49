"""Every table job with reference SQL returns exactly the rows the SQL states."""

import pytest

from helpers import duck, tables_dir
from helpers import rows_of, rows_of_sql
from hepalens.plans import analytics


def test_export_matches_default_cohort(spark):
    from hepalens.plans import dashboard

    folder = tables_dir("odd")
    expected = rows_of_sql(duck(folder), analytics.EXPORT_COHORT_CSV_SQL)
    assert rows_of(dashboard.export_cohort_csv(spark, folder)) == expected
