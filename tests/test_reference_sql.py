"""Every job with a SQL statement returns the statement's rows, on the small
data folder and on the folder with nulls, repeated rows and repeated keys."""

import pytest

from arrlens.plans import jobs, reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {
    "arr_timeline": ["date_month"],
    "fact_by_month": ["date_month", "account_id"],
    "fill_calendar_gaps": ["date_month"],
    "arr_trend": ["date_month"],
    "quarantine_counts": ["records"],
}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected)
    if name in ORDERED:
        idx = [cols.index(c) for c in ORDERED[name]]
        keys = [tuple(r[i] for i in idx) for r in got]
        if name == "quarantine_counts":
            assert keys == sorted(keys, reverse=True)
        else:
            assert keys == sorted(keys, key=lambda k: tuple((x is None, x) for x in k))
