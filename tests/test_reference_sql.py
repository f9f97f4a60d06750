"""Every table-level job that has a reference SQL statement returns the same
rows as that statement run by DuckDB over the same tables, on the regular
tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from voxframe.plans import jobs, reference_sql, reference_sql_names

ORDERED = {"list_vocab"}


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql(name), ordered=name in ORDERED)
