"""Each batch job equals its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest
from compare import diff_multisets, duckdb_connection

from paylake import jobs
from paylake.operators.reference_sql import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_connection(data_dir).execute(reference_sql(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()]
    extra, missing = diff_multisets(got, expected)
    assert not extra and not missing, (extra[:3], missing[:3])


def test_every_reference_sql_has_a_job():
    for name in reference_sql_names():
        assert hasattr(jobs, name), name
