"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from compare import duckdb_result, mismatches
from yieldcast import jobs
from yieldcast.operators.sql_statements import STATEMENTS


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_duckdb(spark, name, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_result(data_dir, STATEMENTS[name])
    assert mismatches(got, expected, rel=1e-9, abs_=1e-6) == []
