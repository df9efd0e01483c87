"""Every query with a plain-SQL statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from landed import data_dir
from pollwise import jobs
from pollwise.operators.duckdb_sql import QUERIES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    path = data_dir(folder)
    rows = getattr(jobs, name)(spark, path).collect()
    _, expected = duckdb_rows(path, QUERIES[name])
    assert diff(rows, expected) == ""
