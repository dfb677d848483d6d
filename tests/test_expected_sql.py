"""Each query with a SQL statement of its expected rows returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, job, expected_sql, run_duckdb

SQL = expected_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = job(name)(spark, tables_dir)
    cols, expected = run_duckdb(SQL[name], tables_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{folder}")
