"""Every job that has a plain-SQL statement must return exactly its rows.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from spokewise import jobs
from spokewise.reference import reference_sql, reference_sql_names
from tests.compare import compare_rows, duckdb_rows
from tests.conftest import data_root

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    columns, expected = duckdb_rows(reference_sql(name), data_dir)
    assert df.columns == columns
    problem = compare_rows(expected, df.collect())
    assert problem is None, problem
