"""Every job that has reference SQL returns the same rows as DuckDB running it.

Run on the sf0.01 tables and on the small odd copy (nulls, repeated rows and
repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.reference_sql import reference_sql
from tests.compare import check_against_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    check_against_sql(df, SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    check_against_sql(getattr(jobs, name)(spark, root), SQL[name], root)
