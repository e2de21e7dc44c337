"""The full refresh: month choice, publishing, reruns and failures."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.plans import refresh
from starmart.tables import TripTables
from tests.compare import _norm


def _table_rows(spark, name):
    return sorted((tuple(r) for r in spark.table(name).collect()), key=lambda t: [_norm(v) for v in t])


def test_rerun_gives_identical_tables_and_failure_keeps_them(spark, sf0001):
    t = TripTables(spark, sf0001)
    ns = "refresh_test_ns"
    work = tempfile.mkdtemp()
    first = {r.table_name: r.row_count for r in refresh.refresh(spark, t.trips(), t.landing(), t.zones(), "2023-07", os.path.join(work, "a"), ns).collect()}
    assert first["fact_table"] == first["datetime_dim"] > 0
    before = {n: _table_rows(spark, f"{ns}.{n}") for n in first}
    refresh.refresh(spark, t.trips(), t.landing(), t.zones(), "2023-07", os.path.join(work, "b"), ns)
    assert {n: _table_rows(spark, f"{ns}.{n}") for n in first} == before
    with pytest.raises(LookupError):
        refresh.refresh(spark, t.trips(), t.landing(), t.zones(), "2022-12", os.path.join(work, "c"), ns)
    assert {n: _table_rows(spark, f"{ns}.{n}") for n in first} == before
    ids = [r.trip_id for r in spark.table(f"{ns}.fact_table").collect()]
    assert sorted(ids) == list(range(len(ids)))
