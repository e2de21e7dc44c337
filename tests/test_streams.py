"""Streams over several files, in several batches, stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.streaming import late
from starmart.tables import TripTables
from tests.compare import _norm


def _land(trips, folder, months):
    """Writes each month as its own file into ``folder``, in landing order."""
    for m in months:
        trips.where(F.col("file_month") == m).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part_{m}"))


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [_norm(v) for v in t])


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return TripTables(spark, sf0001)


def test_late_records_match_brute_force(spark, small):
    trips = small.trips()
    got = {r.src_pos: r.seen_max for r in late.late_records(trips).collect()}
    rows = sorted((r.src_pos, r.tpep_pickup_datetime) for r in trips.select("src_pos", "tpep_pickup_datetime").collect())
    seen, expect = None, {}
    for pos, pu in rows:
        if pu is None:
            continue
        if seen is not None and (seen - pu).total_seconds() > 86400:
            expect[pos] = seen
        seen = pu if seen is None else max(seen, pu)
    assert got == expect


@pytest.mark.parametrize("job", [
    "stream_borough_revenue", "stream_dedup_trips", "stream_quarantine_legacy", "stream_star_ingest", "stream_zone_hourly_counts",
    "stream_late_records", "watch_landing_folder",
])
def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, job):
    """A table of several files gives the same rows as one file."""
    root = tempfile.mkdtemp()
    for name in ("trip_records", "trip_records_legacy", "taxi_zones", "landing_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    got, want = (getattr(jobs, job)(spark, tables) for tables in (root, sf0001))
    rows = _rows(got, got.columns)
    assert rows and rows == _rows(want, got.columns)
