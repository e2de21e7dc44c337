"""Plan checks: no Python in the hot path, no trip-sized joins for the fact table or star view."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_table", "star_schema", "revenue_by_pickup_borough", "zone_idle_sessions", "exact_fare_percentiles"])
def test_no_python_and_no_shuffle_join(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_scan_prunes_columns_for_a_small_report(spark, sf0001):
    plan = _plan(jobs.rate_code_dim(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("ReadSchema: struct<RatecodeID:bigint>" in line for line in scan)


def test_month_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.scan_latest_month(spark, sf0001))
    assert "PushedFilters: [IsNotNull(file_month), EqualTo(file_month,2023-06)]" in plan


def _assert_copies_meet_before_they_are_grouped(df):
    plan = _plan(df).splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange" in line and "REPARTITION_BY_NUM" in line]
    assert shuffles
    for i in shuffles:
        scan = next(j for j in range(i, len(plan)) if "FileScan parquet" in plan[j])
        assert not any("Aggregate" in line for line in plan[i:scan])


@pytest.mark.parametrize("name", [
    "fare_model", "sample_trips_by_month", "dedup_trips", "trip_duration_model",
    "validate_trip_records", "vendor_data_quality", "shared_ride_potential", "midnight_crossing_trips",
    "trip_duration_stats", "vendor_share_by_month",
])
def test_copies_meet_in_one_partition_before_they_are_grouped(spark, sf0001, name):
    _assert_copies_meet_before_they_are_grouped(getattr(jobs, name)(spark, sf0001))


def test_copies_within_a_month_meet_in_one_partition_before_they_are_grouped(spark, sf0001):
    _assert_copies_meet_before_they_are_grouped(history.month_keyed(jobs.scan_trip_records(spark, sf0001)))
