"""Fleet reports, refunds, zone versions, audits, zone groups and file merging. Trips and zones are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import fleet, profiles, reports
from starmart.plans.audit import KEYS, audit_star
from starmart.plans.star import star_schema
from starmart.plans.zone_versions import load_zone_delivery, trips_by_version
from starmart.session import work_dir
from starmart.sinks import monthly_store
from tests.test_months_and_models import trips

EIGHT = dt.datetime(2024, 1, 3, 8)


def at(minutes: float) -> dt.datetime:
    return EIGHT + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(("starts", "pairs"), [([0, 8, 16], 1), ([0, 8, 16, 24], 2), ([0, 0, 11, 30], 1), ([5], 0)])
def test_shared_rides(spark, starts, pairs):
    rows = trips(spark, [{"tpep_pickup_datetime": at(m), "fare_amount": float(i)} for i, m in enumerate(starts)])
    assert tuple(fleet.shared_ride_potential(rows).first()) == (1, len(starts), pairs)


def test_taxis_in_use(spark):
    times = [(0, 30), (30, 45), (50, 50 + 180), (60, 60), (20, 10)]
    rows = trips(spark, [{"tpep_pickup_datetime": at(a), "tpep_dropoff_datetime": at(b)} for a, b in times])
    got = {r["hour_start"].hour: (r["peak_trips"], round(r["mean_trips"], 9)) for r in fleet.taxis_in_use_by_hour(rows).collect()}
    assert got == {8: (1, round(55 / 60, 9)), 9: (1, 1), 10: (1, 1), 11: (1, round(50 / 60, 9))}


def test_refunds_cancel_as_many_trips_as_they_can(spark):
    rows = trips(spark, [{"total_amount": t} for t in (5.0, 5.0, 5.0, -5.0, -5.0, -7.0, 0.0, None, 9.0)])
    assert tuple(reports.net_of_refunds(rows).first()) == ("2024-01", 9, 2, 1, 4, pytest.approx(14 / 3))


def zones(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")


def test_zone_versions(spark):
    store = work_dir(spark, "versions")
    old = zones(spark, [(1, "A", "a", None), (2, "A", "b", "x"), (3, "B", "c", "x")])
    new = zones(spark, [(1, "A", "a", None), (2, "A", "b", "y"), (4, "B", "d", "x")])
    load_zone_delivery(spark, store, old, "2024-01")
    load_zone_delivery(spark, store, old, "2024-03")  # replaced within its month
    once = load_zone_delivery(spark, store, new, "2024-03")
    again = load_zone_delivery(spark, store, new, "2024-03")
    expected = {(1, "2024-01", None, None), (2, "2024-01", "2024-03", "x"), (2, "2024-03", None, "y"),
                (3, "2024-01", "2024-03", "x"), (4, "2024-03", None, "x")}
    for versions in (once, again):
        assert {(r["location_id"], r["valid_from"], r["valid_to"], r["service_zone"]) for r in versions.collect()} == expected
    rows = trips(spark, [{"PULocationID": 2, "file_month": m} for m in ("2023-12", "2024-02", "2024-03", "2024-04")])
    counts = {(r["location_id"], r["valid_from"]): r["trips"] for r in trips_by_version(once, rows).collect()}
    assert counts == {(1, "2024-01"): 0, (2, "2024-01"): 1, (2, "2024-03"): 2, (3, "2024-01"): 0, (4, "2024-03"): 0}
    with pytest.raises(ValueError, match="2024-02"):
        load_zone_delivery(spark, store, old, "2024-02")


def test_audit_of_whole_and_half_refreshes(spark):
    lookup = zones(spark, [(1, "A", "a", "x")])
    one = star_schema(trips(spark, [{"payment_type": p, "fare_amount": float(i)} for i, p in enumerate((1, 2, None))]), lookup)
    other = star_schema(trips(spark, [{"payment_type": 2}]), lookup)
    assert all(tuple(r)[2:] == (0, 0, 0) for r in audit_star(one).collect())
    half = {name: (other if name in KEYS else one)[name] for name in one}
    half["rate_code_dim"] = half["rate_code_dim"].union(half["rate_code_dim"])
    found = {r["table_name"]: tuple(r)[1:] for r in audit_star(half).collect()}
    assert found["payment_type_dim"] == (1, 0, 2, 0) and found["datetime_dim"] == (1, 0, 2, 0) and found["rate_code_dim"] == (2, 1, 0, 0)


def test_zone_groups_are_nearest_to_their_means(spark):
    rng = np.random.default_rng(4)
    rows = [{"PULocationID": z, "tpep_pickup_datetime": at(60 * int(rng.integers(0, 6) + 8 * (z % 3))), "fare_amount": float(i)}
            for z in range(1, 13) for i in range(20)]
    rows = trips(spark, rows)
    vectors = {r["location_id"]: np.array(r["profile"]) for r in profiles.weekly_profiles(rows).collect()}
    got = {r["location_id"]: r for r in profiles.zone_usage_profiles(rows, k=4).collect()}
    assert {r["group_id"] for r in got.values()} == {1, 2, 3, 4} and all(abs(v.sum() - 1) < 1e-9 for v in vectors.values())
    means = {g: np.mean([vectors[z] for z, r in got.items() if r["group_id"] == g], axis=0) for g in (1, 2, 3, 4)}
    for z, r in got.items():
        far = {g: np.linalg.norm(vectors[z] - m) for g, m in means.items()}
        assert abs(far[r["group_id"]] - r["distance"]) < 1e-9 and r["distance"] <= min(far.values()) * (1 + 1e-6) + 1e-9
    assert profiles.zone_usage_profiles(trips(spark, [{}, {"PULocationID": 2}])).select("group_id").distinct().count() == 1
    assert profiles.zone_usage_profiles(rows.where("false")).count() == 0


def test_merging_files_keeps_every_record(spark, monkeypatch):
    store = work_dir(spark, "store")
    rows = trips(spark, [{"file_month": f"2024-0{i % 2 + 1}", "fare_amount": float(i // 4)} for i in range(400)])
    for part in range(4):
        monthly_store.append_months(spark, store, rows.where(F.col("src_pos") % 4 == part).coalesce(2))

    def stored() -> Counter:
        return Counter(tuple(r) for r in monthly_store.read_months(spark, store).select(rows.columns).collect())

    assert stored() == Counter(tuple(r) for r in rows.collect())
    first = monthly_store.compact_months(spark, store).collect()
    assert [(r["records"], r["files_after"]) for r in first] == [(200, 1)] * 2 and all(r["files_before"] > 1 for r in first)
    assert stored() == Counter(tuple(r) for r in rows.collect())
    folders = monthly_store._folders(spark, store)
    monthly_store.compact_months(spark, store)
    assert monthly_store._folders(spark, store) == folders
    # A stop after the merged files are written, but not yet listed.
    monthly_store.append_months(spark, store, rows.limit(0))
    monthly_store.append_months(spark, store, rows.where("src_pos < 4"))
    before = stored()
    with monkeypatch.context() as stopped:
        stopped.setattr(monthly_store, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            monthly_store.compact_months(spark, store)
    assert stored() == before
    assert {r["files_after"] for r in monthly_store.compact_months(spark, store).collect()} == {1} and stored() == before


def test_each_merged_file_has_a_task_of_its_own(spark):
    store = work_dir(spark, "history")
    rows = spark.range(240).select(F.format_string("2023-%02d", F.col("id") % 12 + 1).alias("file_month"), "id")
    for part in range(2):
        monthly_store.append_months(spark, store, rows.where(F.col("id") % 24 >= 12 if part else F.col("id") % 24 < 12))
    monthly_store.compact_months(spark, store)
    # A file's name begins with the number of the task that wrote it.
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    assert monthly_store.read_months(spark, store).select(task).distinct().count() == 12


def test_both_quantile_forms_agree(spark):
    rng = np.random.default_rng(6)
    values = [("a" if i % 3 else None, float(v)) for i, v in enumerate([*rng.normal(0, 50, 900), *[7.0] * 100, -0.5, 1e12])]
    df = spark.createDataFrame(values, "g string, v double")
    qs = {"low": 0.01, "half": 0.5, "high": 0.9, "all": 1.0}
    forms = [sorted(map(str, form(df, ["g"], "v", qs).collect())) for form in (reports.exact_quantiles, reports.exact_quantiles_by_range)]
    assert forms[0] == forms[1] and len(forms[0]) == 2


def test_a_corrected_zone_delivery_replaces_the_first_one_of_its_month(spark):
    def load(month, *rows):
        zones = spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")
        versions = load_zone_delivery(spark, warehouse, zones, month)
        return sorted((r.location_id, r.valid_from, r.valid_to, r.zone) for r in versions.collect())

    warehouse = tempfile.mkdtemp()
    one, two, renamed = (1, "Q", "a", None), (2, "Q", "b", None), (2, "Q", "c", None)
    load("2023-01", one, two)
    # The first delivery of March lacks zone 1 and renames zone 2; the corrected one does neither.
    assert load("2023-03", renamed) == [(1, "2023-01", "2023-03", "a"), (2, "2023-01", "2023-03", "b"), (2, "2023-03", None, "c")]
    unchanged = [(1, "2023-01", None, "a"), (2, "2023-01", None, "b")]
    assert load("2023-03", one, two) == unchanged
    assert load("2023-03", one, two) == unchanged
