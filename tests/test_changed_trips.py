"""Near repeats, publications compared by block, and reports that follow corrections. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans.corrections import daily_zone_revenue, deliver_months
from starmart.plans.near_repeats import near_repeated_trips
from starmart.schemas import DROPOFF, PICKUP
from starmart.session import work_dir
from starmart.sinks.versions import changed_blocks, publish_version, version_changes
from starmart.tables import TripTables

START = dt.datetime(2024, 3, 10, 1, 59, 50)
TRIPS = (
    f"src_pos long, file_month string, VendorID int, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, PULocationID int, "
    "DOLocationID int, total_amount double, note string"
)


def trip(rng: random.Random, n: int) -> tuple:
    """One of few vendors, zones, seconds and amounts, so that many trips are near others."""
    pickup = None if rng.random() < 0.03 else START + dt.timedelta(seconds=rng.randint(0, 60))
    total = rng.choice([None, float("nan"), *[round(10 + i / 20, 2) for i in range(12)] * 3])
    return (n, "2024-03", rng.choice([1, 2, None]), pickup, START + dt.timedelta(seconds=600 + rng.randint(0, 12)), rng.choice([7, None]), 9, total, "x")


@pytest.mark.parametrize(("seconds", "amount"), [(5, 0.10), (0, 0), (30, 0.05)])
def test_near_repeats_equal_a_comparison_of_all_pairs(spark, seconds, amount):
    rng = random.Random(5)
    rows = [trip(rng, n) for n in range(400)]
    rows += [(1000 + n, *rows[0][1:]) for n in range(50)]  # one trip sent many times
    want = {}
    for s in rows:
        for o in rows:
            complete = None not in (s[3], o[3], s[7], o[7]) and s[7] == s[7] and o[7] == o[7]
            if o[0] < s[0] and complete and (s[2], s[5], s[6]) == (o[2], o[5], o[6]):
                apart = max(abs((s[i] - o[i]).total_seconds()) for i in (3, 4))
                if apart <= seconds and abs(round(s[7] * 100) - round(o[7] * 100)) <= round(amount * 100):
                    want[s[0]] = min(want.get(s[0], o[0]), o[0])
    got = near_repeated_trips(spark.createDataFrame(rows, TRIPS), seconds, amount)
    assert {r["src_pos"]: r["repeat_of"] for r in got.collect()} == want


def test_changes_between_publications(spark):
    rows = {k: (k, k % 7 if k % 5 else None, f"row {k}") for k in range(0, 4000, 2)}
    later = dict(rows)
    del later[0], later[1000]
    later |= {1001: (1001, 1, "new"), 9999: (9999, None, None), 1010: (1010, 3, "row 1010"), 1012: (1012, None, "other")}
    # The same values in other columns are a change, too, though their nulls move along.
    rows[1020], later[1020] = (1020, None, "1"), (1020, 1, None)
    path, columns = work_dir(spark, "publications"), "id long, n int, label string"
    publish_version(spark.createDataFrame(list(rows.values()), columns), "id", f"{path}/1", block_rows=100)
    shuffled = random.Random(1).sample(list(later.values()), len(later))
    publish_version(spark.createDataFrame(shuffled, columns), "id", f"{path}/2", like=f"{path}/1")
    publish_version(spark.createDataFrame(list(rows.values())[::-1], columns), "id", f"{path}/3", like=f"{path}/1")
    publish_version(spark.createDataFrame([], columns), "id", f"{path}/4", like=f"{path}/1")

    want = {}
    for k in rows.keys() | later.keys():
        if k not in later or k not in rows:
            want[k] = ("removed" if k in rows else "added", None)
        elif rows[k] != later[k]:
            want[k] = ("altered", [c for c, a, b in zip(("id", "n", "label"), rows[k], later[k]) if a != b])
    assert {r["id"]: (r[1], r[2]) for r in version_changes(spark, "id", f"{path}/1", f"{path}/2").collect()} == want
    assert len(changed_blocks(spark, f"{path}/1", f"{path}/2")) == 4  # of more than thirty
    assert version_changes(spark, "id", f"{path}/1", f"{path}/3").collect() == []
    assert Counter(r["change"] for r in version_changes(spark, "id", f"{path}/4", f"{path}/1").collect()) == {"added": len(rows)}


def test_a_table_in_key_order_is_published_the_same(spark):
    path = work_dir(spark, "publications")
    rows = spark.range(2000).withColumn("n", F.col("id") % 7)
    publish_version(rows.orderBy(F.rand(1)), "id", f"{path}/1", block_rows=100)
    publish_version(rows, "id", f"{path}/2", like=f"{path}/1", ordered=True)
    assert spark.read.parquet(f"{path}/2/rows").count() == 2000 and changed_blocks(spark, f"{path}/1", f"{path}/2") == []


def test_near_repeats_shuffle_the_compared_trips_once(spark, sf0001):
    found = near_repeated_trips(TripTables(spark, sf0001).trips())
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def test_report_follows_corrections(spark):
    rng = random.Random(2)
    store = work_dir(spark, "report")

    def month(name: str, n: int) -> list[tuple]:
        return [(i, name, 1, START + dt.timedelta(days=rng.randint(0, 3)), START, rng.choice([7, 8, None]), 9, rng.choice([None, 1.25, -2.5]), str(i)) for i in range(n)]

    def sums(rows: list[tuple]) -> dict:
        out: dict = {}
        for r in rows:
            n, total = out.get((r[3].date(), r[5]), (0, Decimal(0)))
            out[r[3].date(), r[5]] = n + 1, total + Decimal(str(r[7] or 0))
        return out

    def report(delivery: int) -> dict:
        return {(r[0], r[1]): tuple(r)[2:] for r in daily_zone_revenue(spark, store, delivery).collect()}

    february, faulty, march = month("2024-02", 40), month("2024-03", 5), month("2024-03", 60)
    repeated = march + [(1000 + r[0], *r[1:]) for r in march]  # copies count once
    for delivery, rows in enumerate([february + faulty, repeated, repeated], start=1):
        deliver_months(spark, store, spark.createDataFrame(rows, TRIPS), delivery)
    before, after = sums(february + faulty), sums(february + march)
    none = (0, Decimal(0))
    want = {k: (*after.get(k, none), *[a - b for a, b in zip(after.get(k, none), before.get(k, none))]) for k in before.keys() | after.keys()}
    assert report(2) == want
    assert report(3) == {k: (*v, 0, Decimal(0)) for k, v in after.items()}
