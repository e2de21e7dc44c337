"""Smallest fleet, breaks in demand and the placed fact table. Trips are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import demand_levels, fleet
from starmart.session import work_dir
from starmart.sinks.fact_files import write_by_time_and_zone
from tests.test_months_and_models import trips

START = dt.datetime(2024, 1, 3, 23)


def linked(made: list[tuple]) -> int:
    """Most trips that can follow another in the same taxi, by trying augmenting paths."""
    taken: dict[int, int] = {}

    def follow(i: int, seen: set[int]) -> bool:
        for j, (zone, start, _, _) in enumerate(made):
            if j not in seen and zone == made[i][3] and start >= made[i][2]:
                seen.add(j)
                if j not in taken or follow(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(follow(i, set()) for i in range(len(made)))


@pytest.mark.parametrize("seed", range(3))
def test_smallest_fleet_equals_a_matching(spark, seed):
    rng = random.Random(seed)
    made = [(rng.randint(1, 3), t := rng.randint(0, 90), t + rng.randint(1, 30), rng.randint(1, 3)) for _ in range(60)]
    made = sorted(set(made))
    rows = [{"PULocationID": a, "tpep_pickup_datetime": START + dt.timedelta(minutes=s), "DOLocationID": b,
             "tpep_dropoff_datetime": START + dt.timedelta(minutes=e)} for a, s, e, b in made]
    odd = [{"PULocationID": None}, {"tpep_pickup_datetime": START, "tpep_dropoff_datetime": START}, rows[0]]
    got = fleet.smallest_fleet(trips(spark, rows + odd)).collect()
    assert sum(r["taxis_starting"] for r in got) == sum(r["taxis_ending"] for r in got) == len(made) - linked(made)
    assert {r["location_id"]: r["pickups"] for r in got if r["pickups"]} == Counter(a for a, *_ in made)
    assert fleet.smallest_fleet(trips(spark, rows).where("false")).count() == 0


def price_of(daily: np.ndarray, cuts: tuple[int, ...]) -> float:
    parts = np.split(daily, cuts)
    noise = max(1, np.square(np.diff(daily)).mean() / 2 / daily.mean())
    return sum(-2 * p.sum() * np.log(p.mean()) for p in parts if p.sum()) + len(cuts) * 3 * np.log(len(daily)) * noise


@pytest.mark.parametrize("levels", [(5, 5, 5), (9, 2, 9), (0, 6, 1), (30, 30, 20)])
def test_breaks_give_the_cheapest_split(levels):
    daily = np.random.default_rng(sum(levels)).poisson(np.repeat(levels, 7)).astype(float)
    every = [c for n in range(4) for c in itertools.combinations(range(1, 21), n) if min(np.diff([0, *c, 21])) >= 4]
    found = demand_levels.level_breaks(daily, shortest=4)
    assert price_of(daily, tuple(found)) == pytest.approx(min(price_of(daily, c) for c in every))


def test_demand_level_breaks(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(60) if d != 40]
    rows = [{"PULocationID": zone, "file_month": f"{day:%Y-%m}", "tpep_pickup_datetime": day + dt.timedelta(minutes=m)}
            for day in days for zone, n in [(1, 10 if day < days[30] else 3), (2, 5)] for m in range(n)]
    rows += [{"PULocationID": 3, "file_month": "2024-01", "tpep_pickup_datetime": dt.datetime(2037, 1, 1)}, {"PULocationID": None}]
    made = trips(spark, rows)
    got = [tuple(r) for r in demand_levels.demand_level_breaks(made).collect()]
    assert got == [(1, days[30].date(), 10, pytest.approx(3 * 29 / 30))]
    assert demand_levels.demand_level_breaks(made.where("false")).count() == 0


def share_opened(rows: list, n_files: int) -> tuple[float, float, float]:
    """Mean share of files whose ranges hold a trip's zone, its time, and both."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    ids = np.array([r[3] for r in rows])
    values = [np.array([r[2] for r in rows]), np.array([r[1] for r in rows], "datetime64[us]").astype("int64")]
    inside = []
    for v in values:
        ranges = [(v[ids == f].min(), v[ids == f].max()) for f in np.unique(ids)]
        inside.append(np.array([(low <= v) & (v <= high) for low, high in ranges]))
    return tuple(hits.sum(axis=0).mean() / n_files for hits in (*inside, inside[0] & inside[1]))


def test_reports_open_few_files(spark, sf001):
    rows = jobs.fact_table_by_time_and_zone(spark, sf001).collect()
    sizes = Counter(r["file_id"] for r in rows)
    assert sorted(r["trip_id"] for r in rows) == list(range(len(rows))) and len(rows) == jobs.dedup_trips(spark, sf001).count()
    assert len(sizes) == 64 and max(sizes.values()) <= 2 * len(rows) / 64
    zone, time, both = share_opened(rows, 64)
    assert zone <= 1 / 4 and time <= 1 / 4 and both <= 1 / 16


def test_one_moment_and_missing_values_fill_all_files(spark):
    facts = spark.range(4000).select(
        F.col("id").alias("trip_id"), F.when(F.col("id") % 3 > 0, 7).alias("pickup_location_id"),
        F.when(F.col("id") % 2 > 0, F.lit(START)).cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    path = work_dir(spark, "facts")
    write_by_time_and_zone(facts, path, files=10)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("file_id").count().collect()]
    assert len(sizes) == 9 and sum(sizes) == 4000 and max(sizes) < 1.5 * 4000 / 9
