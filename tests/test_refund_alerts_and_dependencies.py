"""Refund alerts across batches and restarts, and column dependencies against every possible set."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import combinations

import pytest

from starmart.operators import dependencies
from starmart.operators.dependencies import column_dependencies
from starmart.schemas import TRIP_COLUMNS, TRIP_SCHEMA


def _record(pos, month, total, vendor=1, zone=5, minute=0):
    """A trip made up for the test."""
    year, number = map(int, month.split("-"))
    values = dict.fromkeys(TRIP_COLUMNS)
    pickup = dt.datetime(year, number, 3, 8, minute)
    values |= {"src_pos": pos, "file_month": month, "VendorID": vendor, "PULocationID": zone, "tpep_pickup_datetime": pickup, "total_amount": total}
    return tuple(values.values())


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _brute_force(rows, names):
    out = set()
    for target, name in enumerate(names):
        minimal = []
        for size in range(len(names)):
            for chosen in combinations([i for i in range(len(names)) if i != target], size):
                if any(set(m) <= set(chosen) for m in minimal):
                    continue
                groups = {}
                for row in rows:
                    groups.setdefault(tuple(row[i] for i in chosen), set()).add(row[target])
                if all(len(values) == 1 for values in groups.values()):
                    minimal.append(chosen)
                    out.add((",".join(names[i] for i in chosen), name, len(groups)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_dependencies_equal_every_set_tried(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(40):
        a, b, c = rng.choice([None, 1, 2, 3]), rng.choice(["x", "X", "x ", None]), rng.choice([0.5, 1.5])
        rows.append((a, b, c, None if a is None else a % 2, f"{a}{b}", "same", rng.randrange(6)))
    names = ["a", "b", "c.d", "parity", "both", "constant", "noise"]
    df = spark.createDataFrame(rows + rows[:5], "a int, b string, `c.d` double, parity int, both string, constant string, noise int")
    got = column_dependencies(df)
    assert {tuple(r) for r in got.collect()} == _brute_force(rows, names)
    assert got.count() == len(_brute_force(rows, names))


def test_dependencies_of_small_tables(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert column_dependencies(empty).count() == 0
    one = spark.createDataFrame([(None, "x")], "a int, b string")
    assert {tuple(r) for r in column_dependencies(one).collect()} == {("", "a", 1), ("", "b", 1)}


@pytest.mark.parametrize("sent_whole", [0, 1000])
def test_all_rows_are_grouped_only_by_sets_that_parts_leave_open(spark, monkeypatch, sent_whole):
    rng = random.Random(5)
    rows = [(a, rng.randrange(9), rng.randrange(9), a // 3, rng.randrange(9)) for a in (rng.randrange(9) for _ in range(3000))]
    # One record breaks a rule that all others keep.
    rows.append((0, 0, 0, 2, 0))
    grouped = []
    count = dependencies._determined

    def counted(part, n_rows, sets, *seed):
        grouped.extend([n_rows] * len(sets))
        return count(part, n_rows, sets, *seed)

    monkeypatch.setattr(dependencies, "_determined", counted)
    monkeypatch.setattr(dependencies, "FIRST_PART", 100)
    monkeypatch.setattr(dependencies, "SENT_WHOLE", sent_whole)
    names = ["a", "b", "c", "third", "d"]
    got = column_dependencies(spark.createDataFrame(rows, "a int, b int, c int, third int, d int"))
    assert {tuple(r) for r in got.collect()} == _brute_force(rows, names)
    assert grouped.count(len(rows)) < len(grouped) / 2
