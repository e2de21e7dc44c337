"""Queries without exact reference SQL, checked against brute force or their stated bounds."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import history, network, reports, star
from starmart.tables import TripTables
from tests.compare import _norm


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [_norm(v) for v in t])


@pytest.fixture(scope="module")
def t01(spark, sf001):
    return TripTables(spark, sf001)


def _edges(trips):
    return {(r.src, r.dst): r.w for r in network.zone_edges(trips).collect()}


def test_pagerank_matches_power_iteration(t01):
    trips = t01.trips()
    edges = _edges(trips)
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {x.location_id: x.rank for x in network.zone_flow_pagerank(trips).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-8


def test_components_match_union_find(t01):
    trips = t01.trips()
    pair = defaultdict(int)
    for (a, b), w in _edges(trips).items():
        if a != b:
            pair[(min(a, b), max(a, b))] += w
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), w in pair.items():
        if w >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expect = {x: find(x) for x in parent}
    got = {r.location_id: r.component_id for r in network.zone_components(trips).collect()}
    assert got == expect


def test_sessions_match_sorted_scan(spark, sf0001):
    trips = TripTables(spark, sf0001).trips()
    got = sorted(tuple(r) for r in reports.zone_idle_sessions(trips).collect())
    per_zone = defaultdict(list)
    for r in star.survivors(trips).select("PULocationID", "tpep_pickup_datetime").collect():
        if r[0] is not None and r[1] is not None:
            per_zone[r[0]].append(r[1])
    expect = []
    for z, ts in per_zone.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 1800:
                expect.append((z, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        expect.append((z, start, last, n))
    assert got == sorted(expect)


def test_history_reload_is_idempotent_and_merge_restores(spark, t01):
    trips = t01.trips()
    path = os.path.join(tempfile.mkdtemp(), "h")
    history.load_months(trips, path)
    full = sorted(tuple(r) for r in history.read_history(spark, path).collect())
    history.load_months(trips, path, ["2024-03"])
    assert sorted(tuple(r) for r in history.read_history(spark, path).collect()) == full
    history.load_months(trips.where((F.col("file_month") != "2024-03") | (F.col("src_pos") % 2 == 0)), path, ["2024-03"])
    assert sorted(tuple(r) for r in history.read_history(spark, path).collect()) != full
    history.merge_month(spark, path, trips, "2024-03")
    assert sorted(tuple(r) for r in history.read_history(spark, path).collect()) == full


def test_backfill_resumes_to_same_result(spark, sf0001):
    t = TripTables(spark, sf0001)
    base = tempfile.mkdtemp()
    args = (spark, t.landing(), t.trips(), t.legacy())
    history.backfill(*args, f"{base}/a/h", f"{base}/a/p", stop_after=5)
    first = {r["file_month"] for r in spark.read.parquet(f"{base}/a/p").collect()}
    assert len(first) == 5  # each month is recorded by itself
    resumed = history.backfill(*args, f"{base}/a/h", f"{base}/a/p")
    straight = history.backfill(*args, f"{base}/b/h", f"{base}/b/p", at_once=8)
    assert _sorted(resumed) == _sorted(straight)
    assert _sorted(spark.read.parquet(f"{base}/a/h")) == _sorted(spark.read.parquet(f"{base}/b/h"))
