"""Raw monthly files, lasting publication, history edges, graphs without limits and models. Trips are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_wallclock_text
from starmart.operators.graph import bfs_hops, connected_components, pagerank
from starmart.plans import history, reports
from starmart.plans.refresh import refresh_from_files
from starmart.schemas import TRIP_SCHEMA
from starmart.session import work_dir
from starmart.sinks.warehouse import publish_to_warehouse, read_published
from starmart.sources.landing import monthly_files
from starmart.sources.raw_months import load_raw_months
from starmart.tables import TripTables


def trips(spark, rows: list[dict]):
    """Trips with the given values; the rest has plausible ones."""
    start = dt.datetime(2024, 1, 3, 8)
    base = {f.name: 1 if f.dataType.typeName() in ("integer", "long") else 1.0 for f in TRIP_SCHEMA.fields}
    base |= {"file_month": "2024-01", "store_and_fwd_flag": "N", "tpep_pickup_datetime": start,
             "tpep_dropoff_datetime": start + dt.timedelta(minutes=10)}
    return spark.createDataFrame([tuple((base | {"src_pos": i} | r).values()) for i, r in enumerate(rows)], TRIP_SCHEMA)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = chain.union(spark.createDataFrame([(5000, 5001), (6000, 6000)], "a long, b long"))
    found = connected_components(edges).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(0, 1501), (5000, 2), (6000, 1)]


def test_a_reached_limit_fails(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 5.0), (1, 3, 1.0)], "src int, dst int, w double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=1)
    assert {r["node"]: r["hops"] for r in bfs_hops(edges, edges.where("src = 1").select(F.col("src").alias("node"))).collect()} == {1: 0, 2: 1, 3: 1}


def test_text_patterns_end_at_the_end(spark):
    row = spark.range(1).select(*[parse_wallclock_text(F.lit("2024-01-02 03:04:05" + end)).alias(f"c{i}") for i, end in enumerate(["", "\n"])]).first()
    assert row[0] is not None and row[1] is None
    paths = [("landing/yellow_taxi/yellow_tripdata_2024-01.parquet",), ("landing/yellow_taxi/yellow_tripdata_2024-01.parquet\n",)]
    assert monthly_files(spark.createDataFrame(paths, "path string")).count() == 1


@pytest.fixture(scope="module")
def raw_folder(spark):
    folder = work_dir(spark, "raw")
    plain = trips(spark, [{"fare_amount": float(i // 2)} for i in range(6)]).coalesce(1).drop("src_pos", "file_month")
    first = plain.withColumn("passenger_count", F.lit(float("nan"))).withColumnRenamed("Airport_fee", "airport_fee")
    first.write.parquet(f"{folder}/yellow_tripdata_2023-12.parquet")
    plain.withColumn("new_fee", F.lit(0.75)).write.parquet(f"{folder}/yellow_tripdata_2024-01.parquet")
    plain.write.parquet(f"{folder}/yellow_tripdata_2024-13.parquet")
    return folder


def test_raw_months_with_changing_columns(spark, raw_folder):
    rows = load_raw_months(spark, raw_folder).orderBy("file_month", "file_pos").collect()
    assert [(r["file_month"], r["file_pos"]) for r in rows] == [(m, i) for m in ("2023-12", "2024-01") for i in range(6)]
    assert [(r["passenger_count"], r["new_fee"], r["Airport_fee"]) for r in rows[::6]] == [(None, None, 1.0), (1, 0.75, 1.0)]


def test_refresh_from_files_publishes_for_others(spark, raw_folder, sf0001):
    zones, warehouse = TripTables(spark, sf0001).zones(), work_dir(spark, "warehouse")
    refresh_from_files(spark, raw_folder, zones, "2024-05", work_dir(spark, "refresh"), warehouse)
    other = spark.newSession()
    assert sorted(r["trip_id"] for r in read_published(other, warehouse, "fact_table").collect()) == [0, 1, 2]
    with pytest.raises(LookupError):
        refresh_from_files(spark, raw_folder, zones, "2020-01", work_dir(spark, "refresh"), warehouse)
    broken = {"rate_code_dim": spark.range(1), "fact_table": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))}
    with pytest.raises(Exception, match="stopped"):
        publish_to_warehouse(spark, broken, warehouse)
    assert read_published(other, warehouse, "rate_code_dim").columns != ["id"]
    publish_to_warehouse(spark, {"fact_table": spark.range(7)}, warehouse)
    assert read_published(other, warehouse, "fact_table").count() == 7


def test_month_redelivered_empty_is_deleted(spark):
    path = work_dir(spark, "history")
    both = trips(spark, [{}, {"fare_amount": 2.0}, {"file_month": "2024-02"}])
    history.load_months(both, path)
    actions = history.merge_month(spark, path, both.where("file_month = '2024-01'"), "2024-02")
    assert [tuple(r) for r in actions.collect()] == [("delete", 1)]
    assert [r["file_month"] for r in history.read_history(spark, path).collect()] == ["2024-01"] * 2


def test_backfill_lists_months_without_records(spark, sf0001):
    files = [(f"landing/yellow_taxi/yellow_tripdata_2024-0{m}.parquet",) for m in (1, 2)]
    runs = work_dir(spark, "backfill")
    legacy = TripTables(spark, sf0001).legacy()
    got = history.backfill(spark, spark.createDataFrame(files, "path string"), trips(spark, [{}, {}]), legacy, f"{runs}/history", f"{runs}/progress")
    assert sorted((r["file_month"], r["rows_read"], r["trips_loaded"]) for r in got.collect()) == [("2024-01", 2, 1), ("2024-02", 0, 0)]


def test_extra_columns_tell_trips_apart(spark):
    two = trips(spark, [{}, {}]).withColumn("fee", F.col("src_pos").cast("double"))
    assert reports.monthly_summary(two).first()["trips"] == 2
