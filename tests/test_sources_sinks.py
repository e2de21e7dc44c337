"""Readers and writers: tokens, strict timestamp text, month choice, replacement and publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import sinks
from starmart.functions.timestamps import parse_wallclock_text, wallclock_text_readable
from starmart.schemas import LANDING_SCHEMA, NA_TOKENS, TRIP_SCHEMA
from starmart.sources import conform_legacy_trips, latest_month, list_landing, monthly_files, scan_csv_lookup
from starmart.sources.trips import conform_to_schema
from starmart.tables import TripTables


def test_csv_lookup_nulls_whole_tokens_only(spark):
    # A made-up lookup file for the test.
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "zones.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Newark Airport","EWR"\n')
        f.write('264,"Unknown","NV","N/A"\n')
        f.write('265,"Unknown","NA","N/A"\n')
        f.write('266,"Unknown"," NA ",""\n')
    rows = {r.LocationID: r for r in scan_csv_lookup(spark, path).collect()}
    assert rows[264].Zone == "NV" and rows[264].service_zone is None
    assert rows[265].Zone is None
    assert rows[266].Zone == " NA " and rows[266].service_zone is None
    assert "NA" in NA_TOKENS and "NV" not in NA_TOKENS


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-02-28 08:15:00", dt.datetime(2022, 2, 28, 8, 15)),
        ("2022-02-28T08:15:00", dt.datetime(2022, 2, 28, 8, 15)),
        ("2022-02-28 08:15:00.000000", dt.datetime(2022, 2, 28, 8, 15)),
        ("2022-02-28 08:15:00.5", dt.datetime(2022, 2, 28, 8, 15, 0, 500000)),
        ("2021-03-14 02:30:00", dt.datetime(2021, 3, 14, 2, 30)),
        ("2022-02-30 08:15:00", None),
        ("31/12/2021 23:59", None),
        ("unknown", None),
        ("2022-02-28 08:15:60", None),
        ("", None),
    ],
)
def test_strict_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_wallclock_text(F.col("t")).alias("v"), wallclock_text_readable(F.col("t")).alias("ok")).first()
    assert row.v == expected
    assert row.ok == (expected is not None or text == "")


def test_conform_legacy_quarantines_and_types(spark, sf0001):
    legacy = TripTables(spark, sf0001).legacy()
    conformed, quarantine = conform_legacy_trips(legacy)
    assert conformed.schema == TRIP_SCHEMA
    assert conformed.count() + quarantine.count() == legacy.count()
    assert set(quarantine.columns) == set(legacy.columns) | {"reason"}


def test_schema_matching_ignores_case_and_keeps_extras(spark):
    df = spark.createDataFrame([(1, 2.5, "x")], "SRC_POS long, airport_fee double, tag string")
    out = conform_to_schema(df)
    assert out.columns[-2:] == ["Airport_fee", "tag"]
    assert out.first().Airport_fee == 2.5


def _listing(spark, paths):
    rows = [(p, 10, dt.datetime(2024, 1, 1)) for p in paths]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_latest_month_rules(spark):
    listing = _listing(
        spark,
        [
            "landing/yellow_taxi/yellow_tripdata_1998-10.parquet",
            "landing/yellow_taxi/yellow_tripdata_1998-12.parquet",
            "landing/yellow_taxi/yellow_tripdata_1999-03.parquet",
            "landing/yellow_taxi/yellow_tripdata_1999-01.parquet.part",
            "landing/yellow_taxi/YELLOW_TRIPDATA_1999-02.PARQUET",
            "landing/yellow_taxi/sub/yellow_tripdata_1999-02.parquet",
            "landing/yellow_taxi/yellow_tripdata_1999-13.parquet",
        ],
    )
    assert latest_month(listing, "1999-03") == "1999-03"
    assert latest_month(listing, "1999-02") == "1998-12"
    assert latest_month(listing, "1998-11") == "1998-10"
    with pytest.raises(LookupError):
        latest_month(listing, "1998-09")
    assert monthly_files(listing).count() == 3


def test_listing_a_real_folder(spark):
    root = tempfile.mkdtemp()
    df = spark.createDataFrame([(1,)], "a int")
    for month in ("1999-01", "1999-02"):
        df.write.parquet(os.path.join(root, "landing", "yellow_taxi", f"yellow_tripdata_{month}.parquet"))
    listing = list_landing(spark, root)
    # Spark writes each month as a folder of parts; the folder is listed once under its name.
    paths = sorted(r.path for r in listing.collect())
    assert paths == [
        "landing/yellow_taxi/yellow_tripdata_1999-01.parquet",
        "landing/yellow_taxi/yellow_tripdata_1999-02.parquet",
    ]
    assert latest_month(listing, "1999-03") == "1999-02"


def test_replace_table_replaces_rows_and_schema(spark):
    target = os.path.join(tempfile.mkdtemp(), "t")
    sinks.replace_table(spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double"), target)
    sinks.replace_table(spark.createDataFrame([(5,)], "x int"), target)
    back = spark.read.parquet(target)
    assert back.columns == ["x"] and [r.x for r in back.collect()] == [5]


def test_publish_replaces_whole_tables_and_leaves_others(spark):
    ns = "pub_test_ns"
    loc = os.path.join(tempfile.mkdtemp(), "wh")
    big = {"a": spark.range(5).toDF("v"), "b": spark.range(3).toDF("v")}
    sinks.publish_tables(spark, big, ns, location=loc)
    spark.range(2).toDF("w").write.saveAsTable(f"{ns}.other")
    counts = {r.table_name: r.row_count for r in sinks.publish_tables(spark, {"a": spark.range(1).toDF("q")}, ns).collect()}
    assert counts == {"a": 1}
    assert spark.table(f"{ns}.a").columns == ["q"]
    assert spark.table(f"{ns}.b").count() == 3 and spark.table(f"{ns}.other").count() == 2


def test_failed_build_leaves_published_tables(spark):
    ns = "pub_fail_ns"
    loc = os.path.join(tempfile.mkdtemp(), "wh")
    sinks.publish_tables(spark, {"a": spark.range(4).toDF("v")}, ns, location=loc)
    failing = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("v"))
    with pytest.raises(Exception):
        sinks.publish_tables(spark, {"a": spark.range(9).toDF("v"), "b": failing}, ns)
    assert spark.table(f"{ns}.a").count() == 4


def test_a_stop_between_two_tables_leaves_both_readable(spark, monkeypatch):
    ns = "pub_stop_ns"
    sinks.publish_tables(spark, {"a": spark.range(4).toDF("v"), "b": spark.range(4).toDF("v")}, ns, location=f"{tempfile.mkdtemp()}/wh")
    run, done = type(spark).sql, []

    def stops_at_the_second_switch(self, text, *args, **kwargs):
        if "REPLACE VIEW" in text:
            done.append(text)
            if len(done) == 2:
                raise KeyboardInterrupt
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stops_at_the_second_switch)
    with pytest.raises(KeyboardInterrupt):
        sinks.publish_tables(spark, {"a": spark.range(9).toDF("w"), "b": spark.range(9).toDF("w")}, ns)
    assert spark.table(f"{ns}.a").columns == ["w"] and spark.table(f"{ns}.a").count() == 9
    assert spark.table(f"{ns}.b").columns == ["v"] and spark.table(f"{ns}.b").count() == 4


def test_a_plain_table_gives_way_to_a_published_one(spark):
    ns = "pub_plain_ns"
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{tempfile.mkdtemp()}/wh'")
    spark.range(2).toDF("old").write.saveAsTable(f"{ns}.a")
    assert [r.row_count for r in sinks.publish_tables(spark, {"a": spark.range(3).toDF("v")}, ns).collect()] == [3]
    assert spark.table(f"{ns}.a").columns == ["v"]


def test_files_of_one_folder_may_differ_in_types_and_columns(spark):
    from starmart.sources.trips import scan_trip_records

    folder = tempfile.mkdtemp()
    whole = spark.createDataFrame([(1, 2), (2, None)], "VendorID int, passenger_count long")
    floating = spark.createDataFrame([(3, 4.0, "x"), (4, float("nan"), None)], "VendorID int, passenger_count double, cbd string")
    whole.coalesce(1).write.parquet(f"{folder}/2024-01")
    floating.coalesce(1).write.parquet(f"{folder}/2024-02")
    whole.coalesce(1).write.parquet(f"{folder}/2024-03")
    got = scan_trip_records(spark, f"{folder}/*").orderBy("src_pos").select("src_pos", "VendorID", "passenger_count", "cbd")
    rows = [(0, 1, 2, None), (1, 2, None, None), (2, 3, 4, "x"), (3, 4, None, None), (4, 1, 2, None), (5, 2, None, None)]
    assert [tuple(r) for r in got.collect()] == rows


def test_landing_order_from_file_and_row_position(spark):
    from starmart.sources.trips import scan_trip_records

    folder = tempfile.mkdtemp()
    base = spark.createDataFrame([(i, f"2024-0{1 + i // 3}") for i in range(6)], "VendorID int, file_month string")
    base.where("VendorID < 3").coalesce(1).write.parquet(os.path.join(folder, "a"))
    base.where("VendorID >= 3").coalesce(1).write.parquet(os.path.join(folder, "b"))
    got = scan_trip_records(spark, os.path.join(folder, "*")).select("src_pos", "VendorID").collect()
    order = [r.VendorID for r in sorted(got, key=lambda r: r.src_pos)]
    assert order == [0, 1, 2, 3, 4, 5]
    assert len({r.src_pos for r in got}) == 6


def test_timestamp_text_in_current_layout(spark):
    ok = spark.createDataFrame([("2024-01-01 00:10:00",), ("",), (None,)], "tpep_pickup_datetime string")
    got = [r.tpep_pickup_datetime for r in conform_to_schema(ok).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 10), None, None]
    # Deliberately malformed text, made up for the test.
    bad = spark.createDataFrame([("2024-02-30 00:10:00",)], "tpep_pickup_datetime string")
    with pytest.raises(Exception):
        conform_to_schema(bad).collect()
