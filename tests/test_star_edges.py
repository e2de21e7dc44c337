"""Edge cases of the star schema on small hand-built trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import dense_row_id, order_cuts, with_bucket
from starmart.operators.lookup import checked_small
from starmart.plans import star
from starmart.schemas import TRIP_SCHEMA, ZONE_SCHEMA
from starmart.sources.zones import scan_zone_lookup


def _trip(src_pos, pu, do, rate, pu_id, do_id, pay, fare, month="2024-01"):
    return (
        src_pos, month, 1, pu, do, 1, 1.5, rate, "N", pu_id, do_id, pay,
        fare, 0.0, 0.5, 0.0, 0.0, 1.0, fare + 1.5, 2.5, 0.0,
    )


# Hand-made trips and zones, made up for these tests.
T0 = dt.datetime(2024, 1, 1, 0, 10)
T1 = dt.datetime(2024, 1, 1, 0, 25)
YE0 = dt.datetime(2023, 12, 31, 23, 50)
YE1 = dt.datetime(2024, 1, 1, 0, 5)

ROWS = [
    _trip(0, T0, T1, 1, 1, 2, 1, 52.0),
    _trip(1, YE0, YE1, None, 24, 25, 0, 9.3),
    _trip(2, T0, T1, 1, 1, 2, 1, 52.0),  # copy of 0
    _trip(3, dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 10), 7, 999, 2, 7, -5.0),
    _trip(4, YE0, YE1, None, 24, 25, 0, 9.3),  # copy of 1: nulls compare equal
    _trip(5, None, None, 99, 1, 2, 5, 0.0),
    _trip(6, T0, T1, 1, 1, 2, 1, 53.0),  # same times as 0, its own trip
]


@pytest.fixture()
def trips(spark):
    return spark.createDataFrame(ROWS, TRIP_SCHEMA)


@pytest.fixture()
def zones(spark):
    rows = [(i + 1, f"B{i % 5}", f"Z{i}", "Boro Zone") for i in range(23)]
    rows += [(24, "EUROPE", "NV", "N/A"), (25, "MIDDLE EAST", "NA", "N/A")]
    return scan_zone_lookup(spark.createDataFrame(rows, ZONE_SCHEMA))


def test_ids_follow_landing_order_and_skip_copies(trips):
    got = {r.src_pos: r.trip_id for r in star.trip_ids(trips).collect()}
    assert got == {0: 0, 1: 1, 3: 2, 5: 3, 6: 4}


def test_copy_landing_first_wins(spark):
    rows = [_trip(10, T0, T1, 1, 1, 2, 1, 5.0), _trip(3, T0, T1, 1, 1, 2, 1, 5.0)]
    out = star.survivors(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()
    assert [r.src_pos for r in out] == [3]


def test_datetime_parts_monday_zero_and_nulls(trips):
    dd = {r.datetime_id: r for r in star.datetime_dim(star.keyed_trips(trips)).collect()}
    assert dd[0].pickup_weekday == 0  # 2024-01-01 is a Monday
    assert dd[1].pickup_weekday == 6 and dd[1].pickup_year == 2023
    assert dd[2].pickup_hour == 2  # wall clock, no zone shift
    assert dd[3].pickup_hour is None and dd[3].tpep_pickup_datetime is None


def test_code_dimensions_keep_observed_codes_nulls_last(trips):
    rates = [tuple(r) for r in star.rate_code_dim(trips).collect()]
    assert rates == [(1, "Standard rate"), (7, None), (99, "Unknown"), (None, None)]
    pays = [tuple(r) for r in star.payment_type_dim(trips).collect()]
    assert pays == [(0, "Unknown"), (1, "Credit card"), (5, "Unknown"), (7, None)]


def test_location_dimensions_use_tokens(trips, zones):
    z = checked_small(zones, "LocationID", require_unique=True)
    pu = [tuple(r) for r in star.pickup_location_dim(trips, z).collect()]
    assert pu == [(1, "B0", "Z0"), (24, "EUROPE", "NV"), (999, None, None)]
    do = [tuple(r) for r in star.dropoff_location_dim(trips, z).collect()]
    assert do == [(2, "B1", "Z1"), (25, "MIDDLE EAST", None)]


def test_fact_projection_equals_joined_form(trips, zones):
    keyed = star.keyed_trips(trips)
    tables = star.star_schema(trips, zones, keyed=keyed)
    direct = sorted(tuple(r) for r in tables["fact_table"].collect())
    joined = sorted(tuple(r) for r in star.fact_table_joined(keyed, tables).collect())
    assert direct == joined and len(direct) == 5


def test_star_view_equals_joining_the_six_tables(trips, zones):
    keyed = star.keyed_trips(trips)
    tables = star.star_schema(trips, zones, keyed=keyed)
    view = star.star_view(keyed, zones)
    assert view.columns == star.STAR_VIEW_COLUMNS
    by_id = {r.trip_id: r for r in view.collect()}
    assert by_id == {r.trip_id: r for r in star.joined_star(tables).collect()}
    assert view.count() == 5


def test_repeated_lookup_key_is_rejected(spark, trips):
    rows = [(1, "A", "X", "Boro Zone"), (1, "B", "Y", "Boro Zone")]
    with pytest.raises(ValueError):
        star.star_schema(trips, spark.createDataFrame(rows, ZONE_SCHEMA))


def test_empty_input_gives_empty_tables(spark, zones):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    tables = star.star_schema(empty, zones, keyed=star.keyed_trips(empty))
    for name, df in tables.items():
        assert df.count() == 0, name


def test_extra_column_counts_in_dedup(spark):
    rows = [_trip(0, T0, T1, 1, 1, 2, 1, 5.0), _trip(1, T0, T1, 1, 1, 2, 1, 5.0)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA).withColumn("extra_tag", F.col("src_pos"))
    assert star.survivors(df).count() == 2


def test_dense_ids_do_not_depend_on_partitioning(spark):
    # Unique but gapped order values, in many partitions.
    df = spark.range(0, 50_000, 1, 13).select((F.col("id") * 7 + 3).alias("pos"))
    ids = dense_row_id(df.repartition(17), "pos", "rid")
    bad = ids.where(F.col("rid") != (F.col("pos") - 3) / 7).count()
    assert bad == 0
    per_month = dense_row_id(
        df.withColumn("m", (F.col("pos") % 3).cast("string")), "pos", "rid", partition_cols=["m"]
    )
    stats = per_month.groupBy("m").agg(F.min("rid"), F.max("rid"), F.count("*"), F.countDistinct("rid")).collect()
    for r in stats:
        assert r[1] == 0 and r[2] == r[3] - 1 and r[4] == r[3]


def test_lookup_left_join_fans_out_and_matches_null(spark):
    from starmart.operators.lookup import lookup_left_join

    keys = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n")], "id int, name string")
    rows = sorted(lookup_left_join(keys, lookup, "k", "id", {"name": "name"}).collect(), key=lambda r: (r.k is None, r.k or 0, r.name or ""))
    assert [tuple(r) for r in rows] == [(1, "a"), (1, "b"), (2, None), (None, "n")]


def test_wallclock_durations_ignore_session_zone(spark):
    from starmart.functions.calendar import minutes_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 1, 59), dt.datetime(2023, 3, 12, 3, 1))], "a timestamp_ntz, b timestamp_ntz")
        # Wall-clock difference across the spring-forward night, as written on the meter.
        assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 62.0
        dd = star.datetime_dim(star.keyed_trips(spark.createDataFrame(ROWS, TRIP_SCHEMA))).collect()
        assert {r.datetime_id: r.pickup_hour for r in dd}[2] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_drifted_layout_gives_the_same_tables(spark, zones):
    from starmart.sources.trips import conform_to_schema

    base = spark.createDataFrame(ROWS, TRIP_SCHEMA)
    # RatecodeID as double with NaN where the meter sent nothing, and a lower-case airport_fee.
    drifted = base.withColumn(
        "RatecodeID",
        F.when(F.col("src_pos") == 1, F.lit(float("nan"))).otherwise(F.col("RatecodeID").cast("double")),
    ).withColumnRenamed("Airport_fee", "airport_fee")
    a = star.star_schema(base, zones, keyed=star.keyed_trips(base))
    again = conform_to_schema(drifted)
    b = star.star_schema(again, zones, keyed=star.keyed_trips(again))
    for name in a:
        assert sorted(map(str, a[name].collect())) == sorted(map(str, b[name].collect())), name


def test_tables_do_not_change_with_partitioning(spark, sf0001):
    from starmart.tables import TripTables

    t = TripTables(spark, sf0001)
    trips, zones = t.trips(), t.zones()
    shuffled = trips.repartition(7, "payment_type")
    a = star.star_schema(trips, zones, keyed=star.keyed_trips(trips))
    b = star.star_schema(shuffled, zones, keyed=star.keyed_trips(shuffled))
    for name in a:
        assert sorted(map(str, a[name].collect())) == sorted(map(str, b[name].collect())), name
    fact = a["fact_table"]
    assert fact.where("trip_id != datetime_id").count() == 0
    assert fact.agg({"trip_id": "max"}).first()[0] == fact.count() - 1


def test_sort_nulls_last(spark):
    from starmart.operators.lookup import sort_nulls_last

    df = spark.createDataFrame([(None,), (3,), (1,)], "k int")
    assert [r.k for r in sort_nulls_last(df, "k").collect()] == [1, 3, None]


def test_a_far_off_position_does_not_crowd_the_others_into_one_bucket(spark):
    near = spark.range(200_000).select(F.col("id").alias("pos"))
    df = near.unionByName(spark.createDataFrame([(10**15,), (-(10**12),)], "pos long"))
    cuts = order_cuts(df, "pos")
    buckets = with_bucket(df, "pos", cuts).groupBy("__bucket").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"))
    rows = buckets.orderBy("__bucket").collect()
    assert max(r.n for r in rows) <= 1024
    assert all(a.hi < b.lo for a, b in zip(rows, rows[1:]))
    ids = dense_row_id(df, "pos", "rid", cuts).where("rid <> CASE WHEN pos < 0 THEN 0 WHEN pos > 1000000 THEN 200001 ELSE pos + 1 END")
    assert ids.isEmpty()


def test_zeros_of_either_sign_and_nan_are_equal_between_copies(spark):
    fares = [0.0, -0.0, float("nan"), float("nan")] * 5
    rows = [_trip(i, T0, T1, 1, 1, 2, 1, 1.0)[:12] + (fare, *[0.0] * 8) for i, fare in enumerate(fares)]
    kept = star.survivors(spark.createDataFrame(rows, TRIP_SCHEMA).repartition(7))
    assert sorted(r.src_pos for r in kept.collect()) == [0, 2]
