"""Runnable jobs: each takes a session and the storage root of the input tables.

A root holds ``trip_records``, ``trip_records_legacy``, ``taxi_zones`` and
``landing_files`` (see :mod:`starmart.tables`). Each job returns a lazy
DataFrame; jobs that write (staging, publishing, history, streams, models)
write below the session's checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import sinks, sources
from starmart.operators.lookup import checked_small
from starmart.plans import fleet, history, legacy, models, network, profiles, quality, refresh, reports, sketches, star
from starmart.schemas import LANDING_SCHEMA, LEGACY_SCHEMA, PICKUP, TRIP_COLUMNS
from starmart.session import work_dir
from starmart.sinks.fact_files import write_by_time_and_zone
from starmart.streaming import landing_watch, late, streams
from starmart.tables import TripTables


def _t(spark: SparkSession, root: str) -> TripTables:
    return TripTables(spark, root)


# Sources -------------------------------------------------------------------


def scan_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Every trip record, typed by the declared layout."""
    return _t(spark, root).trips()


def scan_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup with missing-value tokens as nulls."""
    return _t(spark, root).zones()


def scan_csv_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup shipped as quoted CSV: written as CSV text from the table, read back typed and token-nulled."""
    path = f"{work_dir(spark, 'scan_csv_lookup')}/zones_csv"
    raw = _t(spark, root).zones_raw()
    (
        raw.write.option("header", True)
        .option("quoteAll", True)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return sources.scan_csv_lookup(spark, path)


# Star schema ---------------------------------------------------------------


def dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips, the earliest-landed copy of each."""
    return star.survivors(_t(spark, root).trips())


def assign_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """``(src_pos, trip_id)``: dense ids 0 to n-1 in landing order."""
    return star.trip_ids(_t(spark, root).trips())


def datetime_dim(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension, one row per distinct trip."""
    return star.datetime_dim(star.keyed_trips(_t(spark, root).trips()))


def rate_code_dim(spark: SparkSession, root: str) -> DataFrame:
    """Observed rate codes with labels."""
    return star.rate_code_dim(_t(spark, root).trips())


def payment_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Observed payment types with labels."""
    return star.payment_type_dim(_t(spark, root).trips())


def pickup_location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Observed pickup zones with borough and zone name."""
    t = _t(spark, root)
    return star.pickup_location_dim(t.trips(), checked_small(t.zones(), "LocationID", require_unique=True))


def dropoff_location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Observed drop-off zones with borough and zone name."""
    t = _t(spark, root)
    return star.dropoff_location_dim(t.trips(), checked_small(t.zones(), "LocationID", require_unique=True))


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact table."""
    return star.fact_table(star.keyed_trips(_t(spark, root).trips()))


def fact_table_by_time_and_zone(spark: SparkSession, root: str) -> DataFrame:
    """The fact table stored in files of neighbouring zones and times, and the file that holds each trip."""
    path = work_dir(spark, "facts")
    star.fact_table(star.keyed_trips(_t(spark, root).trips()), PICKUP).write.parquet(f"{path}/keyed")
    write_by_time_and_zone(spark.read.parquet(f"{path}/keyed"), f"{path}/placed")
    return spark.read.parquet(f"{path}/placed").select("trip_id", PICKUP, "pickup_location_id", "file_id")


def surrogate_key_join(spark: SparkSession, root: str) -> DataFrame:
    """The fact table through explicit joins: keyed trips to the calendar dimension on the
    surrogate key and to the four code and zone dimensions on their codes, null matching null."""
    t = _t(spark, root)
    trips = t.trips()
    keyed = star.keyed_trips(trips)
    tables = star.star_schema(trips, t.zones(), keyed=keyed)
    dims = {k: (v if k == "datetime_dim" else checked_small(v)) for k, v in tables.items() if k != "fact_table"}
    return star.fact_table_joined(keyed, dims)


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """All six tables from one keyed set of trips, as the fact table joined back to every dimension."""
    t = _t(spark, root)
    return star.star_view(star.keyed_trips(t.trips()), t.zones())


# Reports -------------------------------------------------------------------


def revenue_by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips and revenue per pickup borough (null borough for unmatched ids)."""
    t = _t(spark, root)
    return reports.revenue_by_pickup_borough(t.trips(), t.zones())


def trips_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips and revenue per pickup weekday (Monday 0) and hour."""
    return reports.trips_by_hour_weekday(_t(spark, root).trips())


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares, tips and revenue per wall-clock pickup date."""
    return reports.daily_revenue(_t(spark, root).trips())


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file month: records, distinct trips, repeats, revenue and mean distance."""
    return reports.monthly_summary(_t(spark, root).trips())


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Trips, trip share and revenue per payment type with its label."""
    return reports.payment_mix(_t(spark, root).trips())


def tip_rate_by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """Tips as a fraction of fares for card-paid trips with a positive fare, per pickup borough."""
    t = _t(spark, root)
    return reports.tip_rate_by_pickup_borough(t.trips(), t.zones())


def rate_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and mean distance per rate code with its label."""
    return reports.rate_code_summary(_t(spark, root).trips())


def top_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` busiest (pickup, drop-off) zone pairs by distinct trips, ranked 1 to k."""
    t = _t(spark, root)
    return reports.top_od_pairs(t.trips(), t.zones())


def airport_pickups_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips from airport zones per zone and pickup hour, with mean total and airport fees."""
    t = _t(spark, root)
    return reports.airport_pickups_by_hour(t.trips(), t.zones())


def zone_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and passengers per zone and wall-clock hour."""
    return reports.zone_hourly_demand(_t(spark, root).trips())


def vendor_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of the distinct trips of every file month."""
    return reports.vendor_share_by_month(_t(spark, root).trips())


def trip_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean duration in minutes of trips with a positive duration, per pickup borough."""
    t = _t(spark, root)
    return reports.trip_duration_stats(t.trips(), t.zones())


def exact_fare_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile fare per pickup borough, negative fares included."""
    t = _t(spark, root)
    return reports.exact_fare_percentiles(t.trips(), t.zones())


def borough_payment_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by pickup borough and payment type with every subtotal and the grand total."""
    t = _t(spark, root)
    return reports.borough_payment_cube(t.trips(), t.zones())


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with the revenue and trips of the seven calendar dates ending on each date."""
    return reports.rolling_7day_revenue(_t(spark, root).trips())


def zone_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough; ties share a rank."""
    t = _t(spark, root)
    return reports.zone_revenue_rank(t.trips(), t.zones())


def midnight_crossing_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per file month: distinct trips, those ending on a later date, and those two or more dates later."""
    return reports.midnight_crossing_trips(_t(spark, root).trips())


def out_of_month_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips whose pickup month differs from their file month, with the month offset."""
    return reports.out_of_month_trips(_t(spark, root).trips())


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue between every observed pair of pickup and drop-off boroughs."""
    t = _t(spark, root)
    return reports.borough_flow_matrix(t.trips(), t.zones())


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips with a positive duration whose average speed exceeds ``max_mph``."""
    return reports.speed_outliers(_t(spark, root).trips())


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips and their share per recorded passenger count (null its own row)."""
    return reports.passenger_count_distribution(_t(spark, root).trips())


def charge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per file month: distinct trips whose total differs from the sum of its parts, and by how much."""
    return reports.charge_reconciliation(_t(spark, root).trips())


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips with a negative total per file month and payment type, with the refunded sum."""
    return reports.refund_summary(_t(spark, root).trips())


def fare_per_mile_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact median fare per mile by pickup hour and pickup borough, for pricing review."""
    t = _t(spark, root)
    return reports.fare_per_mile_by_hour(t.trips(), t.zones())


def zone_pair_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile trip minutes per pickup zone, drop-off zone and pickup hour."""
    return reports.zone_pair_travel_times(_t(spark, root).trips())


def monthly_zone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Zones that appear in or disappear from each file month's records compared with the previous file month."""
    return reports.monthly_zone_changes(_t(spark, root).trips())


def trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every record with pickup and drop-off borough and zone."""
    t = _t(spark, root)
    return reports.trips_with_zones(t.trips(), t.zones())


# Older layout and checks ---------------------------------------------------


def conform_legacy_trips(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout records conformed and written in the current layout; unreadable rows quarantined.

    Writes the conformed rows and the quarantine below a new run folder and
    returns the conformed rows read back.
    """
    conformed, quarantine = sources.conform_legacy_trips(_t(spark, root).legacy())
    out = work_dir(spark, "conform_legacy_trips")
    conformed.write.mode("overwrite").parquet(f"{out}/conformed")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/conformed")


def legacy_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of the older-layout files after conforming them."""
    return legacy.legacy_fact_table(_t(spark, root).legacy())


def resolve_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct older trips with keys resolved against dimensions built from current trips."""
    t = _t(spark, root)
    return legacy.resolve_dimension_keys(t.legacy(), t.trips(), t.zones())


def validate_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Violations per rule over all records."""
    t = _t(spark, root)
    return quality.validate_trip_records(t.trips(), t.zones())


def vendor_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file month and vendor, how many records break each validation rule and their share."""
    t = _t(spark, root)
    return quality.vendor_data_quality(t.trips(), t.zones())


def cumulative_zone_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every zone used in either layout, with lookup names, first and last month and uses."""
    t = _t(spark, root)
    return history.cumulative_zone_dim(t.trips(), legacy.legacy_trips(t.legacy()), t.zones())


# Landing, staging and publishing -------------------------------------------

# The month the landing jobs are run for (a partial download exists for the next one).
AS_OF = "2023-07"


def scan_latest_month(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Records of the newest monthly file not later than ``as_of``."""
    t = _t(spark, root)
    return sources.scan_latest_month(t.trips(), t.landing(), as_of)


def stage_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF, first_as_of: str = "2023-03") -> DataFrame:
    """Stages the month for ``first_as_of``, then for ``as_of`` at the same location, and reads it back."""
    t = _t(spark, root)
    location = f"{work_dir(spark, 'stage_snapshot')}/staging"
    for month in (first_as_of, as_of):
        sinks.stage_snapshot(sources.scan_latest_month(t.trips(), t.landing(), month), location)
    return spark.read.parquet(location).select(*TRIP_COLUMNS)


def sink_replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes January 2023 whole, then replaces the target with four columns of December 2024, and reads it back."""
    trips = _t(spark, root).trips()
    target = f"{work_dir(spark, 'sink_replace_table')}/target"
    sinks.replace_table(trips.where(F.col("file_month") == "2023-01"), target)
    second = trips.where(F.col("file_month") == "2024-12").select("src_pos", "file_month", "PULocationID", "total_amount")
    sinks.replace_table(second, target)
    return spark.read.parquet(target)


# Namespaces the publishing jobs write into; a later run replaces the tables of an earlier one.
PUBLISH_NAMESPACE = "starmart_published"
REFRESH_NAMESPACE = "starmart_refresh"


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the six star-schema tables of all trips into a new namespace and reports their row counts."""
    t = _t(spark, root)
    trips = t.trips()
    base = work_dir(spark, "publish_tables")
    keyed = _materialise(spark, star.keyed_trips(trips), f"{base}/keyed")
    tables = star.star_schema(trips, t.zones(), keyed=keyed)
    return sinks.publish_tables(spark, tables, PUBLISH_NAMESPACE, location=f"{base}/warehouse")


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and returns it read back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_star_schema(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Full refresh for ``as_of``: choose the month, stage it, build and publish the six tables."""
    t = _t(spark, root)
    return refresh.refresh(spark, t.trips(), t.landing(), t.zones(), as_of, work_dir(spark, "refresh_star_schema"),
                           REFRESH_NAMESPACE)


# History ---------------------------------------------------------------------


def month_partitioned_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads every month into a history table partitioned by file month and reads it back."""
    path = f"{work_dir(spark, 'month_partitioned_history')}/history"
    history.load_months(_t(spark, root).trips(), path)
    return history.read_history(spark, path)


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads every listed month of both layouts into one history, resumably, and reports per-month counts."""
    t = _t(spark, root)
    base = work_dir(spark, "backfill_history")
    return history.backfill(spark, t.landing(), t.trips(), t.legacy(), f"{base}/history", f"{base}/progress",
                            f"{base}/quarantine")


# Fleet -----------------------------------------------------------------------


def taxis_in_use_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Highest and mean number of trips under way at once in every clock hour, to size the fleet."""
    return fleet.taxis_in_use_by_hour(_t(spark, root).trips())


def airport_queue_times(spark: SparkSession, root: str) -> DataFrame:
    """Time from a drop-off at an airport to the next pickup there, by hour, to size the taxi queue."""
    t = _t(spark, root)
    return fleet.airport_queue_times(t.trips(), t.zones())


def shared_ride_potential(spark: SparkSession, root: str) -> DataFrame:
    """Most pairs of trips per pickup zone that could have shared a taxi, to judge where sharing would pay."""
    return fleet.shared_ride_potential(_t(spark, root).trips())


def smallest_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Fewest taxis that could have served all trips without driving empty, and where they start and end."""
    return fleet.smallest_fleet(_t(spark, root).trips())


def zone_usage_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones in groups of similar use over the week, to plan supply for each kind of zone."""
    return profiles.zone_usage_profiles(_t(spark, root).trips())


# Streams -------------------------------------------------------------------


def _trip_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.read_table_stream(spark, _t(spark, root).path("trip_records"))


def stream_dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips of the arriving records, once the stream is drained."""
    base = work_dir(spark, "stream_dedup_trips")
    return streams.stream_dedup(spark, _trip_stream(spark, root), f"{base}/out", f"{base}/checkpoint")


def stream_star_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Fact table fed by the arriving records, once the stream is drained."""
    base = work_dir(spark, "stream_star_ingest")
    fact = streams.stream_star_ingest(spark, _trip_stream(spark, root), _t(spark, root).zones(), f"{base}/out",
                                      f"{base}/checkpoint")
    return fact.select("src_pos", "trip_id", "datetime_id", *[c for c in fact.columns if c not in ("src_pos", "trip_id", "datetime_id")])


def stream_zone_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per zone over the arriving records, once the stream is drained."""
    base = work_dir(spark, "stream_zone_hourly_counts")
    return streams.stream_zone_hourly_counts(spark, _trip_stream(spark, root), f"{base}/out", f"{base}/checkpoint")


def stream_borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup borough over the arriving records, once the stream is drained."""
    base = work_dir(spark, "stream_borough_revenue")
    return streams.stream_borough_revenue(spark, _trip_stream(spark, root), _t(spark, root).zones(), f"{base}/out",
                                          f"{base}/checkpoint")


def stream_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose pickup lies more than a day before the latest pickup seen earlier in the stream."""
    base = work_dir(spark, "stream_late_records")
    return late.stream_late_records(spark, _trip_stream(spark, root), f"{base}/out", f"{base}/checkpoint")


def stream_quarantine_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout records with unreadable timestamps, once the stream is drained."""
    base = work_dir(spark, "stream_quarantine_legacy")
    src = streams.read_table_stream(spark, _t(spark, root).path("trip_records_legacy"), LEGACY_SCHEMA)
    return streams.stream_quarantine_legacy(spark, src, f"{base}/out", f"{base}/checkpoint")


def watch_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Monthly files picked up from the landing listing, each loaded once, in landing order."""
    base = work_dir(spark, "watch_landing_folder")
    listing = streams.read_table_stream(spark, _t(spark, root).path("landing_files"), LANDING_SCHEMA)
    return landing_watch.watch(spark, listing, _t(spark, root).trips(), f"{base}/out", f"{base}/checkpoint")


def zone_idle_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Busy periods per pickup zone separated by more than thirty minutes without a pickup."""
    return reports.zone_idle_sessions(_t(spark, root).trips())


# Network ---------------------------------------------------------------------


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of zones weighted by trip counts (damping 0.85, self-trips included)."""
    return network.zone_flow_pagerank(_t(spark, root).trips())


def zone_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of zones linked by at least ``min_trips`` trips between them, both directions together."""
    return network.zone_components(_t(spark, root).trips())


def hops_from_airports(spark: SparkSession, root: str) -> DataFrame:
    """Fewest directed trips from any airport zone to each reachable zone (airports 0)."""
    t = _t(spark, root)
    return network.hops_from_airports(t.trips(), t.zones())


# Approximate answers and samples ---------------------------------------------


def approx_distinct_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (pickup, drop-off) zone pairs per file month, repeats irrelevant."""
    return sketches.approx_distinct_od_pairs(_t(spark, root).trips())


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup borough (rank error n/10000)."""
    t = _t(spark, root)
    return sketches.approx_fare_quantiles(t.trips(), t.zones())


def approx_top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones holding at least ``share`` of all records (repeats counted), with their count."""
    return sketches.heavy_pickup_zones(_t(spark, root).trips())


def sample_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """A Bernoulli sample of distinct trips: each kept independently with probability ``fraction``."""
    return sketches.sample_trips_by_month(_t(spark, root).trips())


# Models ----------------------------------------------------------------------


def tip_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted tip of card-paid trips with a positive fare, trained on months up to 2024-06, scored on later ones."""
    return models.tip_model(_t(spark, root).trips(), model_path=f"{work_dir(spark, 'tip_model')}/model")


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted metered fare of standard-rate trips from distance, duration, time, zones and vendor."""
    return models.fare_model(_t(spark, root).trips(), model_path=f"{work_dir(spark, 'fare_model')}/model")


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted trip duration in minutes from pickup and drop-off zone, time of day and distance."""
    return models.trip_duration_model(_t(spark, root).trips(), model_path=f"{work_dir(spark, 'trip_duration_model')}/model")


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per zone for the month after the last file month."""
    return models.zone_demand_forecast(_t(spark, root).trips())


def fare_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly score of each distinct trip's fare given distance, duration, rate code and zones."""
    t = _t(spark, root)
    return models.fare_anomaly_scores(t.trips(), t.zones())
