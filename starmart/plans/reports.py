"""Reports over the distinct trips.

Every report starts from the distinct trips (copies removed, earliest landed
kept) and ends in a grouped aggregate. Money is summed as ``decimal(18,2)``
so that totals do not depend on summation order. Zone attributes come from a
broadcast of the zone lookup behind a row-count check; where a report groups
by borough, trips are first reduced to one row per zone id so the lookup join
sees at most one row per zone and partition.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import minutes_between, month_number, month_text, truncate_hour, weekday_monday0
from starmart.functions.codes import decode_codes
from starmart.functions.money import MONEY, money, money_sum
from starmart.operators.dedup import group_copies, shuffle_partitions
from starmart.operators.lookup import checked_small
from starmart.operators.sessions import gap_sessions
from starmart.plans.star import survivors
from starmart.schemas import DROPOFF, ORDER_COL, PAYMENT_TYPE_NAMES, PICKUP, RATE_CODE_NAMES, TRIP_DATA_COLUMNS


def _zone_attr(zones: DataFrame, attr: str, key_name: str, out_name: str) -> DataFrame:
    return checked_small(zones.select(F.col("LocationID").alias(key_name), F.col(attr).alias(out_name)))


def with_borough(df: DataFrame, zones: DataFrame, id_col: str = "PULocationID", out: str = "pickup_borough") -> DataFrame:
    """Adds the borough of ``id_col`` from the lookup; null when unmatched or null."""
    lk = _zone_attr(zones, "Borough", "__zid", out)
    return df.join(lk, df[id_col] == lk["__zid"], "left").drop("__zid")


def _share(grouped: DataFrame, count_col: str, over: list[str] | None = None) -> Column:
    """``count_col`` as a fraction of its total (within ``over`` groups when given).

    The grand total is a scalar subquery over the grouped result, so no
    window moves every group into one partition.
    """
    if over:
        return (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*over))).cast("double")
    total = grouped.agg(F.sum(count_col)).scalar()
    return (F.col(count_col) / total).cast("double")


def revenue_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct trips and revenue per pickup borough (null borough for unmatched ids)."""
    per_zone = survivors(trips).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    return (
        with_borough(per_zone, zones)
        .groupBy("pickup_borough")
        .agg(F.sum("trips").cast("long").alias("trips"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def trips_by_hour_weekday(trips: DataFrame) -> DataFrame:
    """Distinct trips and revenue per pickup weekday (Monday 0) and hour."""
    t = survivors(trips).where(F.col(PICKUP).isNotNull())
    return t.groupBy(
        weekday_monday0(F.col(PICKUP)).cast("int").alias("pickup_weekday"), F.hour(PICKUP).cast("int").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue"))


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips, fares, tips and revenue per wall-clock pickup date."""
    t = survivors(trips).where(F.col(PICKUP).isNotNull())
    return t.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("fare_amount").alias("fares"),
        money_sum("tip_amount").alias("tips"),
        money_sum("total_amount").alias("revenue"),
    )


def dedup_with_copies(trips: DataFrame) -> DataFrame:
    """Distinct trips with ``copies``, the number of records of each (one shuffle for both)."""
    keys = [c for c in trips.columns if c != ORDER_COL]
    return group_copies(trips, keys, shuffle_partitions(trips)).agg(F.min(ORDER_COL).alias(ORDER_COL), F.count(F.lit(1)).alias("copies"))


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Per file month: records, distinct trips, repeats, revenue and mean distance."""
    d = dedup_with_copies(trips)
    out = d.groupBy("file_month").agg(
        F.sum("copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
    )
    return out.select(
        "file_month", "records", "trips", (F.col("records") - F.col("trips")).alias("repeated_records"), "revenue", "mean_distance"
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Trips, trip share and revenue per payment type with its label."""
    g = survivors(trips).groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue"))
    return g.select(
        F.col("payment_type").alias("payment_type_id"),
        decode_codes(F.col("payment_type"), PAYMENT_TYPE_NAMES).alias("payment_type_name"),
        "trips",
        _share(g, "trips").alias("trip_share"),
        "revenue",
    )


def tip_rate_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Tips as a fraction of fares for card-paid trips with a positive fare, per pickup borough."""
    t = survivors(trips).where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    per_zone = t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("fare_amount").alias("fares"), money_sum("tip_amount").alias("tips")
    )
    g = with_borough(per_zone, zones).groupBy("pickup_borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("fares").cast(MONEY).alias("fares"),
        F.sum("tips").cast(MONEY).alias("tips"),
    )
    return g.withColumn("tip_rate", (F.col("tips").cast("double") / F.col("fares").cast("double")))


def rate_code_summary(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per rate code with its label."""
    g = survivors(trips).groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"), F.avg("trip_distance").alias("mean_distance")
    )
    return g.select(
        F.col("RatecodeID").alias("rate_code_id"),
        decode_codes(F.col("RatecodeID"), RATE_CODE_NAMES).alias("rate_code_name"),
        "trips",
        "mean_fare",
        "mean_distance",
    )


def top_od_pairs(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup, drop-off) zone pairs by distinct trips, ranked 1 to k.

    The limit is the report itself; Spark takes the top rows per partition
    before merging, so no partition sends more than ``k`` rows.
    """
    t = survivors(trips).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pairs = t.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    top = pairs.orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID"))).cast("int")
    )
    pu = _zone_attr(zones, "Zone", "__pu", "pickup_zone")
    do = _zone_attr(zones, "Zone", "__do", "dropoff_zone")
    out = ranked.join(pu, ranked["PULocationID"] == pu["__pu"], "left").join(do, ranked["DOLocationID"] == do["__do"], "left")
    return out.select(
        "rank",
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def airport_pickups_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from airport zones per zone and pickup hour, with mean total and airport fees."""
    airports = checked_small(zones.where(F.col("service_zone") == F.lit("Airports")).select(F.col("LocationID").alias("__a")))
    t = survivors(trips).where(F.col(PICKUP).isNotNull())
    t = t.join(airports, t["PULocationID"] == airports["__a"], "left_semi")
    return t.groupBy(F.col("PULocationID").alias("pickup_location_id"), F.hour(PICKUP).cast("int").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total"), money_sum("Airport_fee").alias("airport_fees")
    )


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    """Pickups and passengers per zone and wall-clock hour."""
    t = survivors(trips).where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
    return t.groupBy(F.col("PULocationID").alias("pickup_location_id"), truncate_hour(F.col(PICKUP)).alias("pickup_hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passengers")
    )


def vendor_share_by_month(trips: DataFrame) -> DataFrame:
    """Each vendor's share of the distinct trips of every file month."""
    g = survivors(trips).groupBy("file_month", "VendorID").agg(F.count(F.lit(1)).alias("trips"))
    return g.select("file_month", "VendorID", "trips", _share(g, "trips", ["file_month"]).alias("share"))


def _positive_duration(df: DataFrame) -> DataFrame:
    return df.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) > F.col(PICKUP)))


def trip_duration_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Minimum, maximum and mean duration in minutes of trips with a positive duration, per pickup borough."""
    t = _positive_duration(survivors(trips)).select("PULocationID", minutes_between(F.col(PICKUP), F.col(DROPOFF)).alias("m"))
    per_zone = t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.min("m").alias("mn"), F.max("m").alias("mx"), F.sum("m").alias("sm")
    )
    g = with_borough(per_zone, zones).groupBy("pickup_borough").agg(
        F.sum("trips").cast("long").alias("trips"), F.min("mn").alias("min_minutes"), F.max("mx").alias("max_minutes"),
        F.sum("sm").alias("__sum"),
    )
    return g.select("pickup_borough", "trips", "min_minutes", "max_minutes", (F.col("__sum") / F.col("trips")).alias("mean_minutes"))


def _reached(count: Column, q: float) -> Column:
    """Whether ``count`` is at least ``q`` of the group's ``__n``, in exact arithmetic."""
    share = Fraction(q).limit_denominator(1_000_000)
    return count * F.lit(share.denominator) >= F.col("__n") * F.lit(share.numerator)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, qs: dict[str, float],
                    weight_col: str | None = None) -> DataFrame:
    """Exact lower quantiles per group: the smallest value ``v`` with at least ``q * n`` values ``<= v``.

    Values are first counted per (group, value), so a hot group is reduced
    map-side to its distinct values; a running count over those, partitioned
    by group, finds each quantile. Memory per task follows the number of
    distinct values in a group, not its row count. ``weight_col`` gives each
    input row a multiplicity (for input that is already counted). The result
    has the group columns, ``n`` and one column per entry of ``qs``.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    counted = df.groupBy(*group_cols, value_col).agg(F.sum(weight).alias("__c"))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = counted.select(
        *group_cols, value_col, F.sum("__c").over(w).alias("__cum"), F.sum("__c").over(Window.partitionBy(*group_cols)).alias("__n")
    )
    aggs = [F.first("__n").cast("long").alias("n")]
    for name, q in qs.items():
        aggs.append(F.min(F.when(_reached(F.col("__cum"), q), F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)


def exact_quantiles_by_range(df: DataFrame, group_cols: list[str], value_col: str, qs: dict[str, float],
                             weight_col: str | None = None) -> DataFrame:
    """The result of :func:`exact_quantiles` for values that hardly repeat, at the price of a join.

    The running count over a group's ranges of values, a few hundred rows,
    finds those that hold a quantile. Only their values are ordered, so no
    task orders a whole group. Each ``q`` is above 0 and at most 1.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    value = F.col(value_col)
    counted = df.groupBy(*group_cols, value_col).agg(F.sum(weight).alias("__c"))
    # Grows with the value, by 64 for each factor of e.
    counted = counted.withColumn("__range", F.rint(F.signum(value) * F.log1p(F.abs(value)) * 64))
    group = Window.partitionBy(*group_cols)
    before = F.coalesce(F.sum("__in").over(group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counted.groupBy(*group_cols, "__range").agg(F.sum("__c").alias("__in"))
    ranges = ranges.select("*", before.alias("__before"), F.sum("__in").over(group).alias("__n"))
    holds = [~_reached(F.col("__before"), q) & _reached(F.col("__before") + F.col("__in"), q) for q in qs.values()]
    ranges = ranges.where(reduce(or_, holds)).drop("__in")

    keys = [*group_cols, "__range"]
    ranges = ranges.withColumnsRenamed({k: f"__of_{k}" for k in keys})
    held = counted.join(ranges, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys])
    inside = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("__cum", F.col("__before") + F.sum("__c").over(inside))
    found = [F.min(F.when(_reached(F.col("__cum"), q), value)).alias(name) for name, q in qs.items()]
    return held.groupBy(*group_cols).agg(F.first("__n").cast("long").alias("n"), *found)


def exact_fare_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median and 90th percentile fare per pickup borough, negative fares included."""
    t = survivors(trips).where(F.col("fare_amount").isNotNull())
    per_zone = t.groupBy("PULocationID", "fare_amount").agg(F.count(F.lit(1)).alias("__w"))
    q = exact_quantiles(
        with_borough(per_zone, zones), ["pickup_borough"], "fare_amount", {"median_fare": 0.5, "p90_fare": 0.9}, "__w"
    )
    return q.select("pickup_borough", F.col("n").alias("trips"), "median_fare", "p90_fare")


def borough_payment_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue by pickup borough and payment type with every subtotal and the grand total."""
    per_zone = survivors(trips).groupBy("PULocationID", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    b = with_borough(per_zone, zones)
    c = b.cube("pickup_borough", "payment_type").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.grouping("pickup_borough").alias("__gb"),
        F.grouping("payment_type").alias("__gp"),
    )
    return c.select(
        "pickup_borough",
        F.col("payment_type").alias("payment_type_id"),
        (F.col("__gb") == 1).alias("all_boroughs"),
        (F.col("__gp") == 1).alias("all_payment_types"),
        "trips",
        "revenue",
    )


def rolling_7day_revenue(trips: DataFrame) -> DataFrame:
    """Daily revenue with the revenue and trips of the seven calendar dates ending on each date.

    Each daily row is sent to itself and the six following dates (a
    seven-fold explode of the small daily table) and summed there by one hash
    aggregate, so no window orders all dates in one partition and no join is
    needed; dates without trips contribute nothing, which is the same as
    counting zero, and get no row of their own.
    """
    t = survivors(trips).where(F.col(PICKUP).isNotNull())
    daily = t.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    spread = daily.select("pickup_date", "revenue", "trips", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("__k"))
    spread = spread.select(F.date_add("pickup_date", F.col("__k")).alias("pickup_date"), "revenue", "trips", "__k")
    rolled = spread.groupBy("pickup_date").agg(
        F.max(F.col("__k") == 0).alias("__has_trips"),
        F.sum(F.when(F.col("__k") == 0, F.col("revenue"))).cast(MONEY).alias("revenue"),
        F.sum("revenue").cast(MONEY).alias("revenue_7d"),
        F.sum("trips").cast("long").alias("trips_7d"),
    )
    return rolled.where(F.col("__has_trips")).select("pickup_date", "revenue", "revenue_7d", "trips_7d")


def zone_revenue_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zones ranked by revenue within their borough; ties share a rank."""
    t = survivors(trips).where(F.col("PULocationID").isNotNull())
    per_zone = t.groupBy("PULocationID").agg(money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    b = with_borough(per_zone, zones)
    w = Window.partitionBy("pickup_borough").orderBy(F.desc_nulls_last("revenue"))
    return b.select(
        F.col("PULocationID").alias("pickup_location_id"),
        "pickup_borough",
        "revenue",
        "trips",
        F.rank().over(w).cast("int").alias("rank_in_borough"),
    )


def midnight_crossing_trips(trips: DataFrame) -> DataFrame:
    """Per file month: distinct trips, those ending on a later date, and those two or more dates later."""
    t = survivors(trips)
    days = F.datediff(F.to_date(DROPOFF), F.to_date(PICKUP))
    both = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    return t.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(both & (days >= 1), F.lit(1))).alias("crossing"),
        F.count(F.when(both & (days >= 2), F.lit(1))).alias("multi_day"),
    )


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips whose pickup month differs from their file month, with the month offset."""
    t = survivors(trips).where(F.col(PICKUP).isNotNull()).withColumn("pickup_month", month_text(F.col(PICKUP)))
    t = t.where(F.col("pickup_month") != F.col("file_month"))
    g = t.groupBy("file_month", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))
    return g.select(
        "file_month",
        "pickup_month",
        (month_number(F.col("pickup_month")) - month_number(F.col("file_month"))).cast("int").alias("months_off"),
        "trips",
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between every observed pair of pickup and drop-off boroughs."""
    per_pair = survivors(trips).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    b = with_borough(per_pair, zones, "PULocationID", "pickup_borough")
    b = with_borough(b, zones, "DOLocationID", "dropoff_borough")
    return b.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def speed_outliers(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Distinct trips with a positive duration whose average speed exceeds ``max_mph``."""
    t = _positive_duration(survivors(trips)).where(F.col("trip_distance").isNotNull())
    mins = minutes_between(F.col(PICKUP), F.col(DROPOFF))
    t = t.select(ORDER_COL, "file_month", "trip_distance", mins.alias("duration_minutes"))
    t = t.withColumn("mph", F.col("trip_distance") / (F.col("duration_minutes") / F.lit(60.0)))
    return t.where(F.col("mph") > F.lit(float(max_mph)))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Distinct trips and their share per recorded passenger count (null its own row)."""
    g = survivors(trips).groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return g.select("passenger_count", "trips", _share(g, "trips").alias("share"))


CHARGE_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
]


def charge_reconciliation(trips: DataFrame) -> DataFrame:
    """Per file month: distinct trips whose total differs from the sum of its parts, and by how much."""
    parts = None
    for c in CHARGE_PARTS:
        term = F.coalesce(money(c), F.lit(0).cast(MONEY))
        parts = term if parts is None else parts + term
    total = money("total_amount")
    off = total.isNull() | (total != parts)
    t = survivors(trips).select("file_month", off.alias("off"), (total - parts).alias("diff"))
    return t.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("off"), F.lit(1))).alias("off_trips"),
        F.sum(F.when(F.col("off"), F.col("diff"))).cast(MONEY).alias("off_amount"),
    )


def refund_summary(trips: DataFrame) -> DataFrame:
    """Distinct trips with a negative total per file month and payment type, with the refunded sum."""
    t = survivors(trips).where(F.col("total_amount") < 0)
    g = t.groupBy("file_month", "payment_type").agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("refunded"))
    return g.select(
        "file_month", "payment_type", decode_codes(F.col("payment_type"), PAYMENT_TYPE_NAMES).alias("payment_type_name"), "trips", "refunded"
    )


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every record, repeats kept, with pickup and drop-off borough and zone from the lookup."""
    pu = checked_small(zones.select(F.col("LocationID").alias("__pu"), F.col("Borough").alias("pickup_borough"), F.col("Zone").alias("pickup_zone")))
    do = checked_small(zones.select(F.col("LocationID").alias("__do"), F.col("Borough").alias("dropoff_borough"), F.col("Zone").alias("dropoff_zone")))
    out = trips.join(pu, trips["PULocationID"] == pu["__pu"], "left").join(do, F.col("DOLocationID") == do["__do"], "left")
    return out.select(ORDER_COL, "PULocationID", "pickup_borough", "pickup_zone", "DOLocationID", "dropoff_borough", "dropoff_zone")


def zone_idle_sessions(trips: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Busy periods of each pickup zone: sessions of pickups separated by more than ``gap_minutes``."""
    t = survivors(trips).select("PULocationID", PICKUP)
    s = gap_sessions(t, ["PULocationID"], PICKUP, gap_minutes)
    return s.select(F.col("PULocationID").alias("pickup_location_id"), "session_start", "session_end", "trips")


def fare_per_mile_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median fare per mile by pickup hour and pickup borough, for pricing review.

    Over distinct trips with a pickup, a positive distance and a positive
    fare. The median is the smallest value with at least half of the group's
    values at or below it.
    """
    t = survivors(trips).where(F.col(PICKUP).isNotNull() & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    t = t.select("PULocationID", F.hour(PICKUP).cast("int").alias("pickup_hour"), (F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"))
    counted = t.groupBy("PULocationID", "pickup_hour", "fare_per_mile").agg(F.count(F.lit(1)).alias("__w"))
    q = exact_quantiles_by_range(with_borough(counted, zones), ["pickup_hour", "pickup_borough"], "fare_per_mile", {"median_fare_per_mile": 0.5}, "__w")
    return q.select("pickup_hour", "pickup_borough", F.col("n").alias("trips"), "median_fare_per_mile")


def monthly_zone_changes(trips: DataFrame) -> DataFrame:
    """Zones that appear in or disappear from each file month's records compared with the previous file month.

    A zone is used in a month when any record of that month has it as pickup
    or drop-off. The previous file month is the next earlier month that has
    records (gaps are skipped). One row per (file_month, change, location_id),
    change ``appeared`` or ``disappeared``; the first month reports nothing.
    """
    used = (
        trips.select("file_month", F.explode(F.array("PULocationID", "DOLocationID")).alias("location_id"))
        .where(F.col("location_id").isNotNull())
        .distinct()
    )
    months = trips.select("file_month").distinct()
    order = months.select("file_month", F.lag("file_month").over(Window.orderBy("file_month")).alias("prev_month"))
    order = order.where(F.col("prev_month").isNotNull())
    prev_used = used.select(F.col("file_month").alias("prev_month"), "location_id")
    now = used.join(order, "file_month")
    appeared = now.join(prev_used, ["prev_month", "location_id"], "left_anti").select("file_month", F.lit("appeared").alias("change"), "location_id")
    before = order.join(prev_used, "prev_month")
    gone = before.join(used, ["file_month", "location_id"], "left_anti").select("file_month", F.lit("disappeared").alias("change"), "location_id")
    return appeared.unionByName(gone).select("file_month", "change", F.col("location_id").cast("int"))


def zone_pair_travel_times(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile trip minutes per pickup zone, drop-off zone and pickup hour.

    Over distinct trips with both zones and a positive duration, for dispatch
    planning. Durations are counted per (pair, hour, value) first, so a busy
    pair is reduced before its running count.
    """
    t = _positive_duration(survivors(trips)).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    t = t.select(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.hour(PICKUP).cast("int").alias("pickup_hour"),
        minutes_between(F.col(PICKUP), F.col(DROPOFF)).alias("minutes"),
    )
    keys = ["pickup_location_id", "dropoff_location_id", "pickup_hour"]
    q = exact_quantiles(t, keys, "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9})
    return q.select(*keys, F.col("n").alias("trips"), "median_minutes", "p90_minutes")


def net_of_refunds(trips: DataFrame) -> DataFrame:
    """Trips per file month after refunds have cancelled the trips they reverse.

    ``trips`` are distinct already. A refund has a negative total; it cancels
    one trip with the opposite total and equal month, vendor, times and zones.
    All trips that a refund can cancel are alike in these columns, so counting
    both kinds per combination gives the most that can be cancelled.
    """
    same = ["file_month", "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID"]
    refund = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    counted = trips.groupBy(*same, F.abs("total_amount").alias("total")).agg(
        F.count_if(refund).alias("refunds"), F.count_if(~refund).alias("others")
    ).withColumn("cancelled", F.least("refunds", "others"))
    kept = F.col("others") - F.col("cancelled")
    priced = F.sum(F.when(F.col("total").isNotNull(), kept))
    return counted.groupBy("file_month").agg(
        F.sum(F.col("refunds") + F.col("others")).alias("trips"),
        F.sum("cancelled").alias("cancelled"),
        F.sum(F.col("refunds") - F.col("cancelled")).alias("open_refunds"),
        F.sum(kept).alias("kept_trips"),
        F.try_divide(F.sum(F.when(kept > 0, F.col("total") * kept)), priced).alias("mean_total"),
    )
