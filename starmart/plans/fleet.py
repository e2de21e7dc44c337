"""How the fleet is used: taxis on the road or needed, queues at airports, trips that could share a taxi.

All of them reduce trips to counts by moment or time slot first, so a busy zone
or hour costs no more than the number of its moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import wallclock_hour, wallclock_micros
from starmart.operators.lookup import checked_small
from starmart.operators.sessions import gap_sessions
from starmart.plans.reports import exact_quantiles
from starmart.plans.star import survivors
from starmart.schemas import DROPOFF, PICKUP

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _start_of(at: Column, length: int) -> Column:
    """Number of the hour or day (from 1970 on) that holds ``at``, in microseconds."""
    return F.floor((at - F.pmod(at, F.lit(length))) / length)


def taxis_in_use_by_hour(trips: DataFrame) -> DataFrame:
    """Highest and mean number of trips under way at once in every clock hour with at least one.

    A trip is under way from its pickup up to, but not including, its
    drop-off. Each trip adds one at the first moment and takes one away at
    the second, so a trip of many hours costs as much as a short one. The
    running sum over hours has one row per hour.
    """
    t = survivors(trips).where(F.col(DROPOFF) > F.col(PICKUP))
    begins = F.struct(wallclock_micros(F.col(PICKUP)).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(wallclock_micros(F.col(DROPOFF)).alias("at"), F.lit(-1).alias("change"))
    moments = t.select(F.inline(F.array(begins, ends))).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.select(_start_of(F.col("at"), HOUR).alias("hour"), F.pmod("at", F.lit(HOUR)).alias("past"), "change")

    in_hour = Window.partitionBy("hour").orderBy("past").rowsBetween(Window.unboundedPreceding, 0)
    hours = moments.withColumn("sum", F.sum("change").over(in_hour)).groupBy("hour").agg(
        F.min("past").alias("first"), F.max("sum").alias("most"), F.sum("change").alias("change"),
        F.sum(F.col("change") * (HOUR - F.col("past"))).alias("time"),
    )
    by_hour = Window.orderBy("hour")
    before = F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.select("*", before.alias("before"), F.lead("hour").over(by_hour).alias("next"))

    # Hours up to the next change have the trips that are still under way.
    after = F.col("before") + F.col("change")
    last = F.when(after > 0, F.col("next") - 1).otherwise(F.col("hour"))
    each = hours.select("*", F.explode(F.sequence("hour", last)).alias("at"))
    changing = F.col("at") == F.col("hour")
    peak = F.greatest(F.col("before") + F.col("most"), F.when(F.col("first") > 0, F.col("before")))
    return each.select(
        wallclock_hour(F.col("at")).alias("hour_start"),
        F.when(changing, peak).otherwise(after).alias("peak_trips"),
        F.when(changing, F.col("before") + F.col("time") / HOUR).otherwise(after).cast("double").alias("mean_trips"),
    ).where("peak_trips > 0")


def airport_queue_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Minutes from a drop-off at an airport zone to the next pickup there, by drop-off hour.

    The next pickup is searched within the day first, then among the first
    pickups of later days, so no task orders more than one zone's day.
    """
    airports = zones.where((F.col("service_zone") == "Airports") & F.col("LocationID").isNotNull())
    airports = checked_small(airports.select(F.col("LocationID").alias("zone")).distinct())
    arrival = F.struct(F.col("DOLocationID").alias("zone"), wallclock_micros(F.col(DROPOFF)).alias("at"), F.lit(1).alias("arrival"))
    pickup = F.struct(F.col("PULocationID").alias("zone"), wallclock_micros(F.col(PICKUP)).alias("at"), F.lit(0).alias("arrival"))
    events = survivors(trips).select(F.inline(F.array(arrival, pickup))).where("at IS NOT NULL").join(airports, "zone")
    events = events.groupBy("zone", "at").agg(
        F.sum("arrival").alias("arrivals"), F.min(F.when(F.col("arrival") == 0, F.col("at"))).alias("pickup")
    ).withColumn("day", _start_of(F.col("at"), DAY))

    later_days = Window.partitionBy("zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("zone", "day").agg(F.min("pickup").alias("first"))
    days = days.select("zone", "day", F.min("first").over(later_days).alias("another_day"))
    later = Window.partitionBy("zone", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("same_day", F.min("pickup").over(later)).where("arrivals > 0").join(days, ["zone", "day"])

    keys = ["airport_location_id", "dropoff_hour"]
    waits = found.select(
        F.col("zone").alias(keys[0]), F.floor(F.pmod("at", F.lit(DAY)) / HOUR).cast("int").alias(keys[1]), "arrivals",
        ((F.coalesce("same_day", "another_day") - F.col("at")) / 60_000_000).alias("wait"),
    )
    totals = waits.groupBy(*keys).agg(
        F.sum("arrivals").alias("arrivals"), F.sum(F.when(F.col("wait").isNull(), F.col("arrivals")).otherwise(0)).alias("unmatched")
    )
    quantiles = {"median_wait_minutes": 0.5, "p90_wait_minutes": 0.9}
    matched = exact_quantiles(waits.where("wait IS NOT NULL"), keys, "wait", quantiles, "arrivals")
    return totals.join(matched, keys, "left").select(*keys, "arrivals", "unmatched", *quantiles)


def shared_ride_potential(trips: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Most pairs of trips per pickup zone that could have shared a taxi.

    Two trips can share one if they have the same zones and pickups at most
    ``max_gap_minutes`` (above 0) apart. Trips between the same zones form
    runs without a longer gap. No pair spans two runs, and within a run
    neighbours can be paired from the first on, so a run of n gives n / 2 pairs.
    """
    runs = gap_sessions(survivors(trips), ["PULocationID", "DOLocationID"], PICKUP, max_gap_minutes)
    return runs.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_rides")
    )


def smallest_fleet(trips: DataFrame) -> DataFrame:
    """Fewest taxis that can serve all trips if each waits where it dropped its last passenger, by zone.

    A taxi that stands in a zone takes any trip that starts there later or at
    that moment. So a zone has to be given as many taxis as its pickups ever
    exceed its drop-offs, and with these every pickup finds one. Zones don't
    depend on each other. The largest excess is searched within each day and
    then over days, so no task orders more than the moments of one zone's day.
    Trips without both zones, or that don't end after they start, are left out.
    """
    t = survivors(trips).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & (F.col(DROPOFF) > F.col(PICKUP)))
    pickup = F.struct(F.col("PULocationID").alias("location_id"), wallclock_micros(F.col(PICKUP)).alias("at"), F.lit(1).alias("pickup"))
    dropoff = F.struct(F.col("DOLocationID").alias("location_id"), wallclock_micros(F.col(DROPOFF)).alias("at"), F.lit(0).alias("pickup"))
    moments = t.select(F.inline(F.array(pickup, dropoff))).groupBy("location_id", "at").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
    excess = F.col("pickups") - F.col("dropoffs")

    day = ["location_id", "day"]
    in_day = Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = moments.withColumn("day", _start_of(F.col("at"), DAY)).withColumn("running", F.sum(excess).over(in_day))
    days = days.groupBy(*day).agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.max("running").alias("most"))
    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    most = F.coalesce(F.sum(excess).over(earlier), F.lit(0)) + F.col("most")
    zones = days.withColumn("most", most).groupBy("location_id").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.max("most"), F.lit(0)).alias("taxis_starting"))
    return zones.withColumn("taxis_ending", F.col("taxis_starting") - excess)
