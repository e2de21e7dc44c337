"""Daily revenue per pickup zone that follows months as they are delivered again.

The report is stored as signed entries by file month. A delivery adds the
difference between its own sums and what the month has added up to so far. So a
correction takes back the old amounts and reads that month alone, both of the
trips and of the report; delivering the same records once more adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import MONEY, money_sum
from starmart.plans.star import survivors
from starmart.schemas import PICKUP
from starmart.sinks.monthly_store import append_months, read_months

DAY = ["pickup_date", "pickup_location_id"]


def _entries(trips: DataFrame) -> DataFrame:
    days = survivors(trips).groupBy("file_month", F.to_date(PICKUP).alias("pickup_date"), F.col("PULocationID").alias("pickup_location_id"))
    return days.agg(F.count(F.lit(1)).alias("trips"), F.coalesce(money_sum("total_amount"), F.lit(0).cast(MONEY)).alias("revenue"))


def deliver_months(spark: SparkSession, store: str, trips: DataFrame, delivery: int) -> None:
    """Puts whole months into the report kept in the folder ``store``, in place of what they brought before.

    ``trips`` holds all records of one or more months; ``delivery`` is a number that grows with every delivery.
    """
    entries = _entries(trips)
    months = [r[0] for r in trips.select("file_month").distinct().collect()]
    try:
        earlier = read_months(spark, store, months).select("file_month", *DAY, (-F.col("trips")).alias("trips"), (-F.col("revenue")).alias("revenue"))
    except LookupError:  # the first delivery of these months
        earlier = entries.limit(0)
    change = entries.unionByName(earlier).groupBy("file_month", *DAY).agg(F.sum("trips").alias("trips"), F.sum("revenue").cast(MONEY).alias("revenue"))
    append_months(spark, store, change.where("trips <> 0 OR revenue <> 0").withColumn("delivery", F.lit(delivery).cast("long")))


def daily_zone_revenue(spark: SparkSession, store: str, delivery: int) -> DataFrame:
    """Trips and revenue per pickup date and zone after a delivery, and how it changed them.

    One row for each date and zone that had trips before the delivery or has them after it.
    """
    entries = read_months(spark, store).where(F.col("delivery") <= delivery)
    latest = F.col("delivery") == delivery
    sums = entries.groupBy(*DAY).agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(latest, F.col("trips"))), F.lit(0)).alias("trips_change"),
        F.coalesce(F.sum(F.when(latest, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("revenue_change"),
    )
    return sums.where("trips <> 0 OR trips_change <> 0")
