"""Finds trips that were sent again with slightly changed times or amounts.

Trips near each other agree in vendor and zones, so they are joined on those
and on short stretches of pickup time: each trip looks into its own stretch and,
near an end of it, into the next one. Trips equal in all that is compared count once
in the join, so one sent a million times has no pairs with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import wallclock_micros
from starmart.functions.money import MONEY
from starmart.schemas import DROPOFF, ORDER_COL, PICKUP

SAME = ["VendorID", "PULocationID", "DOLocationID"]
# Length of a stretch in multiples of the largest time between near trips: longer ones repeat fewer trips, but compare more.
STRETCH = 8


def _apart(a: str, b: str) -> Column:
    return F.abs(F.col(a) - F.col(b))


def near_repeated_trips(trips: DataFrame, max_seconds: float = 5, max_amount: float = 0.10) -> DataFrame:
    """``src_pos`` and ``repeat_of`` for every trip near one that landed earlier.

    Two trips are near when vendor and both zones are equal (nulls equal), pickups
    and drop-offs lie at most ``max_seconds`` apart, and totals, in cents, at most
    ``max_amount``. ``repeat_of`` is the earliest-landed trip near it. Trips without
    pickup, drop-off or total (NaN is none) are near no other.
    """
    micros = round(max_seconds * 1_000_000)
    total = F.nanvl("total_amount", F.lit(None).cast("double")).cast(MONEY)
    sent = trips.select(
        ORDER_COL, F.struct(*SAME).alias("same"), wallclock_micros(F.col(PICKUP)).alias("pickup"),
        wallclock_micros(F.col(DROPOFF)).alias("dropoff"), total.alias("total"),
    ).dropna(subset=["pickup", "dropoff", "total"])
    compared = ["same", "pickup", "dropoff", "total"]
    distinct = sent.groupBy(*compared).agg(F.min(ORDER_COL).alias("first"), F.max(ORDER_COL).alias("last")).dropna(subset=["first", "last"])

    def stretch(pickup: Column) -> Column:
        return F.floor(pickup / max(STRETCH * micros, 1))

    reached = F.sequence(stretch(F.col("pickup") - micros), stretch(F.col("pickup") + micros))
    # Both sides of the join use the same columns whole, so they share one shuffle.
    placed = distinct.select("same", F.explode(reached).alias("stretch"), F.struct("first", "last", *compared[1:]).alias("trip"))
    within = (_apart("a.trip.pickup", "b.trip.pickup") <= micros) & (_apart("a.trip.dropoff", "b.trip.dropoff") <= micros)
    within &= _apart("a.trip.total", "b.trip.total") <= F.lit(str(max_amount)).cast(MONEY)
    on = (F.col("a.same") == F.col("b.same")) & (F.col("a.stretch") == F.col("b.stretch"))
    # Nulls within a struct are equal to one another. Only a trip with a copy that landed later can repeat the other.
    pairs = placed.alias("a").join(placed.alias("b"), on & within & (F.col("b.trip.first") < F.col("a.trip.last")))
    earliest = pairs.groupBy("a.same", "a.trip").agg(F.min("b.trip").alias("other"))
    earliest = earliest.select("same", *[f"trip.{c}" for c in compared[1:]], F.col("other.first").alias("repeat_of"))
    return sent.join(earliest, compared).where(F.col("repeat_of") < F.col(ORDER_COL)).select(ORDER_COL, "repeat_of")
