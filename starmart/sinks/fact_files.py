"""Stores trips so that a report on one zone, one period or both opens few files.

Trips are first cut into bands of neighbouring zones, then each band into
periods, at quantiles, so that all files have about equally many rows. A busy
zone is spread over several bands by time. Parquet keeps the smallest and largest value of each file,
with which Spark skips those that a filter rules out.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import wallclock_micros

#: More than the seconds from 1970 to any pickup.
SECONDS = 1 << 34


def _cuts(value: Column, parts: int) -> Column:
    """Values that cut a column into parts of about equally many rows."""
    return F.slice(F.percentile_approx(value, [i / parts for i in range(1, parts)] or [0.5], max(10_000, 100 * parts)), 1, parts - 1)


def _part(value: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c <= value))


def write_by_time_and_zone(facts: DataFrame, path: str, files: int = 64, time: str = "tpep_pickup_datetime",
                           zone: str = "pickup_location_id", row_id: str = "trip_id") -> None:
    """Writes ``facts`` to ``path`` as ``files`` Parquet files, with their number as ``file_id``.

    ``files`` is rounded down to equally many periods in each of its (square root of ``files``) bands.
    ``facts`` is read three times, so pass a stored table. Rows without a zone
    or time go with the smallest. Rows of one moment are spread by a hash of ``row_id``.
    """
    bands = max(1, isqrt(files))
    periods = max(1, files // bands)
    second = F.coalesce(F.floor(wallclock_micros(F.col(time)) / 1_000_000), F.lit(0))
    spread = F.xxhash64(row_id)
    place = (F.coalesce(F.col(zone).cast("long"), F.lit(-1)) * SECONDS + second) * (1 << 8) + F.pmod(spread, F.lit(1 << 8))
    moment = second * (1 << 18) + F.pmod(spread, F.lit(1 << 18))

    placed = facts.withColumn("__cuts", facts.agg(_cuts(place, bands).alias("cuts")).scalar())
    placed = placed.withColumn("__band", _part(place, F.col("__cuts"))).drop("__cuts")
    # One row for each band, so small enough for every task.
    starts = placed.groupBy("__band").agg(_cuts(moment, periods).alias("__starts"))
    placed = placed.join(F.broadcast(starts), "__band")
    placed = placed.withColumn("file_id", F.col("__band") * periods + _part(moment, F.col("__starts"))).drop("__band", "__starts")
    placed = placed.repartitionById(bands * periods, F.col("file_id")).sortWithinPartitions("file_id", time)
    placed.write.partitionBy("file_id").parquet(path)
