"""Gap sessions and running maxima without a per-key or global sort of every row.

Sessions: within one key, pickups sorted by time form a session until a gap
longer than ``gap``. All events inside one aligned slot of length ``gap``
belong to the same session (no two of them are more than ``gap`` apart), so
events are first reduced by a hash aggregate to one row per (key, slot) with
first, last and count. Only those slot rows are ordered per key; a key can
have at most one slot row per ``gap`` of time, so even a key holding a third
of all events sorts a table bounded by its time span, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import wallclock_micros


def gap_sessions(df: DataFrame, keys: list[str], ts_col: str, gap_minutes: int,
                 start: str = "session_start", end: str = "session_end", count: str = "trips") -> DataFrame:
    """One row per key and session: first and last event time and number of events.

    A new session starts when an event comes more than ``gap_minutes`` after
    the previous event of its key; equal times share a session. Rows with a
    null key or time are left out.
    """
    gap_us = gap_minutes * 60_000_000
    ev = df.where(F.col(ts_col).isNotNull())
    for k in keys:
        ev = ev.where(F.col(k).isNotNull())
    slot = F.floor(wallclock_micros(F.col(ts_col)) / F.lit(gap_us)).cast("long")
    slots = ev.groupBy(*keys, slot.alias("__slot")).agg(
        F.min(ts_col).alias("__first"), F.max(ts_col).alias("__last"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy(*keys).orderBy("__slot")
    prev_last = F.lag("__last").over(w)
    gap = wallclock_micros(F.col("__first")) - wallclock_micros(prev_last)
    starts = slots.withColumn("__new", F.when(prev_last.isNull() | (gap > F.lit(gap_us)), F.lit(1)).otherwise(F.lit(0)))
    numbered = starts.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "__sid").agg(
        F.min("__first").alias(start), F.max("__last").alias(end), F.sum("__n").cast("long").alias(count)
    ).drop("__sid")
