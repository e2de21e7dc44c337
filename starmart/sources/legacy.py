"""Conforming the older monthly layout to the current typed layout.

Older files carry timestamps as text, counts as doubles with NaN for "not
sent", wider integer ids and a lower-case ``airport_fee``. Rows whose
timestamp text cannot be read are set aside in a quarantine with their
original values; every other row is converted and kept, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_wallclock_text, wallclock_text_readable
from starmart.schemas import DROPOFF, PICKUP, TRIP_SCHEMA

# Older-layout columns that use NaN for a value the meter did not send.
_NAN_COLUMNS = {"passenger_count", "ratecodeid", "airport_fee"}


def readable_flags(df: DataFrame) -> tuple[Column, Column]:
    """Whether the pickup and the drop-off text can be read."""
    return wallclock_text_readable(F.col(PICKUP)), wallclock_text_readable(F.col(DROPOFF))


def conform_legacy_trips(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(conformed, quarantine)`` from older-layout records.

    ``conformed`` has exactly the current layout's columns and types: text
    timestamps read as wall-clock ``timestamp_ntz`` (empty and null text give
    null), NaN and null become null, counts and codes become bigint and ids
    int. ``quarantine`` holds the rows with an unreadable timestamp, original
    columns unchanged, plus ``reason`` (pickup, dropoff or both).
    """
    pu_ok, do_ok = readable_flags(legacy)
    by_lower = {c.lower(): c for c in legacy.columns}
    cols = []
    for f in TRIP_SCHEMA.fields:
        src = by_lower.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        if f.name in (PICKUP, DROPOFF):
            c = parse_wallclock_text(c)
        elif f.name.lower() in _NAN_COLUMNS:
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        cols.append(c.cast(f.dataType).alias(f.name))
    conformed = legacy.where(pu_ok & do_ok).select(*cols)

    reason = (
        F.when(~pu_ok & ~do_ok, F.lit("both")).when(~pu_ok, F.lit("pickup")).otherwise(F.lit("dropoff"))
    )
    quarantine = legacy.where(~(pu_ok & do_ok)).withColumn("reason", reason)
    return conformed, quarantine
