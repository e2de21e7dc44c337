"""Calendar parts of wall-clock timestamps.

All parts are read from ``timestamp_ntz`` values, so no session time zone can
shift an hour (a 02:30 pickup on a daylight-saving night stays at hour 2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_monday0(c: Column) -> Column:
    """Day of week with Monday 0 through Sunday 6 (``dayofweek`` would give Sunday 1)."""
    return F.weekday(c)


def calendar_parts(ts_col: str, prefix: str) -> dict[str, Column]:
    """Hour, day of month, month, year and weekday of one timestamp column.

    Returns ``{f"{prefix}_hour": ..., ...}`` as integer columns; a null
    timestamp gives null parts.
    """
    c = F.col(ts_col)
    return {
        f"{prefix}_hour": F.hour(c).cast("int"),
        f"{prefix}_day": F.dayofmonth(c).cast("int"),
        f"{prefix}_month": F.month(c).cast("int"),
        f"{prefix}_year": F.year(c).cast("int"),
        f"{prefix}_weekday": weekday_monday0(c).cast("int"),
    }


def truncate_hour(c: Column) -> Column:
    """The wall-clock hour a timestamp falls in, as ``timestamp_ntz``.

    Built from the calendar parts so that no session time zone takes part
    (``date_trunc`` returns a zoned timestamp).
    """
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wallclock_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, as if every day had 24 hours.

    Built from the date and the time-of-day fields, which ``timestamp_ntz``
    holds without a zone; ``timestamp_diff`` and ``unix_micros`` would apply
    the session time zone and stretch or shrink daylight-saving days.
    """
    seconds = F.date_part(F.lit("SECOND"), c)
    day_micros = (F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60) * 1_000_000
    return F.unix_date(F.to_date(c)).cast("long") * 86_400_000_000 + day_micros + (seconds * 1_000_000).cast("long")


def wallclock_hour(hours: Column) -> Column:
    """The wall-clock timestamp that many whole hours after 1970-01-01 00:00, the reverse of :func:`wallclock_micros`."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(F.lit(0), hours.cast("int"))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes with fractions, on wall-clock values (no zone, no daylight saving)."""
    return (wallclock_micros(end) - wallclock_micros(start)) / F.lit(60_000_000.0)


def month_text(c: Column) -> Column:
    """``YYYY-MM`` of a wall-clock timestamp."""
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def month_number(text: Column) -> Column:
    """Months since year 0 of ``YYYY-MM`` text, for month differences."""
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int")
