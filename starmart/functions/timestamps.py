"""Strict reading of wall-clock timestamp text.

Accepted text is ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` between date
and time and an optional dot with one to six fraction digits. The value must
be a real calendar date and time; the result is a ``timestamp_ntz`` with no
zone conversion. Empty text and null mean "no value".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_wallclock_text(c: Column) -> Column:
    """The written wall-clock time, or null when the text is empty, null or unreadable.

    The anchored pattern fixes the layout; the cast to ``timestamp_ntz`` then
    checks that the date and time exist (no February 30, no second 60) and
    yields null instead of failing when they do not.
    """
    return F.when(c.rlike(_TEXT), c.try_cast("timestamp_ntz"))


def wallclock_text_readable(c: Column) -> Column:
    """True when the text is null, empty, or a valid wall-clock time as described above."""
    return c.isNull() | (c == F.lit("")) | parse_wallclock_text(c).isNotNull()
