"""Dimension builders: observed codes with labels, observed zones with lookup
attributes, and the calendar dimension.

Code and zone dimensions hold only keys observed in the data (one null row
when a key is ever missing) and are built from one pruned column with a
partial-aggregate ``distinct``, so they stay small whatever the trip count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_parts
from starmart.functions.codes import decode_codes


def _small_sorted(df: DataFrame, key: str) -> DataFrame:
    """A dimension of observed keys in one partition, sorted by key with nulls last.

    The table has one row per distinct key, so gathering it is a tiny
    shuffle; sorting inside that one partition avoids the sampling job and
    range shuffle of a global sort. The distinct aggregate before it still
    runs in parallel.
    """
    return df.repartition(1).sortWithinPartitions(F.asc_nulls_last(key))


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included."""
    return df.select(column).distinct()


def code_dimension(df: DataFrame, column: str, labels: Mapping[int, str], id_col: str, name_col: str) -> DataFrame:
    """Observed codes of ``column`` with their label, sorted by code, nulls last.

    Unlisted and null codes get a null label; codes sharing a label keep their
    own rows.
    """
    keys = distinct_keys(df, column)
    out = keys.select(F.col(column).alias(id_col), decode_codes(F.col(column), labels).alias(name_col))
    return _small_sorted(out, id_col)


def lookup_dimension(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    on: str,
    attributes: Mapping[str, str],
    id_col: str,
) -> DataFrame:
    """Observed keys of ``column`` with attributes from ``lookup``, sorted, nulls last.

    Keys are reduced before the join; ``lookup`` should arrive with a
    broadcast hint from a size check. Keys absent from the lookup, and null,
    get null attributes.
    """
    keys = distinct_keys(df, column).withColumnRenamed(column, id_col)
    attrs = lookup.select(F.col(on).alias("__on"), *[F.col(a).alias(n) for a, n in attributes.items()])
    joined = keys.join(attrs, keys[id_col] == attrs["__on"], "left").select(id_col, *attributes.values())
    return _small_sorted(joined, id_col)


def datetime_dimension(df: DataFrame, key: str, id_col: str, roles: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per input row: ``id_col`` from ``key`` and, per (timestamp, prefix) role,
    the timestamp followed by its hour, day, month, year and weekday."""
    cols = [F.col(key).alias(id_col)]
    for ts_col, prefix in roles:
        cols.append(F.col(ts_col))
        cols += [c.alias(n) for n, c in calendar_parts(ts_col, prefix).items()]
    return df.select(*cols)
