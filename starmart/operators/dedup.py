"""Removal of repeated records.

Two records are copies when they are equal in every column except the
landing-order column, a null equal to a null. The earliest-landed copy wins.

Records are shuffled first, so that all copies of one meet in a partition, and
then grouped by every data column with ``min`` of the order column. Grouping
them where they are read would keep nearly every record of a task's files in
memory, as few have copies, and send them across the network all the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def _data_columns(df: DataFrame, order_col: str, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [c for c in df.columns if c != order_col]


def group_copies(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> GroupedData:
    """``df`` grouped by ``keys`` after a shuffle into ``partitions``.

    By default adaptive execution joins small partitions, which suits results
    that are written as they are. A given number stays, and tasks hold less.
    """
    together = df.repartition(*keys) if partitions is None else df.repartition(partitions, *keys)
    return together.groupBy(*keys)


def shuffle_partitions(df: DataFrame) -> int:
    """The number of partitions that the session sets for shuffles."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dedup_rows(df: DataFrame, order_col: str = "src_pos", columns: Sequence[str] | None = None,
               partitions: int | None = None) -> DataFrame:
    """One row per set of copies: the one with the smallest ``order_col``, columns unchanged.

    ``columns`` defaults to every column but ``order_col``; extra columns
    therefore count, so records differing only in them both survive.
    ``partitions`` is explained at :func:`group_copies`.
    """
    keys = _data_columns(df, order_col, columns)
    out = group_copies(df, keys, partitions).agg(F.min(order_col).alias(order_col))
    return out.select(*df.columns) if columns is None else out
