"""Joins to small lookups and dimensions, with the broadcast behind a size check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def checked_small(df: DataFrame, key: str | None = None, max_rows: int = BROADCAST_MAX_ROWS,
                  require_unique: bool = False) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven at most ``max_rows``.

    Counts the rows (and, with ``require_unique``, the distinct keys) in one
    small aggregate. Above the bound the frame is returned without a hint, so
    the planner and adaptive execution fall back to a shuffle join. A
    repeated key raises when ``require_unique`` is set, since it would
    multiply the rows of every join that uses it.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if key is not None and require_unique:
        aggs.append(F.count_distinct(F.col(key)).alias("k"))
        aggs.append(F.count(F.col(key)).alias("nk"))
    row = df.agg(*aggs).first()
    if require_unique and key is not None and row["k"] != row["nk"]:
        raise ValueError(f"lookup key {key} repeats: {row['nk']} rows for {row['k']} distinct keys")
    return F.broadcast(df) if row["n"] <= max_rows else df


def lookup_left_join(
    keys: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    attributes: Mapping[str, str],
    null_safe: bool = True,
) -> DataFrame:
    """Left outer equi-join that brings ``attributes`` (lookup column -> output name).

    Unmatched keys stay with null attributes. With ``null_safe`` a null key
    matches a null lookup key. A repeated lookup key fans out, as a plain
    left join does.
    """
    lk = lookup.select(F.col(right_on).alias("__lk"), *[F.col(a).alias(n) for a, n in attributes.items()])
    cond = keys[left_on].eqNullSafe(lk["__lk"]) if null_safe else keys[left_on] == lk["__lk"]
    return keys.join(lk, cond, "left").drop("__lk")


def sort_nulls_last(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Ascending sort with nulls after every value (Spark sorts them first by default)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
