"""Fact assembly: resolving foreign keys against dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_keys(df: DataFrame, resolutions: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Adds, per ``(column, dimension, dim_key)``, ``dim_key`` taken from the dimension side.

    Each is a left join matching null to null, so a code the dimension lacks
    gets a null key and no row is dropped. Dimensions must be unique on their
    key (they are when built by :mod:`starmart.operators.dimensions`) and
    should carry a broadcast hint from a size check.
    """
    out = df
    for column, dim, dim_key in resolutions:
        d = dim.select(F.col(dim_key).alias(f"__{dim_key}"))
        out = out.join(d, out[column].eqNullSafe(d[f"__{dim_key}"]), "left").withColumnRenamed(f"__{dim_key}", dim_key)
    return out
