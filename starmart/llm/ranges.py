"""Splits a table into ranges of an ordered column that hold about equally many rows."""

from __future__ import annotations

import json
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_starts(frame: DataFrame, column: str, ranges: int) -> list[int]:
    """Ascending values of a whole-number column, each the first of a range; the smallest value comes first.

    At most ``ranges`` numbers reach the driver. Only that column is read. A table without values has no ranges.
    """
    shares = [i / ranges for i in range(1, ranges)] or [0.0]
    low, cuts = frame.agg(F.min(column), F.percentile_approx(column, shares, max(10_000, 10 * ranges))).first()
    return sorted({low, *cuts}) if low is not None else []


def range_of(value: Column, starts: list[int]) -> tuple[Column, Column]:
    """Number of the range that holds ``value``, from 0, and the value it starts at. Nulls and smaller values: range 0."""
    width = isqrt(len(starts)) + 1
    blocks = [starts[i : i + width] for i in range(0, len(starts), width)]
    firsts = F.from_json(F.lit(json.dumps([b[0] for b in blocks])), "array<bigint>")
    inner = F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>")
    block = F.greatest(F.size(F.filter(firsts, lambda s: s <= value)), F.lit(1))
    within = F.greatest(F.size(F.filter(F.element_at(inner, block), lambda s: s <= value)), F.lit(1))
    return (block - 1) * width + within - 1, F.element_at(F.element_at(inner, block), within)
