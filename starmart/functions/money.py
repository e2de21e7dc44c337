"""Money as exact two-place decimals, so sums do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column | str) -> Column:
    """A charge as ``decimal(18,2)``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a charge as ``decimal(18,2)``, nulls ignored, negative values included."""
    return F.sum(money(c)).cast(MONEY)
