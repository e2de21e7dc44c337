"""Relational building blocks on DataFrames, independent of the trip layout."""

from starmart.operators.dedup import dedup_rows
from starmart.operators.keys import dense_row_id, order_cuts
from starmart.operators.lookup import checked_small, lookup_left_join, sort_nulls_last

__all__ = [
    "dedup_rows",
    "dense_row_id",
    "order_cuts",
    "checked_small",
    "lookup_left_join",
    "sort_nulls_last",
]
