"""Checks published star-schema tables against each other."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Key of each dimension, named alike in the fact table.
KEYS = {
    "datetime_dim": "datetime_id",
    "rate_code_dim": "rate_code_id",
    "pickup_location_dim": "pickup_location_id",
    "dropoff_location_dim": "dropoff_location_id",
    "payment_type_dim": "payment_type_id",
}


def audit_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per dimension with its rows, repeated keys, facts without a dimension row, and unused keys.

    After a complete refresh the last three are 0; other values show one that
    stopped half-way. A null key is a key like any other.
    """

    def audit(name: str, key: str) -> DataFrame:
        rows = tables[name].select(F.col(key).cast("long").alias("key"), F.lit(1).alias("row"), F.lit(0).alias("fact"))
        facts = tables["fact_table"].select(F.col(key).cast("long").alias("key"), F.lit(0).alias("row"), F.lit(1).alias("fact"))
        keys = rows.union(facts).groupBy("key").agg(F.sum("row").alias("rows"), F.sum("fact").alias("facts"))
        return keys.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("dimension_rows"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col("rows") == 0, F.col("facts"))), F.lit(0)).alias("orphan_facts"),
            F.count_if((F.col("rows") > 0) & (F.col("facts") == 0)).alias("unused_keys"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, [audit(name, key) for name, key in KEYS.items()])
