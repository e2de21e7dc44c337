"""Running maximum in landing order without a single-task window.

The order range is cut into at most ``MAX_BUCKETS`` buckets (as for dense
ids): each bucket's maximum, a running maximum over that bounded table, and a
window within each bucket give, for every row, the maximum over all rows with
a smaller order value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import order_cuts, with_bucket


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str, cuts: list[int] | None = None) -> DataFrame:
    """Adds ``out_col``: the largest non-null ``value_col`` among rows with a smaller ``order_col``."""
    tagged = with_bucket(df, order_col, cuts if cuts is not None else order_cuts(df, order_col))
    per_bucket = tagged.groupBy("__bucket").agg(F.max(value_col).alias("__bmax"))
    before = per_bucket.select(
        F.col("__bucket").alias("__b"),
        F.max("__bmax").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
    )
    within = F.max(value_col).over(Window.partitionBy("__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    out = tagged.withColumn("__within", within).join(F.broadcast(before), F.col("__bucket") == F.col("__b"))
    return out.withColumn(out_col, F.greatest("__before", "__within")).drop("__bucket", "__b", "__before", "__within")
