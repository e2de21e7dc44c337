"""Late records: pickups more than a day before the latest pickup already seen.

Arrival order is landing order (``src_pos``). Within a micro-batch the prior
maximum comes from the bucketed running maximum; across batches a one-row
state per batch (its latest pickup) carries the maximum forward. Both outputs
are written per ``batch_id`` partition, so a replayed batch rewrites only
its own rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import minutes_between
from starmart.operators.order import prior_max
from starmart.schemas import ORDER_COL, PICKUP
from starmart.streaming.streams import BATCH, _write_batch, run_to_end
from starmart.storage import exists

# A record is late when its pickup is more than this many minutes before the latest seen.
LATE_AFTER_MINUTES = 24 * 60


def late_records(records: DataFrame, carried_max: Column | None = None) -> DataFrame:
    """Late records of a set ordered by ``src_pos``, given the latest pickup seen before the set (a column)."""
    r = records.where(F.col(PICKUP).isNotNull()).select(ORDER_COL, "file_month", PICKUP)
    r = prior_max(r, ORDER_COL, PICKUP, "__seen")
    seen = F.col("__seen") if carried_max is None else F.greatest(F.col("__seen"), carried_max)
    r = r.withColumn("seen_max", seen)
    lateness = minutes_between(F.col(PICKUP), F.col("seen_max"))
    return r.where(F.col("seen_max").isNotNull() & (lateness > LATE_AFTER_MINUTES)).select(
        ORDER_COL, "file_month", PICKUP, "seen_max", lateness.alias("lateness_minutes")
    )


def stream_late_records(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Flags late records of the stream and returns them once the stream is drained."""
    late_path = os.path.join(out, "late")
    state_path = os.path.join(out, "seen")

    def carried(batch_id: int) -> Column | None:
        # The latest pickup of earlier batches, as a scalar subquery over the state rows.
        if not exists(spark, state_path):
            return None
        try:
            earlier = spark.read.parquet(state_path).where(F.col(BATCH) < batch_id)
        except AnalysisException:
            return None
        return earlier.agg(F.max("max_pickup")).scalar()

    def each(batch: DataFrame, batch_id: int) -> None:
        carry = carried(batch_id)
        _write_batch(late_records(batch, carry), late_path, batch_id)
        _write_batch(batch.agg(F.max(PICKUP).alias("max_pickup")), state_path, batch_id)

    run_to_end(source.writeStream.foreachBatch(each), checkpoint)
    if not exists(spark, late_path):
        return spark.createDataFrame([], f"{ORDER_COL} bigint, file_month string, {PICKUP} timestamp_ntz, seen_max timestamp_ntz, lateness_minutes double")
    return spark.read.parquet(late_path).select(ORDER_COL, "file_month", PICKUP, "seen_max", "lateness_minutes")
