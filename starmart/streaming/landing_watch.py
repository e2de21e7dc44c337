"""Watching the landing folder: each new monthly file is loaded exactly once.

The listing of arriving files is a stream. Each micro-batch keeps the paths
that are exactly a monthly file name, drops those already in the load log,
loads the months of the rest (their records, written by month with dynamic
partition overwrite) and appends them to the log under its ``batch_id``. A
replayed batch rewrites the same partitions and log entries; a restart skips
everything the checkpoint has committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import MONTHLY_FILE_PATTERN
from starmart.sources.landing import monthly_files
from starmart.streaming.streams import BATCH, _earlier, _write_batch, run_to_end
from starmart.storage import exists

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_month", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("records", T.LongType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def watch(spark: SparkSession, listing: DataFrame, trips: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Loads each new monthly file once; returns ``(path, file_month, load_order, records)`` of the log.

    ``load_order`` numbers the loaded files by ``modified_at``, ties by path,
    over the whole log (one row per loaded file).
    """
    log_path = os.path.join(out, "log")
    data_path = os.path.join(out, "loaded")

    def each(batch: DataFrame, batch_id: int) -> None:
        files = monthly_files(batch, MONTHLY_FILE_PATTERN).select("path", "file_month", "modified_at")
        done = _earlier(spark, log_path, batch_id, _LOG_SCHEMA).select("path")
        new = files.join(done, "path", "left_anti")
        # A batch names few files; their months, as a literal list, reach the
        # trip scan as a pushed filter.
        months = [r[0] for r in new.select("file_month").distinct().collect()]
        rows = trips.where(F.col("file_month").isin(months))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_month").parquet(data_path)
        counts = rows.groupBy("file_month").agg(F.count(F.lit(1)).alias("records"))
        log = new.join(counts, "file_month", "left").select(
            "path", "file_month", "modified_at", F.coalesce("records", F.lit(0)).cast("long").alias("records")
        )
        _write_batch(log, log_path, batch_id)

    run_to_end(listing.writeStream.foreachBatch(each), checkpoint)
    if not exists(spark, log_path):
        return spark.createDataFrame([], "path string, file_month string, load_order int, records bigint")
    log = spark.read.parquet(log_path)
    order = Window.orderBy("modified_at", "path")
    return log.select("path", "file_month", F.row_number().over(order).cast("int").alias("load_order"), "records")
