"""A table kept by month that grows by deliveries, and the merging of the small files they leave.

Every delivery and every merge writes a folder of its own and then a new
list of the folders that count for each month. Readers follow the newest list,
so a stop at any moment loses and repeats nothing. Folders that no longer count
stay until someone removes them. One writer works at a time.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sinks.warehouse import publish_to_warehouse, published, read_published
from starmart.storage import names

LIST = "folders"
MONTH = "file_month"
MB = 1 << 20


def _folders(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """Month and folder of everything that counts."""
    return [tuple(r) for r in read_published(spark, store, LIST).collect()] if published(spark, store, LIST) else []


def _write(spark: SparkSession, store: str, rows: DataFrame) -> list[tuple[str, str]]:
    """Writes ``rows`` by month and returns the new folders, which don't count yet."""
    delivery = f"data/{uuid.uuid4().hex}"
    rows.write.partitionBy(MONTH).parquet(f"{store}/{delivery}")
    return [(n.split("=", 1)[1], f"{delivery}/{n}") for n in names(spark, f"{store}/{delivery}") if n.startswith(f"{MONTH}=")]


def _publish(spark: SparkSession, store: str, folders: list[tuple[str, str]]) -> None:
    listed = spark.createDataFrame(folders, f"{MONTH} string, folder string").coalesce(1)
    publish_to_warehouse(spark, {LIST: listed}, store)


def append_months(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Adds a delivery. ``file_month`` is never null."""
    _publish(spark, store, _folders(spark, store) + _write(spark, store, rows))


def read_months(spark: SparkSession, store: str, months: list[str] | None = None) -> DataFrame:
    """All records, or those of some months."""
    folders = [f"{store}/{folder}" for month, folder in _folders(spark, store) if months is None or month in months]
    if not folders:
        raise LookupError(f"nothing is stored in {store}")
    # The month is part of the folder's name below data/<delivery>.
    month = F.regexp_extract(F.col("_metadata.file_path"), f"/{MONTH}=([^/]+)/", 1)
    return spark.read.parquet(*folders).withColumn(MONTH, month)


def month_files(spark: SparkSession, store: str) -> DataFrame:
    """Records, files and bytes of every month."""
    stored = read_months(spark, store).select(MONTH, "_metadata.file_path", "_metadata.file_size")
    files = stored.groupBy(MONTH, "file_path", "file_size").agg(F.count("*").alias("records"))
    return files.groupBy(MONTH).agg(F.sum("records").alias("records"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_months(spark: SparkSession, store: str, target_mb: int = 128) -> DataFrame:
    """Merges the files of each month and returns records, files_before and files_after by ``file_month``.

    A month of at most ``target_mb`` megabytes ends with one file, a larger
    one with at most two files for each ``target_mb``. Months that are so already
    are left alone.
    """
    target = target_mb * MB

    def too_many(files: int, size: int) -> bool:
        return files > (1 if size <= target else 2 * size // target)

    before = {r[MONTH]: r for r in month_files(spark, store).collect()}
    after = before
    # Merged files can be smaller than their parts together, and then fewer are enough.
    while wide := {m: -(-r["bytes"] // target) for m, r in after.items() if too_many(r["files"], r["bytes"])}:
        # Each file is written by a task of its own, so no task reads several months.
        starts = [0, *accumulate(wide.values())]
        parts = spark.createDataFrame([(m, n, start) for (m, n), start in zip(wide.items(), starts)], f"{MONTH} string, parts long, start long")
        rows = read_months(spark, store, list(wide))
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = rows.withColumn("__place", place).join(F.broadcast(parts), MONTH)
        task = (F.col("start") + F.pmod("__place", "parts")).cast("int")
        merged = _write(spark, store, rows.repartitionById(starts[-1], task).drop("__place", "parts", "start"))
        _publish(spark, store, [f for f in _folders(spark, store) if f[0] not in wide] + merged)
        after = {r[MONTH]: r for r in month_files(spark, store).collect()}
    rows = [(m, r["records"], before[m]["files"], r["files"]) for m, r in sorted(after.items())]
    return spark.createDataFrame(rows, f"{MONTH} string, records long, files_before long, files_after long")
