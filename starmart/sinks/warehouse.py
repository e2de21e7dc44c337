"""Published tables in a folder, readable by any later process.

Every publication writes its tables into folders of their own and then adds
one small file to the list of publications. Readers follow the newest entry of
the list, so all tables change at once, and a publication that stops early
changes nothing. Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.storage import exists

_LIST = "publications"


def _publications(spark: SparkSession, warehouse: str) -> DataFrame | None:
    path = f"{warehouse}/{_LIST}"
    return spark.read.parquet(path) if exists(spark, f"{path}/_SUCCESS") else None


def publish_to_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Publishes ``tables`` in order and returns ``(table_name, row_count)``. One publication runs at a time."""
    earlier = _publications(spark, warehouse)
    number = 1 + (earlier.agg(F.max("number")).first()[0] if earlier is not None else 0)
    rows = []
    for name, table in tables.items():
        folder = f"{name}/{number}-{uuid.uuid4().hex[:12]}"
        table.write.parquet(f"{warehouse}/{folder}")
        rows.append((number, name, folder, spark.read.parquet(f"{warehouse}/{folder}").count()))
    entry = spark.createDataFrame(rows, "number long, table_name string, folder string, row_count long").coalesce(1)
    entry.write.mode("append").parquet(f"{warehouse}/{_LIST}")
    return entry.select("table_name", "row_count")


def published(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether a table has been published in ``warehouse``."""
    listed = _publications(spark, warehouse)
    return listed is not None and not listed.where(F.col("table_name") == name).isEmpty()


def read_published(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The newest published version of a table."""
    listed = _publications(spark, warehouse)
    newest = listed.where(F.col("table_name") == name).orderBy(F.desc("number")).first() if listed is not None else None
    if newest is None:
        raise LookupError(f"{name} has not been published in {warehouse}")
    return spark.read.parquet(f"{warehouse}/{newest['folder']}")
