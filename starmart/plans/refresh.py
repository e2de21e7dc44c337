"""The full refresh: newest month, staged, built into the star schema and published."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.sinks.tables import publish_tables, stage_snapshot
from starmart.sinks.warehouse import publish_to_warehouse
from starmart.sources.landing import latest_month
from starmart.sources.raw_months import latest_raw_month


def refresh(spark: SparkSession, trips: DataFrame, listing: DataFrame, zones: DataFrame, as_of: str,
            work: str, namespace: str) -> DataFrame:
    """Chooses the newest monthly file not after ``as_of``, stages it, builds and publishes six tables.

    1. One listing of the landing folder picks the month; no qualifying month
       raises before anything is written, so published tables stay as they were.
    2. The month's records are staged under ``work`` with ``src_pos`` as a column.
    3. The staged records are deduplicated and keyed once; the keyed trips are
       written under ``work`` and read back, so the six tables share one
       materialised input and a lost executor only recomputes from it.
    4. All six tables are written under staging names and then swapped in,
       dimensions first and the fact table last.

    Every step replaces its output whole, so a rerun after a stop at any
    point ends in the same state. Returns ``(table_name, row_count)``.
    """
    month = latest_month(listing, as_of)
    tables = build_tables(spark, trips.where(F.col("file_month") == month), zones, work)
    return publish_tables(spark, tables, namespace, location=os.path.join(work, "warehouse"))


def refresh_from_files(spark: SparkSession, folder: str, zones: DataFrame, as_of: str, work: str, warehouse: str) -> DataFrame:
    """Builds the six tables from the newest monthly file in ``folder`` not after ``as_of`` and publishes them in ``warehouse``.

    They stay readable for later processes (see :mod:`starmart.sinks.warehouse`).
    Without a qualifying file, or after a stop at any moment, the tables
    published before stay as they were.
    """
    return publish_to_warehouse(spark, build_tables(spark, latest_raw_month(spark, folder, as_of), zones, work), warehouse)


def build_tables(spark: SparkSession, trips: DataFrame, zones: DataFrame, work: str) -> dict[str, DataFrame]:
    """The six tables of ``trips``, staged and keyed once below ``work``; the fact table comes last."""
    staged_path = stage_snapshot(trips, os.path.join(work, "staging"))
    staged = spark.read.parquet(staged_path)
    keyed_path = os.path.join(work, "keyed")
    star.keyed_trips(staged).write.mode("overwrite").parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)
    return star.star_schema(staged, zones, keyed=keyed)
