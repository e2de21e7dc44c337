"""Monthly trip files as they are delivered: one file per month, whose columns and types change over time."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import ORDER_COL, TRIP_SCHEMA
from starmart.sources.trips import conform_to_schema, with_landing_order
from starmart.storage import names

_FILE = re.compile(r"yellow_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.parquet")
_IN_FILE = T.StructType([f for f in TRIP_SCHEMA.fields if f.name not in (ORDER_COL, "file_month")])


def raw_months(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each month's file (``YYYY-MM``) in ``folder``, in order of months; files with other names don't count."""
    found = {m[1]: f"{folder.rstrip('/')}/{name}" for name in names(spark, folder) if (m := _FILE.fullmatch(name))}
    return dict(sorted(found.items()))


def scan_raw_month(spark: SparkSession, path: str, month: str) -> DataFrame:
    """Every record of one file: file_month, file_pos (from 0), the typed trip columns, then any others it has."""
    typed = conform_to_schema(with_landing_order(spark.read.parquet(path), "file_pos"), _IN_FILE)
    rest = [c for c in typed.columns if c != "file_pos"]
    return typed.select(F.lit(month).alias("file_month"), "file_pos", *rest)


def load_raw_months(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly files of ``folder`` as one table. A column that only some files have is null for the others.

    Each file is read with its own schema, so a new file changes no row of the others.
    """
    months = raw_months(spark, folder)
    if not months:
        raise FileNotFoundError(f"no monthly trip file in {folder}")
    parts = [scan_raw_month(spark, path, month) for month, path in months.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def latest_raw_month(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Records of the newest file not after ``as_of`` (``YYYY-MM``), its positions as landing order; no other file is read."""
    months = {m: p for m, p in raw_months(spark, folder).items() if m <= as_of}
    if not months:
        raise LookupError(f"no monthly file at or before {as_of} in {folder}")
    month = max(months)
    return scan_raw_month(spark, months[month], month).withColumnRenamed("file_pos", ORDER_COL)
