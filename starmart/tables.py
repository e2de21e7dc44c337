"""Named input tables below one storage root.

A root holds ``trip_records``, ``trip_records_legacy``, ``taxi_zones`` and
``landing_files`` as Parquet. Every job takes the root as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import LANDING_SCHEMA
from starmart.sources.trips import conform_to_schema, scan_trip_records
from starmart.sources.zones import scan_zone_lookup


class TripTables:
    """Typed access to the input tables of one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def trips(self) -> DataFrame:
        """Current-layout trip records, typed, every row."""
        return scan_trip_records(self.spark, self.path("trip_records"))

    def legacy(self) -> DataFrame:
        """Older-layout trip records as stored (text timestamps, NaN counts)."""
        return self.spark.read.parquet(self.path("trip_records_legacy"))

    def zones_raw(self) -> DataFrame:
        """The zone lookup with every text value verbatim."""
        return self.spark.read.parquet(self.path("taxi_zones"))

    def zones(self) -> DataFrame:
        """The zone lookup with missing-value tokens as nulls."""
        return scan_zone_lookup(self.zones_raw())

    def landing(self) -> DataFrame:
        """The landing folder listing."""
        return conform_to_schema(self.spark.read.parquet(self.path("landing_files")), LANDING_SCHEMA)
