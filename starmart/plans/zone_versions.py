"""The zone lookup over time: a new version of a zone for every delivery that changes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import survivors
from starmart.sinks.warehouse import publish_to_warehouse, published, read_published

TABLE = "zone_versions"
ATTRIBUTES = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}


def load_zone_delivery(spark: SparkSession, warehouse: str, zones: DataFrame, month: str) -> DataFrame:
    """Brings the stored versions up to date with the lookup delivered for ``month`` and returns them.

    A version ends with the delivery that changes or drops its zone and is
    open (``valid_to`` null) until then. Loading a delivery again changes
    nothing, and another one for the same month replaces it. Deliveries have to
    come in order of their months. A stop leaves the stored versions as they were.
    """
    delivered = zones.select(F.col("LocationID").alias("id"), F.struct(*[F.col(c).alias(n) for c, n in ATTRIBUTES.items()]).alias("now"))
    begun = F.struct(F.col("id").alias("location_id"), F.lit(month).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"), "now.*")
    if not published(spark, warehouse, TABLE):
        versions = delivered.select(F.inline(F.array(begun)))
    else:
        stored = read_published(spark, warehouse, TABLE)
        latest = stored.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if latest is not None and latest > month:
            raise ValueError(f"the delivery of {month} comes after that of {latest}")
        # An earlier delivery for this month is taken back: what it began goes, and what it ended is open again.
        stored = stored.where(F.col("valid_from") < month).withColumn("valid_to", F.nullif("valid_to", F.lit(month)))
        names = list(ATTRIBUTES.values())
        joined = stored.where("valid_to IS NULL").join(delivered, F.col("location_id") == F.col("id"), "full_outer")
        same = F.col("location_id").isNotNull() & F.col("id").isNotNull() & F.struct(*names).eqNullSafe(F.col("now"))
        ended = F.struct("location_id", "valid_from", F.when(~same, month).alias("valid_to"), *names)
        rows = F.array(F.when(F.col("location_id").isNotNull(), ended), F.when(F.col("id").isNotNull() & ~same, begun))
        changed = joined.select(F.inline(F.filter(rows, lambda row: row.isNotNull())))
        versions = stored.where("valid_to IS NOT NULL").unionByName(changed)
    publish_to_warehouse(spark, {TABLE: versions}, warehouse)
    return read_published(spark, warehouse, TABLE)


def trips_by_version(versions: DataFrame, trips: DataFrame) -> DataFrame:
    """``versions`` with the distinct trips from each zone in the months in which the version was valid."""
    counts = survivors(trips).groupBy("PULocationID", "file_month").agg(F.count("*").alias("n"))
    valid = (F.col("file_month") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("file_month") < F.col("valid_to")))
    joined = versions.join(counts, (F.col("location_id") == F.col("PULocationID")) & valid, "left")
    return joined.groupBy(*versions.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("trips"))
