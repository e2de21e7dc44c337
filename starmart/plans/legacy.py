"""The older-layout files in the star schema: conformed, deduplicated, keyed and
resolved against dimensions built from current trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.facts import resolve_keys
from starmart.operators.lookup import checked_small
from starmart.plans import star
from starmart.sources.legacy import conform_legacy_trips


def legacy_trips(legacy: DataFrame) -> DataFrame:
    """Older-layout records in the current layout; unreadable rows left out."""
    conformed, _ = conform_legacy_trips(legacy)
    return conformed


def legacy_fact_table(legacy: DataFrame) -> DataFrame:
    """Fact table of the older files: conformed, copies removed, keyed 0 to n-1 by ``src_pos``.

    NaN is already null after conforming, so it compares equal to null in
    the deduplication.
    """
    conformed = legacy_trips(legacy)
    return star.fact_table(star.keyed_trips(conformed))


def resolve_dimension_keys(legacy: DataFrame, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct older trips with the keys of dimensions built from current trips.

    A key is the trip's own code when that code (null included) is a key of
    the dimension, else null. Each dimension is broadcast after a size check.
    """
    zones_small = checked_small(zones, "LocationID", require_unique=True)
    dims = [
        ("RatecodeID", star.rate_code_dim(trips), "rate_code_id"),
        ("PULocationID", star.pickup_location_dim(trips, zones_small), "pickup_location_id"),
        ("DOLocationID", star.dropoff_location_dim(trips, zones_small), "dropoff_location_id"),
        ("payment_type", star.payment_type_dim(trips), "payment_type_id"),
    ]
    dims = [(c, checked_small(d.select(k)), k) for c, d, k in dims]
    distinct_old = star.survivors(legacy_trips(legacy))
    out = resolve_keys(distinct_old, dims)
    return out.select("src_pos", "rate_code_id", "pickup_location_id", "dropoff_location_id", "payment_type_id")
