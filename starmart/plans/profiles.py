"""Groups pickup zones by when in the week they are used."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import weekday_monday0
from starmart.plans.star import survivors
from starmart.schemas import PICKUP
from starmart.session import checkpoint_root

SLOTS = 7 * 24


def _nearest(centers: np.ndarray) -> Column:
    """Index of the center nearest to a profile, and the distance to it."""

    @F.pandas_udf("group int, distance double")
    def nearest(profiles):
        distances = np.linalg.norm(np.stack(profiles)[:, None] - centers, axis=2)
        return pd.DataFrame({"group": distances.argmin(axis=1), "distance": distances.min(axis=1)})

    return nearest("profile")


def weekly_profiles(trips: DataFrame) -> DataFrame:
    """location_id, trips and profile: the share of a zone's distinct trips in each hour of the week, from Monday 0:00."""
    t = survivors(trips).where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
    slot = weekday_monday0(F.col(PICKUP)) * 24 + F.hour(PICKUP)
    counts = t.groupBy(F.col("PULocationID").alias("location_id"), slot.alias("slot")).agg(F.count("*").alias("n"))
    zones = counts.groupBy("location_id").agg(F.sum("n").alias("trips"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("by_slot"))
    share = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda s: F.coalesce(F.try_element_at("by_slot", s), F.lit(0)) / F.col("trips"))
    return zones.select("location_id", "trips", share.alias("profile"))


def zone_usage_profiles(trips: DataFrame, k: int = 6, max_steps: int = 1000) -> DataFrame:
    """Splits the zones into ``k`` groups of similar weekly profiles by k-means.

    Starts with profiles far from each other and moves zones to the nearest
    group mean until none moves, so the same trips give the same groups. If
    ``max_steps`` don't suffice, it fails. With fewer than ``k`` different
    profiles there are fewer groups. Only the means reach the driver.
    """
    checkpoint_root(trips.sparkSession)
    zones = weekly_profiles(trips).checkpoint()
    first = zones.orderBy(F.desc("trips"), "location_id").first()
    if first is None:
        return zones.select("location_id", "trips", F.lit(1).alias("group_id"), F.lit(0.0).alias("distance"))

    def farthest(centers: np.ndarray):
        placed = zones.select("location_id", "profile", _nearest(centers).alias("at"))
        return placed.orderBy(F.desc("at.distance"), "location_id").first()

    centers = np.array([first["profile"]])
    while len(centers) < k and (far := farthest(centers))["at"]["distance"] > 0:
        centers = np.vstack([centers, far["profile"]])
    for _ in range(max_steps):
        placed = zones.select("profile", _nearest(centers)["group"].alias("group"))
        means = placed.select("group", F.posexplode("profile")).groupBy("group", "pos").agg(F.avg("col").alias("mean")).collect()
        moved = np.full_like(centers, np.nan)
        for row in means:
            moved[row["group"], row["pos"]] = row["mean"]
        empty = np.flatnonzero(np.isnan(moved[:, 0]))
        if len(empty):
            moved[empty] = centers[empty]
            moved[empty[0]] = farthest(centers)["profile"]
        elif np.abs(moved - centers).max() < 1e-12:
            at = _nearest(centers)
            return zones.select("location_id", "trips", at.alias("at")).select(
                "location_id", "trips", (F.col("at.group") + 1).alias("group_id"), "at.distance")
        centers = moved
    raise RuntimeError(f"zones still change groups after {max_steps} steps")
