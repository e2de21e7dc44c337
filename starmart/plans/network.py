"""The zone network: trips as directed, weighted edges between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import bfs_hops, connected_components, pagerank
from starmart.plans.star import survivors


def zone_edges(trips: DataFrame) -> DataFrame:
    """``(src, dst, w)``: distinct trips from pickup zone to drop-off zone, both ids present."""
    t = survivors(trips).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return t.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def zone_flow_pagerank(trips: DataFrame) -> DataFrame:
    """PageRank of zones weighted by trip counts (damping 0.85, self-trips included)."""
    r = pagerank(zone_edges(trips))
    return r.select(F.col("node").cast("int").alias("location_id"), F.col("rank").cast("double").alias("rank"))


def zone_components(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Clusters of zones linked by at least ``min_trips`` trips between them, both directions together."""
    e = zone_edges(trips).where(F.col("src") != F.col("dst"))
    pair = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w")
    links = pair.groupBy("a", "b").agg(F.sum("w").alias("w")).where(F.col("w") >= min_trips)
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = comp.join(sizes, "component")
    return out.select(
        F.col("node").cast("int").alias("location_id"), F.col("component").cast("int").alias("component_id"), "component_size"
    )


def hops_from_airports(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fewest directed trips from any airport zone to each reachable zone (airports 0)."""
    airports = zones.where(F.col("service_zone") == F.lit("Airports")).select(F.col("LocationID").alias("node"))
    h = bfs_hops(zone_edges(trips), airports)
    return h.select(F.col("node").cast("int").alias("location_id"), F.col("hops").cast("int").alias("hops"))
