"""Iterative graph algorithms on edge DataFrames: PageRank, connected components
and breadth-first distances.

Each iteration is a join of the edge table with the current vertex values and
a grouped aggregate; after every few iterations the vertex table is written
with ``checkpoint()`` to the session's checkpoint folder, which cuts the
lineage (and survives lost executors). Convergence is tested with one small
aggregate per round, so only a number reaches the driver, never the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 10_000, check_every: int = 5) -> DataFrame:
    """Weighted PageRank ``(node, rank)`` over the nodes of ``edges`` (either role).

    r(v) = (1-d)/N + d * (sum over u of r(u) w(u,v)/W(u) + dangling/N), where
    W(u) is u's outgoing weight and ``dangling`` the rank held by nodes with
    no outgoing edge, spread evenly over all N nodes. Iterates until the
    mean L1 change per step over the last ``check_every`` steps falls below
    ``tol``; if ``max_iter`` steps don't suffice, it fails. Ranks are positive and sum to 1. The
    vertex table is checkpointed every step, so the plan stays one step deep.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    e = _cut(e.groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = _cut(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    nodes = _cut(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    prev = ranks
    for it in range(1, max_iter + 1):
        # Nodes without outgoing edges join no edge row; their rank is the dangling mass.
        flows = ranks.join(norm, ranks["node"] == norm["src"], "left")
        dm = flows.where(F.col("p").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = flows.where(F.col("p").isNotNull()).groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        nxt = nodes.join(contrib, nodes["node"] == contrib["dst"], "left")
        ranks = _cut(nxt.select("node", (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dm / F.lit(n))).alias("rank")))
        if it % check_every == 0 or it == max_iter:
            delta = ranks.join(prev.withColumnRenamed("rank", "old"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is not None and delta < tol * check_every:
                break
            prev = ranks
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps")
    return ranks


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges``; component is its smallest node id.

    Every round hangs each node's neighbours below the smallest node it knows,
    first the larger neighbours and then the smaller ones. This turns each
    component into a star around its smallest node in a number of rounds that
    grows with the logarithm of its size, so a long chain needs few of them.
    The rounds end when the edges no longer change.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    alone = ends.where("u = v").select(F.col("u").alias("node"))
    stars = _cut(ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        stars = smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = _cut(stars.union(least.select("u", "m")).distinct())
    inner = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    outer = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).union(alone.select("node", "node"))
    return inner.union(outer.distinct().join(inner, "node", "left_anti"))


def _summary(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round has changed anything."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def bfs_hops(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst", node: str = "node") -> DataFrame:
    """``(node, hops)``: fewest directed steps from any source node; sources have 0, unreachable nodes are absent."""
    e = _cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    visited = _cut(sources.select(F.col(node).alias("node")).distinct().withColumn("hops", F.lit(0)))
    frontier = visited
    k = 0
    while True:
        k += 1
        reached = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        new = reached.join(visited, "node", "left_anti").withColumn("hops", F.lit(k))
        new = _cut(new)
        if new.isEmpty():
            break
        visited = _cut(visited.unionByName(new))
        frontier = new
    return visited
