"""Cuts a corpus into shards of nearly equal size with a k-d tree over document metadata.

The tree starts with one node that holds everything. Every round, each node
above the target size is split at the weighted median of its widest dimension, so
that documents with similar metadata stay together. The medians come from sums
of sizes over fine steps of each dimension, one aggregation for all nodes of a
round. Only those sums reach the driver, a fixed number for each node.

A value shared by many documents, such as a source with a third of them, is no
obstacle: ties are spread by a hash of the document.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

#: Steps in which each dimension is summed.
STEPS = 1 << 11
#: Rows numbered by one task at a time, on average.
RUN = 100_000


def _spread(frame: DataFrame, dimensions: dict[str, Column]) -> list[Column]:
    """Each dimension as a number from 0 to 1 by rank, ties spread by the document's hash.

    Whole tables are described by at most ``STEPS`` cut points, so outliers don't squeeze the other values together.
    """
    tie = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(1 << 30)) / float(1 << 30)
    shares = [i / 64 for i in range(65)]
    cuts = frame.agg(*[F.percentile_approx(c.cast("double"), shares, 10_000).alias(n) for n, c in dimensions.items()]).first()
    out = []
    for name, column in dimensions.items():
        values = sorted(set(cuts[name] or [0.0]))
        below = F.size(F.filter(F.array(*map(F.lit, values)), lambda v: v < column.cast("double")))
        out.append(((F.coalesce(below, F.lit(0)) + tie) / (len(values) + 1)).alias(name))
    return out


def _split(steps: list, share: float) -> tuple[float, int]:
    """The step after which the sizes so far come nearest to ``share`` of all, and how far off they are."""
    total, so_far, best = sum(s["size"] for s in steps), 0, (float("inf"), 0)
    for s in steps:
        so_far += s["size"]
        best = min(best, (abs(so_far - share * total), s["step"] + 1))
    return best


def shard(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, overhead: int = 16,
          dimensions: dict[str, Column] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard and slot.

    size is the text's length in bytes (UTF-8, none if null) plus
    ``overhead``. There are ``shards`` shards, or as many as it takes for
    ``target_bytes`` each, with sizes as equal as whole documents allow; with
    fewer documents than shards some stay empty. slot numbers the rows of a
    shard from 0 without gaps. ``dimensions`` are number columns of ``docs``
    by name (default: the text's length, the id, and hashes of lang and source
    where these exist). Nulls are the smallest value. Repeated rows are rows of
    their own. No rows give none.
    """
    checkpoint_root(docs.sparkSession)
    if dimensions is None:
        dimensions = {"length": F.log1p(F.length(F.coalesce(text, F.lit("")))), "id": F.col(doc_id)}
        dimensions |= {c: F.crc32(F.col(c).cast("binary")) for c in ("lang", "source") if c in docs.columns}
    names = [f"d{i}" for i in range(len(dimensions))]
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), size.alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values(), strict=True)],
    ).checkpoint()
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    if shards is None:
        shards = max(1, -(-total // target_bytes))
    points = rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("node"), *_spread(rows, {n: F.col(n) for n in names}))

    # nodes: number -> (first shard, number of shards); a node is named by its first shard.
    nodes = {0: shards}
    while any(n > 1 for n in nodes.values()):
        open_nodes = [k for k, n in nodes.items() if n > 1]
        axes = F.explode(F.array(*[F.struct(F.lit(i).alias("axis"), F.floor(F.col(n) * STEPS).cast("int").alias("step")) for i, n in enumerate(names)]))
        sums = points.where(F.col("node").isin(open_nodes)).select("node", "size", axes.alias("at"))
        sums = sums.groupBy("node", "at.axis", "at.step").agg(F.sum("size").alias("size")).collect()
        by_axis = {k: list(g) for k, g in groupby(sorted(sums, key=lambda r: (r["node"], r["axis"], r["step"])), lambda r: (r["node"], r["axis"]))}
        node = F.col("node")
        for k in open_nodes:
            half = nodes[k] // 2
            found = []
            for i in range(len(names)):
                if steps := by_axis.get((k, i)):
                    off, cut = _split(steps, half / nodes[k])
                    allowed = 0.002 * sum(s["size"] for s in steps) / nodes[k]
                    # The widest dimension that splits evenly; if none does, the one that comes nearest.
                    found.append((off > allowed and off, steps[0]["step"] - steps[-1]["step"], i, cut))
            if found:
                _, _, axis, cut = min(found)
                above = F.floor(F.col(names[axis]) * STEPS) >= cut
                node = F.when((F.col("node") == k) & above, F.lit(k + half)).otherwise(node)
            nodes |= {k: half, k + half: nodes[k] - half}
        points = points.withColumn("node", node)
        if len(nodes) < shards:
            points = points.checkpoint()

    return _numbered(points.withColumnRenamed("node", "shard"), max(1, n_rows // RUN))


def _numbered(points: DataFrame, runs: int) -> DataFrame:
    """Numbers the rows of each shard from 0, in runs that one task can hold."""
    run = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(runs)).cast("int")
    points = points.withColumn("run", run).select("doc_id", "size", "text_crc32", "shard", "run").checkpoint()
    counts = points.groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "run").orderBy("doc_id", "size", "text_crc32")
    placed = points.withColumn("place", F.row_number().over(inside)).join(counts, ["shard", "run"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1 + F.col("before")).cast("long").alias("slot"))
