"""Merkle manifest of a dataset: one root for all rows, and a proof for each row that it belongs to it.

The rows of each group are ranked, and the ranks written with base ``fanout``.
Grouping the last digit away turns every run of nodes into its parent, which
keeps the run as nested structs. After ``DEPTH`` digits a block of nodes is one
row; the digests of the blocks are ranked nodes themselves and are rolled up in
the same way, until each group has one digest. The groups' digests form the
last tree. On the way back every block unfolds into its nodes by transforming
and exploding the nested structs, each node with the steps from it to the root;
so siblings are never looked up with a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.ranges import range_of, range_starts
from starmart.session import checkpoint_root

#: Digits grouped away before nodes are kept as one row: blocks of fanout ** DEPTH nodes.
DEPTH = 3
#: Ranges that are ranked on their own: of about 4,096 rows each, and at most so many.
RANGES = 4096
#: Sibling digests on one level: those before a node and those after it.
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, which can't run into one another: each is its byte count, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that follows from a node's digest and its steps."""
    return F.aggregate(steps, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def siblings(steps: Column) -> Column:
    """All sibling digests of a node, from its own level up to the root's, left to right."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def merkle_manifest(rows: DataFrame, digest: str, order: str, group: str, keep: list[str], fanout: int = 8) -> DataFrame:
    """The columns ``keep`` and digest, subroot, root and steps for every row.

    ``digest`` names a column with each row's digest. Within each value of
    ``group`` (null is one) rows are ordered by ``order``, a whole number, null
    first; equal numbers are ordered by their digests. Every ``fanout``
    neighbouring digests are hashed into one, and so on until one is left, the
    group's subroot. Subroots, ordered by the text of their group, null first,
    lead to the root in the same way. ``steps`` holds the siblings on each level,
    for :func:`fold` and :func:`siblings`. Other columns are ignored, repeated
    rows are rows of their own, and a table without rows has no result.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(
        F.struct(F.col(group).cast("string").alias("group")).alias("tree"), F.col(order).cast("long").alias("at"), F.col(digest).alias("digest"),
        F.struct(*keep).alias("node"),
    )
    rolled = _roll_up(_ranked(rows, F.struct("at", "digest")), fanout)
    subroots = rolled[-1].select(
        F.lit(0).alias("tree"), _first_bytes(F.col("tree")["group"]).alias("at"), "digest", F.col("tree").alias("node")
    )
    top = _roll_up(_ranked(subroots, F.col("node")), fanout)

    above = top[-1].select("n", "run", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    above = _unfold_all(top, above, ["root"], fanout)
    above = above.select(F.col("node").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "steps")
    leaves = _unfold_all(rolled, _meet(rolled[-1], above), ["subroot", "root"], fanout)
    return leaves.select("node.*", "digest", "subroot", "root", "steps")


def _first_bytes(text: Column) -> Column:
    """A whole number that sorts like the first seven bytes of a text."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")


def _ranked(nodes: DataFrame, order: Column) -> DataFrame:
    """``nodes`` (tree, at, digest, node) with rank, from 0 within each tree, and n, the tree's size.

    Ranks are counted within ranges of ``at`` with about equally many rows, so no task holds a whole tree.
    """
    starts = range_starts(nodes, "at", min(nodes.count() // 4096 + 1, RANGES))
    nodes = nodes.withColumn("range", range_of(F.col("at"), starts)[0] if len(starts) > 1 else F.lit(0))
    sizes = nodes.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"))
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        F.col("tree").alias("of"), F.col("range").alias("in"), F.sum("rows").over(by_tree).alias("n"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(order)) - 1
    nodes = nodes.withColumn("within", within).join(sizes, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    return nodes.select("tree", (F.col("before") + F.col("within")).alias("rank"), "n", "digest", "node")


def _roll_up(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Tables of blocks (tree, rank, n, digest, run), each made of the one before it, until every tree is one block."""
    tables = []
    width = fanout**DEPTH
    while not tables or not tables[-1].where(F.col("n") > width).isEmpty():
        if tables:
            nodes = tables[-1].select("tree", "rank", F.ceil(F.col("n") / width).alias("n"), "digest", F.struct("tree", "rank").alias("node"))
        tables.append(_blocks(nodes, fanout).checkpoint())
    return tables


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Ranked nodes in blocks, with the digits of their ranks grouped away one after another."""
    digits = [f"digit{i}" for i in range(DEPTH)]
    digit = [F.expr(f"rank div {fanout**i} % {fanout}").cast("int").alias(d) for i, d in enumerate(digits)]
    block = F.expr(f"rank div {fanout**DEPTH}").alias("rank")
    nodes = nodes.select("tree", block, *digit, "n", "digest", F.col("node").alias("run"))
    # The groupings below keep to this partitioning.
    nodes = nodes.repartition("tree", "rank")
    for i, d in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(d, "digest", "run")), lambda a, b: a[d] - b[d])
        nodes = nodes.groupBy("tree", "rank", *digits[i + 1 :]).agg(F.first("n").alias("n"), run.alias("run"))
        joined = F.array_join(F.col("run.digest"), "")
        # A tree that has one node left on this level has reached its root.
        nodes = nodes.withColumn("digest", F.when(F.col("n") > fanout**i, F.sha2(joined, 256)).otherwise(F.col("run")[0]["digest"]))
    return nodes


def _meet(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every block with what is known above it. Both have one row per tree and rank, so one grouping brings them together."""
    both = blocks.drop("digest").unionByName(above, allowMissingColumns=True)
    return both.groupBy("tree", "rank").agg(*[F.first(c, ignorenulls=True).alias(c) for c in both.columns if c not in ("tree", "rank")])


def _unfold_all(tables: list[DataFrame], top: DataFrame, known: list[str], fanout: int) -> DataFrame:
    """The nodes below all blocks: node, digest, steps and the columns ``known``."""

    def descend(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
        return _unfold(_meet(blocks, nodes.select("node.*", "steps", *known)), known, fanout)

    return reduce(descend, reversed(tables[:-1]), _unfold(top, known, fanout))


def _unfold(blocks: DataFrame, known: list[str], fanout: int) -> DataFrame:
    digests = F.col("run.digest")

    def below(node: Column, at: Column) -> Column:
        """A node of a run with its steps to the root; ``hashed`` says whether the run was hashed or is the root itself."""
        before, after = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.size("run"))
        around = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        steps = F.when(F.col("hashed"), F.concat(F.array(around), F.col("steps"))).otherwise(F.col("steps"))
        return F.struct(node["run"].alias("run"), node["digest"].alias("digest"), steps.alias("steps"))

    for i in reversed(range(DEPTH)):
        blocks = blocks.withColumn("hashed", F.col("n") > fanout**i)
        blocks = blocks.select(*known, "n", F.explode(F.transform("run", below)).alias("at")).select(*known, "n", "at.*")
    return blocks.select(F.col("run").alias("node"), "digest", "steps", *known)
