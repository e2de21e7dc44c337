"""Dense surrogate keys in landing order, without a single-task window.

``row_number()`` over the whole table sends every row to one task. Instead the
order column is cut into at most ``MAX_BUCKETS`` buckets:

1. quantiles cut it into pieces of at most one ``PIECES``-th of the rows, with
   far smaller ones at both ends, and equal widths divide every piece further,
   so a few far-off values can't push all other rows into one bucket;
2. count the rows of each bucket (a partial aggregate, tiny output);
3. a running sum over that bounded count table gives each bucket's offset;
4. rows are numbered within their bucket (a window partitioned by bucket)
   and the broadcast offset is added.

The offset table has at most ``MAX_BUCKETS`` rows, which is the proven bound
that makes broadcasting it safe at any input size. Ids do not depend on
partitioning or file splitting, nor on where exactly the cuts lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 64
# Shares of the rows at which the column is cut.
SHARES = sorted({i / PIECES for i in range(PIECES + 1)} | {2.0**-k for k in range(7, 13)} | {1 - 2.0**-k for k in range(7, 13)})
BUCKETS_PER_PIECE = 1 << 12
MAX_BUCKETS = len(SHARES) * BUCKETS_PER_PIECE
MIN_WIDTH = 1024


def order_cuts(df: DataFrame, order_col: str) -> list[int]:
    """The values of the order column at ``SHARES`` of the rows, ascending; any such list gives the same ids.

    This runs a job over that one column. Pass the raw scan rather than a
    derived frame: the cuts of a superset are valid.
    """
    cuts = df.agg(F.percentile_approx(order_col, SHARES, 10_000)).first()[0]
    return sorted(set(cuts or [0]))


def _last_cut(value: str, cuts: list[int], first: int, end: int) -> str:
    """SQL for the index in ``first`` to ``end - 1`` of the last cut that is not above ``value``, by halving."""
    if end - first == 1:
        return str(first)
    middle = (first + end) // 2
    return f"IF({value} < {cuts[middle]}, {_last_cut(value, cuts, first, middle)}, {_last_cut(value, cuts, middle, end)})"


def with_bucket(df: DataFrame, order_col: str, cuts: list[int], name: str = "__bucket") -> DataFrame:
    """Adds ``name``, the bucket of ``order_col``: ascending with it, below ``MAX_BUCKETS``,
    and at least ``MIN_WIDTH`` wide unless its piece is narrower, in exact integer arithmetic."""
    starts = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>")
    piece = F.expr(_last_cut(f"`{order_col}`", cuts, 0, len(cuts)))
    out = df.withColumn("__piece", piece).withColumn("__from", F.get(starts, F.col("__piece")))
    out = out.withColumn("__to", F.coalesce(F.get(starts, F.col("__piece") + 1), F.col("__from")))
    width = f"greatest({MIN_WIDTH}L, (__to - __from) div {BUCKETS_PER_PIECE} + 1)"
    within = f"least({BUCKETS_PER_PIECE - 1}L, greatest(0L, (`{order_col}` - __from) div {width}))"
    return out.withColumn(name, F.expr(f"__piece * {BUCKETS_PER_PIECE}L + {within}")).drop("__piece", "__from", "__to")


def dense_row_id(
    df: DataFrame,
    order_col: str,
    id_col: str,
    cuts: list[int] | None = None,
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """Adds ``id_col``: the number of rows with a smaller ``order_col`` (0 to n-1).

    With ``partition_cols`` the numbering restarts at 0 in every partition
    (for example per file month). ``order_col`` must be unique within a
    partition and never null. ``cuts`` may be those of any frame that covers the
    column (see :func:`order_cuts`); they are taken from ``df`` when omitted.
    """
    parts = list(partition_cols or [])
    tagged = with_bucket(df, order_col, cuts if cuts is not None else order_cuts(df, order_col))
    keys = [*parts, "__bucket"]

    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))

    within = Window.partitionBy(*keys).orderBy(order_col)
    numbered = tagged.withColumn("__rn", F.row_number().over(within))
    renamed = offsets.withColumnsRenamed({k: f"__o_{k}" for k in keys})
    # Without partitions the offset table has at most MAX_BUCKETS rows, a proven
    # bound; with partitions its size depends on how the partitions interleave,
    # so the join is left to adaptive execution, which broadcasts it when small.
    renamed = renamed if parts else F.broadcast(renamed)
    # Plain equality, as no key is null: both sides keep the partitioning of the numbering.
    joined = numbered.join(renamed, [numbered[k] == F.col(f"__o_{k}") for k in keys])
    out = joined.withColumn(id_col, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
    return out.drop("__bucket", "__rn", "__offset", *[f"__o_{k}" for k in keys])
