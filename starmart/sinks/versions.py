"""Publications of a table that can be compared without reading what they share.

A publication is stored in blocks of neighbouring keys, beside a small table with
the digest of each block's rows. Two publications are compared by their digests
first; only the blocks whose digests differ are read.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Most blocks of a publication, and so of the folders that one comparison can name.
BLOCKS = 1024
#: Rows of a block on average, until there are that many blocks.
BLOCK_ROWS = 1 << 17
_BLOCK = "__block"


def _digests(rows: DataFrame) -> DataFrame:
    """Number of rows of each block and two sums of row hashes, which don't depend on the order of rows."""
    columns = sorted(c for c in rows.columns if c != _BLOCK)
    # Hashes skip nulls, so the places of the nulls are hashed too.
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in columns])
    values = [F.col(f"`{c}`") for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *values).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(_BLOCK).agg(F.count(F.lit(1)).alias("rows"), *sums)


def publish_version(table: DataFrame, key: str, path: str, like: str | None = None, block_rows: int = BLOCK_ROWS,
                    ordered: bool = False) -> None:
    """Stores ``table`` in the new folder ``path``.

    ``key`` is a whole number, unique and never null. Publications are compared block by block, so
    a later one takes its blocks from an earlier one, whose folder is ``like``. When the files of ``table`` follow one
    another in order of ``key``, ``ordered`` saves dealing its rows out by block.
    """
    spark = table.sparkSession
    if like is None:
        n, low, high = table.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
        blocks = min(BLOCKS, n // block_rows + 8)
        low, width = (low, (high - low) // blocks + 1) if n else (0, 1)
    else:
        low, width, _ = _layout(spark, like)
    # Keys beyond the range of the first publication get further blocks, and the last one takes the rest.
    block = F.least(F.greatest(F.expr(f"(`{key}` - {low}L) div {width}L"), F.lit(0)), F.lit(BLOCKS - 1)).cast("int")
    rows = table.withColumn(_BLOCK, block)
    (rows if ordered else rows.repartition(_BLOCK)).write.partitionBy(_BLOCK).parquet(f"{path}/rows")
    layout = spark.createDataFrame([(low, width, table.schema.json())], "low long, width long, columns string")
    layout.coalesce(1).write.parquet(f"{path}/layout")
    _digests(_rows(spark, path)).coalesce(1).write.parquet(f"{path}/digests")


def _layout(spark: SparkSession, path: str) -> Row:
    """Lowest key and number of keys of the blocks, and the columns as JSON."""
    return spark.read.parquet(f"{path}/layout").first()


def _rows(spark: SparkSession, path: str) -> DataFrame:
    # The columns are declared, as a publication without rows has no files to tell them.
    columns = StructType.fromJson(json.loads(_layout(spark, path)["columns"])).add(_BLOCK, "integer")
    return spark.read.schema(columns).parquet(f"{path}/rows")


def changed_blocks(spark: SparkSession, old: str, new: str) -> list[int]:
    """Blocks whose rows differ between two publications, at most :data:`BLOCKS`."""
    if _layout(spark, old)[:2] != _layout(spark, new)[:2]:
        raise ValueError(f"{new} was not published like {old}")
    digests = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    once = digests[0].union(digests[1]).groupBy(*digests[0].columns).count().where("count = 1")
    return sorted(r[0] for r in once.select(_BLOCK).distinct().collect())


def version_changes(spark: SparkSession, key: str, old: str, new: str) -> DataFrame:
    """The key of every row that differs, with ``change`` and ``changed_columns``.

    ``change`` is added, removed or altered. ``changed_columns`` names the columns whose values differ, in
    the order of the table; it is null unless the row was altered. Nulls are equal to one another.
    """
    blocks = changed_blocks(spark, old, new)
    before, after = [_rows(spark, path).where(F.col(_BLOCK).isin(blocks)).drop(_BLOCK) for path in (old, new)]
    columns = [c for c in before.columns if c != key]
    if before.columns != after.columns:
        raise ValueError(f"the columns of {old} and {new} differ")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(key), F.struct(*[F.col(f"`{c}`") for c in columns]).alias(name))

    def differs(c: str) -> Column:
        return F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c))

    both = side(before, "before").join(side(after, "after"), key, "full")
    altered = F.array_compact(F.array(*map(differs, columns)))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size(altered) > 0, "altered")
    rows = both.select(key, change.alias("change"), F.when(change == "altered", altered).alias("changed_columns"))
    return rows.where("change IS NOT NULL")
