"""Exact top-k search by inner product: branch and bound over columns of the vectors.

Vectors are held column by column. For each query, the dimensions are taken in
blocks, those where the query is largest first. After each block, a
candidate's score so far plus the most that the remaining dimensions can add
(the product of both remainders' lengths) bounds its final score. The k
candidates in the lead are scored in full, and those whose bound lies below the
worst of these scores are dropped. What remains of a vector's length is its
total less the squares already seen, so a bound costs no multiplication per dimension.

Queries and candidates are dealt into blocks of bounded size, and each task
compares one block of queries with one of candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries, on average.
CANDIDATES, QUERIES = 1 << 12, 1 << 10
#: Dimensions added between two checks of the bounds.
STEP = 16


def search(columns: np.ndarray, squares: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors, ties to the smaller id.

    ``columns`` has a row for each dimension, and ``squares`` holds its values squared.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive = np.flatnonzero(ids != own)
    scores, mass = np.zeros(len(alive), np.int64), squares.sum(axis=0)[alive]
    for at in range(0, len(order), STEP):
        now, later = order[at : at + STEP], order[at + STEP :]
        block = np.ix_(now, alive)
        scores += query[now] @ columns[block]
        if len(later) and len(alive) > k:
            mass -= squares[block].sum(axis=0)
            leading = alive[np.argpartition(scores, len(alive) - k)[len(alive) - k :]]
            certain = (query @ columns[:, leading]).min()
            # A little more than the exact bound makes up for rounding.
            most = np.sqrt(mass * np.square(query[later].astype(float)).sum()) * (1 + 1e-9) + 1
            stay = scores + most >= certain
            alive, scores, mass = alive[stay], scores[stay], mass[stay]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def quantized(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component, as longs; null if the vector is null or holds a null, NaN or infinite one."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best vectors.

    Queries are the rows where ``is_query`` holds, candidates all rows but
    those with the query's own id. Components become whole numbers (see
    :func:`quantized`), which have to leave inner products and squared lengths within a long; other
    rows, and those without an id, take no part. Ties go to the smaller id. Only
    vectors of the same length are compared. Repeated rows are candidates of
    their own, and a repeated query is answered once. A query without candidates has no rows.
    """
    whole = vectors.select(F.col(vec_id).cast("long").alias("id"), quantized(F.col(embedding), scale).alias("v"), is_query.alias("asks"))
    whole = whole.where("id IS NOT NULL AND v IS NOT NULL")
    n, m = whole.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = n // CANDIDATES + 1, m // QUERIES + 1

    # Both sides name blocks by ints: keys of different types would be dealt to different tasks.
    own = F.xxhash64("id")
    candidates = whole.select("id", "v", F.size("v").alias("dims"), F.pmod(own, F.lit(blocks)).cast("int").alias("c"),
                              F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    queries = whole.where("asks").dropDuplicates(["id"])
    queries = queries.select("id", "v", F.size("v").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("c"),
                             F.pmod(own, F.lit(query_blocks)).cast("int").alias("q"))

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and given.num_rows:
            ids, rows = _matrix(given)
            columns = np.ascontiguousarray(rows.T)
            squares = np.square(columns)
            for own_id, query in zip(*_matrix(asked), strict=True):
                best, scores = search(columns, squares, ids, query, own_id, k)
                found += zip([own_id] * len(best), best, scores, strict=True)
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    both = queries.groupBy("dims", "c", "q").cogroup(candidates.groupBy("dims", "c", "q"))
    found = both.applyInArrow(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table.column("v").combine_chunks()
    return table.column("id").to_numpy(), values.flatten().to_numpy().reshape(table.num_rows, -1)
