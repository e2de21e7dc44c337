"""Which columns of a table determine others.

A set of columns determines another column when no two rows agree on the whole
set but differ in that column. One grouping by a set shows every column that
it determines. Whatever lies within those columns determines nothing outside
them, so each answer rules out a whole family of sets, and only the smallest
sets that no answer has ruled out are looked at next. All sets of a round are
counted in one job; the search itself handles column names only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import work_dir

# A set of columns is kept as the bits of one long.
MAX_COLUMNS = 62
# The search begins with all sets that lack at most this many columns.
LEFT_OUT = 2
# Rows of the first part, and how many times larger each next one is.
FIRST_PART = 2_000
GROWTH = 4
# Parts of up to so many rows are sent whole to every task, which then groups them by its own sets without a shuffle.
SENT_WHOLE = 130_000
# Rows times sets that one task groups in such a part.
ROWS_PER_TASK = 500_000


def _numbered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` as columns ``v0``, ``v1``, ..., with a number in place of each value.

    Numbers are hashes under a seed for which no two values of a column share one.
    """
    for seed in count():
        numbers = [F.xxhash64(F.lit(seed), F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in columns]
        values = [
            F.struct(F.lit(i).alias("i"), n.alias("number"), F.col(f"`{c}`").cast("string").alias("value"))
            for i, (c, n) in enumerate(zip(columns, numbers))
        ]
        values_by_number = df.select(F.inline(F.array(*values))).distinct().groupBy("i", "number").count()
        if values_by_number.where("count > 1").isEmpty():
            return df.select(*[n.alias(f"v{i}") for i, n in enumerate(numbers)])


def _under_each_set(rows: DataFrame, n_rows: int, sets: list[int]) -> DataFrame:
    """Every row once for each set, which stands in ``asked``."""
    each = F.explode(F.lit(sets).cast("array<long>")).alias("asked")
    if n_rows > SENT_WHOLE:
        return rows.select("*", each)
    spark = rows.sparkSession
    tasks = n_rows * len(sets) // ROWS_PER_TASK + spark.sparkContext.defaultParallelism
    return spark.range(1).select(each).repartition(tasks, "asked").crossJoin(F.broadcast(rows))


def _determined(rows: DataFrame, n_rows: int, sets: Iterable[int], seed: int = 0) -> dict[int, tuple[int, int]]:
    """For each set, all columns that it determines, itself included, and the number of its value combinations."""
    asked = _under_each_set(rows, n_rows, sorted(sets))
    bits = {c: F.lit(1 << i).cast("long") for i, c in enumerate(rows.columns)}
    nothing = F.lit(0).cast("long")
    combination = F.xxhash64(F.lit(seed), *[F.when(F.col("asked").bitwiseAND(bit) != 0, F.col(c)).otherwise(nothing) for c, bit in bits.items()])
    ends = [f(c).alias(f"{name}_{c}") for c in bits for name, f in (("least", F.min), ("most", F.max))]
    groups = asked.groupBy("asked", combination.alias("combination")).agg(*ends)
    steady = nothing
    for c, bit in bits.items():
        steady = steady + F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), bit).otherwise(nothing)
    found = groups.select("asked", steady.alias("steady")).groupBy("asked").agg(F.bit_and("steady").alias("all"), F.count("*").alias("n"))
    answers = {r["asked"]: (r["all"], r["n"]) for r in found.collect()}
    # A set that does not determine itself had two combinations under one hash.
    again = [s for s, (closed, _) in answers.items() if s & ~closed]
    return answers | _determined(rows, n_rows, again, seed + 1) if again else answers


def _rule_out(sets: set[int], closed: int, target: int, n_columns: int) -> set[int]:
    """The smallest sets that may still determine ``target``, now that nothing within ``closed`` does."""
    left = {s for s in sets if s & ~closed}
    added = [1 << i for i in range(n_columns) if i != target and not closed >> i & 1]
    grown = {s | column for s in sets - left for column in added}
    return left | {g for g in grown if not any(s & g == s for s in left)}


def _growing_parts(rows: DataFrame, n_rows: int, path: str) -> Iterator[tuple[DataFrame, int]]:
    """Random parts of ``rows``, each larger than the one before, with their numbers of rows; all rows come last."""
    size = FIRST_PART
    while size * GROWTH <= n_rows:
        rows.sample(size / n_rows, seed=size).write.parquet(f"{path}/part_{size}")
        part = rows.sparkSession.read.parquet(f"{path}/part_{size}")
        if n := part.count():
            yield part, n
        size *= GROWTH
    if n_rows:
        yield rows, n_rows


def column_dependencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``determinant``, ``determined`` and ``combinations`` for each column and each minimal set that determines it.

    Sets of any size count; a set is minimal when it no longer determines the
    column once any of its own columns is left out. ``determinant`` names the set in the order of
    ``columns`` (all by default), joined by commas, and ``combinations`` is the
    number of its different values. Null is a value equal to itself. A column
    with one value throughout is determined by the empty set. A table without rows
    shows nothing, so the result is empty.
    """
    names = list(columns if columns is not None else df.columns)
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be compared, not {len(names)}")
    spark, path = df.sparkSession, work_dir(df.sparkSession, "column_dependencies")
    _numbered(df, names).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    n_rows = rows.count()
    smallest = {target: {0} for target in range(len(names))}
    known: dict[int, tuple[int, int]] = {}
    every = (1 << len(names)) - 1
    # Large sets come first: those that determine nothing more rule out the most.
    left_out = chain.from_iterable(combinations([1 << i for i in range(len(names))], n) for n in range(1, LEFT_OUT + 1))
    ask = {0, *(every - sum(columns) for columns in left_out)}
    for part, size in _growing_parts(rows, n_rows, path):
        known = {}
        while ask:
            answers = _determined(part, size, ask)
            known |= answers
            for closed in {closed for closed, _ in answers.values()}:
                for target in smallest:
                    if not closed >> target & 1:
                        smallest[target] = _rule_out(smallest[target], closed, target, len(names))
            ask = {s for sets in smallest.values() for s in sets} - known.keys()
        ask = {s for sets in smallest.values() for s in sets}
    found = [
        (",".join(c for i, c in enumerate(names) if s >> i & 1), names[target], known[s][1])
        for target, sets in smallest.items() for s in sets if s in known
    ]
    return df.sparkSession.createDataFrame(found, "determinant string, determined string, combinations long")
