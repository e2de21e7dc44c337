"""Near-duplicate documents by the share of word runs they have in common, estimated with odd sketches.

Each document is the set of its runs of ``words`` words. Documents that agree in
all MinHash samples of a band become candidates. The samples are also folded
into an odd sketch, a bitmap whose bits show the parity of the samples hashed to
them; the bits in which two sketches differ tell a high similarity closely, so
most candidates go without their sets being read. The others are confirmed on
their full sets.

Bands that many documents share would give a pair for each two of them. There,
every document is compared with the member that has the fewest runs of its own,
since that one is like most others. Members that are connected by now need no
further comparison, and runs found in one member only rule out most of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import checkpoint_root

#: Least percentage of common runs in all runs of two linked documents.
SIMILAR = 85
#: At a similarity of 0.85 no band of 6 agreeing samples among 36 is a chance of 4 in 100 million.
BANDS, ROWS = 36, 6
#: Bits of an odd sketch.
BITS = 512
#: Sketches of sets with similarity 0.85 differ in 57 bits on average; they exceed this number once in ten million pairs.
MOST_BITS = 108
#: Documents of one band of which all pairs are compared.
CROWD = 12
#: Pairs for each member of a crowded band that are few enough to compare them all; doubled with every round of leaders.
PATIENCE = 64
#: Word hashes turned into samples at once, which keeps the products in a processor's cache.
BLOCK = 1 << 10
_seeds = np.random.default_rng(85).integers(0, 1 << 63, BANDS * ROWS + 3, np.uint64) * 2 + 1
PLACES, SAMPLERS = _seeds[:3], _seeds[3:]
#: Finishing multipliers of the MurmurHash3 function for 64 bits.
MIX = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, different ones for different values."""
    for factor in MIX:
        values = (values ^ (values >> np.uint64(33))) * factor
    return values ^ (values >> np.uint64(33))


def word_runs(text: str | None, words: int = 3) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, ascending.

    The text is lower-cased (A to Z only) and split at ASCII white space. Fewer
    words make one run together; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    places = np.resize(PLACES, words) * (np.arange(words, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    n = max(1, len(parts) - words + 1)
    total = np.zeros(n, np.uint64)
    for i, place in enumerate(places[: len(parts)]):
        total += mixed(hashes[i : i + n] + place)
    return np.unique(mixed(total))


def samples(runs: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(len(SAMPLERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), BLOCK):
        np.minimum(least, (runs[at : at + BLOCK, None] * SAMPLERS).min(axis=0), out=least)
    return least


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """Parity of the number of values hashed to each of the bits, as signed longs."""
    places = mixed(values) % np.uint64(BITS)
    parity = np.bincount(places.astype(np.int64), minlength=BITS) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band, from its number and samples."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """For every row (doc_id, text): n, the size of its set; whole, a digest of the set; and without nulls if there are words:

    sketch, the odd sketch of its samples; parity, that of the whole set; and keys, one for each band.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                runs = word_runs(text.as_py(), words)
                least = samples(runs)
                found = (odd_sketch(least + SAMPLERS), odd_sketch(runs), band_keys(least)) if len(runs) else (None, None, None)
                rows.append((len(runs), xxhash.xxh3_128_digest(runs.tobytes()), *found))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "whole", "sketch", "parity", "keys"])

    return docs.mapInArrow(run, "doc_id long, n long, whole binary, sketch array<long>, parity array<long>, keys array<long>")


def run_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and runs, the full set of every row (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                runs = pa.array([word_runs(text.as_py(), words).view(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 1), runs], names=["doc_id", "runs"])

    return docs.mapInArrow(run, "doc_id long, runs array<long>")


def differing_bits(one: Column, other: Column) -> Column:
    return sum((F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(BITS // 64)), F.lit(0))


def similar(common: Column, one: Column, other: Column) -> Column:
    """True if ``common`` runs are enough for sets of these sizes."""
    return 100 * common >= SIMILAR * (one + other - common)


def may_be_similar(end: str, other: str) -> Column:
    """False if sizes or whole sets' parities rule it out: every bit that differs stands for a run that only one set has."""
    n, m = F.col(f"n_{end}"), F.col(f"n_{other}")
    apart = differing_bits(F.col(f"parity_{end}"), F.col(f"parity_{other}"))
    return similar(F.least(n, m), n, m) & similar((n + m - apart) / 2, n, m)


def confirmed(pairs: DataFrame, signed: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) whose sketches are close and whose full sets are similar."""
    pairs = pairs.distinct()
    for end in ("a", "b"):
        known = signed.select(F.col("doc_id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "sketch", "parity")])
        pairs = pairs.join(known, end)
    pairs = pairs.where(may_be_similar("a", "b") & (differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= MOST_BITS))
    pairs = pairs.select("a", "b").checkpoint()

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = run_sets(docs.join(needed, "doc_id", "left_semi"), words)
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("runs").alias(f"runs_{end}")), end)
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.where(similar(common, F.size("runs_a"), F.size("runs_b"))).select("a", "b")


def linkable(members: DataFrame, signed: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """One row for each id of ``members`` (key, id): keys, its crowded bands; n and parity; and own, the number of runs that no other has.

    Documents with too many runs of their own to be similar to any other are left out.
    """
    ids = members.groupBy("id").agg(F.collect_set("key").alias("keys")).checkpoint()
    runs = run_sets(docs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), words).select("doc_id", F.explode("runs").alias("run"))
    alone = runs.groupBy("run").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("in")).where("in = 1")
    own = alone.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    known = ids.join(signed.select(F.col("doc_id").alias("id"), "n", "parity"), "id").join(own, "id", "left").fillna(0, "own")
    return known.where(similar(F.col("n") - F.col("own"), F.col("n"), F.col("n") - F.col("own")))


def similar_groups(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """doc_id, n_runs and component_id for every row of ``docs``.

    Documents are linked if at least 85 % of the distinct runs of words that
    either has are in both. component_id is the smallest document id that can be
    reached over such links, its own included. Null and empty texts and texts of
    white space have no runs and are linked with nothing. Repeated rows are
    returned as often as they come. A row with a null id has a group only if
    another row with an id has the same runs. Other columns are ignored. Bands
    with more than ``crowd`` documents are compared through leaders first, which
    gives the same groups.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = signatures(docs, words).checkpoint()
    # Copies count once from here on, however many there are.
    copies = signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("whole").agg(F.min("doc_id").alias("first")).checkpoint()
    distinct = signed.join(copies.withColumnRenamed("first", "doc_id"), ["doc_id", "whole"], "left_semi")
    distinct = distinct.dropDuplicates(["doc_id", "whole"]).checkpoint()

    banded = distinct.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    banded = banded.join(shared, "key").checkpoint()
    few = banded.where(F.col("members") <= crowd).select("key", "id")
    pairs = few.select("key", F.col("id").alias("a")).join(few.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")

    crowded = linkable(banded.where(F.col("members") > crowd).select("key", "id"), distinct, docs, words)
    crowded = crowded.withColumn("group", F.col("id")).checkpoint()
    links = confirmed(pairs.union(_with_leaders(crowded, 1)), distinct, docs, words).checkpoint()
    groups = connected_components(links, "a", "b").checkpoint()
    leaders, finished = 1, False
    while not finished and (crowded := _still_open(crowded, groups)) is not None:
        leaders *= 2
        finished = _pairs_across(crowded) <= PATIENCE * leaders * _in_bands(crowded).count()
        pairs = _across(crowded) if finished else _with_leaders(crowded, leaders)
        links = links.union(confirmed(pairs, distinct, docs, words)).checkpoint()
        groups = connected_components(links, "a", "b").checkpoint()
    of_set = copies.join(groups, copies["first"] == groups["node"], "left").select("whole", F.coalesce("component", "first").alias("component"))
    out = signed.join(of_set, "whole", "left")
    return out.select("doc_id", F.col("n").alias("n_runs"), F.coalesce("component", "doc_id").alias("component_id"))


def _in_bands(crowded: DataFrame, *columns: str) -> DataFrame:
    """One row for each band of each document: key, id, group and ``columns``."""
    return crowded.select(F.explode("keys").alias("key"), "id", "group", *columns)


def _still_open(crowded: DataFrame, groups: DataFrame) -> DataFrame | None:
    """The documents with those crowded bands that the groups found so far don't connect completely, or None."""
    crowded = crowded.drop("group").join(groups.withColumnRenamed("node", "id"), "id", "left")
    crowded = crowded.withColumn("group", F.coalesce("component", "id")).drop("component").checkpoint()
    spread = _in_bands(crowded).groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    still = _in_bands(crowded).join(spread.select("key"), "key", "left_semi").groupBy("id").agg(F.collect_set("key").alias("keys"))
    crowded = crowded.drop("keys").join(still, "id").checkpoint()
    return None if crowded.isEmpty() else crowded


def _pairs_across(crowded: DataFrame) -> int:
    """Number of pairs within a band whose ends are in different groups."""
    sizes = _in_bands(crowded).groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
    totals = sizes.groupBy("key").agg((F.sum("size") * F.sum("size") - F.sum(F.col("size") * F.col("size"))).alias("pairs"))
    return totals.agg(F.sum("pairs")).first()[0] // 2


def _across(crowded: DataFrame) -> DataFrame:
    """All pairs of different groups that share a band and could be similar although neither shares its own runs."""
    columns = ["id", "group", "own", "n", "parity", "keys"]
    ends = [_in_bands(crowded, *columns[2:]).select("key", *[F.col(c).alias(f"{c}_{end}") for c in columns]) for end in "ab"]
    common = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
    apart = (F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b"))
    # A pair that meets in several bands is compared in one of them.
    once = F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b"))
    pairs = ends[0].join(ends[1], "key").where(apart & similar(common, F.col("n_a"), F.col("n_b")) & may_be_similar("a", "b") & once)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _with_leaders(crowded: DataFrame, leaders: int) -> DataFrame:
    """Pairs of every document with up to ``leaders`` others of each of its bands, those with the fewest runs of their own."""
    members = _in_bands(crowded, "own")
    part = F.pmod(F.xxhash64("id"), F.lit(leaders)).alias("part")
    first = members.groupBy("key", part).agg(F.min(F.struct("own", "id", "group")).alias("first")).select("key", "first")
    pairs = members.join(first, "key").where(F.col("group") != F.col("first.group"))
    return pairs.select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b")).distinct()
