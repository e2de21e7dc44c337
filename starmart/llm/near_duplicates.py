"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint has 64 bits, cut into three segments of at most 23 bits. The
binary Golay code assigns every 23-bit word to exactly one codeword at
distance 3 or less. If two words differ in one bit, the codeword of one is at
distance 4 or less from the other, and a word has at most six such codewords.

Two fingerprints with at most two differing bits agree in one whole segment
and differ by at most one bit in the segment after it (or in the one before
it, which then follows an equal segment itself). So one side is stored under
three keys, each an equal segment and the next segment's codeword, the other
side looks up the nearby codewords, and the pairs found are verified by
counting bits.

Keys shared by many fingerprints would give a pair for each two of them. Their
fingerprints are linked through the words at distance one instead: two
fingerprints are within two bits exactly if they share such a word, and each
fingerprint has 65. This gives the same groups with a fixed number of rows for
each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import checkpoint_root

SEED = 42
MAX_BITS = 2
#: Shingles hashed at once, so that a very long text takes a few megabytes.
BLOCK = 1 << 16
#: Fingerprints stored under one key before they are linked through shared words.
CROWD = 64

#: Segments of a fingerprint: lowest bit and width.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text: a bit is 1 if it is set in more than half of the shingles' hashes.

    The text is lower-cased (A to Z only) and split at ASCII white space. Its
    shingles are all runs of ``words`` words, repeats included; a shorter text
    is one shingle, and one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    stops = ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        pairs = zip(starts[at : min(n, at + BLOCK)].tolist(), stops[at : at + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and print, the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, print long")


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator: 0 for codewords, else one of 2,047 syndromes."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit & 1) * (GENERATOR << bit - 11))
    return words


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """For each syndrome, the error of up to 3 bits that it shows, then the errors of 4 bits, -1 where there is none."""
    table = np.full((1 << 11, 6), -1, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        syndromes = remainders(errors)
        order = np.argsort(syndromes, kind="stable")
        errors, syndromes = errors[order], syndromes[order]
        rank = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
        table[syndromes, rank + (weight == 4)] = errors
    return table


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word, -1 where there are fewer than six.

    The first is the one at distance 3 or less, the others are at distance 4.
    """
    errors = error_patterns()[remainders(words)]
    # The code is systematic: the upper 12 bits name a codeword.
    return np.where(errors >= 0, (words[:, None] ^ errors) >> 11, -1)


def golay_keys(prints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and their keys: three each to store, up to eighteen each to look up."""
    values = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows, keys = [], []
    for s in range(len(SEGMENTS)):
        near = codewords(values[(s + 1) % len(SEGMENTS)])[:, : None if probe else 1]
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append((s << 34) | (values[s][row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(groups: DataFrame, probe: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            rows, keys = golay_keys(prints.view(np.uint64), probe)
            first = batch.column("first").to_numpy()[rows]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, prints[rows], first)], names=["key", "print", "first"])

    return groups.select("print", "first").mapInArrow(run, "key long, print long, first long")


def links(groups: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints within two bits of each other.

    ``groups`` has one row per fingerprint: print and first, a document that
    stands for it. Not every pair within two bits is listed, but each is
    connected by the pairs that are.
    """
    by_key = Window.partitionBy("key")
    stored = (
        _keyed(groups, probe=False)
        .withColumn("crowd", F.count(F.lit(1)).over(by_key) > CROWD)
        .withColumn("rank", F.row_number().over(by_key.orderBy("print")))
        .where("NOT crowd OR rank = 1")
        .select("key", F.col("print").alias("other"), F.col("first").alias("b"), "crowd")
    )
    found = _keyed(groups, probe=True).withColumnRenamed("first", "a").join(stored, "key")
    found = found.where(F.col("crowd") | ((F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS)))
    found = found.select("a", "b", "print", "crowd").distinct().checkpoint()

    crowded = found.where("crowd").select("a", "print").distinct()
    nearby = F.expr("concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)))")
    words = crowded.select("a", F.explode(nearby).alias("word"))
    least = words.groupBy("word").agg(F.min("a").alias("b"))
    shared = words.join(least, "word").where("a <> b").select("a", "b")
    return found.where("NOT crowd").select("a", "b").unionByName(shared).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, print and component_id for every row of ``docs``.

    Documents are linked if their fingerprints (see :func:`fingerprint`)
    differ in at most two bits; component_id is the smallest document id that
    can be reached over such links, the document's own included. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows
    are returned as often as they come; a row with a null id has a group only
    if another row with an id belongs to it. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words, doc_id, text).checkpoint()
    # Copies count once from here on, however many there are.
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = groups.where(F.col("first").isNotNull()).checkpoint()
    components = connected_components(links(groups), "a", "b")
    of_print = groups.join(components, groups["first"] == components["node"], "left").select(
        F.col("print").alias("of"), F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(of_print, prints["print"] == of_print["of"], "left").drop("of")


def drop_near_duplicates(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, all columns kept.

    Of rows with equal ids one stays, the one with the smallest text; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, words, doc_id, text)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept"))
    stay = docs.join(kept, docs[doc_id] == kept["__kept"], "left_semi")
    # The join has already brought equal ids together.
    first = Window.partitionBy(doc_id).orderBy(text)
    stay = stay.withColumn("__rank", F.row_number().over(first)).where("__rank = 1").drop("__rank")
    return stay.unionByName(docs.where(F.col(doc_id).isNull()))
