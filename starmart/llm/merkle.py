"""Document fingerprints as Merkle trees, built from column functions alone.

A text is cut into paragraphs (lines), and every run of paragraphs is a
section. Each section's digest is made from its paragraphs' digests and the
root from the sections', so two texts are equal exactly if their roots are.
Where roots differ, only sections and then paragraphs with different digests
have to be looked at to find the edits.

The leaves below the paragraphs are phrases. Where one ends depends on the
words around that place only, so an edit changes the phrases it touches and no
others. A fingerprint names the root and all leaves, and two fingerprints tell how much
their texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.ranges import range_of, range_starts

SECTION = 8
#: A word with the white space after it. Ideographs count as words, and longer runs without white space are cut.
WORD = "(?:\\p{IsIdeographic}|[\\S&&\\P{IsIdeographic}]{1,32})\\s{0,8}"
#: A leaf has 60 bits: the lowest hold the length of its phrase, the others a hash.
LENGTH, BITS = (1 << 12) - 1, (1 << 60) - 1


def merkle_tree(text: Column) -> Column:
    """The tree of a text as a struct: root, sections, paragraphs (digests as hex strings). A null text counts as empty."""
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: F.sha2(p, 256))
    return F.transform(F.array(paragraphs), _above)[0]


def _above(paragraphs: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION))
    sections = F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(paragraphs, i, F.lit(SECTION)), ""), 256))
    return F.transform(F.array(sections), lambda s: F.struct(
        F.sha2(F.array_join(s, ""), 256).alias("root"), s.alias("sections"), paragraphs.alias("paragraphs")))[0]


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs in which two trees differ; null, not empty, if a tree is null.

    Paragraphs are compared in place, below sections that differ, as for a text edited without moving lines.
    """
    sections = F.sequence(F.lit(0), F.greatest(F.size(a["sections"]), F.size(b["sections"])) - 1)
    differ = F.filter(sections, lambda s: ~F.get(a["sections"], s).eqNullSafe(F.get(b["sections"], s)))
    below = F.flatten(F.transform(differ, lambda s: F.sequence(s * SECTION, s * SECTION + SECTION - 1)))
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(
        F.filter(below, lambda p: ~F.get(a["paragraphs"], p).eqNullSafe(F.get(b["paragraphs"], p))))


def leaves(text: Column) -> Column:
    """The phrases of a text, about five words each, as sorted numbers made from their hash and length.

    A phrase ends after a word whose hash is the least among its two neighbours on either side, and with its paragraph.
    Each repeat of a phrase has a number of its own, the same in every text,
    so two texts share a phrase as often as both have it.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    words = F.filter(F.transform(lines, lambda p: F.regexp_extract_all(p, F.lit(WORD), F.lit(0))), lambda w: F.size(w) > 0)
    hashed = F.transform(words, lambda w: F.struct(w.alias("words"), F.transform(w, lambda x: F.xxhash64(x)).alias("hashes")))
    ended = F.transform(hashed, lambda p: F.struct(p["words"].alias("words"), _ends(p["hashes"]).alias("ends")))
    found = F.flatten(F.transform(ended, lambda p: F.transform(p["ends"], lambda end, k: _between(
        p["words"], F.when(k > 0, F.get(p["ends"], k - 1)).otherwise(0), end))))
    hashes = F.sort_array(F.transform(found, lambda p: _sized(F.xxhash64(p), F.length(p))))
    return F.transform(F.array(hashes), _numbered)[0]


def _ends(hashes: Column) -> Column:
    def last(i: Column) -> Column:
        around = F.least(*[F.get(hashes, i - 1 + step) for step in (-2, -1, 1, 2)])
        return (i == F.size(hashes)) | (F.get(hashes, i - 1) <= around)

    return F.filter(F.sequence(F.lit(1), F.size(hashes)), last)


def _between(words: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, end - start), "")


def fingerprint(text: Column) -> Column:
    """The root of a text's tree, a colon and its leaves in hexadecimal digits, separated by commas."""
    return F.concat(merkle_tree(text)["root"], F.lit(":"), F.array_join(F.transform(leaves(text), lambda x: F.hex(x)), ","))


def _sized(hashed: Column, length: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BITS - LENGTH)).bitwiseOR(F.least(length, F.lit(LENGTH)).cast("long"))


def _numbered(hashes: Column) -> Column:
    """Sorted hashes, each repeat with the hash of its number among its equals."""
    places = F.sequence(F.lit(0), F.size(hashes))
    starts = F.filter(places, lambda i: ~F.get(hashes, i).eqNullSafe(F.get(hashes, i - 1)))

    def repeats(starts: Column) -> Column:
        return F.flatten(F.transform(F.slice(starts, F.lit(1), F.greatest(F.size(starts) - 1, F.lit(0))), lambda start, k: F.transform(
            F.sequence(F.lit(0), F.get(starts, k + 1) - start - 1),
            lambda n: _sized(F.xxhash64(F.get(hashes, start), n), F.get(hashes, start).bitwiseAND(F.lit(LENGTH))))))

    return F.transform(F.array(starts), repeats)[0]


def _characters(leaves: Column) -> Column:
    return F.aggregate(leaves, F.lit(0).cast("long"), lambda n, p: n + p.bitwiseAND(F.lit(LENGTH)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the characters below leaves that two fingerprints have in common, of the text with more: 1 for equal roots, else below 1."""
    parts = [F.split(x, ":") for x in (a, b)]
    below = [F.transform(F.filter(F.split(p[1], ","), lambda x: x != ""), lambda x: F.conv(x, 16, 10).cast("long")) for p in parts]
    both = F.struct((parts[0][0] == parts[1][0]).alias("equal"), below[0].alias("a"), below[1].alias("b"))

    def compared(t: Column) -> Column:
        most = F.greatest(_characters(t["a"]), _characters(t["b"]), F.lit(1))
        share = _characters(F.array_intersect(t["a"], t["b"])) / most
        return F.when(t["equal"], 1.0).otherwise(F.least(share, 1 - 1 / (most + 1)))

    return F.transform(F.array(both), compared)[0]


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id", order: str = "text") -> DataFrame:
    """``docs`` with ``next_`` columns: the given ones of the row with the next larger id; after the last comes the first.

    Rows are dealt out by ranges of ids, so each text is shuffled once. The
    first row of every range also goes to the range before it. Equal ids are
    ordered by ``order``; rows without an id come first, and the last row is
    followed by the one with the smallest id.
    """
    spark = docs.sparkSession
    # Several ranges for each task, so that tasks get about equally many.
    starts = range_starts(docs, doc_id, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    number, first = range_of(F.col(doc_id), starts or [0])
    last = max(len(starts) - 1, 0)
    ahead = F.when(number == 0, F.lit(last)).otherwise(number - 1)
    places = F.when(F.col(doc_id) == first, F.array(F.struct(number.alias("__range"), F.lit(False).alias("__ahead")),
                                                    F.struct(ahead.alias("__range"), F.lit(True).alias("__ahead"))))
    places = F.coalesce(places, F.array(F.struct(number.alias("__range"), F.lit(False).alias("__ahead"))))
    placed = docs.withColumn("__place", F.explode(places)).select("*", "__place.*").drop("__place")
    in_order = Window.partitionBy("__range").orderBy("__ahead", F.asc_nulls_first(doc_id), order)
    following = placed.select("*", *[F.lead(c).over(in_order).alias(f"next_{c}") for c in columns])
    return following.where("NOT __ahead").drop("__range", "__ahead")
