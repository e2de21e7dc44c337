"""Manifest, word-run similarity and spelling variants against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import spelling
from starmart.llm.manifest import fold, merkle_manifest, row_digest, siblings
from starmart.llm.odd_sketches import similar_groups


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[tuple[str, list]], fanout: int, around: dict) -> tuple[str, list]:
    """Root and members of a tree; ``around`` collects the siblings of every member, level by level."""
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for i, (_, members) in enumerate(run):
                for m in members:
                    around.setdefault(m, []).append("".join(d for d, _ in run[:i] + run[i + 1 :]))
            above.append((sha("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout):
    rng = random.Random(4)
    groups = [None, "", "de", "é", "en"] + ["en"] * 15
    rows = [(i * 3, rng.choice(groups), rng.choice([None, "", "a:1", "é" * 5])) for i in range(700)] + [(9000, "alone", "x")]
    frame = spark.createDataFrame(rows, "id long, lang string, text string").repartition(6)
    frame = frame.withColumn("digest", row_digest(F.col("id"), F.col("text"))).withColumn("rank", F.lit("clash")).withColumn("tree", F.lit(1))
    got = merkle_manifest(frame, digest="digest", order="id", group="lang", keep=["id", "rank"], fanout=fanout)
    got = got.select("id", "digest", "subroot", "root", siblings(F.col("steps")).alias("around"), fold(F.col("digest"), F.col("steps")).alias("folded"))

    def value(v) -> str:
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = {i: sha(value(i) + value(text)) for i, _, text in rows}
    around, subroots = {}, []
    for lang in sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        subroots.append(tree([(leaves[i], [i]) for i, of, _ in rows if of == lang], fanout, around))
    subroot = {i: digest for digest, members in subroots for i in members}
    root, _ = tree(subroots, fanout, around)
    want = {i: (leaves[i], subroot[i], root, "".join(around[i]), root) for i in leaves}
    assert {r["id"]: tuple(r)[1:] for r in got.collect()} == want


def test_manifest_of_odd_tables(spark):
    def manifest(rows):
        frame = spark.createDataFrame(rows, "id long, lang string, digest string")
        return merkle_manifest(frame, digest="digest", order="id", group="lang", keep=["id"]).collect()

    assert manifest([]) == []
    one = manifest([(1, None, "a")])[0]
    assert (one["subroot"], one["root"], one["steps"]) == ("a", "a", [])
    # Equal and missing ids are ordered by digest, so the root doesn't depend on the order of rows.
    rows = [(None, "en", "c"), (1, "en", "b"), (1, "en", "a"), (1, "en", "a")]
    assert {r["root"] for r in manifest(rows)} == {r["root"] for r in manifest(rows[::-1])} == {sha("caab")}


def groups_by_hand(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {b" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("crowd", [4, 1000])
def test_similar_groups_equal_brute_force(spark, crowd):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    texts: dict[int, str | None] = {}
    for _ in range(3):  # near copies, some of them too different, and texts that only share a passage
        base = rng.choices(words, k=150)
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(150)] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
            texts[len(texts)] = " ".join(base[:60] + rng.choices(words, k=rng.randint(5, 60)))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "é a", "É a", texts[0], texts[0], "many " * 20_000, "x" * 50_000]
    texts |= {5000 + i: t for i, t in enumerate(odd)}
    frame = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, key string").repartition(6)
    got = similar_groups(frame, crowd=crowd)
    assert {r["doc_id"]: (r["n_runs"], r["component_id"]) for r in got.collect()} == groups_by_hand(texts)


def test_similar_groups_of_odd_tables(spark):
    def groups(rows):
        found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        return sorted(((r["doc_id"], r["component_id"]) for r in found), key=str)

    assert groups([]) == []
    assert groups([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "e"), (3, None)]) == [(2, 2), (2, 2), (3, 3), (None, 2), (None, None)]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(2, 8))): rng.randint(1, 10 ** rng.randint(1, 5)) for _ in range(250)}
    long = "".join(rng.choices("abc", k=4000))
    counts |= {long: 9, long[:2000] + "x" + long[2000:]: 100, long[:-1]: 1000, "z" + long: 5000, "q" * 40: 3, "q" * 41: 30, "q" * 64: 1, "q" * 65: 9}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    want = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    got = spelling.spelling_variants(spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, node string"))
    assert {r["word"]: tuple(r)[1:] for r in got.collect()} == want


def test_count_words_and_no_words(spark):
    words = ["garden"] * 5 + ["gardens"] * 4 + ["short"] * 9 + [None] * 6
    counted = spelling.count_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert Counter({r["word"]: r["n"] for r in counted.collect()}) == {"garden": 5}
    assert spelling.spelling_variants(counted.where("false")).collect() == []
