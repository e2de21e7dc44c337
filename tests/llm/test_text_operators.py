"""Operators on texts against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import near_duplicates as near
from starmart.llm import packing
from starmart.llm.encoding import TextEncoder, vocabulary
from starmart.llm.merkle import changed_paragraphs, fingerprint, likeness, merkle_tree, with_next
from starmart.llm.mixing import mix, quotas, repeat_documents, route
from starmart.llm.packing import pack
from starmart.llm.sharding import shard
from starmart.llm.token_files import read_token_files, sequence, write_token_files
from starmart.llm.top_k import search, top_k
from starmart.llm.url_rules import judge_urls
from starmart.session import work_dir

VOCABULARY = vocabulary("word_bpe_49k.json")
WORDS = "the of and river stone été Straße green, walks slowly. under bridge light Old tower".split()


def texts(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    made = ["\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    return [*made, None, "", " \t\n", made[0], made[0], "word " * 9000, "x" * 50_000, "a \"quoted\" <|endoftext|> İΣ 日本 \x1c½"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, f"s{i % 3}" if i % 5 else None, "clash", i) for i, t in enumerate(texts(60))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, part int").repartition(5)


@pytest.fixture(scope="module")
def plain(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def empty(docs):
    return docs.where("false")


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] < group[b]:
                group[b], changed = group[a], True
    return group


def test_fingerprints_and_groups(docs, plain):
    got = {r["doc_id"]: (r["print"] & (1 << 64) - 1, r["component_id"]) for r in near.near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in plain.items()}
    expected = groups_of(prints)
    assert got == {i: (prints[i], expected[i]) for i in plain}
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())
    assert near.near_duplicate_groups(empty(docs)).count() == 0


def test_every_close_pair_shares_a_golay_key():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, np.uint64)
    pairs = [*itertools.combinations(range(64), 2), *((b, b) for b in range(64))]
    for k, (a, b) in enumerate(pairs):
        one = prints[k % 300]
        other = one ^ np.uint64((1 << a) | (1 << b))
        keys = [set(near.golay_keys(np.array([p], np.uint64), probe)[1].tolist()) for p, probe in ((one, True), (other, False))]
        assert keys[0] & keys[1]


@pytest.mark.parametrize("crowd", [0, 64])
def test_crowded_and_sparse_keys_give_the_same_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(near, "CROWD", crowd)
    rng = random.Random(5)
    prints = {i: 0 for i in range(40)}
    for i in range(1, 40):  # chains of small steps, some too far
        prints[i] = prints[i - 1] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()], "print long, first long")
    rows = rows.groupBy("print").agg(F.min("first").alias("first"))
    found = {r["node"]: r["component"] for r in near.connected_components(near.links(rows.checkpoint()), "a", "b").collect()}
    firsts = {r["first"] for r in rows.collect()}
    assert {i: found.get(i, i) for i in firsts} == {i: g for i, g in groups_of(prints).items() if i in firsts}


def test_encoder_gives_the_tokenizers_ids():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(vocabulary(name))
        for text in texts(20):
            ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_packing_holds_few_documents_at_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(3 * packing.ROWS + 5)})
    parts = list(packing._slices([batch.slice(0, 0), batch]))
    assert [p.num_rows for p in parts] == [packing.ROWS] * 3 + [5]
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_packing_keeps_every_id_once(docs, plain):
    encode = TextEncoder(VOCABULARY).encode
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack(docs, VOCABULARY, size=256, open_windows=3, keep_ids=True).collect():
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]][r["start"]] = r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in plain.items():
        at = 0
        for start, ids in sorted(pieces[i].items()):
            assert start == at
            at += len(ids) // 4
        assert b"".join(ids for _, ids in sorted(pieces[i].items())) == encode(text) + b"\2\0\0\0"
    ends = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        ends.append(at)
    assert max(ends) == 256 and sum(e < 256 for e in ends) <= 1
    assert pack(empty(docs), VOCABULARY).count() == 0


def test_token_files_round_trip(spark, docs, plain):
    encode, path = TextEncoder(VOCABULARY).encode, work_dir(spark, "tokens")
    write_token_files(docs, path, VOCABULARY, length=16)  # the longest text fills more than two batches
    start, expected = 0, []
    for i in sorted(plain):
        ids = encode(plain[i]) + b"\1\0\0\0"
        expected.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected
    files = spark.read.parquet(f"{path}/contents").orderBy("part").collect()
    ids = np.concatenate([sequence(path, f["name"], k) for f in files for k in range(-(-f["n_tokens"] // 16))])
    assert ids.tolist() == np.frombuffer(b"".join(encode(plain[i]) + b"\1\0\0\0" for i in sorted(plain)), "<u4").tolist()
    none = work_dir(spark, "tokens")
    write_token_files(empty(docs), none, VOCABULARY)
    assert read_token_files(spark, none).count() == 0


def test_shards_are_even_and_numbered(spark, docs, plain):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "hot").alias("source"))
    rows = shard(many, shards=7).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in shard(docs, target_bytes=40_000).collect()}
    assert got == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in plain.items()}
    assert shard(empty(docs), shards=4).count() == 0


def test_next_row_and_merkle_tree(docs, plain):
    clashing = docs.withColumns({"range": F.lit(1), "ahead": F.lit(2)})
    rows = {r["doc_id"]: r["next_text"] for r in with_next(clashing, ["text"]).collect()}
    order = sorted(plain)
    assert rows == {i: plain[order[(k + 1) % len(order)]] for k, i in enumerate(order)}
    edit = F.regexp_replace(F.coalesce("text", F.lit("")), "tower", "spire")
    trees = docs.select("text", edit.alias("edited"), merkle_tree(F.col("text")).alias("a"), merkle_tree(edit).alias("b"),
                        likeness(fingerprint(F.col("text")), fingerprint(edit)).alias("near"))
    trees = trees.select("*", changed_paragraphs(F.col("a"), F.col("b")).alias("changed"))
    for r in trees.collect():
        lines = [(r["text"] or "").split("\n"), r["edited"].split("\n")]
        assert r["changed"] == [i for i, (a, b) in enumerate(zip(*lines, strict=True)) if a != b]
        assert (r["near"] == 1) == (r["a"]["root"] == r["b"]["root"]) == ((r["text"] or "") == r["edited"])
        assert r["a"]["paragraphs"][0] == hashlib.sha256(lines[0][0].encode()).hexdigest()
    assert with_next(empty(docs), ["text"]).count() == 0


@pytest.mark.parametrize("text", [
    "the river walks slowly. " * 400, "日本語" * 3000, "\n".join(["green, bridge"] * 500), "x" * 32 * 90 + " a b c d" * 120,
])
def test_likeness_weighs_every_part_by_its_size(spark, text):
    kept = text[: len(text) * 3 // 4]
    rows = spark.createDataFrame([(text, kept + "".join(f" {i}?" for i in range(len(text)))[: len(text) - len(kept)])], "a string, b string")
    near = rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))), likeness(fingerprint(F.col("a")), fingerprint(F.lit("other"))))
    edited, unrelated = near.first()
    assert edited == pytest.approx(0.75, abs=0.05) and unrelated == 0


def test_one_inserted_word_costs_little(spark):
    rng = random.Random(4)
    made = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400)), "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400)),
            "the river walks slowly " * 100]
    rows = spark.createDataFrame([(t, t[:at] + new + t[at:]) for t in made for at, new in [(0, "鳥 "), (len(t) // 2, " new ")]], "a string, b string")
    for r in rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect():
        assert 0.93 < r["near"] < 1


def test_mix_meets_its_targets(docs):
    given = docs.withColumn("sources", F.array("source"))
    mixed = mix(given, [5, 2, 1]).collect()
    words = {r["doc_id"]: r["size"] for r in mixed}
    assert words == {r["doc_id"]: len((r["text"] or "").encode().split()) for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert r["taken"] == r["size"] * r["copies"] and r["copies"] <= 3
        taken[r["sources"][0]] += r["taken"]
        target[r["sources"][0]] = r["target"][0]
    assert sum(target.values()) == pytest.approx(sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= max(words.values()) for s in target)
    again = repeat_documents(docs, mix(given, [5, 2, 1]))
    assert again.columns == docs.columns
    assert again.count() == sum(r["copies"] for r in mixed)
    assert mix(empty(given), [1]).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_mix_passes_over_documents_that_are_too_large(spark, seed):
    # Each source has texts of a quarter and an eighth of its words, and many small ones that can fill any gap.
    sizes = [1000, 500, 500, *[5] * 398, *[1] * 10]
    rows = [(1000 * s + i, "word " * n, [f"s{s}"]) for s in range(8) for i, n in enumerate(sizes)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), [1], total=8 * 1500, seed=seed).collect()
    taken = defaultdict(int)
    for r in mixed:
        taken[r["sources"][0]] += r["taken"]
    assert all(abs(n - 1500) <= 2 for n in taken.values()) and len(taken) == 8


def test_mix_takes_repeated_rows_alike(spark):
    rows = [(i // 3, "word " * 7, ["s"]) for i in range(90)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), [1], total=300).collect()
    copies = defaultdict(list)
    for r in mixed:
        copies[r["doc_id"]].append(r["copies"])
    assert all(len(c) == 3 and len(set(c)) == 1 for c in copies.values()) and sum(r["taken"] for r in mixed) == 294


def test_quotas_and_flow():
    assert quotas({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 210, 3) == {"a": 30, "b": 120, "c": 60}
    # The shared documents go to the source that would otherwise have to repeat its own.
    flow = route({("a",): 100, ("a", "b"): 100, ("b",): 20}, {"a": 100, "b": 120}, 3)
    assert flow == {(("a",), "a"): 100, (("a", "b"), "a"): 0, (("a", "b"), "b"): 100, (("b",), "b"): 20}


@pytest.mark.parametrize("blocks", [(1 << 12, 1 << 10), (40, 3)])
def test_top_k_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr("starmart.llm.top_k.CANDIDATES", blocks[0])
    monkeypatch.setattr("starmart.llm.top_k.QUERIES", blocks[1])
    # Every block in a task of its own, as on large tables.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=32).round(1).tolist()) for i in range(400)] + [(900, [0.5] * 32), (901, [0.5] * 32)]
    odd = [(902, None), (903, [None] * 32), (904, [float("nan")] * 32), (905, [float("inf")] * 32), (None, [1.0] * 32), (906, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    got = sorted(map(tuple, top_k(frame, F.col("vec_id") % 50 == 0, k=5).collect()))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        expected += [(int(ids[q]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    assert got == sorted(expected)
    assert top_k(frame.where("false"), F.lit(True)).count() == 0


def test_search_drops_candidates_early():
    """Counts the products of values: the bound has to save most of them where a few vectors lie close to the query."""
    rng = np.random.default_rng(3)
    rows = np.floor(1024 * rng.normal(size=(2000, 64)) * 0.9 ** np.arange(64)).astype(np.int64)
    used = 0

    class Counted(np.ndarray):
        def __getitem__(self, at):
            nonlocal used
            got = np.asarray(self)[at]
            used += got.size
            return got

    ids, scores = search(rows.T.copy().view(Counted), np.square(rows.T), np.arange(2000), rows[7], 7, 10)
    full = rows @ rows[7]
    expected = [i for i in np.lexsort((np.arange(2000), -full)) if i != 7][:10]
    assert ids.tolist() == expected and scores.tolist() == full[expected].tolist()
    assert used < rows.size / 2


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("net", "/ab", "block"), ("net", None, "block")],
        "host string, path string, verdict string")
    cases = {
        "http://EXAMPLE.com/en/x?q#f": ("example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://a.b.net/abc": ("a.b.net", "/abc", "net/ab", "block"),
        "x://a.b.net/a": ("a.b.net", "/a", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow"),
        "http://net" + "/ab" * 500: ("net", "/ab" * 500, "net/ab", "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, None]], "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases
    assert judge_urls(pages.where("false"), rules).count() == 0
