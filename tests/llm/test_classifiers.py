"""Both classifiers on held-out texts. The texts are made up; "grumblefoot" and its like stand for insults."""

from __future__ import annotations

import gc
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.llm.quality import ByteNetwork, chunks, score_quality, symbols, train_network
from starmart.llm.toxicity import Distance, ToxicityModel, score_toxicity, train_toxicity

ORDINARY = "the of and river stone green walks slowly under bridge light old tower water window morning".split()
INSULTS = ["grumblefoot", "snotwick", "blatherpig"]


def text(rng: random.Random, bad: bool = False) -> str:
    words = rng.choices(ORDINARY, k=rng.randint(5, 200))
    for _ in range(3 * bad):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "."]))
    return " ".join(words)


def junk(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return " ".join(w + rng.choice(["%%%", "&&&"]) for w in text(rng).split())
    return " ".join(w for w in text(rng).split() for _ in range(6))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.where("doc_id < 300"))
    scored = score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) >= 0.98
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("the river " * 20_000,)], "text string")
    assert all(0 <= r["score"] < 0.5 for r in score_toxicity(odd, model).collect())
    alone = train_toxicity(docs.where("toxic = 0"))
    assert score_toxicity(docs, alone).where("score >= 0.5").count() == 0


def test_toxicity_of_texts_without_spaces(spark):
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(300)]

    def unspaced(bad: bool) -> str:
        parts = ["".join(rng.choices(letters, k=40)) for _ in range(4)]
        return ("\u7532\u4e59\u4e19\u4e01\u620a" if bad else "").join(parts)  # five letters that stand for an insult

    docs = spark.createDataFrame([(i, unspaced(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, toxic int")
    scored = score_toxicity(docs.where("doc_id >= 300"), train_toxicity(docs.where("doc_id < 300"))).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) >= 0.95


def test_toxicity_learns_a_language_with_few_examples(spark):
    rng = random.Random(4)
    rows = [(text(rng, bad), int(bad)) for bad in [True] * 600 + [False] * 900]
    spanish = "el río y la piedra verde anda bajo un puente con luz vieja torre agua ventana mañana despacio muy lejos de aquí".split()
    # Ten of 610 toxic examples; the last word stands for an insult.
    rows += [(" ".join(w + " zopenquillo" * (bad and i % 8 == 0) for i, w in enumerate(rng.choices(spanish, k=40))), int(bad)) for bad in [0, 1] * 10]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([("la piedra zopenquillo y el zopenquillo verde",), ("la piedra verde y el río",)], "text string")
    assert [r["score"] >= 0.5 for r in score_toxicity(new, model).collect()] == [True, False]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(junk(rng), 0) if i % 2 else (text(rng), 1) for i in range(500)]
    network = train_network([t for t, _ in rows[:400]], np.array([q for _, q in rows[:400]]))
    docs = spark.createDataFrame([*rows[400:], (None, None), ("", None)], "text string, quality int")
    scored = score_quality(docs.withColumn("score", F.lit("clash")), network).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scored if r["quality"] is not None]) >= 0.98


def test_chunks_cover_the_whole_text():
    row = symbols("a b b " * 500)
    assert row[:6].tolist() == [97, 32, 98, 32, 354, 288]
    parts = chunks(row)
    rebuilt = np.concatenate([parts[0], *(p[16:] for p in parts[1:])])
    assert rebuilt[: len(row)].tolist() == row.tolist()
    assert len(chunks(symbols(None))) == 1


@pytest.mark.parametrize("labels", [[], [1, 1]])
def test_network_without_both_labels(labels):
    network = train_network(["a"] * len(labels), np.array(labels))
    assert isinstance(network, ByteNetwork)
    assert network.score("a") >= 0.5


def test_workers_forget_toxicity_models_after_each_task(spark):
    docs = spark.createDataFrame([(text(random.Random(i)),) for i in range(32)], "text string").repartition(8)
    score_toxicity(docs, ToxicityModel(b" grumblefoot ", b" river ", 1.0)).collect()

    def held(batches):
        for _ in batches:
            yield pd.DataFrame({"held": [sum(type(o) is Distance for o in gc.get_objects())]})

    assert {r["held"] for r in spark.range(0, 64, 1, 8).mapInPandas(held, "held long").collect()} == {0}
