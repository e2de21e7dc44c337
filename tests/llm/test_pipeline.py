"""The corpus pipeline and each of its stages. All texts are made up; "grumblefoot" and its like stand for insults."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.session import work_dir
from tests.llm.test_classifiers import junk, text

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def folder(spark):
    """Ids below 600 are good texts, below 700 toxic, below 800 poor, below 900 copies of the good ones; the rest is odd."""
    rng = random.Random(7)
    good = [" ".join(text(rng) for _ in range(2)) for _ in range(600)]
    texts = good + [text(rng, True) for _ in range(100)] + [junk(rng) for _ in range(100)] + good[:100]
    rows = [(i, t, "en", f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "en", None, None), (902, " ".join(good) * 3, None, "s1", None), rows[5], rows[5]]
    path = work_dir(spark, "tables")
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(600 <= i < 700), int(not 700 <= i < 800)) for i in range(900)] + [(900, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_decisions_take_effect(spark, folder):
    kept = {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert not kept & set(range(600, 700)), "toxic documents are left"
    assert len(kept & set(range(700, 800))) <= 5, "poor documents are left"
    assert not kept & set(range(800, 900)), "copies are left"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        clean = stage(spark, docs, folder).where("doc_id < 600").select("doc_id").distinct().count()
        assert clean >= 590


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_no_rows(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.where("doc_id >= 900 OR doc_id = 5").union(docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    for rows in (odd, docs.where("false")):
        out = stage(spark, rows, folder)
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert out.columns == docs.columns
        assert (out.count() > 0) == (rows is odd)
