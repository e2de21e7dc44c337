"""Prepares a folder of documents for training: filters, deduplicates, mixes and packs them.

Each stage takes a session, the documents that the stage before it kept, and
the folder of tables. All but the last return rows with the same columns;
``run`` writes each stage's result as Parquet and reads it for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import vocabulary
from starmart.llm.mixing import mix, repeat_documents
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack
from starmart.llm.quality import score_quality
from starmart.llm.queries import VOCABULARY, WEIGHTS, quality_network, toxicity_model
from starmart.llm.toxicity import score_toxicity
from starmart.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier gives less than 0.3."""
    network = quality_network(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, network, score="__quality").where("__quality >= 0.3").drop("__quality")


def drop_toxic_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model, score="__toxic").where("__toxic < 0.5").drop("__toxic")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that every source has its share of words."""
    mixed = mix(docs.select("doc_id", "text", F.array("source").alias("sources")), WEIGHTS)
    return repeat_documents(docs, mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 4,096, one row for each piece."""
    return pack(docs, vocabulary(VOCABULARY), keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_duplicates", keep_one_of_each),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
