"""The operators applied to the tables of a folder, with one result row per document, piece, page or match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import vocabulary
from starmart.llm.merkle import fingerprint, likeness, with_next
from starmart.llm.mixing import mix
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.odd_sketches import similar_groups
from starmart.llm.packing import pack
from starmart.llm.quality import ByteNetwork, score_quality, train_network
from starmart.llm.sharding import shard
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.top_k import top_k
from starmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from starmart.llm.url_rules import judge_urls
from starmart.session import work_dir

VOCABULARY = "word_bpe_49k.json"
#: Weights of the sources in code point order, repeating.
WEIGHTS = [5, 2, 1]
#: Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Most labelled documents of each label that a classifier learns from.
EXAMPLES = 1000
#: Most characters of one text that the quality classifier learns from, at a random place.
EXCERPT = 8192


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents from which no classifier learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, most: int = EXAMPLES) -> DataFrame:
    """text and label of at most ``most`` documents for each label, drawn by a hash of their id."""
    known = labels.where(~held_out()).select("doc_id", F.col(label).cast("int").alias(label))
    # Labels of documents that are gone don't count, and the ids drawn are few enough to go to every task.
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    drawn = [known.where(F.col(label) == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for v in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", label)


def quality_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """The quality classifier, trained on labelled documents."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    examples = labelled_examples(docs, labels, "quality").where("text IS NOT NULL")
    rows = examples.select(F.substr("text", start, F.lit(EXCERPT)).alias("text"), "quality").orderBy("quality", "text").collect()
    return train_network([r["text"] for r in rows], np.array([r["quality"] for r in rows]))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The toxicity classifier, trained on labelled documents."""
    return train_toxicity(labelled_examples(docs, labels, "toxic", 3 * EXAMPLES))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_network(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, by the weights of their sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    mixed = mix(docs, WEIGHTS)
    return mixed.select("doc_id", "size", F.col("source_size")[0].alias("source_size"), F.col("target")[0].alias("target"), "taken")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document among its near copies."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def _last_quarter_replaced(text: Column, following: Column) -> Column:
    cut = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substr(text, F.lit(1), F.length(text) - cut), F.substr(following, F.lit(1), cut))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the last quarter of a text with the beginning of the
    next document's. The next document is compared as well, as an unrelated text.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    docs = docs.withColumn("edited", _last_quarter_replaced(F.col("text"), F.col("next_text")))
    docs = docs.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in Arrow files of equal-length sequences."""
    path = work_dir(spark, "token_files")
    write_token_files(_table(spark, folder, "documents"), path, vocabulary(VOCABULARY))
    return read_token_files(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 4,096 tokens."""
    return pack(_table(spark, folder, "documents"), vocabulary(VOCABULARY)).drop("ids")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards of nearly equal size, similar ones together."""
    placed = shard(_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct word runs of every document and the smallest document among those with nearly the same runs."""
    groups = similar_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.col("n_runs").alias("n_shingles"), "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
