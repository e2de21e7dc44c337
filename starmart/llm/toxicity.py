"""Toxic text by compression distance: how much better a toxic dictionary compresses a text's windows.

Two Zstandard dictionaries are trained, one on what toxic texts say and others
don't, one on ordinary text. Every word of a text is a window, and so is every
short piece of a very long word, as texts without spaces are one word. It is
compressed with both, and its advantage is the number of bytes that the toxic
dictionary saves over the ordinary one. As compression matches parts of words,
it also finds forms that were not in the examples. The highest advantages of a
text are compared with a threshold calibrated on the examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 9
#: Bytes of the ordinary dictionary.
ORDINARY = 60 << 10
#: Most words in the toxic dictionary.
TOXIC_WORDS = 4096
#: Longest word that is one window, and characters of the pieces of longer ones.
LONGEST, PIECE = 64, 4
#: Uses that a word of the toxic dictionary needs, and how much likelier (as twice the logarithm) it must be that toxic texts use it more.
#: Chance alone passes that ratio once in two million words.
LEAST_USES, SIGNIFICANT = 5, 25.0
#: Words whose advantage a task remembers until it ends: about 60 MB.
REMEMBERED = 1 << 19
#: Follows every window and stands in both dictionaries, as the last bytes of a text are never matched.
TAIL = bytes(range(33, 64))


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, the threshold and the number of windows that count."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 0.0
    windows: int = 2


class Distance:
    """Compresses words with both dictionaries of a model."""

    def __init__(self, toxic: bytes, ordinary: bytes, windows: int):
        self.known: dict[bytes, int] = {}
        self.windows = windows
        plain = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0)
        self.compress = []
        for content in (ordinary, toxic):
            dictionary = zstandard.ZstdCompressionDict(content + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=plain)
            self.compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=plain).compress)

    def advantage(self, word: bytes) -> int:
        found = self.known.get(word)
        if found is None:
            window = b" " + word + b" " + TAIL
            found = len(self.compress[0](window)) - len(self.compress[1](window))
            if len(self.known) < REMEMBERED and len(word) <= 64:
                self.known[word] = found
        return found

    def of(self, text: str | None) -> float:
        """Sum of the text's highest advantages; 0 for a text without words."""
        return float(sum(nlargest(self.windows, map(self.advantage, windows((text or "").lower())))))


def windows(text: str) -> Iterator[bytes]:
    """The words of a text, and all pieces of the words that are too long."""
    for word in text.encode("utf-8", "replace").split():
        letters = word.decode() if len(word) > LONGEST else ""
        if len(letters) > LONGEST:
            yield from (letters[i : i + PIECE].encode() for i in range(len(letters) - PIECE + 1))
        else:
            yield word


def _with_distance(docs: DataFrame, model: ToxicityModel, text: str, name: str) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def distance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = held.value
        of = Distance(m.toxic, m.ordinary, m.windows).of
        for texts in batches:
            yield texts.map(of).astype(float)

    return docs.withColumn(name, distance(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def train_toxicity(examples: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Trains both dictionaries and the threshold on ``examples``, whose ``label`` is 1 for toxic texts, else 0.

    A word counts as often as there are different words before it, so copies
    of a text add nothing. The toxic dictionary takes the words used at least ten
    times as often in toxic examples as in others, if that is no chance (see
    :data:`SIGNIFICANT`), however few examples speak their language; the ordinary one takes the most frequent words of the others.
    Only these words and the examples' distances reach the driver, so the number of
    examples should be bounded. Rows without a label are left out. Without
    toxic or without ordinary examples nothing is found toxic.
    """
    rows = examples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("toxic"), F.col(text).alias("text"))
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(b"", b"", threshold=15.0)
    words = F.filter(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    words = rows.select("toxic", F.flatten(F.transform(words, _windows)).alias("words"))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("words", i - 1)).alias("before")))
    pairs = words.select("toxic", F.explode(pairs).alias("at")).select("toxic", "at.*").distinct()
    uses = pairs.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    ratio = (F.col("bad") / counts[1]) / ((F.col("good") + 1) / counts[0])
    bad = uses.where((F.col("bad") >= LEAST_USES) & (ratio >= 10) & (_evidence(counts[1] / (counts[0] + counts[1])) >= SIGNIFICANT))
    good = uses.where("good > 0").orderBy(F.desc("good"), "word").limit(ORDINARY // 4)
    # The last bytes of a dictionary are the cheapest to refer to, so the best words come last.
    toxic = b"".join(_entry(r["word"]) for r in bad.orderBy(F.desc(ratio), "word").limit(TOXIC_WORDS).collect()[::-1])
    ordinary = b"".join(_entry(r["word"]) for r in good.collect())[:ORDINARY]
    model = ToxicityModel(toxic, ordinary)
    found = _with_distance(rows, model, "text", "distance").select("toxic", "distance").toPandas()
    return ToxicityModel(toxic, ordinary, threshold(found["distance"].to_numpy(), found["toxic"].to_numpy()))


def _windows(word: Column) -> Column:
    """What :func:`windows` makes of a word."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(word) - PIECE + 1, F.lit(1)))
    return F.when(F.length(word) <= LONGEST, F.array(word)).otherwise(F.transform(starts, lambda i: F.substr(word, i, F.lit(PIECE))))


def _evidence(share: float) -> Column:
    """Twice the log likelihood ratio of a word's own share of uses in toxic examples against the ``share`` of such examples."""

    def part(uses: str, expected: float) -> Column:
        rate = F.col(uses) / ((F.col("bad") + F.col("good")) * expected)
        return F.when(F.col(uses) > 0, F.col(uses) * F.ln(rate)).otherwise(0.0)

    return 2 * (part("bad", share) + part("good", 1 - share))


def _entry(word: str) -> bytes:
    return b" " + word.encode("utf-8", "replace") + b" "


def threshold(distances: np.ndarray, toxic: np.ndarray) -> float:
    """The distance that separates the examples with the fewest errors, in the middle between its neighbours."""
    values = np.unique(distances)
    cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    missed = np.searchsorted(np.sort(distances[toxic == 1]), cuts)
    false = (toxic == 0).sum() - np.searchsorted(np.sort(distances[toxic == 0]), cuts)
    return float(cuts[np.argmin(missed + false)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic; null and empty texts have one, too."""
    out = _with_distance(docs, model, text, "__distance")
    # Each byte more or less changes the odds by a factor of about 7.
    odds = 2.0 * (F.col("__distance") - F.lit(float(model.threshold)))
    return out.withColumn(score, 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))).drop("__distance")
