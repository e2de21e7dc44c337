"""Text quality by a small convolutional network over bytes, trained and run with numpy.

A text is read as a row of symbols, one per byte: the byte, and whether its
word repeats the word before, which no filter of a few bytes could see.
Overlapping chunks cover the whole text. In each chunk, learned filters slide
over the symbols and keep their highest response; a weighted sum of these is
the chunk's vote, and the mean vote of all chunks gives the probability.

As a symbol can have few values, a filter is a table with a weight for each
position and symbol, and a convolution is a sum of looked-up rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a chunk, and bytes that it shares with the next one.
CHUNK, SHARED = 256, 16
WIDTH, FILTERS = 5, 16
PADDING = 512
SYMBOLS = 513
#: Chunks computed at once: 4 MB for each array.
BATCH = 256


def symbols(text: str | None) -> np.ndarray:
    """One symbol per byte of the text: the byte, plus 256 if its word equals the word before it."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int16)
    space = data <= 32
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return data.astype(np.int16)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    # A word's checksum depends on its bytes and their places; white space counts nothing.
    values = np.where(space, 0, data.astype(np.uint64) + 1) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    sums = np.add.reduceat(values, starts)
    again = np.concatenate([[False], sums[1:] == sums[:-1]])
    flags = np.repeat(again, np.diff(np.concatenate([starts, [len(data)]])))
    out = data.astype(np.int16)
    out[starts[0] :] += 256 * flags.astype(np.int16)
    return out


def chunks(row: np.ndarray) -> np.ndarray:
    """All chunks of a row of symbols, the last one padded; an empty row has one chunk of padding."""
    step = CHUNK - SHARED
    n = max(1, -(-(len(row) - SHARED) // step))
    padded = np.full(n * step + SHARED, PADDING, np.int16)
    padded[: len(row)] = row
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    """Filters (width, symbols, filters), their bias, and the weights and bias of the vote."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vote: np.ndarray

    def responses(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each chunk, and where it is."""
        n = batch.shape[1] - WIDTH + 1
        total = self.filters[0][batch[:, :n]]
        for j in range(1, WIDTH):
            total += self.filters[j][batch[:, j : j + n]]
        at = total.argmax(axis=1)
        return np.take_along_axis(total, at[:, None], axis=1)[:, 0] + self.bias, at

    def votes(self, batch: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(batch)[0], 0) @ self.weights + self.vote[0]

    def score(self, text: str | None) -> float:
        """Probability of label 1 for a whole text."""
        parts = chunks(symbols(text))
        total = sum(float(self.votes(parts[i : i + BATCH]).sum(dtype=np.float64)) for i in range(0, len(parts), BATCH))
        return float(1 / (1 + np.exp(-np.clip(total / len(parts), -30, 30))))


def train_network(texts: list[str], labels: np.ndarray, rounds: int = 12, seed: int = 0) -> ByteNetwork:
    """Fits the network to whole texts with Adam, each text's chunks voting for its label.

    Every round takes one chunk of each text at random. Both labels count as
    much in total. Without examples of both labels, the network answers with
    the label that there is, or 0.5.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32),
    )
    network.filters[:, PADDING] = 0
    if len(set(labels.tolist())) < 2:
        network.weights[:] = 0
        network.vote[:] = 4 * (2 * labels[0] - 1) if len(labels) else 0
        return network
    parts = [chunks(symbols(t)) for t in texts]
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    values = [network.filters, network.bias, network.weights, network.vote]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(parts))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            batch = np.stack([parts[i][rng.integers(len(parts[i]))] for i in rows])
            top, where = network.responses(batch)
            active = np.maximum(top, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ network.weights + network.vote[0], -30, 30)))
            error = (chance - labels[rows]) * share[rows] / len(rows)
            back = error[:, None] * network.weights * (top > 0)
            slopes = [np.zeros_like(v) for v in values]
            # Only the place of the highest response passes the error on.
            for j in range(WIDTH):
                np.add.at(slopes[0][j], (np.take_along_axis(batch, where + j, axis=1), np.arange(FILTERS)), back)
            slopes[1][:], slopes[2][:], slopes[3][:] = back.sum(axis=0), error @ active, error.sum()
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text, from 0 to 1; null and empty texts have one, too."""
    held = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def probability(texts):
        return texts.map(held.value.score)

    return docs.withColumn(score, probability(F.coalesce(F.col(text).cast("string"), F.lit(""))))
