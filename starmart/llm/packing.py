"""Packs tokenized documents into training sequences with a fixed number of open windows.

Every partition packs its own documents as they stream by. A document goes
whole into the open window that it fills best. If none has room and all
windows are in use, the fullest one is filled up with the document's first
tokens and emitted. What is left in the open windows at the end is merged
over all partitions: the pieces are laid end to end and cut at every full
sequence, for which only one number per partition has to be summed. So no
task holds more than its open windows, and at most one sequence of the whole
result is not full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import TextEncoder
from starmart.session import checkpoint_root

ID_BYTES = 4
#: Documents that a task holds as Python objects at once.
ROWS = 256

PIECES = pa.schema(
    [(name, pa.int64()) for name in
     ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "part", "position")]
    + [("ids", pa.binary())]
)
SCHEMA = ", ".join(f"`{f.name}` {'binary' if f.name == 'ids' else 'long'}" for f in PIECES)


class OpenWindows:
    """The windows of one partition. Emitted and remaining windows are lists of (document, start, ids)."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size * ID_BYTES, most
        self.windows: list[list] = []  # free bytes, pieces

    def add(self, document: tuple, ids: bytes) -> Iterator[list[tuple]]:
        """Places one document and yields each window that becomes full."""
        at, end = 0, len(ids)
        while end - at >= self.size:
            yield [(document, at, ids[at : at + self.size])]
            at += self.size
        while at < end:
            fits = [w for w in self.windows if w[0] >= end - at]
            if fits:
                window = min(fits, key=lambda w: w[0])
            elif len(self.windows) < self.most:
                window = [self.size, []]
                self.windows.append(window)
            else:
                window = min(self.windows, key=lambda w: w[0])
            piece = ids[at : at + window[0]]
            window[1].append((document, at, piece))
            window[0] -= len(piece)
            at += len(piece)
            if not window[0]:
                self.windows = [w for w in self.windows if w is not window]
                yield window[1]


def _row(document: tuple, at: int, ids: bytes, sequence: int | None, offset: int | None) -> list:
    doc_id, tokens = document
    return [doc_id, at // ID_BYTES, len(ids) // ID_BYTES, zlib.crc32(ids), tokens, sequence, offset]


def pack(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 2, open_windows: int = 32,
         keep_ids: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    A document's ids are those of its text and then ``end_id``; a null or
    empty text has the end id alone. Every id lies in exactly one piece. The
    columns are doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id, offset (in the sequence, from 0 without gaps)
    and ids, which is null unless ``keep_ids``. All sequences are full but
    for one. Repeated rows and equal or null document ids are packed as
    documents of their own; other columns are ignored; no rows give none.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TextEncoder(vocabulary).encode, end_id.to_bytes(ID_BYTES, "little")
        part = TaskContext.get().partitionId()
        windows, sequence = OpenWindows(size, open_windows), (part + 1) << 32
        for batch in _slices(batches):
            rows = []
            for key, content in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                ids = encode(content) + end
                for full in windows.add((key, len(ids) // ID_BYTES), ids):
                    offset = 0
                    for document, at, piece in full:
                        rows.append([*_row(document, at, piece, sequence, offset), part, None, piece if keep_ids else None])
                        offset += len(piece) // ID_BYTES
                    sequence += 1
            yield _batch(rows)
        rows, position = [], 0
        for _, pieces in sorted(windows.windows, key=lambda w: w[0]):
            for document, at, piece in pieces:
                rows.append([*_row(document, at, piece, None, None), part, position, piece])
                position += len(piece) // ID_BYTES
        yield _batch(rows)

    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    placed = source.mapInArrow(fill, SCHEMA).checkpoint()

    left = placed.where(F.col("sequence_id").isNull())
    # One row per partition, so the running sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = left.groupBy("part").agg(F.sum("length").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    merged = left.join(parts, "part").withColumn("position", F.col("position") + F.col("before")).select(placed.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for row in batch.to_pylist():
                at, position, ids = 0, row["position"], row["ids"]
                while at < len(ids):
                    sequence, offset = divmod(position, size)
                    piece = ids[at : at + (size - offset) * ID_BYTES]
                    document = (row["doc_id"], row["doc_tokens"])
                    values = _row(document, row["start"] * ID_BYTES + at, piece, sequence, offset)
                    rows.append([*values, row["part"], None, piece if keep_ids else None])
                    at += len(piece)
                    position += len(piece) // ID_BYTES
            yield _batch(rows)

    whole = placed.where(F.col("sequence_id").isNotNull()).unionByName(merged.mapInArrow(cut, SCHEMA))
    return whole.drop("part", "position")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most :data:`ROWS`."""
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)
