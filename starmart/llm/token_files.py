"""Token ids in Arrow files of equal-length sequences, readable at any position without copying.

A file holds record batches with two fixed-size-list columns: ``ids``, the
documents' ids laid end to end and cut into sequences, and ``mask``, false
where the last sequence is padded. As all values have the same width, sequence
k of a memory-mapped file is a plain slice. Beside each file, an index file
lists its documents in order with their token counts.

The folder is written by the executors, so it has to be in storage that all of
them share. Every attempt of a task writes files of its own, and the table of
contents, written last, names those that count.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import TextEncoder

CONTENTS = "contents"
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
#: Sequences of one record batch: 1 MB of ids at the default length.
BATCH = 256


def sequence_schema(length: int, vocabulary_size: int) -> pa.Schema:
    """Ids take two bytes where the vocabulary allows it, else four."""
    ids = pa.uint16() if vocabulary_size <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Appends ids to one file of equal-length sequences."""

    def __init__(self, sink: pa.NativeFile, schema: pa.Schema):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.type = schema.field("ids").type.value_type
        self.file = pa.ipc.new_file(sink, schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.type.to_pandas_dtype()))
        self.n_waiting += len(ids)
        size = BATCH * self.length
        if self.n_waiting >= size:
            # Every batch but the last is full, so that a sequence's place follows from its number.
            values = np.concatenate(self.waiting)
            full = len(values) // size * size
            for at in range(0, full, size):
                self._write(values[at : at + size], 0)
            self.waiting, self.n_waiting = [values[full:]], len(values) - full

    def _write(self, values: np.ndarray, padding: int) -> None:
        mask = np.ones(len(values), bool)
        mask[len(values) - padding :] = False
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (values, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            padding = -self.n_waiting % self.length
            self._write(np.concatenate([*self.waiting, np.zeros(padding, self.type.to_pandas_dtype())]), padding)
        self.file.close()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, length: int = 2048, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every document, ends it with ``end_id`` and writes the ids in ascending document order.

    ``path`` must not exist yet. A null or empty text has the end id alone.
    Null document ids come first; rows with equal ids are ordered by their
    text. Other columns are ignored. No rows give files without sequences.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = TextEncoder(vocabulary)
        schema = sequence_schema(length, text_encoder.tokenizer.get_vocab_size())
        store, folder = _store(path)
        name, first, docs_written, tokens = f"{uuid.uuid4().hex}.arrow", None, 0, 0
        sequences = index = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if sequences is None:
                sinks = [store.open_output_stream(f"{folder}/{kind}-{name}") for kind in ("ids", "index")]
                sequences, index = SequenceWriter(sinks[0], schema), pa.ipc.new_file(sinks[1], INDEX)
            counts = []
            for content in batch.column(1).to_pylist():
                ids = np.append(np.frombuffer(text_encoder.encode(content), "<u4"), np.uint32(end_id))
                sequences.add(ids)
                counts.append(len(ids))
            index.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], schema=INDEX))
            docs_written, tokens = docs_written + len(counts), tokens + sum(counts)
        if sequences is not None:
            sequences.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "n_docs": [docs_written], "n_tokens": [tokens]})

    store, folder = _store(path)
    store.create_dir(folder, recursive=True)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "name string, n_docs long, n_tokens long")
    files.withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/{CONTENTS}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files below ``path``.

    doc_id, start (ids of all documents before it), n_tokens and ids_crc32,
    the checksum of its ids as little-endian unsigned 32-bit integers. Each
    file is read batch by batch, so a task holds one batch at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{folder}/ids-{file['name']}") as ids, \
                    store.open_input_file(f"{folder}/index-{file['name']}") as index:
                stream, start = Ids(ids), file["start"]
                documents = pa.ipc.open_file(index)
                for k in range(documents.num_record_batches):
                    part = documents.get_batch(k)
                    counts = part.column("n_tokens").to_numpy()
                    starts = start + np.cumsum(counts) - counts
                    sums = [stream.checksum(n) for n in counts.tolist()]
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(starts), part.column("n_tokens"), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    contents = spark.read.parquet(f"{path}/{CONTENTS}")
    # One row per file, so the running sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = contents.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    tasks = max(1, contents.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


class Ids:
    """Reads the ids of one file in order."""

    def __init__(self, source: pa.NativeFile):
        self.file = pa.ipc.open_file(source)
        self.batch, self.ids = 0, np.empty(0, "<u4")

    def checksum(self, n: int) -> int:
        """crc32 of the next ``n`` ids."""
        total = 0
        while n:
            if not len(self.ids):
                self.ids = self.file.get_batch(self.batch).column("ids").flatten().to_numpy().astype("<u4")
                self.batch += 1
            part, self.ids = self.ids[:n], self.ids[n:]
            total = zlib.crc32(part.tobytes(), total)
            n -= len(part)
        return total


def sequence(path: str, name: str, k: int) -> np.ndarray:
    """Ids of sequence ``k`` of a file on a local disk, as a view of the mapped file, without padding."""
    file = pa.ipc.open_file(pa.memory_map(f"{_store(path)[1]}/ids-{name}"))
    batch = file.get_batch(k // BATCH)
    ids, mask = (batch.column(c)[k % BATCH].values for c in ("ids", "mask"))
    return ids.to_numpy()[: mask.true_count]
