"""Token ids in Arrow files of equal-length sequences.

The corpus is one stream of ids: documents in ascending order of their id, an end id after
each. Every file holds a range of documents as record batches of ``BATCH_SEQUENCES``
sequences of ``SEQUENCE_TOKENS`` ids with a mask (false: padding behind the file's last
document). The n-th sequence is at a known place, so a reader maps the file into memory
and takes any part of it without copying or decoding.

A file's name is new in each attempt of a task, and the table of documents written in the
end names the files that count. What a lost task left behind is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sessionflow.llm.files import file_system
from sessionflow.llm.texts import text_slices
from sessionflow.llm.tokenizing import text_encoder
from sessionflow.sources.tables import read_table, work_dir

SEQUENCE_TOKENS = 1024
BATCH_SEQUENCES = 1024
END_ID = 2

PLACES = "doc_id long, part int, file string, at long, n_tokens long"


class SequenceWriter:
    """Writes a stream of ids to one file, a record batch at a time."""

    def __init__(self, uri: str, dtype: np.dtype):
        self.dtype, self.left, self.length = dtype, bytearray(), 0
        system, path = file_system(uri)
        system.create_dir(os.path.dirname(path), recursive=True)
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(dtype), SEQUENCE_TOKENS), "mask": pa.list_(pa.bool_(), SEQUENCE_TOKENS)
        })
        self.sink = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: bytes) -> None:
        self.left += ids
        self.length += len(ids) // self.dtype.itemsize
        full = SEQUENCE_TOKENS * BATCH_SEQUENCES * self.dtype.itemsize
        whole = len(self.left) // full * full
        for start in range(0, whole, full):
            self._write(np.frombuffer(bytes(self.left[start : start + full]), self.dtype))
        del self.left[:whole]

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // SEQUENCE_TOKENS) * SEQUENCE_TOKENS, self.dtype)
        padded[: len(ids)] = ids
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))]
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(x, SEQUENCE_TOKENS) for x in columns], schema=self.schema
        ))

    def close(self) -> None:
        if self.left:
            self._write(np.frombuffer(bytes(self.left), self.dtype))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        system, path = file_system(uri)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.file = pa.ipc.open_file(source)

    def ids(self, at: int, count: int) -> np.ndarray:
        """``count`` ids from position ``at`` on."""
        size, found = SEQUENCE_TOKENS * BATCH_SEQUENCES, []
        for batch in range(at // size, (at + count - 1) // size + 1):
            ids = self.file.get_batch(batch).column(0).flatten().to_numpy()
            found.append(ids[max(0, at - batch * size) : at + count - batch * size])
        return found[0] if len(found) == 1 else np.concatenate(found)


def write_tokens(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts to files in ``folder``; returns where each document lies.

    The result has ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id), ``file`` and ``at`` (its first id's place in the file). Null texts are empty.
    Documents without an id come first; rows with equal ids are ordered by text. All
    executors must reach ``folder``.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        shipped = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        for batch in batches:
            for rows in text_slices(batch):
                if writer is None:
                    encoder = text_encoder(shipped.value)
                    name = f"{folder}/ids/part-{part:06d}-{uuid.uuid4().hex}.arrow"
                    writer = SequenceWriter(name, encoder.dtype)
                    end = np.array([end_id], encoder.dtype).tobytes()
                at, sizes = writer.length, []
                for ids in encoder.encode(rows.column(1).to_pylist()):
                    writer.append(ids + end)
                    sizes.append(len(ids) // encoder.dtype.itemsize + 1)
                count = len(sizes)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([part] * count, pa.int32()), pa.array([name] * count),
                    pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes, pa.int64()),
                ], names=["doc_id", "part", "file", "at", "n_tokens"])
        if writer is not None:
            writer.close()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, PLACES).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("total")).select("part", before.alias("before"))
    return places.join(files, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "file", "at")


def checksum_tokens(places: DataFrame) -> DataFrame:
    """``places`` with ``ids_crc32``, read from the files: CRC-32 of the ids as 32-bit little-endian integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = reader = None
        for batch in batches:
            sums = []
            for file, at, count in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.ids(at, count).astype("<u4").tobytes()))
            yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))

    return places.mapInArrow(read, StructType([*places.schema.fields, StructField("ids_crc32", LongType())]))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, then read each document's ids back from them."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    places = write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file, work_dir(spark, "token-files"))
    return checksum_tokens(places).select("doc_id", "start", "n_tokens", "ids_crc32")
