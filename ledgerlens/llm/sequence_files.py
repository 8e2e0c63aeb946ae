"""Token sequences of equal length in Arrow files that can be read at any place without a copy.

The identifiers of all documents, in order of their keys, form one row of tokens that is cut
into sequences of fixed length. A file's batches have two columns of fixed-size lists, ``ids``
and ``mask`` (true for a token, false for padding), so a sequence's place in a memory-mapped file
follows from its number. A second file beside it lists the documents: key, first token and
number of tokens. Only a file's last sequence is padded.

Each task writes one range of keys under a name of its own, and the index lists the files of the
tasks that succeeded. A task that is repeated after a lost executor therefore does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

from .token_counts import share_file
from .word_ids import shared_encoder

#: Sequences in a batch of a file.
BATCH_SEQUENCES = 256
#: Bytes of text that one task encodes.
TEXT_PER_FILE = 256 << 20
#: Documents that are encoded, and read back, together.
_TOGETHER = 2_000


class SequenceWriter:
    """Writes one file of sequences and the list of its documents.

    Identifiers take two bytes each if ``most``, the greatest one, allows it, else four.
    """

    def __init__(self, path: str, length: int, key: pa.Field, most: int):
        self.files, place = FileSystem.from_uri(path)
        self.length = length
        self.kind = np.dtype(np.uint16 if most < 1 << 16 else np.uint32)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.listed = pa.schema([key, ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.files.create_dir(place.rpartition("/")[0], recursive=True)
        self.streams = [self.files.open_output_stream(f"{place}.{kind}") for kind in ("sequences", "documents")]
        self.sequences, self.documents = map(pa.ipc.new_file, self.streams, (self.schema, self.listed))
        self.waiting = np.zeros(0, dtype=self.kind)  # tokens short of a batch
        self.tokens = self.count = 0

    def add(self, keys: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents, whose identifiers are given in a row."""
        starts = self.tokens + np.concatenate([[0], counts.cumsum()[:-1]]).astype(np.int64)
        self.documents.write_batch(pa.record_batch([keys, pa.array(starts), pa.array(counts)], schema=self.listed))
        self.tokens += len(ids)
        self.count += len(keys)
        self.waiting = np.concatenate([self.waiting, ids.astype(self.kind)])
        size = BATCH_SEQUENCES * self.length
        for first in range(0, len(self.waiting) // size * size, size):
            self._write(self.waiting[first : first + size])
        self.waiting = self.waiting[len(self.waiting) // size * size :]

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        columns = np.pad(ids, (0, padding)), np.pad(np.ones(len(ids), bool), (0, padding))
        self.sequences.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if len(self.waiting):
            self._write(self.waiting)
        for part in (self.sequences, self.documents, *self.streams):
            part.close()


class SequenceFile:
    """Random access to one file of sequences; memory-mapped, so nothing is copied, where the file is local."""

    def __init__(self, path: str):
        files, place = FileSystem.from_uri(path)
        local = isinstance(files, LocalFileSystem)
        sources = [pa.memory_map(f"{place}.{kind}") if local else files.open_input_file(f"{place}.{kind}")
                   for kind in ("sequences", "documents")]
        self.batches, self.listed = map(pa.ipc.open_file, sources)
        self.length = self.batches.schema.field("ids").type.list_size
        self._held: tuple[int, pa.RecordBatch] | None = None

    def _batch(self, number: int) -> pa.RecordBatch:
        if self._held is None or self._held[0] != number:
            self._held = number, self.batches.get_batch(number)
        return self._held[1]

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Identifiers and mask of a sequence, as views of the file."""
        batch, first = self._batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES * self.length
        ids, mask = (batch.column(c).values.slice(first, self.length) for c in ("ids", "mask"))
        return ids.to_numpy(), mask

    def tokens(self, start: int, count: int) -> np.ndarray:
        """A run of tokens; a view of the file unless it crosses batches."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while count:
            first = start % size
            part = self._batch(start // size).column("ids").values.slice(first, min(count, size - first)).to_numpy()
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Key, first token and number of tokens of each document, in order."""
        return map(self.listed.get_batch, range(self.listed.num_record_batches))


def write_sequences(docs: DataFrame, path: str, vocabulary: str, length: int = 2048, end_id: int = 1,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole documents into sequence files below ``path``; the index, one row per file.

    Each document ends with ``end_id``. Files follow each other in ascending order of keys:
    ``file`` numbers them, ``name`` is the path without suffix, ``start`` counts the tokens of
    all earlier files, ``n_tokens`` and ``n_documents`` the file's own. The index is stored as
    Parquet in ``path/index``.

    A NULL or empty text is a document of ``end_id`` alone. NULL keys come first; rows that share a
    key follow each other in order of their text. An empty table gives an empty index. Other
    columns are ignored. Every executor must reach ``path``, by a file system that pyarrow knows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share_file(spark, vocabulary)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TEXT_PER_FILE)
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = shared_encoder(name), None
        number = TaskContext.get().partitionId()
        place = f"{path}/{number:06d}-{uuid.uuid4().hex}"
        for batch in batches:
            writer = writer or SequenceWriter(place, length, batch.schema.field(0).with_name(key), max(encoder.greatest, end_id))
            for first in range(0, len(batch), _TOGETHER):
                part = batch.slice(first, _TOGETHER)
                writer.add(part.column(0), *encoder.encode_ended(part.column(1), end_id))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": pa.array([number], pa.int32()), "name": [place],
                                              "n_tokens": [writer.tokens], "n_documents": [writer.count]})

    ordered.mapInArrow(write, "file int, name string, n_tokens long, n_documents long").write.parquet(f"{path}/files")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    start = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start")
    (spark.read.parquet(f"{path}/files").select("file", "name", start, "n_tokens", "n_documents")
     .write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str, key: str = "doc_id", kind: str = "long") -> DataFrame:
    """Every document of the sequence files below ``path``: key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned
    32-bit numbers. ``kind`` is the type of the keys.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{path}/index").select("name", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = SequenceFile(name)
                for listed in file.documents():
                    spans = zip(*(listed.column(c).to_pylist() for c in ("start", "n_tokens")), strict=True)
                    ids = pa.array((file.tokens(*span).astype("<u4").tobytes() for span in spans), pa.binary())
                    starts = pa.array(listed.column("start").to_numpy() + before)
                    yield pa.RecordBatch.from_arrays([listed.column(0), starts, listed.column("n_tokens"), ids],
                                                     names=[key, "start", "n_tokens", "ids"])

    # Files are spread over tasks; their order does not matter, as each knows where it starts.
    files = index.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
    return files.mapInArrow(read, f"`{key}` {kind}, start long, n_tokens long, ids binary")
