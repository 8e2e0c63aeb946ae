"""Fixed-length training sequences with balanced attention cost and next to no padding.

A document of n tokens costs n plus a share of n squared, for attention. Documents longer
than a sequence first fill whole sequences. What is left is packed group by group, in
descending length: each piece goes to the sequence of lowest cost that still has room. The
group has as few sequences as its tokens need, so pieces that fit nowhere whole are cut
over the remaining room, and a group pads less than one sequence in all.

Each task packs the documents that it reads: nothing is shuffled, and a task holds one
group of bounded size at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

from .token_counts import share_file
from .word_ids import shared_encoder

#: Tokens that are packed together, which bounds a task's memory and the share of padding.
GROUP_TOKENS = 1_000_000
#: Bytes of text that are encoded together, unless one text is longer, which bounds the memory that encoding takes.
TEXT_BYTES = 1_500_000


def by_size(batch: pa.RecordBatch, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts that begin within ``limit`` bytes of text (second column)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    part = (sizes.cumsum() - sizes) // limit
    cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(batch)]
    for first, end in zip(cuts, cuts[1:]):
        if first < end:
            yield batch.slice(first, end - first)


def place(lengths: list[int], capacity: int, attention: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pack documents of the given lengths into as few sequences as their tokens need.

    Returns pieces ``(document, start, length, sequence, offset)`` and the number of
    sequences. A document costs its length plus ``attention`` times its square.
    """
    pieces, used = [], 0
    rest = []
    for document, n in enumerate(lengths):
        whole = n // capacity
        pieces += [(document, k * capacity, capacity, used + k, 0) for k in range(whole)]
        used += whole
        if n % capacity:
            rest.append((n % capacity, document, whole * capacity))
    count = -(-sum(n for n, _, _ in rest) // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)

    def put(sequence: int, document: int, start: int, n: int) -> None:
        pieces.append((document, start, n, used + sequence, capacity - int(room[sequence])))
        room[sequence] -= n
        cost[sequence] += n + attention * n * n

    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    for n, document, start in rest:
        fitting = np.where(room >= n, cost, np.inf)
        best = int(fitting.argmin())
        if fitting[best] < np.inf:
            put(best, document, start, n)
            continue
        while n:  # no sequence has room for the whole piece
            best = int(np.where(room > 0, cost, np.inf).argmin())
            part = min(n, int(room[best]))
            put(best, document, start, part)
            start, n = start + part, n - part
    return pieces, used + count


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
                   attention: float = 1 / 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, with its token ids.

    Columns: the key, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Each
    document ends with ``end_id``. A NULL or empty text is a document of that id alone;
    repeated rows, rows that share a key and rows with a NULL key are packed one by one; very
    long texts are cut over many sequences; an empty table gives an empty result. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share_file(spark, vocabulary)
    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(name)
        first_id = TaskContext.get().partitionId() << 33  # ids of different tasks never meet
        keys, encoded, counts = [], [], []

        def packed() -> pa.RecordBatch:
            nonlocal first_id
            lengths = np.concatenate(counts)
            data, begins = np.concatenate(encoded).tobytes(), np.concatenate([[0], lengths.cumsum()])
            pieces, sequences = place(lengths.tolist(), capacity, attention)
            document, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            at = (begins[document] + start) * 4
            out = {key: pa.concat_arrays(keys).take(pa.array(document)), "start": start, "length": length,
                   "ids": pa.array(map(data.__getitem__, map(slice, at, at + length * 4)), pa.binary()),
                   "doc_tokens": lengths[document], "sequence_id": sequence + first_id, "offset": offset}
            first_id += sequences
            return pa.RecordBatch.from_pydict(out)

        for batch in batches:
            for part in by_size(batch):
                ids, lengths = encoder.encode_ended(part.column(1), end_id)
                keys.append(part.column(0))
                encoded.append(ids)
                counts.append(lengths)
                if sum(map(len, encoded)) >= GROUP_TOKENS:
                    yield packed()
                    keys, encoded, counts = [], [], []
        if keys:
            yield packed()

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")
