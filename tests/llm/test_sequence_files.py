"""Sequence files: what is written comes back, at every place of a file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import sequence_files
from ledgerlens.llm.sequence_files import SequenceFile, SequenceWriter, read_documents, write_sequences


def test_documents_come_back(spark, odd_docs, no_docs, vocabulary, scratch):
    library = Tokenizer.from_file(vocabulary)
    docs = odd_docs.selectExpr("doc_id", "text", "key").unionAll(
        spark.createDataFrame([(None, "no key", "k"), (2**60 + 1, "a large key", "k")], "doc_id long, text string, key string"))
    index = write_sequences(docs, f"{scratch}/all", vocabulary, length=16).orderBy("file").collect()
    got = sorted(read_documents(spark, f"{scratch}/all").collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for r, row in zip(got, rows, strict=True):
        expected = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens) == (row.doc_id, start, len(expected))
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        start += len(expected)
    assert sum(r.n_tokens for r in index) == start and sum(r.n_documents for r in index) == len(rows)

    stream = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])
    for r in index:
        file = SequenceFile(r.name)
        for k in range(-(-r.n_tokens // 16)):
            ids, mask = file.sequence(k)
            held = stream[r.start + 16 * k : min(r.start + 16 * k + 16, r.start + r.n_tokens)]
            assert len(ids) == 16 and mask.to_pylist() == [True] * len(held) + [False] * (16 - len(held))
            assert ids[: len(held)].tolist() == held.tolist() and not ids.flags.owndata

    write_sequences(no_docs, f"{scratch}/none", vocabulary)
    assert read_documents(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("most", [36, 1 << 16])
def test_runs_across_batches(scratch, monkeypatch, most):
    monkeypatch.setattr(sequence_files, "BATCH_SEQUENCES", 2)
    writer = SequenceWriter(f"{scratch}/file", 4, pa.field("doc_id", pa.int64()), most)
    ids = np.arange(37, dtype=np.uint32) + most - 36
    for first, last, counts in ((0, 5, [2, 3]), (5, 30, [25]), (30, 37, [7])):
        writer.add(pa.array(range(len(counts))), ids[first:last], np.array(counts))
    writer.close()
    file = SequenceFile(f"{scratch}/file")
    assert file.batches.num_record_batches == 5
    for start in range(37):
        for end in range(start, 38):
            assert file.tokens(start, end - start).tolist() == ids[start:end].tolist()
