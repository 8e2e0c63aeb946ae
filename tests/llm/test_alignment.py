"""Token alignment against a plain version that encodes whole texts and compares every pair of ends."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm.alignment import align_tokens, support_links

#: Made-up texts with white space of every kind, special strings and characters that pieces spell otherwise.
TEXTS = ["a\n  b \t c   d  ", "x", "\x1c !\x1c b", "  lead", "a▁b c", "<s> </s> <unk> x<0x41>", "日本 語　x", "\n", " ",
         "<|endoftext|> hi<|endoftext|>", "\U0001f642 á ﬁ", "\x00 a", "\r\n x;\r\n y", "it's  it'll  go", "the the the cat",
         "the cat sat. " * 400]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plainly(texts, files):
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    shown = {ord(c): b for b, c in enumerate(map(chr, range(256)))}
    others = iter(range(256, 512))
    code = {chr(b) if 33 <= b < 127 or 161 <= b < 173 or b > 173 else chr(next(others)): shown[b] for b in range(256)}
    docs = []
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False) if text else None
        ids_a, ids_b = (a.ids, right.encode(text)) if a else ([], [])
        bytes_a = [bytes(code[c] for c in token) for token in (a.tokens if a else [])]
        bytes_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                   else right.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            docs.append((0, 0, [], ""))
            continue
        ends_a = {end: k for k, end in enumerate(accumulate(map(len, bytes_a)))}
        ends_b = {end: k for k, end in enumerate(accumulate(map(len, bytes_b)))}
        links, groups, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            p, q = ends_a[end] + 1, ends_b[end] + 1
            links.append((ids_a[p - 1], ids_b[q - 1]))
            groups.append(",".join(map(str, ids_a[i:p])) + "|" + ",".join(map(str, ids_b[j:q])))
            i, j = p, q
        docs.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    count = Counter(link for d in docs for link in d[2])
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(links), groups, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
            for n_a, n_b, links, groups in docs]


def answers(docs, files):
    rows = support_links(align_tokens(docs, *files)).collect()
    return sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows)


def test_alignment_equals_whole_texts(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    assert answers(docs, files) == [(i, *row) for i, row in enumerate(plainly(TEXTS, files))]


def test_alignment_of_odd_rows(odd_docs, no_docs, files):
    rows = sorted((r.doc_id, r.text or "") for r in odd_docs.select("doc_id", "text").collect())
    assert answers(odd_docs, files) == [(i, *row) for (i, _), row in zip(rows, plainly([t for _, t in rows], files), strict=True)]
    assert answers(no_docs, files) == []
