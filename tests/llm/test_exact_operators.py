"""Operators whose answers are exact: shards, token counts, packing, URL rules, text counts and fingerprints."""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.fingerprints import RUN, WINDOW, compare_with_edits, fingerprint, run_hashes, winnow
from ledgerlens.llm.packing import by_size, pack_documents, place
from ledgerlens.llm.sharding import assign_shards, write_shards
from ledgerlens.llm.text_counts import COUNTS, describe
from ledgerlens.llm.token_counts import PairMerger, count_tokens
from ledgerlens.llm.url_rules import judge_urls, rule_table
from ledgerlens.llm.word_ids import WordEncoder


def test_shards_are_even_and_mixed(spark):
    rows = [(i, "x" * (i % 7), "big" if i % 3 else f"s{i % 30}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = assign_shards(docs, shards=8).collect()
    assert sorted(r.key for r in got) == list(range(3000))
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
        assert r["size"] == r.key % 7 + 1 and r.crc == crc32(b"x" * (r.key % 7))
    assert all(sorted(s) == list(range(375)) for s in slots.values())
    assert all(max(c[k] for k in range(8)) - min(c[k] for k in range(8)) <= 2 for c in sources.values())


def test_shards_of_odd_rows(odd_docs, no_docs, scratch, spark):
    assigned = assign_shards(odd_docs, shards=3)
    counts = Counter(r.shard for r in assigned.collect())
    assert sum(counts.values()) == 10 and max(counts.values()) - min(counts.values()) <= 1
    assert assign_shards(no_docs).count() == 0
    once = odd_docs.dropDuplicates(["doc_id"])
    write_shards(once, assign_shards(once, shards=3), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 9


@pytest.fixture(scope="module")
def coders(vocabulary):
    return PairMerger(vocabulary), WordEncoder(vocabulary), Tokenizer.from_file(vocabulary)


_PARTS = st.sampled_from(["the", " and", "'s", "'LL", "  ", "\n", "<|endoftext|>", "<|", "\x1c", "\u0301", "é", "É", "Σ", "ΟΣ ",
                          "ß", "J\u030c", "\u00a0", "\u2028", "中文", "123", "!!", ".", "x", "thing, ", "\U0001f600"])


#: Libraries follow different Unicode versions, so unassigned code points are left out.
_ASSIGNED = st.characters(exclude_categories=["Cs", "Cn"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(_PARTS, st.text(_ASSIGNED, max_size=6)), max_size=12))
def test_tokens_equal_the_library(coders, parts):
    merger, encoder, library = coders
    text = "".join(parts).encode("utf-8", "replace").decode()
    expected = library.encode(text, add_special_tokens=False).ids
    assert merger.count(text) == len(expected)
    assert encoder.encode(pa.array([text, None, f"{text} a", text])).to_pylist()[::3] == [expected, expected]


def test_token_counts_of_odd_rows(odd_docs, no_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = count_tokens(odd_docs, vocabulary).collect()
    assert len(got) == 10
    for r in got:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)
    assert count_tokens(no_docs, vocabulary).count() == 0


@given(st.lists(st.integers(1, 300), max_size=60))
def test_packing_places_each_token_once(lengths):
    pieces, sequences = place(lengths, 64, 1 / 64)
    covered, filled = defaultdict(list), defaultdict(list)
    for document, start, n, sequence, offset in pieces:
        covered[document].append((start, n))
        filled[sequence].append((offset, n))
    assert sequences == len(filled) == sum(n // 64 for n in lengths) + -(-sum(n % 64 for n in lengths) // 64)
    for spans in (*covered.values(), *filled.values()):
        end = 0
        for start, n in sorted(spans):
            assert start == end and n > 0
            end += n
    assert [sum(n for _, n in covered[d]) for d in range(len(lengths))] == lengths
    assert all(sum(n for _, n in spans) <= 64 for spans in filled.values())


def test_packed_ids_give_the_texts_back(odd_docs, no_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    once = odd_docs.dropDuplicates(["doc_id"])
    ids = defaultdict(dict)
    for r in pack_documents(once, vocabulary).collect():
        assert r.length == len(r.ids) // 4
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for r in once.collect():
        whole = [i for _, part in sorted(ids[r.doc_id].items()) for i in part]
        assert whole == [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_url_rules(spark):
    rules = rule_table(spark, [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")])
    cases = {  # made-up addresses
        "https://www.Example.ORG/es/5?x=1": ("www.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://badexample.org/en/17": ("badexample.org", "/en/17", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"), "http://org?q=/es/": ("org", "", None, "allow"),
        "no address": ("", "", None, "allow"), "a://b.org/://c.net/": ("b.org", "/://c.net/", "org/", "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate([*cases.values(), cases[None]]))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def _plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


@given(st.text(alphabet="ab \n\x0b\u00a0\x1c#é|", max_size=120))
def test_text_counts_match_a_plain_reading(text):
    assert describe(text)[:5] == _plain_counts(text)
    assert COUNTS[:5] == ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@given(st.text(alphabet="abc", max_size=150))
def test_winnowing_keeps_the_rightmost_least_hash(text):
    hashes = run_hashes(text)
    window = min(WINDOW, len(hashes))
    expected = {max(range(i, i + window), key=lambda p: (-int(hashes[p]), p)) for i in range(len(hashes) - window + 1)} if window else set()
    assert winnow(hashes)[0].tolist() == sorted(expected)


def test_shared_passages_share_a_hash():
    passage = "a passage that both of these made-up texts hold, word for word"[: WINDOW + RUN - 1]
    first, second = fingerprint("Before it: " + passage + " and after it.")[1], fingerprint(passage + "!" * 50)[1]
    assert set(first.tolist()) & set(second.tolist())


def test_edited_copies_follow_the_next_lower_key(spark, odd_docs, no_docs):
    rows = [(k * 3, "".join(chr(97 + (k * j) % 26) for j in range(40 + k % 90))) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    texts, order = dict(rows), sorted(dict(rows), reverse=True)
    assert sorted(got) == sorted(texts)
    for k, following in zip(order, [*order[1:], order[0]]):
        half = len(texts[k]) // 2
        edited = texts[k][:len(texts[k]) - half] + texts[following][:half]
        assert got[k].edited_sha256 == sha256(edited.encode()).hexdigest() and got[k].n_chars == len(texts[k])
        assert got[k].fingerprint == fingerprint(texts[k])[0] and got[k].edited_fingerprint == fingerprint(edited)[0]
    assert compare_with_edits(odd_docs).count() == 10
    assert compare_with_edits(docs.limit(1)).first().near_next == 1.0
    assert compare_with_edits(no_docs).count() == 0


def test_fingerprints_of_documents_without_a_key(spark):
    texts = {None: "a text whose key is missing " * 3, 7: "the highest key of all " * 4, 2: "the lowest key that is known " * 5}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    for k, after in ((7, 2), (2, None), (None, 7)):  # a missing key comes last
        half = len(texts[k]) // 2
        edited = texts[k][:len(texts[k]) - half] + texts[after][:half]
        assert got[k].edited_sha256 == sha256(edited.encode()).hexdigest()


def test_texts_are_encoded_in_portions_of_bounded_size():
    texts = ["é" * 300, None, "", "a" * 500, "b" * 5_000, "c", None, *["d" * 90] * 40]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    parts = [part.column(1).to_pylist() for part in by_size(batch, limit=1_000)]
    assert sum(parts, []) == texts
    assert all(sum(len((text or "").encode()) for text in part[:-1]) <= 1_000 for part in parts)
    assert not list(by_size(batch.slice(0, 0)))


def test_known_words_take_no_python_call_each(vocabulary):
    encoder = WordEncoder(vocabulary)
    texts = pa.array([" ".join(f"word{i}, and" for i in range(first, 20_000, 4)) for first in range(4)])
    expected = encoder.encode(texts)
    calls = []
    sys.setprofile(lambda frame, event, _: calls.append(frame.f_code.co_name) if event == "call" else None)
    try:
        again = encoder.encode(texts)
    finally:
        sys.setprofile(None)
    assert again == expected and len(calls) < 1_000
