"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, repeated rows, extra columns with clashing names."""
    rows = [
        (1, None, "en", "a", None), (2, "", "en", "a", 0), (3, "   \n\t ", None, None, 6),
        (4, "One single line of plain words for the test of odd rows.", "en", "a", 56),
        (4, "One single line of plain words for the test of odd rows.", "en", "a", 56),
        (5, "word " * 30_000, "en", "b", 150_000), (6, "É um texto\x1ccom separador <|endoftext|> e ñ.", "es", "b", 45),
        (7, "12345 67890 !!! ???", "de", "c", 19), (8, "Zwei kurze Zeilen.\nZwei kurze Zeilen.", "de", "c", 37),
        (9, "日本語のテキスト と 少し", None, "c", 12),
    ]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    extra = "score double, rank int, shard string, position long, content string, key string, range int, tokens int"
    return spark.createDataFrame([(*r, 0.5, 1, "x", 7, "c", "k", 3, 9) for r in rows], f"{names}, {extra}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
