"""Counts that describe the structure of a text: words, symbols, lines and repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8
_MIX = np.int64(0x5851F42D4C957F2D)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_capital_words", "n_exclamations"]


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of eight that occur twice or more in the text, the first one included."""
    count = len(words) - _WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    runs = hashes[:count].copy()
    for k in range(1, _WINDOW):
        runs *= _MIX
        runs ^= runs >> 32
        runs += hashes[k : k + count]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    if len(times) == count:
        return 0
    repeated = (times > 1)[which].astype(np.int64)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:count] += repeated
    edges[_WINDOW:] -= repeated
    return int((edges[:-1].cumsum() > 0).sum())


def describe(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; words are runs of anything but ASCII white space."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            sum(map(bytes.isupper, words)), text.count("!"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents' other columns and the counts of their whole texts; a NULL text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([describe(t) for t in texts], columns=COUNTS, dtype="int64")

    others = [c for c in docs.columns if c != text and c not in COUNTS]
    return (docs.select(*others, counted(F.coalesce(F.col(text), F.lit(""))).alias("_counts"))
            .select(*others, "_counts.*"))
