"""Token counts by byte-pair merging, without building token identifiers.

The count of a word is its symbols minus the merges that apply to it. Merges are found with
a heap of adjacent pairs ordered by rank over a linked list of symbols, so a word of n bytes
takes O(n log n) however long it is. Words repeat, so counts are kept in a bounded table.

The rules of the vocabulary file (normaliser, split pattern, word end, special tokens) are
those of byte-pair vocabularies with word ends: canonical composition, lower case, white
space dropped, bytes shown as printable characters.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

#: Entries of each of a worker's two tables of counted words; a full table is started anew.
WORDS_KEPT = 500_000


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the code points
    from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairMerger:
    """Counts the tokens of texts by the merge ranks of one vocabulary file."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        word_end = model.get("end_of_word_suffix") or ""
        number = model["vocab"]
        #: Rank of each pair of symbols that merges, by both symbols' numbers, and what it merges into.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[number[left] << 32 | number[right]] = rank
            self.merged.append(number[left + right])
        shown = printable_bytes()
        self.inner = [number[c] for c in shown]
        self.last = [number[c + word_end] for c in shown]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.marks = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[str, int] = {}  # by word, punctuation included
        self.lengths: dict[str, int] = {}  # by piece of a word

    def merged_length(self, piece: str) -> int:
        """Symbols left of one piece after all merges."""
        data = piece.encode("utf-8")
        count = len(data)
        inner, rank_of = self.inner, self.ranks.get
        symbols = [inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        heap = []
        left = symbols[0]
        for i in range(1, count):
            pair = left << 32 | (left := symbols[i])
            rank = rank_of(pair)
            if rank is not None:
                heap.append((rank, i - 1, pair))
        if not heap:
            return count
        heapq.heapify(heap)
        after, before = [*range(1, count), -1], [*range(-1, count - 1)]
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or symbols[i] << 32 | symbols[j] != pair:
                continue  # one of the two has merged with another neighbour since
            symbols[i], symbols[j] = new, _ = self.merged[rank], -1
            count -= 1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                pair = new << 32 | symbols[k]
                if (rank := rank_of(pair)) is not None:
                    heapq.heappush(heap, (rank, i, pair))
            if (h := before[i]) >= 0:
                pair = symbols[h] << 32 | new
                if (rank := rank_of(pair)) is not None:
                    heapq.heappush(heap, (rank, h, pair))
        return count

    def _chunk(self, chunk: str) -> int:
        """Tokens of a run without white space, already in normal form."""
        total, lengths = 0, self.lengths
        for piece in self.pieces.findall(chunk):
            length = lengths.get(piece)
            if length is None:
                length = lengths[piece] = self.merged_length(piece)
            total += length
        return total

    def _plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        normal = text if text.isascii() else unicodedata.normalize("NFC", text)
        # A capital sigma is lowered alike wherever it stands; str.lower() looks at its neighbours.
        normal = normal.replace("Σ", "σ").lower()
        # str.split() also cuts at the information separators, which are symbols to the vocabulary.
        if any(c in normal for c in "\x1c\x1d\x1e\x1f"):
            return self._chunk(normal)
        words, known = normal.split(), self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        for table in (known, self.lengths):
            if len(table) > WORDS_KEPT:
                table.clear()
        for word in set(words).difference(known):
            known[word] = self._chunk(word)
        return sum(map(known.__getitem__, words))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and any(mark in text for mark in self.marks):
            return len(self.special.findall(text)) + sum(map(self._plain, self.special.split(text)))
        return self._plain(text)


@lru_cache(maxsize=2)
def _merger(name: str) -> PairMerger:
    return PairMerger(SparkFiles.get(name))


def share_file(spark, path: str) -> str:
    """Send a file to every executor; the name under which ``SparkFiles`` finds it there."""
    name = path.rstrip("/").rpartition("/")[2]
    if name not in {p.rpartition("/")[2] for p in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return name


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a byte-pair vocabulary file with merge ranks. Whole texts
    are counted. A NULL or empty text has no bytes and no tokens; repeated rows are counted
    one by one; an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share_file(spark, vocabulary)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = _merger(name)
        for texts in batches:
            yield pd.Series([merger.count(t) for t in texts], dtype="int64")

    content = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key).alias(key), F.octet_length(content).cast("long").alias("n_bytes"),
                        tokens(content).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
