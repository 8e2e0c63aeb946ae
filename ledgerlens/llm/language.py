"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector over hashed byte n-grams of its lower-case letters.
Each language has several centroids, found by clustering its labelled texts, so that
different kinds of text don't blur into one average. The centroid of greatest cosine names
the language; a text too far from all of them is rejected. Long texts come nearer to their
centroid than short ones, so how far is too far depends on the length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

UNKNOWN = "und"
#: Buckets of hashed n-grams.
BUCKETS = 1 << 13
_ROWS = 256
#: Labelled texts of similar length from which one least cosine is set.
BAND_TEXTS = 100
#: ASCII bytes other than letters become spaces; bytes of other characters stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Dampened counts of the text's hashed 2- and 3-byte runs by bucket, words being apart by one space."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, dtype=np.float32)
    pairs = data[:-1] << np.uint32(8) | data[1:]
    runs = np.concatenate([pairs, (pairs[:-1] << np.uint32(8) | data[2:]) + np.uint32(1 << 24)])
    hashed = (runs * np.uint32(2654435761)) >> np.uint32(19)
    return np.log1p(np.bincount(hashed, minlength=BUCKETS)).astype(np.float32)


def _normalised(rows: np.ndarray) -> np.ndarray:
    """The rows, scaled in place to length one."""
    rows /= np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)
    return rows


class Centroids(NamedTuple):
    """Languages with the centroids of all of them, and the cosine that texts from each length up must exceed."""

    languages: list[str]
    weights: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    least: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each text, the cosine with it, and whether that is too little."""
        counts = np.stack([ngram_counts(t) for t in texts])
        band = np.searchsorted(self.lengths, np.count_nonzero(counts, axis=1), side="right") - 1
        cosines = _normalised(counts * self.weights) @ self.vectors.T
        best = cosines.argmax(axis=1)
        found = cosines[np.arange(len(texts)), best]
        return best, found, found <= self.least[band]


def cluster_directions(rows: np.ndarray, most: int, rounds: int = 10) -> np.ndarray:
    """At most ``most`` unit centroids of rows by cosine; starts are spread by taking the farthest row each time."""
    centres = _normalised(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(most, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                            for k in range(len(centres))])
        centres = _normalised(centres)
    return centres


class _Sample:
    """The n-gram counts of learning texts, kept sparse; a matrix is made for one language at a time."""

    def __init__(self, counts: pa.Table):
        self.languages = counts["language"].to_numpy()
        buckets, values = (counts[c].combine_chunks() for c in ("buckets", "counts"))
        self.offsets = buckets.offsets.to_numpy()
        self.buckets, self.values = buckets.values.to_numpy(), values.values.to_numpy()
        self.sizes = np.diff(self.offsets)
        held = np.bincount(self.buckets, minlength=BUCKETS)
        self.weights = np.log((1 + len(counts)) / (1 + held)).astype(np.float32) + np.float32(0.1)

    def rows(self, chosen: np.ndarray) -> np.ndarray:
        """Weighted vectors of length one of the chosen texts."""
        dense = np.zeros((len(chosen), BUCKETS), dtype=np.float32)
        for row, text in zip(dense, chosen, strict=True):
            part = slice(self.offsets[text], self.offsets[text + 1])
            row[self.buckets[part]] = self.values[part]
        dense *= self.weights
        return _normalised(dense)

    def by_language(self, chosen: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        for language in np.unique(self.languages[chosen]):
            yield str(language), chosen[self.languages[chosen] == language]

    def centroids(self, chosen: np.ndarray, clusters: int) -> tuple[list[str], np.ndarray]:
        names, vectors = [], [np.zeros((0, BUCKETS), np.float32)]
        for language, texts in self.by_language(chosen):
            vectors.append(cluster_directions(self.rows(texts), clusters))
            names += [language] * len(vectors[-1])
        return names, np.vstack(vectors).astype(np.float32)


def fit_centroids(counts: pa.Table, clusters: int = 4, tolerance: float = 0.8) -> Centroids:
    """Fit centroids, and the least cosines by length, a text's length being its number of different n-grams.

    ``counts`` has each text's ``language``, the ``buckets`` of its n-grams and their dampened
    ``counts``. A text is accepted above ``tolerance`` times the cosine that 99 % of the texts of
    similar length reach with centroids of other texts: those that a text has shaped are too near to it.
    """
    if not len(counts):
        nothing = np.zeros(1, np.float32)
        return Centroids([], np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), nothing, nothing)
    sample = _Sample(counts)
    every = np.arange(len(counts))
    half = np.zeros(len(counts), dtype=bool)
    for _, texts in sample.by_language(every):
        half[texts[1::2]] = True
    reached = np.zeros(len(counts))
    for shaping in (half, ~half):
        _, others = sample.centroids(every[shaping], clusters)
        for _, texts in sample.by_language(every[~shaping]):
            reached[texts] = (sample.rows(texts) @ others.T).max(axis=1, initial=0)
    bands = np.array_split(np.argsort(sample.sizes, kind="stable"), max(len(counts) // BAND_TEXTS, 1))
    lengths = np.array([0, *(sample.sizes[band[0]] for band in bands[1:])])
    least = np.array([tolerance * np.quantile(reached[band], 0.01) for band in bands])
    names, vectors = sample.centroids(every, clusters)
    return Centroids(names, sample.weights, vectors, lengths, least)


def learn_languages(docs: DataFrame, learn: Column | None = None, sample: int = 1_000, key: str = "doc_id",
                    text: str = "text", language: str = "lang", seed: int = 11) -> Callable[[Column], Column]:
    """A function of a text column that gives ``lang_pred``, ``score`` and ``rejected``.

    Centroids are learned from at most about ``sample`` documents of each language, of those
    that meet ``learn`` and have a language and a text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where(F.col(language).isNotNull())
    known = known if learn is None else known.where(learn)
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(steps))
    chosen = F.lit(False)
    for name, count in known.groupBy(language).count().collect():  # one row per language
        chosen |= (F.col(language) == name) & (drawn < int(min(1.0, sample / count) * steps))
    taught = known.where(chosen).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(language).alias("language"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(t) for t in batch["text"]]
            buckets = [np.flatnonzero(c) for c in counts]
            yield pd.DataFrame({"language": batch["language"], "digest": [crc32(t.encode()) for t in batch["text"]],
                                "buckets": buckets, "counts": [c[b] for c, b in zip(counts, buckets, strict=True)]})

    # Sorted, so that the result doesn't depend on how the table is cut into files.
    counts = (taught.where(F.col("text") != "")
              .mapInPandas(extract, "language string, digest long, buckets array<int>, counts array<float>").toArrow())
    shared = spark.sparkContext.broadcast(fit_centroids(counts.sort_by([("language", "ascending"), ("digest", "ascending")])))
    del counts

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            found = []
            for start in range(0, len(texts), _ROWS):
                part = [t or "" for t in texts.iloc[start : start + _ROWS]]
                if not model.languages:
                    found += [(UNKNOWN, 0.0, not any(map(str.isalpha, t))) for t in part]
                    continue
                for t, k, cosine, far in zip(part, *model.nearest(part), strict=True):
                    lettered = any(map(str.isalpha, t))
                    found.append((model.languages[k], min(max(float(cosine), 0.0), 1.0), bool(far))
                                 if lettered else (UNKNOWN, 0.0, True))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return predicted


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: its key, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    ``lang_pred`` names the nearest language even for a rejected text. A text that is NULL or
    has no letter is ``und``, scores 0 and is rejected. With nothing to learn from, every other text
    is ``und`` too, but not rejected. Repeated rows get equal answers; an empty table gives an empty result.
    Options are those of ``learn_languages``; other columns are ignored.
    """
    predicted = learn_languages(docs, key=key, text=text, **options)
    return docs.select(F.col(key).alias(key), predicted(F.col(text)).alias("found")).select(key, "found.*")
