"""Quality classifier: a factorisation machine over words, text structure and metadata.

A document's features are its hashed words, weighted and scaled to length one, and one
indicator for each structure figure and for its recorded length. The machine adds a weight
per feature and, for each pair of features, the product of their factor vectors; the pairs'
sum follows in linear time from the square of the sum minus the sum of squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

from .samples import labelled_documents
from .text_counts import COUNTS, describe

#: Buckets of hashed words, and bins of each structure figure.
WORD_BUCKETS = 1 << 16
_BINS = 16
#: Pairs of counts whose ratio is a structure figure.
_RATIOS = [("n_symbols", "n_words"), ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"), ("word_chars", "n_words"),
           ("n_distinct_words", "n_words"), ("n_capital_words", "n_words"), ("n_exclamations", "n_words"),
           ("n_words", "n_lines")]
_PAIRS = np.array([(COUNTS.index(a), COUNTS.index(b)) for a, b in _RATIOS])
_FIGURES = len(_RATIOS) + 1
FEATURES = WORD_BUCKETS + _FIGURES * _BINS


def features(text: str, recorded_length: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document; a missing recorded length is NaN and counts as 0."""
    words = text.encode("utf-8", "replace").lower().split()
    hashed = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words)) % WORD_BUCKETS
    buckets, times = np.unique(hashed, return_counts=True)
    values = 1 + np.log(times)
    values /= max(np.sqrt((values * values).sum()), 1e-9)
    counts = np.array(describe(text), dtype=float)
    ratios = counts[_PAIRS[:, 0]] / np.maximum(counts[_PAIRS[:, 1]], 1)
    figures = np.append(ratios, np.log2(np.nan_to_num(max(recorded_length, 0.0)) + 1))
    # Ratios from 1/128 to 256 in half octaves of eight; the recorded length by octaves.
    bins = np.where(figures > 0, np.log2(np.maximum(figures, 1e-9)) + 8, 0)
    bins[-1] = figures[-1]
    places = WORD_BUCKETS + np.arange(_FIGURES) * _BINS + np.clip(bins, 0, _BINS - 1).astype(np.int64)
    return np.concatenate([buckets.astype(np.int64), places]), np.concatenate([values, np.ones(_FIGURES)])


class Machine(NamedTuple):
    """A bias, a weight per feature and a factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """The probability that the label is 1."""
        scaled = self.factors[numbers] * values[:, None]
        pairs = 0.5 * ((scaled.sum(axis=0) ** 2).sum() - (scaled * scaled).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[numbers] @ values + pairs, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 6, epochs: int = 8,
          rate: float = 0.05, shrink: float = 1e-5, batch: int = 128, seed: int = 7) -> Machine:
    """Fit a machine by adaptive gradient steps on the log loss; without rows it gives one half."""
    if not rows:
        return Machine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, rank), np.float32))
    random = np.random.default_rng(seed)
    weights, factors = np.zeros(FEATURES), random.normal(0, 0.01, (FEATURES, rank))
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    seen_w, seen_f = np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            numbers = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            lengths = np.array([len(rows[i][0]) for i in chosen])
            firsts = np.concatenate([[0], lengths.cumsum()[:-1]])
            scaled = factors[numbers] * values[:, None]
            sums = np.add.reduceat(scaled, firsts, axis=0)
            linear = np.add.reduceat(weights[numbers] * values, firsts)
            pairs = 0.5 * ((sums * sums).sum(axis=1) - np.add.reduceat((scaled * scaled).sum(axis=1), firsts))
            error = 1 / (1 + np.exp(-np.clip(bias + linear + pairs, -30, 30))) - labels[chosen]
            pull = np.repeat(error, lengths) * values
            used, place = np.unique(numbers, return_inverse=True)
            step_w = np.bincount(place, pull) + shrink * weights[used]
            slope = pull[:, None] * (np.repeat(sums, lengths, axis=0) - scaled)
            step_f = np.stack([np.bincount(place, slope[:, k]) for k in range(rank)], axis=1) + shrink * factors[used]
            seen_w[used] += step_w**2
            seen_f[used] += step_f**2
            weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            factors[used] -= rate * step_f / np.sqrt(seen_f[used])
            bias -= rate * float(error.mean())
    return Machine(bias, weights.astype(np.float32), factors.astype(np.float32))


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, label: str = "quality",
                  sample: int = 8_000, key: str = "doc_id", text: str = "text",
                  length: str = "n_chars") -> Callable[[Column, Column], Column]:
    """A function of text and recorded length that gives the probability of label 1.

    The machine learns from at most about ``sample`` labelled documents, of those whose keys
    meet ``learn``; keys and labels are never features. Without labels it gives one half.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(key, F.col(text).alias("text"), F.col(length).cast("double").alias("recorded"))
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    taught = labelled_documents(rows, known if learn is None else known.where(learn), sample, key)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [features(t or "", r) for t, r in zip(batch["text"], batch["recorded"].astype(float), strict=True)]
            yield pd.DataFrame({"key": batch[key].astype(str), "label": batch["label"], "numbers": [p[0] for p in pairs],
                                "values": [p[1] for p in pairs]})

    # Sorted, so that the result doesn't depend on how the table is cut into files.
    fitted = (taught.mapInPandas(extract, "key string, label int, numbers array<int>, values array<float>")
              .toPandas().sort_values("key"))
    machine = train(list(zip(fitted["numbers"], fitted["values"], strict=True)), fitted["label"].to_numpy(dtype=float))
    del fitted
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = shared.value
        for texts, lengths in batches:
            yield pd.Series([model.score(*features(t or "", r)) for t, r in zip(texts, lengths.astype(float), strict=True)],
                            dtype="float64")

    return scored


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, key: str = "doc_id", text: str = "text",
                  length: str = "n_chars", **options) -> DataFrame:
    """One row per document: its key, ``score`` (probability of label 1) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` up. A NULL or empty text is scored by its structure
    alone; a NULL recorded length counts as 0; rows with a NULL label teach nothing. Repeated
    rows get equal scores; an empty table gives an empty result. Options are those of
    ``learn_quality``; other columns are ignored.
    """
    scored = learn_quality(docs, labels, key=key, text=text, length=length, **options)
    return (docs.select(F.col(key).alias(key), scored(F.col(text), F.col(length).cast("double")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
