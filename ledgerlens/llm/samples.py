"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_rows(rows: DataFrame, key: str, most: int, seed: int = 3) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a seeded hash of their key.

    A filter on the hash gives the same rows on every run and needs no sort or shuffle.
    """
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_STEPS)) < int(share * _STEPS))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """The documents of a bounded sample of label rows, with the labels' columns.

    A key that is labelled twice counts once. The sample is small by construction, so it is
    sent to the documents rather than shuffling them.
    """
    chosen = sample_rows(labels, key, most).dropDuplicates([key])
    return docs.join(F.broadcast(chosen), key)
