"""Document fingerprints by winnowing.

Every run of ``RUN`` characters is hashed. Of each ``WINDOW`` neighbouring hashes the least is
kept, the rightmost of equal ones, with its position. Two texts that share a passage of at
least ``WINDOW + RUN - 1`` characters therefore share a kept hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

RUN = 16
WINDOW = 32
#: Documents that one task compares with their neighbours.
ROWS_PER_TASK = 20_000
#: Stands for a missing key, so that it comes after all others.
_NO_KEY = -(2 ** 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(text: str, run: int = RUN) -> np.ndarray:
    """A 32-bit hash of each run of characters; a shorter text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    run = min(run, len(codes))
    if not run:
        return np.zeros(0, dtype=np.uint32)
    # Runs of doubling lengths: a hash of 2n characters follows from two of n.
    hashes, length = (codes + np.uint64(1)) * _MIX, 1
    hashes ^= hashes >> np.uint64(32)
    while length < run:
        step = min(length, run - length)
        hashes = hashes[:-step] * _MIX + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        length += step
    return (hashes * _MIX >> np.uint64(32)).astype(np.uint32)


def winnow(hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes that winnowing keeps, in order of position."""
    window = min(window, len(hashes))
    if not window:
        return np.zeros(0, dtype=np.uint32), hashes
    # The least pair of hash and negated position is the least hash, rightmost if it repeats.
    last = np.uint64(0xFFFFFFFF)
    least = hashes.astype(np.uint64) << np.uint64(32) | (last - np.arange(len(hashes), dtype=np.uint64))
    length = 1
    while length < window:
        step = min(length, window - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    kept = np.unique(last - (least & last)).astype(np.uint32)
    return kept, hashes[kept]


def fingerprint(text: str) -> tuple[str, np.ndarray]:
    """The fingerprint as text and its different hashes.

    The text has 16 hexadecimal digits for each kept hash: its position, then the hash.
    """
    positions, hashes = winnow(run_hashes(text))
    return np.stack([positions, hashes], axis=1).astype(">u4").tobytes().hex(), np.unique(hashes)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two fingerprints; two empty ones are alike."""
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of documents and of edited copies, with how alike they are.

    The next document is the one with the next lower key; after the lowest comes the highest.
    A copy is edited by replacing the last half of its characters, rounded down, by as many
    from the start of the next document, or all if it has fewer. Returns the key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.

    A NULL text counts as empty and has an empty fingerprint; a text shorter than a run has one
    hash. A single document is its own next. Rows that repeat a key follow each other in order
    of their text, and so do rows with a NULL key, which come after the lowest key; an empty
    table gives an empty result. Other columns are ignored. Keys are whole numbers above -2^63.

    Documents are cut into ranges of keys. The first document of each range also goes to the
    end of the range before it, so each text is shuffled once and read in order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    n, top = rows.agg(F.count("*"), F.max("key")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_TASK)
    cuts = rows.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)] or [1.0], 100 * ranges)).first()[0]
    # Each range ends with a key of the table, the highest in it.
    ends = np.unique(np.array([*(cuts or []), top or 0], dtype=np.int64))

    @F.pandas_udf("array<struct<range:int,is_next:boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, keys.to_numpy())
        is_end = ends[own] == keys.to_numpy()
        return pd.Series([[(int(r), False), (int(r + 1) % len(ends), True)] if e else [(int(r), False)]
                          for r, e in zip(own, is_end, strict=True)])

    placed = (rows.withColumn("place", F.explode(places("key"))).select("key", "text", "place.*")
              .repartitionById(len(ends), "range").sortWithinPartitions("range", "is_next", F.desc("key"), "text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last document, which waits for the next one
        for batch in batches:
            found = []
            for k, content, part, is_next in zip(*(batch[c] for c in ("key", "text", "range", "is_next")), strict=True):
                if held and held[0] != part:
                    held = None
                if is_next and not held:
                    continue
                own = fingerprint(content)
                if held:
                    _, before, old, (shown, hashes) = held
                    half = len(old) // 2
                    edited = old[:len(old) - half] + content[:half]
                    edited_shown, edited_hashes = fingerprint(edited)
                    found.append((before, len(old), sha256(edited.encode("utf-8", "replace")).hexdigest(), shown,
                                  edited_shown, likeness(hashes, edited_hashes), likeness(hashes, own[1])))
                held = None if is_next else (part, k, content, own)
            yield pd.DataFrame(found, columns=["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next"])

    return placed.mapInPandas(compare, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double"
                              ).withColumn("key", F.nullif("key", F.lit(_NO_KEY))).withColumnRenamed("key", key)
