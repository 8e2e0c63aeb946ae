"""Near copies: a self-join of documents on the Jaccard similarity of their word n-grams.

1. Every document gets a MinHash signature, cut into bands. The number of bands and of rows
   in each follows from the similarity and the recall wanted at it.
2. Documents with the same normalised words form one class and go on as one row.
3. A shuffle on band hashes finds classes that share a band. Each bucket yields links to its
   least member only, never all its pairs; connected, they give the candidate groups.
4. Each candidate group is verified on full n-gram sets. A large group is cut into blocks and
   each pair of blocks is one unit of work, so no task holds more than two blocks. Counts of
   links and a spanning star leave the task, not the pairs.

Words are lower-case runs of anything but ASCII punctuation, white space and control
characters.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.session import ship_package, work_dir

from .components import connected_components

#: Members of a candidate group that are compared as one block, and n-grams that a block holds about.
BLOCK_ROWS = 1_000
BLOCK_GRAMS = 2_000_000
_BREAKS = bytes(32 if b < 33 or b == 127 or chr(b) in string.punctuation else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 8192


def choose_bands(similarity: float, recall: float, hashes: int = 256) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with this probability.

    Of all splits of the hashes that do, the one with most rows lets the fewest less similar
    pairs through.
    """
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach a recall of {recall}")


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each normalised word, in order."""
    words = text.lower().encode("utf-8", "replace").translate(_BREAKS).split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def content_of(words: np.ndarray) -> int | None:
    """A hash that texts with the same words share; None without words."""
    return int(np.uint64(xxh3_64_intdigest(words.tobytes())).view(np.int64)) if len(words) else None


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words, repeats included; a shorter text is one run."""
    n = min(n, len(words))
    if not n:
        return words
    runs = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        runs *= _MIX
        runs += words[k : len(words) - n + 1 + k]
    runs ^= runs >> np.uint64(31)
    runs *= _MIX
    return runs ^ (runs >> np.uint64(29))


class Signer:
    """Band hashes of MinHash signatures."""

    def __init__(self, bands: int, rows: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.weights = random.integers(0, 1 << 62, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shape = bands, rows

    def bands(self, runs: np.ndarray) -> np.ndarray:
        values = (runs >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, dtype=np.uint32)
        for start in range(0, len(values), _CHUNK):
            np.minimum(least, np.multiply.outer(self.factors, values[start : start + _CHUNK]).min(axis=1), out=least)
        mixed = (least.reshape(self.shape).astype(np.uint64) * self.weights).sum(axis=1, dtype=np.uint64)
        mixed ^= mixed >> np.uint64(32)
        return (mixed * _MIX).view(np.int64)


def compare(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and least linked member of each n-gram set, among all or between two sides.

    ``side`` is 0 throughout to compare all with all; with zeros and ones, only pairs from
    different sides are compared. A link to a class counts once for each of its copies.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    member = np.repeat(np.arange(m), sizes.astype(np.int64))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # an n-gram of one set only adds to no intersection
    number = np.cumsum(shared) - 1
    held = shared[column]
    member, column = member[held], number[column[held]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    common = np.zeros((m, m), dtype=np.float32)
    for start in range(0, int(shared.sum()), _CHUNK):
        low, high = np.searchsorted(column, (start, start + _CHUNK))
        present = np.zeros((m, int(column[high - 1]) - start + 1), dtype=np.float32)
        present[member[low:high], column[low:high] - start] = 1
        common += present @ present.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    if side.any():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    least = np.arange(m)
    while True:
        near = np.minimum(least, np.where(linked, least[None, :], m).min(axis=1))
        near = near[near]
        if (near == least).all():
            return linked @ copies, least
        least = near


def ngram_join(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.995,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose n-gram sets have at least this Jaccard
    similarity; ``class_id`` is the least key among all documents that links connect. A text
    of fewer than n words is a single n-gram. A NULL text or one without words has no links
    and a class of its own. Repeated rows are copies of each other; an empty table gives an
    empty result. Other columns are ignored. Keys are whole numbers.

    Texts are told apart by 64-bit hashes of their words: among a billion different texts, two
    are taken for copies with a chance of 3 %.
    """
    spark = docs.sparkSession
    work_dir(spark)
    ship_package(spark)
    bands, rows = choose_bands(similarity, recall)
    source = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def sign(batches):
        signer = Signer(bands, rows)
        for batch in batches:
            if batch.empty:
                continue
            out = []
            for k, content in zip(batch["key"], batch["text"], strict=True):
                words = word_hashes(content)
                runs = ngram_hashes(words, n)
                out.append((k, content_of(words), len(runs), signer.bands(runs) if len(words) else []))
            columns = dict(zip(["key", "content", "grams", "bands"], zip(*out, strict=True), strict=True))
            # Nullable integers: beside a missing value, plain pandas would round hashes to doubles.
            yield pd.DataFrame(columns | {"content": pd.array(columns["content"], dtype="Int64")})

    # Signatures are read several times and cost a pass over all texts.
    signed = source.mapInPandas(sign, "key long, content long, grams long, bands array<long>").checkpoint()
    classes = (signed.where("content is not null").groupBy("content")
               .agg(F.count("*").alias("copies"), F.min("key").alias("first"), F.first("grams").alias("grams"),
                    F.first("bands").alias("bands")))

    buckets = classes.select("content", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("content").alias("head"), F.count("*").alias("size")).where("size > 1")
    near = buckets.join(heads, "bucket").where("content != head").select(F.col("content").alias("a"), F.col("head").alias("b"))
    groups = connected_components(near).withColumnsRenamed({"node": "content", "component": "candidates"})

    members = classes.drop("bands").join(groups, "content").checkpoint()
    blocks = members.groupBy("candidates").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("grams") / BLOCK_GRAMS)).alias("blocks"))
    total = members.agg(F.sum("grams")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 2, total // BLOCK_GRAMS)
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    units = (members.join(blocks, "candidates").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first", "content", "copies", "candidates", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"),
                     # Small groups share tasks; each pair of blocks of a large one has its own.
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("candidates"), F.lit(tasks)))
                     .otherwise(F.xxhash64("candidates", F.least("block", "other"), F.greatest("block", "other")))
                     .alias("task")))
    work = source.join(units, F.col("key") == F.col("first")).drop("key", "first")

    def verify(unit: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), part in unit.sort_values("content").groupby(["candidates", "low", "high"], sort=False):
            contents, sets, held = part["content"].to_numpy(), [], []
            for row, content in enumerate(part["text"]):
                words = word_hashes(content)
                # Rows that share a key but not the text come along; each class takes its own text once.
                if content_of(words) == contents[row] and not (held and contents[held[-1]] == contents[row]):
                    sets.append(np.unique(ngram_hashes(words, n)))
                    held.append(row)
            if len(held) < 2:
                continue
            contents = contents[held]
            side = (part["block"].to_numpy()[held] != low).astype(np.int8) if low != high else np.zeros(len(held), np.int8)
            links, least = compare(sets, part["copies"].to_numpy()[held].astype(np.float64), side, similarity)
            found.append(pd.DataFrame({"content": contents, "links": links.astype(np.int64), "root": contents[least]}))
        return pd.concat(found) if found else pd.DataFrame({"content": [], "links": [], "root": []}, dtype=np.int64)

    verified = work.groupBy("task").applyInPandas(verify, "content long, links long, root long").checkpoint()
    joined = connected_components(verified.select(F.col("content").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("content").agg(F.sum("links").alias("links"))
    sized = (classes.select("content", "copies", "first")
             .join(joined.withColumnRenamed("node", "content"), "content", "left").join(links, "content", "left")
             .withColumn("component", F.coalesce("component", "content")))
    least = sized.groupBy("component").agg(F.min("first").alias("class_id"))
    resolved = sized.join(least, "component").select(
        "content", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("key", "content").join(resolved, "content", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each_class(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents, one of each class of near copies: the one with the least key.

    Rows, columns and values stay as they are; of rows that repeat a key, one stays. Options
    are those of ``ngram_join``.
    """
    chosen = ngram_join(docs, key=key, **options).where(F.col("class_id") == F.col(key)).select(key)
    return docs.join(chosen, key, "left_semi").dropDuplicates([key])
