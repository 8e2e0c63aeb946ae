"""Shards that all carry the mixture of the corpus: proportional stratified interleaving.

Rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank
(its rank over the rows of its source, shifted by a fixed offset per source) says where in
a perfectly mixed corpus it belongs; sorting all rows by it interleaves the sources in
proportion. Cutting that order into equal runs gives shards whose row counts differ by at
most one and whose share of every source matches the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

from .ranking import add_positions, slice_count

#: Hash values are cut to this many bits, so that they divide exactly as doubles.
_HASH_BITS = 48


def _unit_hash(seed: int, *cols):
    """A seeded hash of columns, as a double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 64 - _HASH_BITS) / F.lit(float(1 << _HASH_BITS))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 17, key: str = "doc_id",
                  text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: its key, source, size, text checksum, shard and slot.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the gapless place in the shard from
    0. A NULL text counts as empty; NULL sources form one source of their own; repeated rows
    are placed one by one; an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    n = docs.count()
    slices = slice_count(n)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        (F.octet_length(content).cast("long") + 1).alias("size"), F.crc32(content).alias("crc"),
        _unit_hash(seed, F.col(key)).alias("shuffle"))
    ranked = add_positions(rows, slices, F.col("shuffle"), [F.col("shuffle"), F.col("key"), F.col("crc")], "source")
    mixed = ranked.select(
        "key", "source", "size", "crc",
        ((F.col("_position") + _unit_hash(seed + 1, F.col("source"))) / F.col("_total")).alias("fraction"))
    # Read twice below (slice counts, then rows), so it is kept where every executor can read it.
    mixed = mixed.checkpoint()
    placed = add_positions(mixed, slices, F.col("fraction"), [F.col(c) for c in ("fraction", "source", "key", "crc")])
    shard = F.floor(F.col("_position") * shards / F.lit(max(n, 1)))
    first = F.ceil(F.col("shard") * F.lit(n) / F.lit(shards))
    return (placed.withColumn("shard", shard)
            .select("key", "source", "size", "crc", F.col("shard").cast("int").alias("shard"),
                    (F.col("_position") - first).cast("long").alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write whole documents into one folder per shard, in slot order within each file."""
    places = assigned.select(F.col("key").alias(key), "shard", "slot")
    (docs.drop("shard", "slot").join(places, key)
         .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
         .write.partitionBy("shard").parquet(path))
