"""Shared pieces of the streaming jobs: table streams and per-epoch snapshot folders.

Every sink writes one folder per micro-batch epoch, named by the epoch id, with
``overwrite``. A restart re-runs an unfinished epoch into the same folder, so a replay
never duplicates rows; the checkpoint folder records which epochs are committed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.table_store import _fs


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table given as a folder or as a single file."""
    fs, jpath = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:09d}"


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch folders below ``root`` that hold a completed write."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch=") and name[6:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[6:]))
    return sorted(found)


def read_latest_epoch(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest completed epoch folder (optionally older than ``before``), else empty."""
    epochs = [e for e in committed_epochs(spark, root) if before is None or e < before]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_path(root, epochs[-1]))


def read_all_epochs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of every completed epoch folder below ``root``."""
    epochs = committed_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[epoch_path(root, e) for e in epochs])
