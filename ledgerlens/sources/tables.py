"""Reading the project's Parquet tables from a folder.

Every table is read with ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan; callers select what they need and Catalyst narrows the
``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ledger_lines", "ledger_files", "operator_registry", "listing_pages", "stored_operators",
    "stored_expenses", "stored_summaries", "expense_batches", "summary_batches", "landed_files", "registry_files",
    "registry_downloads",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
