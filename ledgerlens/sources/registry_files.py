"""Successive downloads of the operator registry, stored as rows of bytes.

Header fields are matched to the registry's columns by name, whatever their case, accents,
punctuation or order. A file without the columns that the enrichment needs is refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.headers import column_places
from ..schemas import REGISTRY_COLUMNS
from ..session import ship_package
from .delimited import batched, decode, records

#: Columns without which operators can't be told apart or enriched.
NEEDED = ("registro_operadora", "cnpj", "razao_social", "modalidade", "uf")
_COLUMNS = ["path", "snapshot_at", "status", "missing", *REGISTRY_COLUMNS]


def _file_rows(path: str, time: pd.Timestamp, content: bytes) -> Iterator[tuple]:
    rows = records(decode(content)[0], ";")
    places = column_places(next(rows, []))
    missing = [name for name in NEEDED if name not in places]
    if not missing:
        order = [places.get(name, -1) for name in REGISTRY_COLUMNS]
        for fields in rows:
            yield path, time, None, None, *((fields[i] or None) if 0 <= i < len(fields) else None for i in order)
    yield path, time, "refused" if missing else "read", ", ".join(missing) or None, *[None] * len(REGISTRY_COLUMNS)


def read_registry_files(files: DataFrame) -> DataFrame:
    """Registry rows (NULL ``status``) and one status row per file, naming the columns it lacks."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from batched((row for file in zip(batch["path"], batch["modification_time"], batch["content"])
                                for row in _file_rows(*file)), _COLUMNS)

    schema = "path string, snapshot_at timestamp, status string, missing string, "
    return files.select("path", "modification_time", "content").mapInPandas(
        read, schema + ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))


def registry_rows(raw: DataFrame) -> DataFrame:
    """The registry rows of ``read_registry_files``, every column as written."""
    return raw.where(F.col("status").isNull()).drop("status", "missing")


def download_times(raw: DataFrame) -> DataFrame:
    """``snapshot_at`` of every file that was read, even if it holds no rows."""
    return raw.where("status = 'read'").select("snapshot_at")


def registry_report(raw: DataFrame) -> DataFrame:
    """``path, status, missing`` of every file: read, or refused for lack of columns."""
    return raw.where(F.col("status").isNotNull()).select("path", "status", "missing")
