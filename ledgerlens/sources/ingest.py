"""Landed raw files to statement lines: archives expanded, text and workbooks read.

``files`` is a table of landed files ``(path, modification_time, length, content)``.
ZIP members count as files at ``<archive path without .zip>/<member name>``. Only
files named .csv, .txt or .xlsx whose path carries a period are read, and the period
always comes from the path, never from the data.

One pass over the files gives both the statement lines and a status per file: each archive
is opened once, and files of other periods than the wanted ones are not unpacked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_data_file, ledger_amount, path_quarter, path_year
from ..functions.periods import DATA_SUFFIXES, TOKEN_IN_PATH
from ..schemas import STATEMENT_SCHEMA
from ..session import ship_package
from .archives import UNREADABLE, expand_archives, is_archive, members
from .delimited import batched, decode, settle, statement_fields
from .workbooks import cell_amount, read_workbook

_PERIOD = re.compile(TOKEN_IN_PATH, re.DOTALL)
_COLUMNS = ["path", "status", "error", "reg_ans", "descricao", "val_text", "val_numeric"]
_SCHEMA = ("path string, status string, error string, reg_ans string, descricao string, val_text string, "
           "val_numeric boolean")


def _with_period(df: DataFrame, path_col: str = "path") -> DataFrame:
    return df.withColumn("ano", path_year(path_col)).withColumn("trimestre", path_quarter(path_col))


def file_manifest(files: DataFrame) -> DataFrame:
    """``path, ano, trimestre, length`` of each statement file, members at their uncompressed size."""
    inside = expand_archives(files, with_content=False).where(F.col("status") == "read").select("path", "length")
    every = files.select("path", F.col("length").cast("long").alias("length")).unionByName(inside)
    return (_with_period(every).where(is_data_file("path") & F.col("ano").isNotNull())
            .select("path", "ano", "trimestre", "length"))


def _chooser(periods: list[tuple[int, int]] | None) -> Callable[[str], bool]:
    def wanted(path: str) -> bool:
        if path.rpartition(".")[2].lower() not in DATA_SUFFIXES:
            return False
        token = _PERIOD.match(path)
        return bool(token) and (periods is None or (int(token[1][2:]), int(token[1][0])) in periods)
    return wanted


def _file_rows(path: str, content: bytes) -> Iterator[tuple]:
    """Statement rows of one file, then its status row."""
    status, error = "skipped", None
    if path.lower().endswith(".xlsx"):
        for _, _, _, reg, description, value, numeric, outcome in read_workbook(path, content):
            if outcome == "read":
                status = "read"
                yield path, None, None, reg, description, value, numeric
            else:
                status, error = "unreadable", outcome.partition(": ")[2]
    else:
        text, _ = decode(content)
        if layout := settle(text):
            status = "read"
            for row in statement_fields(text, layout[0], layout[2]):
                yield path, None, None, *row, None
    yield path, status, error, None, None, None, None


def read_files(files: DataFrame, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Raw statement rows (NULL ``status``) and one status row per file: ``read``, ``skipped`` or ``unreadable``.

    ``periods`` lists the ``(ano, trimestre)`` pairs to read; all by default. An archive that
    can't be read has one status row under its own path.
    """
    ship_package(files.sparkSession)
    wanted = _chooser(periods)

    def every_row(path: str, content: bytes) -> Iterator[tuple]:
        if not is_archive(path):
            if wanted(path):
                yield from _file_rows(path, content)
            return
        try:
            for place, _, read in members(path, content, wanted):
                yield from _file_rows(place, read())
        except UNREADABLE as problem:
            yield path, "unreadable", type(problem).__name__, None, None, None, None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from batched((row for path, content in zip(batch["path"], batch["content"])
                                for row in every_row(path, content)), _COLUMNS)

    return files.select("path", "content").mapInPandas(read, _SCHEMA)


def statements_of(raw: DataFrame) -> DataFrame:
    """Typed statement lines of ``read_files`` rows, tagged with path and period."""
    amount = F.when(F.col("val_numeric").isNull(), ledger_amount("val_text")).otherwise(cell_amount())
    rows = raw.where(F.col("status").isNull()).select(
        F.col("path").alias("source_path"), "reg_ans", "descricao", amount.alias("vl_saldo_final"))
    return _with_period(rows, "source_path").select(*[f.name for f in STATEMENT_SCHEMA.fields])


def report_of(raw: DataFrame) -> DataFrame:
    """``path, status`` of every file of ``read_files`` rows."""
    return raw.where(F.col("status").isNotNull()).select("path", "status")


class Ingest(NamedTuple):
    """Statement lines and the status of each file, from the same reading."""

    statements: DataFrame
    report: DataFrame


def ingest_to(files: DataFrame, path: str, periods: list[tuple[int, int]] | None = None) -> Ingest:
    """Read the files once into a Parquet folder; both results come from it."""
    read_files(files, periods).write.parquet(path)
    raw = files.sparkSession.read.parquet(path)
    return Ingest(statements_of(raw), report_of(raw))


def ledger_ingest_files(files: DataFrame, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Statement lines of every readable landed file, tagged with path and period."""
    return statements_of(read_files(files, periods))


def ingest_report(files: DataFrame) -> DataFrame:
    """One status per landed file or member: ``read``, ``skipped`` or ``unreadable``."""
    return report_of(read_files(files))


def lines_as_statements(lines: DataFrame) -> DataFrame:
    """Already-split statement lines in the same shape: eligible, one per line, amount parsed."""
    from ..operators.ledger import distinct_lines, eligible_lines

    picked = distinct_lines(eligible_lines(lines).select(
        "source_path", "line_no", "ano", "trimestre", "reg_ans", "descricao",
        ledger_amount("vl_saldo_final").alias("vl_saldo_final")))
    return picked.select(*[f.name for f in STATEMENT_SCHEMA.fields])


def ledger_union(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Bag union of already-split lines and freshly read raw files; duplicates are kept."""
    return lines_as_statements(lines).unionByName(ledger_ingest_files(files))
