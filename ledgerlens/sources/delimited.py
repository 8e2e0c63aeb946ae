"""Delimited text files of unknown dialect, stored as rows of bytes.

Each file's dialect is settled before its rows are read: UTF-8 when the bytes are valid
UTF-8 (a leading BOM is dropped), else Latin-1; then the first separator whose header line
carries the registration, description and closing-balance roles. The standard ``csv`` reader
then streams the records. A quote opens a quoted field only at the start of a field, so a
stray quote inside plain text stays text. A file whose header fits no separator is skipped.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ledger_amount
from ..functions.headers import SEPARATORS, assign_roles, norm_key, role_positions
from ..session import ship_package
from .stage_files import BOM

#: Rows handed to Spark at once, whatever the size of the file.
ROWS_AT_ONCE = 10_000

_FILE_COLUMNS = ["path", "encoding", "separator", "status", "data_lines"]
_FILE_SCHEMA = "path string, encoding string, separator string, status string, data_lines long"
_ROW_COLUMNS = ["path", "reg_ans", "descricao", "vl_raw"]
_HEADER_COLUMNS = ["path", "pos", "name", "norm_key", "role"]


def decode(content: bytes) -> tuple[str, str]:
    """(text, encoding) of a file's bytes."""
    try:
        return content.decode("utf-8").removeprefix(BOM), "UTF-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "ISO-8859-1"


def records(text: str, separator: str) -> Iterator[list[str]]:
    """Fields of each record; empty lines and lines of nothing but white space are left out."""
    csv.field_size_limit(sys.maxsize)
    for fields in csv.reader(io.StringIO(text, newline=""), delimiter=separator):
        if len(fields) > 1 or (fields and fields[0].strip()):
            yield fields


def settle(text: str, separators: tuple[str, ...] = SEPARATORS) -> tuple[str, list[str], dict[str, int]] | None:
    """First separator whose header carries all three roles: (separator, header names, positions)."""
    for separator in separators:
        names = next(records(text, separator), [])
        positions = role_positions(names)
        if len(positions) == 3:
            return separator, names, positions
    return None


def statement_fields(text: str, separator: str, positions: dict[str, int]) -> Iterator[tuple[str | None, ...]]:
    """Registration, description and closing balance of each data record; a short record has None."""
    places = [positions[role] for role in ("reg", "desc", "val")]
    rows = records(text, separator)
    next(rows)
    for fields in rows:
        yield tuple(fields[i] if i < len(fields) else None for i in places)


def batched(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of at most ``ROWS_AT_ONCE`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def _text_files(files: DataFrame) -> DataFrame:
    ship_package(files.sparkSession)
    return files.where(F.lower("path").rlike(r"\.(csv|txt)\z")).select("path", "content")


def delimited_scan(files: DataFrame, separators: tuple[str, ...] = SEPARATORS) -> DataFrame:
    """Per text file: encoding, chosen separator, ``read``/``skipped`` and its data-line count."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, content in zip(batch["path"], batch["content"]):
                text, encoding = decode(content)
                layout = settle(text, separators)
                lines = sum(1 for _ in records(text, layout[0])) - 1 if layout else None
                found.append((path, encoding, layout and layout[0], "read" if layout else "skipped", lines))
            yield pd.DataFrame(found, columns=_FILE_COLUMNS).astype({"data_lines": "Int64"})

    return _text_files(files).mapInPandas(scan, _FILE_SCHEMA)


def text_rows(files: DataFrame, separators: tuple[str, ...] = SEPARATORS) -> DataFrame:
    """``path, reg_ans, descricao, vl_raw`` of every data record of every readable text file."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                text, _ = decode(content)
                layout = settle(text, separators)
                if layout:
                    rows = statement_fields(text, layout[0], layout[2])
                    yield from batched(((path, *row) for row in rows), _ROW_COLUMNS)

    return _text_files(files).mapInPandas(read, ", ".join(f"{c} string" for c in _ROW_COLUMNS))


def text_statement_rows(files: DataFrame, separators: tuple[str, ...] = SEPARATORS) -> DataFrame:
    """Text rows with the closing balance read by the ledger rule."""
    return text_rows(files, separators).select("path", "reg_ans", "descricao",
                                               ledger_amount("vl_raw").alias("vl_saldo_final"))


def harmonize_headers(files: DataFrame) -> DataFrame:
    """Header fields of every readable text file with their key and assigned role."""
    def fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, content in zip(batch["path"], batch["content"]):
                layout = settle(decode(content)[0])
                names = layout[1] if layout else []
                found += [(path, i, name, norm_key(name), role)
                          for i, (name, role) in enumerate(zip(names, assign_roles(names)), start=1)]
            yield pd.DataFrame(found, columns=_HEADER_COLUMNS)

    return _text_files(files).mapInPandas(fields, "path string, pos int, name string, norm_key string, role string")
