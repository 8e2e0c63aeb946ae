"""Text-file ingestion against a plain-Python reading of the same landed files (csv module)."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlens.functions.headers import choose_layout
from ledgerlens.sources import delimited, ingest

_READABLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _amount(text):
    if text is None:
        return Decimal("0.00000")
    t = text.strip()
    if "," in t:
        t = t.replace(".", "").replace(",", ".")
    if not _READABLE.fullmatch(t):
        return Decimal("0.00000")
    value = Decimal(t).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 13 else Decimal("0.00000")


def _text_rows(path, content):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    text = text.lstrip("\ufeff")
    lines = [ln for ln in text.splitlines() if ln != ""]
    if not lines:
        return []
    layout = choose_layout(lines[0])
    if layout is None:
        return []
    sep, _, pos = layout
    out = []
    for fields in csv.reader(lines[1:], delimiter=sep, quotechar='"', doublequote=True):
        def pick(role):
            i = pos[role]
            return fields[i] if i < len(fields) else None
        out.append((path, pick("reg"), pick("desc"), _amount(pick("val"))))
    return out


def _landed(folder):
    import duckdb
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{folder}/ledger_files.parquet')").fetchall()
    files = []
    for path, content in rows:
        if path.lower().endswith(".zip"):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if not info.is_dir() and ".." not in info.filename.split("/"):
                            files.append((path[:-4] + "/" + info.filename, z.read(info)))
            except zipfile.BadZipFile:
                pass
        else:
            files.append((path, content))
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_rows_match_python_csv(spark, data_root, folder):
    landed = _landed(os.path.join(data_root, folder))
    text_files = [(p, c) for p, c in landed if p.lower().endswith((".csv", ".txt"))]
    expected = Counter(r for p, c in text_files for r in _text_rows(p, c))
    frame = spark.createDataFrame([(p, bytearray(c)) for p, c in text_files], "path string, content binary")
    got = Counter(tuple(r) for r in delimited.text_statement_rows(frame).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_keeps_only_statement_files_with_a_period(spark, data_root, folder):
    files = spark.read.parquet(os.path.join(data_root, folder, "ledger_files.parquet"))
    paths = {r.source_path for r in ingest.ledger_ingest_files(files).select("source_path").distinct().collect()}
    manifest = {r.path for r in ingest.file_manifest(files).collect()}
    assert paths <= manifest
