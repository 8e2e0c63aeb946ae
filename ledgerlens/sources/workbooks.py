"""Statement rows of ``.xlsx`` workbooks stored as rows of bytes.

A workbook is a ZIP of XML parts. Each one is opened inside ``mapInPandas`` with the
standard library (``zipfile`` and an incremental ``ElementTree`` parse of each sheet),
reading cached cell values: shared strings, inline strings, formula strings and
numbers as written. Every sheet whose first row carries the three ledger roles
contributes its later rows that have a registration and a description. Amount text is
handed back raw with a numeric-cell flag; the decimal rule runs in Spark.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import AMOUNT_TYPE, workbook_text_amount
from ..functions.headers import role_positions
from ..session import ship_package
from .archives import UNREADABLE

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("reg_ans", T.StringType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("val_text", T.StringType()),
    T.StructField("val_numeric", T.BooleanType()),
    T.StructField("status", T.StringType()),
])


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile, target: str | None) -> list[str]:
    name = target or "xl/sharedStrings.xml"
    if name not in book.namelist():
        return []
    strings = []
    with book.open(name) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{_MAIN}si":
                strings.append(_text_of(el))
                el.clear()
    return strings


def _sheets(book: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """(sheet name, part name) in workbook order, and the shared-strings part."""
    rels = {}
    shared = None
    rel_name = "xl/_rels/workbook.xml.rels"
    if rel_name in book.namelist():
        for rel in ET.fromstring(book.read(rel_name)).iter(f"{_PKG}Relationship"):
            target = rel.get("Target", "")
            full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            rels[rel.get("Id")] = full
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = full
    sheets = []
    for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
        part = rels.get(sheet.get(f"{_REL}id"))
        if part:
            sheets.append((sheet.get("name"), part))
    return sheets, shared


def _rows(book: zipfile.ZipFile, part: str, strings: list[str]):
    """(row number, {column index: (text, is_numeric)}) for each row of a sheet."""
    number = 0
    with book.open(part) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_MAIN}row":
                continue
            cells = {}
            for pos, c in enumerate(el.iter(f"{_MAIN}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "s":
                    text = strings[int(v.text)] if v is not None and v.text and v.text.isdigit() \
                        and int(v.text) < len(strings) else None
                    cells[idx] = (text, False)
                elif kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    cells[idx] = (_text_of(node) if node is not None else None, False)
                elif kind in ("str", "e"):
                    cells[idx] = (v.text if v is not None else None, False)
                elif kind == "b":
                    cells[idx] = (v.text if v is not None else None, False)
                else:
                    cells[idx] = (v.text if v is not None else None, v is not None and v.text is not None)
            number = int(el.get("r") or number + 1)  # rows without a number follow the one before
            yield number, cells
            el.clear()


def read_workbook(path: str, content: bytes) -> list[tuple]:
    """Statement rows of one workbook, or a single status row when it cannot be read.

    The rows are held until the workbook has been read to its end; a sheet has about a million at most.
    """
    out = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            sheets, shared = _sheets(book)
            strings = _shared_strings(book, shared)
            for sheet_name, part in sheets:
                if part not in book.namelist():
                    continue
                positions = None
                for number, cells in _rows(book, part, strings):
                    if positions is None:
                        # Row 1 is the header; a sheet starting lower has none.
                        width = max(cells) + 1 if cells and number == 1 else 0
                        names = [(cells.get(i, (None, False))[0] or "") for i in range(width)]
                        positions = role_positions(names)
                        if len(positions) < 3:
                            break
                        continue
                    reg = cells.get(positions["reg"], (None, False))[0]
                    desc = cells.get(positions["desc"], (None, False))[0]
                    if reg is None or desc is None or not reg.strip() or not desc.strip():
                        continue
                    val, numeric = cells.get(positions["val"], (None, False))
                    out.append((path, sheet_name, number, reg, desc, val, bool(numeric), "read"))
    except (*UNREADABLE, ET.ParseError) as exc:
        return [(path, None, None, None, None, None, None, f"unreadable: {type(exc).__name__}")]
    return out


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in ROW_SCHEMA.fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = read_workbook(path, content)
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Raw statement rows of every ``.xlsx`` row of ``files`` (``path, content``), with status rows."""
    ship_package(files.sparkSession)
    books = files.where(F.lower("path").endswith(".xlsx")).select("path", "content")
    return books.mapInPandas(_read_batches, ROW_SCHEMA)


def cell_amount() -> Column:
    """The amount of ``val_text``: a number cell as it is, else by the rule for text cells."""
    numeric = F.coalesce(F.col("val_text").try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))
    return F.when(F.col("val_numeric"), numeric).otherwise(workbook_text_amount("val_text"))


def xlsx_scan(files: DataFrame) -> DataFrame:
    """``path, sheet, row_number, reg_ans, descricao, vl_saldo_final`` of readable workbooks.

    A numeric cell is taken as it is; a text cell drops every dot and reads a comma as
    the decimal point; unreadable or empty amounts give 0.
    """
    rows = workbook_rows(files).where(F.col("status") == "read")
    return rows.select("path", "sheet", "row_number", "reg_ans", "descricao", cell_amount().alias("vl_saldo_final"))
