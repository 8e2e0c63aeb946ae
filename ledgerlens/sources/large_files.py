"""Delimited statement files in a folder, each read by many tasks, however large it is.

A file is cut into chunks at line ends. A line end inside a quoted field ends no record, so a
chunk alone can't tell where its first record starts. Each chunk therefore reports how it ends
for both ways in which it can begin, outside and inside a quoted field. Going through these
reports in order, one small row per chunk, settles how every chunk begins. Then all chunks are
parsed independently: a record belongs to the chunk in which it starts.

Dialects are settled as for files that are rows of bytes (``delimited``). A task holds one chunk.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_data_file, ledger_amount, path_quarter, path_year
from ..schemas import STATEMENT_SCHEMA
from ..session import ship_package
from .delimited import batched, settle

#: Bytes of a chunk.
CHUNK = 64 << 20
#: Bytes read at a time when a record goes on after its chunk, and bytes in which a header must end.
_BLOCK = 1 << 20
_BOM = b"\xef\xbb\xbf"
_LAYOUT = "path string, chunk long, start long, end long, inside boolean, open boolean, encoding string, separator string, places array<int>"


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the place there."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class StoredFile:
    """Ranges of one file, by any file system that pyarrow knows."""

    def __init__(self, path: str):
        files, place = file_system(path)
        self.file = files.open_input_file(place)
        self.size = self.file.size()

    def line_start(self, at: int) -> int:
        """The first start of a line at or after a place; the end of the file if no line starts there."""
        place = at - 1
        while 0 <= place < self.size:
            block = self.file.read_at(min(_BLOCK, self.size - place), place)
            if (found := block.find(b"\n")) >= 0:
                return place + found + 1
            place += len(block)
        return min(max(at, 0), self.size)

    def read(self, start: int, end: int) -> bytes:
        data = self.file.read_at(end - start, start)
        return data.removeprefix(_BOM) if start == 0 else data

    def lines(self, start: int, encoding: str) -> Iterator[str]:
        """The lines from the start of one on, read as they are needed."""
        while start < self.size:
            end = self.line_start(start + _BLOCK)
            yield from io.StringIO(self.read(start, end).decode(encoding), newline="")
            start = end


def ends_inside(data: bytes, separator: str, inside: bool) -> bool:
    """Whether whole lines end within a quoted field, given whether they begin in one.

    A quote opens a field only at its start; within one, a doubled quote is text.
    """
    before, place = b"\r\n" + separator.encode(), 0
    while (place := data.find(b'"', place)) >= 0:
        if inside and data[place + 1 : place + 2] == b'"':
            place += 1
        elif inside or not place or data[place - 1] in before:
            inside = not inside
        place += 1
    return inside


class Chunk(NamedTuple):
    """A piece of a file with what its surroundings say about it."""

    path: str
    chunk: int
    start: int
    end: int
    inside: bool  # begins within a quoted field
    open: bool  # ends within one
    encoding: str
    separator: str
    places: list[int]

    def records(self) -> Iterator[tuple[str | None, ...]]:
        """Registration, description and closing balance of the records that start in this chunk."""
        file = StoredFile(self.path)
        text = file.read(self.start, self.end).decode(self.encoding)
        spilled = False

        def lines() -> Iterator[str]:
            nonlocal spilled
            # With a quote before it, the rest of the record before reads as a record of its own.
            yield from io.StringIO(f'"{text}' if self.inside else text, newline="")
            if self.open:
                spilled = True
                yield from file.lines(self.end, self.encoding)

        csv.field_size_limit(sys.maxsize)
        first = self.inside or not self.start  # what comes first is that rest, or the header
        for fields in csv.reader(lines(), delimiter=self.separator):
            if not first and (len(fields) > 1 or (fields and fields[0].strip())):
                yield tuple(fields[i] if i < len(fields) else None for i in self.places)
            first = False
            if spilled:
                return


def _report(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Bounds of each chunk, whether it is UTF-8, and the file's layout by encoding with the chunk's ends by it."""
    for batch in batches:
        for path, chunk in zip(batch["path"], batch["chunk"], strict=True):
            file = StoredFile(path)
            start, end = file.line_start(chunk * size), file.line_start((chunk + 1) * size)
            data = file.read(start, end)
            try:
                data.decode()
                valid = True
            except UnicodeDecodeError:
                valid = False
            layouts, ends = [], {}
            head = file.read(0, file.line_start(_BLOCK))
            for encoding, text in (("UTF-8", head.decode(errors="replace")), ("ISO-8859-1", head.decode("latin-1"))):
                if layout := settle(text):
                    separator, _, places = layout
                    if separator not in ends:
                        ends[separator] = [ends_inside(data, separator, inside) for inside in (False, True)]
                    layouts.append((encoding, separator, [places[role] for role in ("reg", "desc", "val")], ends[separator]))
            yield pd.DataFrame({"path": [path], "chunk": [chunk], "start": [start], "end": [end], "valid": [valid],
                                "layouts": [layouts]})


def _settle_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """How each chunk of one file begins; nothing for a file without the three columns."""
    chunks = chunks.sort_values("chunk")
    encoding = "UTF-8" if chunks["valid"].all() else "ISO-8859-1"
    layouts = [row for found in chunks["layouts"] for row in found if row["encoding"] == encoding]
    if not layouts:
        return pd.DataFrame(columns=list(Chunk._fields))
    inside, states = False, []
    for layout in layouts:
        states.append((inside, bool(layout["ends"][int(inside)])))
        inside = states[-1][1]
    settled = chunks[["path", "chunk", "start", "end"]].assign(
        inside=[s[0] for s in states], open=[s[1] for s in states], encoding=encoding, separator=layouts[0]["separator"])
    settled["places"] = [list(layouts[0]["places"])] * len(settled)
    return settled[settled["start"] < settled["end"]]


def read_folder(spark: SparkSession, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Statement lines of all delimited text files below a folder, with the period from each path.

    An empty field is NULL. Files without a period in their path, or without one of the three
    columns, are left out. Every executor must reach the folder.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
             .where(is_data_file("path") & ~F.lower("path").endswith(".xlsx") & path_year("path").isNotNull() & (F.col("length") > 0)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = files.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / chunk))).alias("chunk"))
    reports = pieces.repartition(tasks, "path", "chunk").mapInPandas(
        lambda batches: _report(batches, chunk),
        "path string, chunk long, start long, end long, valid boolean, "
        "layouts array<struct<encoding:string,separator:string,places:array<int>,ends:array<boolean>>>")
    settled = reports.groupBy("path").applyInPandas(_settle_chunks, _LAYOUT)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                piece = Chunk(*row)
                yield from batched(((piece.path, *fields) for fields in piece.records()), ["path", "reg_ans", "descricao", "text"])

    rows = settled.repartition(tasks, "path", "chunk").mapInPandas(
        parse, "path string, reg_ans string, descricao string, text string")
    return rows.select(
        F.col("path").alias("source_path"), path_year("path").alias("ano"), path_quarter("path").alias("trimestre"),
        F.nullif("reg_ans", F.lit("")).alias("reg_ans"), F.nullif("descricao", F.lit("")).alias("descricao"),
        ledger_amount("text").alias("vl_saldo_final")).select(*STATEMENT_SCHEMA.names)
