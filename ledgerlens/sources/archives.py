"""ZIP archives stored as rows of bytes, expanded into member rows.

Each archive is opened with the standard ``zipfile`` module inside ``mapInPandas``; Spark
spreads archives over tasks and never moves their bytes through the driver. Members are
placed at ``<archive path without .zip>/<member name>``; nested archives stay closed.
Members whose name is absolute or holds ``..`` are skipped. An archive that can't be read as
a whole (cut short, damaged, encrypted, packed by an unknown method) yields none of its
members but a status row, and never stops the job.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

#: What the standard library raises for files that are damaged, encrypted or packed by an unknown method.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, RuntimeError, OSError, EOFError,
              ValueError, KeyError)
#: Archives of up to this size, unpacked, are held in memory, so that they are unpacked once.
HELD_BYTES = 64 << 20

_COLUMNS = ["archive", "path", "length", "content", "status", "error"]
_SCHEMA = "archive string, path string, length long, content binary, status string, error string"


def is_archive(path: str) -> bool:
    return path.lower().endswith(".zip")


def _unsafe(name: str) -> bool:
    return name.startswith(("/", "\\")) or ".." in name


def members(path: str, content: bytes, wanted: Callable[[str], bool] = lambda path: True
            ) -> Iterator[tuple[str, int, Callable[[], bytes]]]:
    """``(path, length, read)`` of each wanted file member, once the whole archive has proved readable.

    A name that repeats in the archive counts once, with the content of its last member. Raises
    one of ``UNREADABLE`` before the first member otherwise.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        # Unpacking leaves the last of several members with one name.
        infos = list({i.filename: i for i in archive.infolist() if not i.is_dir()}.values())
        held: dict[str, bytes] = {}
        if sum(i.file_size for i in infos) <= HELD_BYTES:
            held = {i.filename: archive.read(i) for i in infos}
        elif (bad := archive.testzip()) is not None:
            raise zipfile.BadZipFile(f"bad CRC in member {bad}")
        for info in infos:
            place = f"{path[:-4]}/{info.filename}"
            if not _unsafe(info.filename) and wanted(place):
                yield place, info.file_size, lambda i=info: held[i.filename] if held else archive.read(i)


def _expansion(with_content: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = False
                try:
                    for place, length, read in members(path, content):
                        found = True
                        row = (path, place, length, read() if with_content else None, "read", None)
                        yield pd.DataFrame([row], columns=_COLUMNS)  # one member at a time in memory
                    status, error = (None, None) if found else ("empty", None)
                except UNREADABLE as problem:
                    status, error = "unreadable", f"{type(problem).__name__}: {problem}"
                if status:
                    yield pd.DataFrame([(path, None, None, None, status, error)], columns=_COLUMNS
                                       ).astype({"length": "Int64"})
    return expand


def expand_archives(files: DataFrame, with_content: bool = True) -> DataFrame:
    """Member rows plus one status row per unreadable or empty archive (``status`` column)."""
    ship_package(files.sparkSession)
    zips = files.where(F.lower("path").endswith(".zip")).select("path", "content")
    return zips.mapInPandas(_expansion(with_content), _SCHEMA)


def zip_scan(files: DataFrame) -> DataFrame:
    """``archive, path, length, content`` of every file member of every readable archive."""
    return expand_archives(files).where(F.col("status") == "read").select("archive", "path", "length", "content")


def archive_report(files: DataFrame) -> DataFrame:
    """Archives that could not be read (or held no file), with the error."""
    return (expand_archives(files, with_content=False).where(F.col("status") != "read")
            .select("archive", "status", "error"))


def with_members(files: DataFrame) -> DataFrame:
    """Landed files plus the members of their archives, as ``path, length, content``.

    Archive rows themselves stay in the result; members inherit nothing else.
    """
    plain = files.select("path", "length", "content")
    return plain.unionByName(zip_scan(files).select("path", "length", "content"))
