"""Delimited stage and registry files: writing them as published and reading them back.

Spark's CSV writer adds no byte-order mark, so the mark is carried as the first
character of the first header name; every part file then starts with it. Empty text
and NULL are both written as an empty field, quoting uses doubled quotes, and white
space is written as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.headers import column_places
from ..schemas import REGISTRY_COLUMNS

BOM = "\ufeff"  # byte-order mark that opens published files

# Header spellings of the comma-separated stage files.
CONSOLIDATED_HEADER = ["CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas"]
SUMMARY_HEADER = ["RazaoSocial", "UF", "TotalDespesas", "MediaDespesas", "DesvioPadraoDespesas"]

_WRITE_OPTIONS = {
    "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: list[str] | None = None, bom: bool = True,
                    single_file: bool = False, compression: str | None = None) -> None:
    """Write ``df`` as delimited UTF-8 text with a header line (and a BOM by default).

    ``single_file`` coalesces to one task without a shuffle, which keeps a prior global
    order; use it only for published files that must be one file.
    """
    names = header or df.columns
    names = [(BOM + n if bom and i == 0 else n) for i, n in enumerate(names)]
    out = df.toDF(*names)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("sep", sep).option("header", "true")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def publish_records(records: DataFrame, path: str, header: list[str], compression: str | None = None) -> None:
    """Write finished records (``line``) as one text file: BOM, header, then the records in any order."""
    first = records.sparkSession.createDataFrame([(BOM + ",".join(header), 0)], "line string, place int")
    whole = first.unionByName(records.select("line", F.lit(1).alias("place")))
    # Sorted in the one task that writes: the header has to come first.
    writer = whole.repartition(1).sortWithinPartitions("place").select("line").write.mode("errorifexists")
    (writer.option("compression", compression) if compression else writer).text(path)


def _is_utf8(spark: SparkSession, path: str) -> bool:
    """True when every line of the files under ``path`` is valid UTF-8 (checked on the executors)."""
    ok = spark.read.text(path).agg(F.coalesce(F.bool_and(F.is_valid_utf8("value")), F.lit(True))).first()[0]
    return bool(ok)


def read_registry_file(spark: SparkSession, path: str,
                       needed: tuple[str, ...] = ("registro_operadora", "cnpj", "razao_social")) -> DataFrame:
    """The registry file: ``;``-separated, every column text.

    Columns are found by name, whatever the header's case, accents and punctuation. UTF-8 (with
    or without BOM) when valid, else Latin-1. Empty fields read as NULL and white space is kept.
    Fails when a ``needed`` column is missing; enrichment also needs ``modalidade`` and ``uf``.
    """
    encoding = "UTF-8" if _is_utf8(spark, path) else "ISO-8859-1"
    raw = (spark.read.option("sep", ";").option("header", "true").option("encoding", encoding)
           .option("quote", '"').option("escape", '"').option("multiLine", "true")
           .option("mode", "PERMISSIVE").option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    places = column_places(raw.columns)
    renamed = raw.toDF(*[f"_{i}" for i in range(len(raw.columns))])
    missing = [c for c in needed if c not in places]
    if missing:
        raise ValueError(f"registry file lacks column(s): {', '.join(missing)}")
    cols = [(F.col(f"_{places[c]}") if c in places else F.lit(None).cast("string")).alias(c) for c in REGISTRY_COLUMNS]
    return renamed.select(*cols)


def read_positional(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """A stage file read by position (header line skipped), every column text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("sep", sep).option("header", "true").option("enforceSchema", "true")
            .option("quote", '"').option("escape", '"').option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def starts_with_bom(spark: SparkSession, path: str) -> bool:
    """True when the file at ``path`` opens with the UTF-8 byte-order mark (reads three bytes)."""
    from .table_store import _fs

    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        head = [stream.read() for _ in range(3)]
    finally:
        stream.close()
    return head == [0xEF, 0xBB, 0xBF]


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file with ``line_no`` in file order, from 1.

    Order is (split start, position in split), so a file cut into several splits still
    numbers its lines in order. The line reader drops a leading byte-order mark; it is
    put back on line 1 when the file has one, so the lines are the file's own.
    """
    from ..operators.ranking import global_rank

    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line"))
    ranked = global_rank(lines, [F.asc("_start"), F.asc("_seq")], rank_col="line_no")
    line = F.col("line")
    if starts_with_bom(spark, path):
        line = F.when(F.col("line_no") == 1, F.concat(F.lit(BOM), line)).otherwise(line)
    return ranked.select("line_no", line.alias("line"))


def single_part_file(spark: SparkSession, folder: str) -> str:
    """Path of the one data file Spark wrote into ``folder``."""
    from .table_store import _fs

    fs, jfolder = _fs(spark, folder)
    parts = [s.getPath().toString() for s in fs.listStatus(jfolder)
             if not s.getPath().getName().startswith(("_", "."))]
    if len(parts) != 1:
        raise RuntimeError(f"expected one file in {folder}, found {len(parts)}")
    return parts[0]

