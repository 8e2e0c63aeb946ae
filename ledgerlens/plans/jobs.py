"""End-to-end jobs: consolidation, the ETL run to six stage outputs, and the warehouse load.

Each job is one lazy plan per output; outputs that feed several others are written
once and read back, which both cuts lineage and gives the run its stage files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import csv_record, five_decimals, strip_spaces
from ..operators import history, ledger, ledger_audit, validation, warehouse
from ..operators.ranking import newest_periods
from ..schemas import EXPENSE_COLUMNS, EXPENSE_SCHEMA, OPERATOR_SCHEMA, SUMMARY_SCHEMA
from ..session import work_dir
from ..sources import ingest
from ..sources.registry_files import read_registry_files, registry_report, registry_rows
from ..sources.stage_files import CONSOLIDATED_HEADER, SUMMARY_HEADER, publish_records, write_delimited
from ..sources.table_store import SnapshotTable, is_complete, mark_complete, overwrite_partitions

STAGE_OUTPUTS = ("consolidated", "valid", "rejects", "enriched", "unmatched", "summary")


def consolidate_job(spark: SparkSession, lines: DataFrame, registry: DataFrame, out_dir: str,
                    periods: int = 3) -> DataFrame:
    """Write the consolidated stage table for the latest periods and return it read back."""
    path = f"{out_dir}/consolidated"
    ledger.consolidate_quarters(lines, registry, periods).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _as_stage_text(consolidated: DataFrame) -> DataFrame:
    return consolidated.select(
        F.lit(None).cast("long").alias("batch_id"),
        "cnpj", "razao_social",
        F.col("trimestre").cast("string").alias("trimestre"), F.col("ano").cast("string").alias("ano"),
        F.col("valor_despesas").cast("string").alias("valor_despesas"),
    )


@dataclass
class EtlRun:
    """The frames of one ETL run, each read back from its written stage file."""
    consolidated: DataFrame
    valid: DataFrame
    rejects: DataFrame
    enriched: DataFrame
    unmatched: DataFrame
    summary: DataFrame
    out_dir: str


def etl_run(spark: SparkSession, files: DataFrame, registry: DataFrame, out_dir: str, periods: int = 3) -> EtlRun:
    """Landed files and registry to the six stage outputs, written as CSV with a BOM.

    Periods are chosen from file paths (the manifest) before any amount is read; the
    consolidated table is written once and every later output derives from it.
    """
    manifest = ingest.file_manifest(files)
    chosen = newest_periods(manifest.select("ano", "trimestre"), periods)
    # Files of other periods are neither unpacked nor parsed.
    statements = ingest.ingest_to(files, f"{out_dir}/parquet/landed", chosen).statements
    consolidated = ledger.consolidate_statements(statements, chosen, registry)
    consolidated.write.mode("errorifexists").parquet(f"{out_dir}/parquet/consolidated")
    consolidated = spark.read.parquet(f"{out_dir}/parquet/consolidated")

    validated = validation.validate_consolidated(_as_stage_text(consolidated))
    validated.write.mode("errorifexists").parquet(f"{out_dir}/parquet/validated")
    validated = spark.read.parquet(f"{out_dir}/parquet/validated")
    valid = validation.valid_rows(validated)
    rejects = validation.rejected_rows(validated)
    enriched = validation.enrich(valid, registry)
    enriched.write.mode("errorifexists").parquet(f"{out_dir}/parquet/enriched")
    enriched = spark.read.parquet(f"{out_dir}/parquet/enriched")
    unmatched = validation.unmatched_rows(enriched)
    summary = validation.aggregate_operator_state(enriched)

    stage = [c for c in validation.STAGE_COLUMNS if c != "batch_id"]
    write_delimited(consolidated.select(*EXPENSE_COLUMNS), f"{out_dir}/csv/consolidado_despesas",
                    header=CONSOLIDATED_HEADER)
    write_delimited(valid.select(*stage), f"{out_dir}/csv/consolidado_validado", header=CONSOLIDATED_HEADER)
    write_delimited(rejects.select(*stage, "motivo"), f"{out_dir}/csv/inconsistencias_validacao",
                    header=CONSOLIDATED_HEADER + ["Motivo"])
    enrich_header = CONSOLIDATED_HEADER + ["RegistroANS", "Modalidade", "UF", "DataRegistroANS"]
    enrich_cols = stage + ["registro_ans", "modalidade", "uf", "data_registro_ans"]
    write_delimited(enriched.select(*enrich_cols), f"{out_dir}/csv/consolidado_enriquecido", header=enrich_header)
    write_delimited(unmatched.select(*enrich_cols), f"{out_dir}/csv/inconsistencias_enriquecimento",
                    header=enrich_header)
    export_summary_rows(summary, f"{out_dir}/csv/despesas_agregadas")
    return EtlRun(consolidated, valid, rejects, enriched, unmatched, summary, out_dir)


def export_summary_rows(summary: DataFrame, path: str, compressed: bool = True) -> None:
    """Publish a summary as one CSV sorted by total, measures with exactly five decimals."""
    # One published file, sorted by the task that writes it.
    ordered = (summary.repartition(1).sortWithinPartitions(F.desc("total_despesas"), F.asc("razao_social"), F.asc("uf"))
               .select("razao_social", "uf", *[five_decimals(F.col(c).cast("decimal(38,10)")).alias(c)
                                               for c in ("total_despesas", "media_despesas",
                                                         "desvio_padrao_despesas")]))
    write_delimited(ordered, path, header=SUMMARY_HEADER, single_file=True)
    if compressed:
        write_delimited(ordered, f"{path}_gz", header=SUMMARY_HEADER, single_file=True, compression="gzip")


def publish_consolidated(consolidated: DataFrame, out_dir: str) -> DataFrame:
    """Publish the consolidated table as one comma-separated file, plain and compressed; its records as written."""
    path = f"{out_dir}/records"
    columns = [F.col(c).cast("string") for c in EXPENSE_COLUMNS[:-1]]
    consolidated.select(csv_record(*columns, five_decimals("valor_despesas")).alias("line")).write.parquet(path)
    records = consolidated.sparkSession.read.parquet(path)
    publish_records(records, f"{out_dir}/consolidado_despesas", CONSOLIDATED_HEADER)
    publish_records(records, f"{out_dir}/consolidado_despesas_gz", CONSOLIDATED_HEADER, "gzip")
    return records


def _write_parts(rows: DataFrame, out_dir: str, parts: dict[str, DataFrame]) -> DataFrame:
    """Write each part of ``rows`` and a report with its number of rows; the rows read back."""
    for name, part in parts.items():
        part.write.parquet(f"{out_dir}/{name}")
    spark = rows.sparkSession
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("output"), "rows") for name in parts]
    reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{out_dir}/report")
    return rows


def validate_job(batches: DataFrame, out_dir: str) -> DataFrame:
    """Validate stage rows and write ``valid``, ``rejects`` and a ``report`` of their counts."""
    path = f"{out_dir}/validated"
    validation.validate_consolidated(batches).write.parquet(path)
    rows = batches.sparkSession.read.parquet(path)
    return _write_parts(rows, out_dir, {"valid": validation.valid_rows(rows), "rejects": validation.rejected_rows(rows)})


def enrich_job(batches: DataFrame, registry: DataFrame, out_dir: str) -> DataFrame:
    """Enrich valid stage rows and write ``enriched``, ``unmatched`` and a ``report`` of their counts."""
    path = f"{out_dir}/enriched"
    validation.enrich_validated(batches, registry).write.parquet(path)
    rows = batches.sparkSession.read.parquet(path)
    return _write_parts(rows, out_dir, {"unmatched": validation.unmatched_rows(rows)})


def registry_history_job(files: DataFrame, out_dir: str) -> DataFrame:
    """Read every registry download once, report refused files and store the history of all operators."""
    spark = files.sparkSession
    read_registry_files(files).write.parquet(f"{out_dir}/raw")
    raw = spark.read.parquet(f"{out_dir}/raw")
    registry_report(raw).coalesce(1).write.parquet(f"{out_dir}/report")
    history.registry_history(registry_rows(raw)).write.parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def backlog_totals(statements: DataFrame, operators: DataFrame) -> DataFrame:
    """Claims totals per registration and quarter with their operator; ``motivo`` lists why a total can't be a fact."""
    totals = (ledger.claims_filter(statements)
              .groupBy(ledger.registration_key().alias("reg_ans"), "ano", "trimestre")
              .agg(F.sum("vl_saldo_final").alias("total")))
    named = (totals.join(ledger_audit.operators_by_registration(operators), "reg_ans", "left")
             .withColumn("razao_social", strip_spaces("razao_social"))
             .withColumn("valor_despesas", F.col("total").try_cast(EXPENSE_SCHEMA["valor_despesas"].dataType)))
    # One of these at most, as only a single operator has a name to look at.
    unnamed = (F.when(F.col("reg_ans").isNull(), "REGISTRO_VAZIO").when(F.col("operators").isNull(), "OPERADORA_AUSENTE")
               .when(F.col("operators") > 1, "OPERADORA_AMBIGUA")
               .when(F.coalesce("razao_social", F.lit("")) == "", "RAZAO_SOCIAL_VAZIA"))
    reasons = F.concat_ws(";", unnamed, F.when(F.col("total") <= 0, "VALOR_NAO_POSITIVO"),
                          F.when(F.col("valor_despesas").isNull(), "VALOR_EXCESSIVO"),
                          F.when(~F.col("ano").between(2000, 2100), "ANO_INVALIDO"))
    return named.withColumn("motivo", F.nullif(reasons, F.lit("")))


def backlog_quarantine(files: DataFrame, operators: DataFrame) -> DataFrame:
    """The totals that ``backfill_history`` refuses, with every reason and the amount."""
    refused = backlog_totals(ingest.ledger_ingest_files(files), operators).where("motivo is not null")
    return refused.select("reg_ans", "ano", "trimestre", F.col("total").alias("valor_despesas"), "motivo")


def backfill_history(files: DataFrame, operators: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """Load every landed statement file into the expense facts: the merged table, one row per key.

    Totals that can't be facts are quarantined with their reasons. A rerun reads the same files
    into the same totals, so it changes nothing.
    """
    spark = files.sparkSession
    landed = ingest.ingest_to(files, f"{out_dir}/landed")
    landed.report.coalesce(1).write.parquet(f"{out_dir}/report")
    backlog_totals(landed.statements, operators).write.parquet(f"{out_dir}/totals")
    judged = spark.read.parquet(f"{out_dir}/totals")
    judged.where("motivo is not null").write.parquet(f"{out_dir}/quarantine")
    # An operator has one registration, so each key occurs once.
    fresh = judged.where("motivo is null").withColumn("batch_id", F.lit(0))
    update_facts(spark, f"{out_dir}/facts", stored, lambda facts: warehouse.merge_periods(facts, fresh))
    return read_facts(spark, f"{out_dir}/facts")


def etl_outputs_report(run: EtlRun) -> DataFrame:
    """One row per stage output with its row count."""
    frames = [run.consolidated, run.valid, run.rejects, run.enriched, run.unmatched, run.summary]
    parts = [f.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, f in zip(STAGE_OUTPUTS, frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class WarehouseTables:
    """The small tables as snapshots, and the folder of the fact table."""

    operators: SnapshotTable
    expenses: str
    summaries: SnapshotTable
    quarantine: SnapshotTable


def warehouse_tables(spark: SparkSession, root: str) -> WarehouseTables:
    return WarehouseTables(
        SnapshotTable(spark, f"{root}/operadoras_cadop", OPERATOR_SCHEMA),
        f"{root}/despesas_consolidadas",
        SnapshotTable(spark, f"{root}/despesas_agregadas", SUMMARY_SCHEMA),
        SnapshotTable(spark, f"{root}/quarantine"),
    )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table in a folder; empty if there is none."""
    if not is_complete(spark, path):
        return spark.createDataFrame([], EXPENSE_SCHEMA).select(*EXPENSE_COLUMNS)
    return spark.read.schema(EXPENSE_SCHEMA).parquet(path).select(*EXPENSE_COLUMNS)


def update_facts(spark: SparkSession, path: str, seed: DataFrame | None,
                 merge: Callable[[DataFrame], tuple[list[tuple[int, int]], DataFrame]]) -> None:
    """Change the fact table in a folder, which is partitioned by year and quarter.

    ``merge`` takes the stored facts and gives the periods that change, with their new rows. Only
    these are rewritten. ``seed`` has the facts to start from while there is no table. Merging
    the same input again changes nothing, so a load that stopped half-way is simply repeated.
    """
    work_dir(spark)
    if is_complete(spark, path):
        _, rows = merge(read_facts(spark, path))
        # The table can't be read while it is written.
        overwrite_partitions(rows.checkpoint(), path, ["ano", "trimestre"], ["cnpj"])
    else:
        stored = read_facts(spark, path) if seed is None else seed.select(*EXPENSE_COLUMNS)
        periods, changed = merge(stored)
        untouched = stored.where(~warehouse.period_filter(periods))
        overwrite_partitions(changed.unionByName(untouched), path, ["ano", "trimestre"], ["cnpj"])
        mark_complete(spark, path)


def load_facts(spark: SparkSession, path: str, batches: DataFrame, operators: DataFrame,
               seed: DataFrame | None = None) -> DataFrame:
    """Merge runs into the fact table, rewriting only the periods that they hold; the quarantined rows."""
    refused = []

    def merge(stored: DataFrame) -> tuple[list[tuple[int, int]], DataFrame]:
        load = warehouse.expense_changes(batches, stored, operators, checkpoint=True)
        refused.append(load.quarantined)
        return load.periods, load.changed

    update_facts(spark, path, seed, merge)
    return refused[0]


def _quarantine_rows(rows: DataFrame, table: str) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in rows.columns if c != "reason"]))
    return rows.select(F.lit(table).alias("table_name"), F.col("reason"), payload.alias("row"))


def warehouse_load(spark: SparkSession, root: str, registry: DataFrame, expense_batches: DataFrame,
                   summary_batches: DataFrame, seed: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Merge registry, consolidated and summary stage rows into the three tables, dimension first.

    Operators and summaries get a whole new snapshot or keep their old one; of the facts, the
    quarters in the input are rewritten. ``seed`` gives the stored tables (operators, expenses,
    summaries) used when ``root`` holds none yet. A rerun after a stop gives the same tables.
    """
    tables = warehouse_tables(spark, root)

    def current(table: SnapshotTable, fallback: DataFrame | None) -> DataFrame:
        if table.latest_path() is None and fallback is not None:
            return fallback
        return table.read()

    seed_ops, seed_facts, seed_sums = seed if seed is not None else (None, None, None)
    dim, dim_q = warehouse.load_registry(registry, current(tables.operators, seed_ops), checkpoint=True)
    tables.operators.write(dim, sort_within=["cnpj"])
    operators = tables.operators.read()

    fact_q = load_facts(spark, tables.expenses, expense_batches, operators, seed_facts)

    sums, sum_q = warehouse.load_aggregates(summary_batches, current(tables.summaries, seed_sums), checkpoint=True)
    tables.summaries.write(sums, sort_within=["razao_social", "uf"])

    quarantined = (_quarantine_rows(dim_q, "operators").unionByName(_quarantine_rows(fact_q, "expenses"))
                   .unionByName(_quarantine_rows(sum_q, "summaries")))
    tables.quarantine.write(quarantined)
    return read_facts(spark, tables.expenses)
