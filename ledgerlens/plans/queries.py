"""The named questions and jobs, each a function of ``(spark, folder)``.

``folder`` holds the project's tables as ``<name>.parquet``. Each function reads what
it needs, runs the job over the whole tables and returns the answer as a DataFrame.
Jobs that write (stage files, snapshots, streams) write below a fresh folder inside
the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, catalog, history, ledger, ledger_audit, registry, repair, run_answers, validation, warehouse
from ..operators.ranking import latest_periods as _latest_periods
from ..schemas import EXPENSE_COLUMNS, EXPENSE_SCHEMA, OPERATOR_COLUMNS
from ..session import new_run_dir
from ..sources import archives, delimited, ingest, workbooks
from ..sources.html_links import listing_links as _listing_links
from ..sources.registry_files import download_times, read_registry_files, registry_report, registry_rows
from ..sources.stage_files import numbered_lines, single_part_file
from ..sources.tables import Tables, table_path
from . import jobs

# The listing page releases are discovered from.
RELEASE_ROOT = "https://dados.example/plano-saude/demonstracoes_contabeis/"
# Operator looked up by the detail and history questions, as a user would type it.
LOOKUP_CNPJ = "02.000.100/0001-43"
# Page shown by the operator list questions.
PAGE, PAGE_LIMIT = 3, 10
# Number of most recent periods a run works on.
RECENT_PERIODS = 3


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- warehouse analytics

def growth_top5(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.growth_top5(_t(spark, folder).stored_expenses)


def state_top5(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_top5(_t(spark, folder).stored_summaries)


def above_average_count(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.above_average_count(_t(spark, folder).stored_expenses, RECENT_PERIODS)


def statistics_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.statistics_summary(t.stored_expenses, t.stored_operators)


def ranked_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ranked_aggregates(_t(spark, folder).stored_summaries)


def operators_page(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.operators_page(_t(spark, folder).stored_operators, PAGE, PAGE_LIMIT)


def page_meta(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.page_meta(_t(spark, folder).stored_operators, PAGE, PAGE_LIMIT)


def operator_detail(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.operator_detail(_t(spark, folder).stored_operators, LOOKUP_CNPJ)


def expense_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.expense_history(_t(spark, folder).stored_expenses, LOOKUP_CNPJ)


def top_operators(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.top_operators(t.stored_expenses, t.stored_operators)


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.global_totals(_t(spark, folder).stored_expenses)


def operator_state_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.operator_state_stats(t.stored_expenses, t.stored_operators)


def latest_periods(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_periods(_t(spark, folder).stored_expenses, RECENT_PERIODS).select(*EXPENSE_COLUMNS)


def operator_growth_all(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.operator_growth_all(_t(spark, folder).stored_expenses)


def period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.period_over_period(_t(spark, folder).stored_expenses)


def state_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.state_period_totals(t.stored_expenses, t.stored_operators)


def approx_expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.approx_expense_quantiles(t.stored_expenses, t.stored_operators)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.orphan_facts(t.stored_expenses, t.stored_operators)


def period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.period_gaps(_t(spark, folder).stored_expenses)


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.format_measures(_t(spark, folder).stored_summaries)


# ---------------------------------------------------------------- registry

def cnpj_audit(spark: SparkSession, folder: str) -> DataFrame:
    return registry.cnpj_audit(_t(spark, folder).operator_registry)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return registry.normalize_dates(_t(spark, folder).operator_registry)


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    return registry.normalize_ids(_t(spark, folder).operator_registry)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return registry.normalize_text(_t(spark, folder).operator_registry)


def registry_clean(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_clean(_t(spark, folder).operator_registry)


def registry_latest(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_latest(_t(spark, folder).operator_registry)


def registry_latest_dated(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_latest_dated(_t(spark, folder).operator_registry)


def canonical_name(spark: SparkSession, folder: str) -> DataFrame:
    return registry.canonical_name(_t(spark, folder).operator_registry)


def registration_changes(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registration_changes(_t(spark, folder).operator_registry)


# ---------------------------------------------------------------- statement lines

def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.normalize_amounts(_t(spark, folder).ledger_lines)


def period_from_path(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.period_from_path(_t(spark, folder).ledger_lines)


def claims_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.claims_filter(_t(spark, folder).ledger_lines)


def quarterly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.quarterly_totals(_t(spark, folder).ledger_lines)


def consolidate_quarters(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.consolidate_job(spark, t.ledger_lines, t.operator_registry, new_run_dir(spark, "consolidate"),
                                RECENT_PERIODS)


def late_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.late_restatements(_t(spark, folder).ledger_lines)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.late_files(_t(spark, folder).ledger_lines)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.duplicate_lines(_t(spark, folder).ledger_lines)


def files_with_claims(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.files_with_claims(_t(spark, folder).ledger_lines)


def approx_operators_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.approx_operators_per_period(_t(spark, folder).ledger_lines)


def unmatched_registrations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.unmatched_registrations(t.ledger_lines, t.operator_registry)


# ---------------------------------------------------------------- stage rows

def validate_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.validate_job(_t(spark, folder).expense_batches, new_run_dir(spark, "validation"))


def validation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validation_reasons(validation.validate_consolidated(_t(spark, folder).expense_batches))


def enrich_validated(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.enrich_job(t.expense_batches, t.operator_registry, new_run_dir(spark, "enrichment"))


def aggregate_operator_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    summary = validation.aggregate_operator_state(validation.enrich_validated(t.expense_batches,
                                                                              t.operator_registry))
    jobs.export_summary_rows(summary, new_run_dir(spark, "summary") + "/despesas_agregadas", compressed=False)
    return summary


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.quality_counts(t.expense_batches, t.operator_registry)


def expense_gate(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.expense_gate(_t(spark, folder).expense_batches)


def aggregate_gate(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.aggregate_gate(_t(spark, folder).summary_batches)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.duplicate_key_report(_t(spark, folder).expense_batches)


def expense_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.expense_restatements(_t(spark, folder).expense_batches)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return warehouse.constraint_violations(t.operator_registry, t.expense_batches, t.summary_batches,
                                           t.stored_operators)


# ---------------------------------------------------------------- warehouse loads

def load_registry(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    tables = jobs.warehouse_tables(spark, new_run_dir(spark, "warehouse"))
    merged, quarantined = warehouse.load_registry(t.operator_registry, t.stored_operators, checkpoint=True)
    tables.operators.write(merged, sort_within=["cnpj"])
    tables.quarantine.write(jobs._quarantine_rows(quarantined, "operators"))
    return tables.operators.read().select(*OPERATOR_COLUMNS)


def load_expenses(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    tables = jobs.warehouse_tables(spark, new_run_dir(spark, "warehouse"))
    quarantined = jobs.load_facts(spark, tables.expenses, t.expense_batches, t.stored_operators, t.stored_expenses)
    tables.quarantine.write(jobs._quarantine_rows(quarantined, "expenses"))
    return jobs.read_facts(spark, tables.expenses)


def load_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    tables = jobs.warehouse_tables(spark, new_run_dir(spark, "warehouse"))
    merged, quarantined = warehouse.load_aggregates(t.summary_batches, t.stored_summaries, checkpoint=True)
    tables.summaries.write(merged, sort_within=["razao_social", "uf"])
    tables.quarantine.write(jobs._quarantine_rows(quarantined, "summaries"))
    return tables.summaries.read()


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.warehouse_load(spark, new_run_dir(spark, "warehouse"), t.operator_registry, t.expense_batches,
                               t.summary_batches, seed=(t.stored_operators, t.stored_expenses, t.stored_summaries))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    summaries = _t(spark, folder).stored_summaries
    out = new_run_dir(spark, "export") + "/despesas_agregadas"
    jobs.export_summary_rows(summaries, out)
    return numbered_lines(spark, single_part_file(spark, out)).select(F.col("line_no").cast("int"), "line")


# ---------------------------------------------------------------- listing pages

def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    return _listing_links(_t(spark, folder).listing_pages)


def release_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.release_catalog(_t(spark, folder).listing_pages, RELEASE_ROOT)


def release_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.release_discovery(_t(spark, folder).listing_pages, RELEASE_ROOT, RECENT_PERIODS)


def registry_link(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.registry_link(_t(spark, folder).listing_pages)


def pending_releases(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.pending_releases(t.listing_pages, t.ledger_files.select("path"), RELEASE_ROOT, RECENT_PERIODS)


def listing_crawl_depth(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.listing_crawl_depth(_t(spark, folder).listing_pages, RELEASE_ROOT)


# ---------------------------------------------------------------- landed raw files

def zip_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archives.zip_scan(_t(spark, folder).ledger_files)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_report(_t(spark, folder).ledger_files)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.file_manifest(_t(spark, folder).ledger_files)


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Dialect of each landed text file (archive members are profiled inside the ingest)."""
    return delimited.delimited_scan(_t(spark, folder).ledger_files)


def harmonize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.harmonize_headers(_t(spark, folder).ledger_files)


def xlsx_scan(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.xlsx_scan(archives.with_members(_t(spark, folder).ledger_files))


def ledger_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ledger_ingest_files(_t(spark, folder).ledger_files)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_report(_t(spark, folder).ledger_files)


def ledger_union(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.ledger_union(t.ledger_lines, t.ledger_files)


def full_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    run = jobs.etl_run(spark, t.ledger_files, t.operator_registry, new_run_dir(spark, "etl"), RECENT_PERIODS)
    return jobs.etl_outputs_report(run)


# ---------------------------------------------------------------- streams

def stream_quarterly_totals(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.totals import run_quarterly_totals
    run = new_run_dir(spark, "stream_totals")
    return run_quarterly_totals(spark, table_path(folder, "ledger_lines"), f"{run}/totals", f"{run}/checkpoint")


def stream_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.validation import run_validation_split
    run = new_run_dir(spark, "stream_validation")
    return run_validation_split(spark, table_path(folder, "expense_batches"), f"{run}/out", f"{run}/checkpoint")


def stream_expense_loads(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.loads import run_expense_loads
    t = _t(spark, folder)
    run = new_run_dir(spark, "stream_loads")
    return run_expense_loads(spark, table_path(folder, "expense_batches"), t.stored_expenses, t.stored_operators,
                             f"{run}/out", f"{run}/checkpoint").select(*EXPENSE_COLUMNS)



# ---------------------------------------------------------------- history and audits

def rolling_year_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses over rolling years per operator, with growth on the year before."""
    return history.rolling_year_expenses(_t(spark, folder).stored_expenses)


def registry_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every usable registry download; a report beside them names what refused files lack."""
    out = new_run_dir(spark, "registry")
    read_registry_files(_t(spark, folder).registry_files).write.parquet(f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    registry_report(raw).coalesce(1).write.parquet(f"{out}/report")
    return registry_rows(raw)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past registration, name, category and state of each operator."""
    return jobs.registry_history_job(_t(spark, folder).registry_files, new_run_dir(spark, "registry"))


def expenses_as_registered(spark: SparkSession, folder: str) -> DataFrame:
    """Stored expenses with the category and state that held at each quarter's end."""
    return history.expenses_as_registered(_t(spark, folder).stored_expenses, registry_history(spark, folder))


def statement_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, claims lines, unreadable amounts and blank registrations of each statement file."""
    return ledger_audit.statement_line_audit(_t(spark, folder).ledger_lines)


def claims_expense_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Claims expense as the movement of top-level accounts, which nested accounts don't distort."""
    return ledger_audit.claims_expense_restated(_t(spark, folder).ledger_lines)


def reconcile_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts that differ from what the statement lines add up to, so they get reloaded."""
    t = _t(spark, folder)
    return ledger_audit.reconcile_facts(t.ledger_lines, t.stored_operators, t.stored_expenses)


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """The expense facts after loading the whole backlog of statement files."""
    t = _t(spark, folder)
    return jobs.backfill_history(t.landed_files, t.stored_operators, t.stored_expenses, new_run_dir(spark, "backfill"))


def publish_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the published file of claims totals for the latest quarters."""
    return jobs.publish_consolidated(consolidate_quarters(spark, folder), new_run_dir(spark, "publish"))


def backfill_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the backlog that can't be loaded, with their reasons and amounts."""
    t = _t(spark, folder)
    return jobs.backlog_quarantine(t.landed_files, t.stored_operators)


def loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Claims expense in per cent of premium revenue, per registration and quarter."""
    return ledger_audit.loss_ratio(_t(spark, folder).ledger_lines)


def load_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount about to be loaded beside the operator's usual one, to find misread amounts."""
    t = _t(spark, folder)
    return warehouse.load_outliers(t.expense_batches, t.stored_expenses)


def registry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Operators that are missing from a download between two that hold them, which tells a bad download."""
    path = new_run_dir(spark, "registry") + "/raw"
    read_registry_files(_t(spark, folder).registry_downloads).write.parquet(path)
    raw = spark.read.parquet(path)
    return history.missing_from_downloads(registry_rows(raw), download_times(raw))


def reject_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The right CNPJ for rows that were rejected over a bad one, so that their amounts can be loaded."""
    t = _t(spark, folder)
    return repair.propose_numbers(t.expense_batches, t.operator_registry)


def answers_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The analytical answers after each past run, to explain why a published one changed."""
    t = _t(spark, folder)
    return run_answers.answers_by_run(t.expense_batches, t.stored_expenses, t.stored_operators, t.summary_batches, t.stored_summaries)
