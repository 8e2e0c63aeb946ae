"""Physical-plan checks: JVM-only expressions, pruned scans, few shuffles, partition pruning."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import queries

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")

# Queries over the stored tables, statement lines and stage rows: no Python in their plans.
JVM_ONLY = [
    "growth_top5", "state_top5", "above_average_count", "statistics_summary", "top_operators", "global_totals",
    "operator_state_stats", "latest_periods", "operator_growth_all", "period_over_period", "state_period_totals",
    "approx_expense_quantiles", "orphan_facts", "format_measures", "cnpj_audit", "normalize_dates",
    "normalize_ids", "normalize_text", "registry_clean", "registry_latest", "registry_latest_dated",
    "canonical_name", "registration_changes", "normalize_amounts", "period_from_path", "claims_filter",
    "quarterly_totals", "late_restatements", "late_files", "duplicate_lines", "files_with_claims",
    "approx_operators_per_period", "unmatched_registrations", "validate_consolidated", "validation_reasons",
    "enrich_validated", "quality_counts", "expense_gate", "aggregate_gate", "duplicate_key_report",
    "expense_restatements", "constraint_violations", "operators_page", "page_meta", "operator_detail",
    "expense_history", "period_gaps",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, folder, name):
    plan = _plan(getattr(queries, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_totals_scan_is_pruned_and_shuffles_once_per_aggregate(spark, folder):
    df = queries.quarterly_totals(spark, folder)
    formatted = _plan(df)
    assert "vl_saldo_inicial" not in formatted and "cd_conta_contabil" not in formatted
    # One exchange de-duplicates lines, one combines partial totals; nothing else moves rows.
    assert formatted.count("Exchange hashpartitioning") == 2, formatted


def test_chosen_periods_filter_without_a_join(spark, folder):
    plan = _plan(queries.latest_periods(spark, folder))
    assert "Join" not in plan and "Exchange" not in plan, plan


def test_lines_stored_by_period_are_pruned(spark, data_root, scratch):
    from ledgerlens.operators import ledger

    lines = spark.read.parquet(os.path.join(data_root, "odd", "ledger_lines.parquet"))
    registry = spark.read.parquet(os.path.join(data_root, "odd", "operator_registry.parquet"))
    path = os.path.join(scratch, "lines")
    ledger.store_lines_by_period(lines, path)
    stored = spark.read.parquet(path)
    flat = ledger.consolidate_quarters(lines, registry)
    by_period = ledger.consolidate_quarters(stored, registry)
    assert sorted(by_period.collect(), key=repr) == sorted(flat.collect(), key=repr)
    totals_plan = _plan(ledger.period_totals_latest(stored))
    pruning = totals_plan[totals_plan.index("PartitionFilters: ["):].split("]")[0]
    assert "ano" in pruning and "trimestre" in pruning, totals_plan
