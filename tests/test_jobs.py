"""End-to-end jobs: stage outputs of one ETL run, empty inputs, and warehouse reruns."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ledgerlens.operators import ledger
from ledgerlens.plans import jobs
from ledgerlens.schemas import EXPENSE_COLUMNS


def _tables(spark, folder, *names):
    return [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in names]


def test_etl_run_outputs_are_consistent_and_published(spark, data_root, scratch):
    files, registry = _tables(spark, os.path.join(data_root, "sf0.01"), "ledger_files", "operator_registry")
    run = jobs.etl_run(spark, files, registry, os.path.join(scratch, "etl"))
    n = {name: frame.count() for name, frame in zip(jobs.STAGE_OUTPUTS, [run.consolidated, run.valid, run.rejects,
                                                                           run.enriched, run.unmatched, run.summary])}
    assert n["consolidated"] > 0
    assert n["valid"] + n["rejects"] == n["consolidated"]
    assert n["enriched"] == n["valid"] and n["unmatched"] <= n["enriched"]
    assert run.consolidated.select("ano", "trimestre").distinct().count() <= 3
    for name in ("consolidado_despesas", "consolidado_validado", "inconsistencias_validacao",
                 "consolidado_enriquecido", "inconsistencias_enriquecimento", "despesas_agregadas"):
        parts = glob.glob(os.path.join(scratch, "etl", "csv", name, "part-*"))
        assert parts, name
        with open(sorted(parts)[0], "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf", name
    summary_parts = glob.glob(os.path.join(scratch, "etl", "csv", "despesas_agregadas", "part-*"))
    assert len(summary_parts) == 1
    with open(summary_parts[0], encoding="utf-8-sig") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "RazaoSocial,UF,TotalDespesas,MediaDespesas,DesvioPadraoDespesas"
    assert all(len(line.rsplit(",", 3)[1].split(".")[1]) == 5 for line in lines[1:])


def test_consolidation_without_matching_lines_keeps_schema(spark, data_root):
    lines, registry = _tables(spark, os.path.join(data_root, "odd"), "ledger_lines", "operator_registry")
    nothing = lines.where(F.lit(False))
    out = ledger.consolidate_quarters(nothing, registry)
    assert out.count() == 0
    assert out.columns == EXPENSE_COLUMNS


def test_warehouse_rerun_gives_the_same_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    registry, eb, sb, so, se, ss = _tables(spark, folder, "operator_registry", "expense_batches", "summary_batches",
                                           "stored_operators", "stored_expenses", "stored_summaries")
    root = os.path.join(scratch, "warehouse")
    first = jobs.warehouse_load(spark, root, registry, eb, sb, seed=(so, se, ss))
    first_rows = sorted(first.collect(), key=repr)
    second = jobs.warehouse_load(spark, root, registry, eb, sb, seed=(so, se, ss))
    assert sorted(second.collect(), key=repr) == first_rows
    tables = jobs.warehouse_tables(spark, root)
    assert tables.operators.versions() == [1, 2]
    ops = [sorted(spark.read.parquet(f"{tables.operators.root}/v{v:06d}").collect(), key=repr) for v in (1, 2)]
    assert ops[0] == ops[1]
