"""Streams resume without losing or double counting; sketches stay within their error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.operators import analytics, ledger, warehouse
from ledgerlens.operators.validation import validate_consolidated
from ledgerlens.streaming.loads import run_expense_loads
from ledgerlens.streaming.totals import run_quarterly_totals
from ledgerlens.streaming.validation import run_validation_split


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` parquet files, one folder per part, in reverse part order."""
    paths = []
    for i in reversed(range(parts)):
        path = f"{folder}/part={i:03d}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_totals_resume_and_ignore_copies(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/ledger_lines.parquet")
    parts = lines.withColumn("_part", (F.abs(F.hash("source_path", "line_no")) % 4).cast("int"))
    src = f"{scratch}/src"
    os.makedirs(src)
    staged = f"{scratch}/staged"
    paths = _split(parts, staged, 4)
    # First run sees two part files (newest period order is not respected on purpose).
    for p in paths[:2]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    first = run_quarterly_totals(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    assert first.count() > 0
    # The rest lands later, plus a copy of the first part: the copy must change nothing.
    for p in paths[2:]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    lines.limit(500).write.parquet(f"{src}/part=999")
    final = run_quarterly_totals(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=2)
    expected = ledger.quarterly_totals(lines)
    assert sorted(final.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_stream_validation_and_loads_match_batch(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    batches = spark.read.parquet(f"{folder}/expense_batches.parquet")
    src = f"{scratch}/batches"
    for (bid,) in batches.select("batch_id").distinct().orderBy("batch_id").collect():
        batches.where(F.col("batch_id") == bid).coalesce(1).write.parquet(f"{src}/batch={bid:04d}")
    split = run_validation_split(spark, src, f"{scratch}/v", f"{scratch}/vck", max_files_per_trigger=1)
    assert sorted(split.collect(), key=repr) == sorted(validate_consolidated(batches).collect(), key=repr)

    stored = spark.read.parquet(f"{folder}/stored_expenses.parquet")
    ops = spark.read.parquet(f"{folder}/stored_operators.parquet")
    streamed = run_expense_loads(spark, src, stored, ops, f"{scratch}/l", f"{scratch}/lck", max_files_per_trigger=1)
    merged, _ = warehouse.load_expenses(batches, stored, ops)
    assert sorted(streamed.collect()) == sorted(merged.select(*streamed.columns).collect())
    again = run_expense_loads(spark, src, stored, ops, f"{scratch}/l", f"{scratch}/lck", max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(streamed.collect())


def test_approx_operators_within_five_percent(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.1/ledger_lines.parquet")
    approx = {(r.ano, r.trimestre): r.approx_operators for r in ledger.approx_operators_per_period(lines).collect()}
    exact_df = (ledger.claims_filter(ledger.eligible_lines(lines))
                .select("ano", "trimestre", ledger.registration_key().alias("k")).where(F.col("k").isNotNull())
                .groupBy("ano", "trimestre").agg(F.countDistinct("k").alias("n")))
    exact = {(r.ano, r.trimestre): r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent(spark, data_root):
    facts = spark.read.parquet(f"{data_root}/sf0.1/stored_expenses.parquet")
    ops = spark.read.parquet(f"{data_root}/sf0.1/stored_operators.parquet")
    got = {r.uf: r for r in analytics.approx_expense_quantiles(facts, ops).collect()}
    values: dict[str, list[float]] = {}
    for r in analytics.with_state(facts, ops, "inner").where(F.col("uf").isNotNull()).collect():
        values.setdefault(r.uf, []).append(float(r.valor_despesas))
    for uf, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in ((0.5, got[uf].p50), (0.9, got[uf].p90)):
            exact = next(v for i, v in enumerate(vals, start=1) if i >= q * n)
            assert abs(est - exact) <= 0.01 * abs(exact)
        assert got[uf].rows == n
