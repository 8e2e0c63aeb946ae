"""Proposed numbers against a comparison of all pairs, and answers by run against loading the tables anew for each run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.headers import norm_key
from ledgerlens.functions.ids import CNPJ_WEIGHTS_FIRST, CNPJ_WEIGHTS_SECOND
from ledgerlens.operators import analytics, validation, warehouse
from ledgerlens.operators.repair import propose_numbers
from ledgerlens.operators.run_answers import answers_by_run
from ledgerlens.sources.tables import Tables

STAGE = "batch_id long, cnpj string, razao_social string, trimestre string, ano string, valor_despesas string"


def with_check_digits(stem: str) -> str:
    for weights in (CNPJ_WEIGHTS_FIRST, CNPJ_WEIGHTS_SECOND):
        rest = sum(int(d) * w for d, w in zip(stem, weights, strict=True)) % 11
        stem += str(0 if rest < 2 else 11 - rest)
    return stem


def is_valid(number: str) -> bool:
    return len(number) == 14 and len(set(number)) > 1 and with_check_digits(number[:12]) == number


def one_slip(right: str, wrong: str) -> bool:
    if len(right) == len(wrong):
        apart = [i for i, (a, b) in enumerate(zip(right, wrong, strict=True)) if a != b]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1
                                   and right[apart[0]] == wrong[apart[1]] and right[apart[1]] == wrong[apart[0]])
    long, short = sorted((right, wrong), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def compared(rows, registry) -> list[tuple]:
    known = [("".join(c for c in r.cnpj or "" if c in "0123456789"), norm_key(r.razao_social)) for r in registry]
    known = {(number, key) for number, key in known if is_valid(number)}
    found = []
    for row in rows:
        key = norm_key(row.razao_social)
        by_name = {n for n, k in known if k == key and key}
        by_digits = {n for n, _ in known if one_slip(n, row.cnpj)}
        kinds = (("ambos", by_name & by_digits), ("nome", by_name), ("digitos", by_digits))
        kind, best = next(((k, n) for k, n in kinds if n), (None, ()))
        found.append((*row[:6], *((*best, kind) if len(best) == 1 else (None, None))))
    return sorted(found, key=repr)


def test_proposals_for_made_up_rows(spark):
    a, b, c, d = (with_check_digits(stem) for stem in ("112223330001", "998887770001", "445556660001", "445556660002"))
    registry = spark.createDataFrame([(a, "Saúde Ltda."), (f" {a[:2]}.{a[2:]}", "SAUDE LTDA"), (b, "Vida"), (c, "Gêmea"), (d, "gemea"),
                                      (a[:13], "Curta"), ("1" * 14, "Iguais"), (None, "Sem"), (b, None)], "cnpj string, razao_social string")
    changed, swapped = str((int(a[0]) + 1) % 10) + a[1:], a[:1] + a[2] + a[1] + a[3:]
    wrong = {changed: ("saude ltda", a, "ambos"), swapped: ("Outra", a, "digitos"), a[1:]: (None, a, "digitos"), f"{a}7": ("--", a, "digitos"),
             b[:4]: ("Vida!", b, "nome"), "0" + c[1:]: ("GEMEA", c, "ambos"), "77": ("Gêmea", None, None), "1" * 14: ("Iguais", None, None),
             "0" + b[1:]: ("Saude Ltda", a, "nome"), "": ("Sem", None, None), "5": ("Curta", None, None)}
    rows = [(1, number, name, "1", "2024", "5") for number, (name, *_) in wrong.items()]
    rows = spark.createDataFrame([*rows, rows[0], (1, a, "x", "1", "2024", "-5"), (1, None, "Vida", "1", "2024", "5")], STAGE)
    got = propose_numbers(rows, registry).collect()
    assert len(got) == len(wrong) + 2
    assert {r.cnpj: r[6:] for r in got if r.cnpj} == {number: tuple(answer) for number, (_, *answer) in wrong.items() if number}
    assert sorted(r.cnpj_proposto or "" for r in got if not r.cnpj) == ["", b]
    assert propose_numbers(rows, registry.limit(0)).where("cnpj_proposto is null").count() == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proposals_equal_a_comparison_of_all_pairs(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    rejected = validation.validate_consolidated(t.expense_batches).where(F.col("motivo").contains("CNPJ_INVALIDO"))
    got = propose_numbers(t.expense_batches, t.operator_registry).collect()
    assert sorted((tuple(r) for r in got), key=repr) == compared(rejected.collect(), t.operator_registry.collect())


def test_answers_equal_loading_the_tables_for_each_run(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    # Run 3 brings no facts and run 5 no summaries.
    expenses, sums = t.expense_batches.where("batch_id != 3").cache(), t.summary_batches.where("batch_id != 5").cache()
    expected = []
    for run in range(1, 9):
        facts = warehouse.load_expenses(expenses.where(F.col("batch_id") <= run), t.stored_expenses, t.stored_operators)[0].cache()
        states = warehouse.load_aggregates(sums.where(F.col("batch_id") <= run), t.stored_summaries)[0]
        expected += [(run, "growth_top5", r["rank"], r.cnpj, r.crescimento_percentual) for r in analytics.growth_top5(facts).collect()]
        expected += [(run, "above_average_count", 1, None, float(analytics.above_average_count(facts).first()[0]))]
        expected += [(run, "state_top5", r["rank"], r.uf, r.total_despesas_uf) for r in analytics.state_top5(states).collect()]
    got = answers_by_run(expenses, t.stored_expenses, t.stored_operators, sums, t.stored_summaries).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_answers_over_empty_tables(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    empty = [t.stored_expenses.limit(0), t.stored_operators.limit(0)], [t.stored_summaries.limit(0)]
    one = t.expense_batches.where("batch_id = 1")
    got = answers_by_run(one, *empty[0], t.summary_batches.limit(0), *empty[1]).collect()
    assert [tuple(r) for r in got] == [(1, "above_average_count", 1, None, 0.0)]
    assert not answers_by_run(one.limit(0), *empty[0], t.summary_batches.limit(0), *empty[1]).collect()
