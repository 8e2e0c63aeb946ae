"""Hand-worked answers of the checks around a load: ratios, refusals, neighbours and gaps. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import history, ledger_audit, warehouse
from ledgerlens.plans import jobs

CLAIM = "Despesas com eventos"
STATEMENTS = "source_path string, ano int, trimestre int, reg_ans string, descricao string, vl_saldo_final decimal(18,5)"


def test_loss_ratio(spark):
    def line(number, reg, code, text, before, after):
        return "2024/1T2024/a.csv", number, reg, code, text, before, after

    lines = spark.createDataFrame([
        line(1, "1", "41", CLAIM, "10", "40"), line(2, "1", "411", CLAIM, "0", "25"),  # the child account is nested
        line(3, "1", " 311", "Receita", "0", "90,00"), line(4, "1", "3111", CLAIM, "0", "5"), line(3, "1", " 311", "Receita", "0", "90,00"),
        line(5, "2", "41", CLAIM, "0", "7"), line(6, "3", "31", "Receita", "5", "5"), line(7, "3", "41", CLAIM, "0", "1"),
        line(8, " ", "31", "Receita", "0", "9"), line(9, "4", "32", "Receita", "0", "9")],
        "source_path string, line_no long, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
        "vl_saldo_final string")
    got = {r.reg_ans: (r.eventos, r.contraprestacoes, r.sinistralidade) for r in ledger_audit.loss_ratio(lines).collect()}
    # Account 3111 is a claims account by its text and nested among premiums only.
    assert got == {"1": (35, 90, 38.89), "2": (7, None, None), "3": (1, 0, None)}


def test_refused_totals_list_every_reason_and_none_is_loaded(spark):
    rows = [("p", 2024, 1, reg, CLAIM, Decimal(value)) for reg, value in
            ((" ", "5"), (None, "-9"), ("no", "1"), ("two", "0"), ("blank", "3"), ("ok", "2"), ("ok2", "-2"))]
    rows += [("p", 1999, 1, "ok", CLAIM, Decimal("1"))] + [("p", 2024, 2, "ok", CLAIM, Decimal("9999999999999"))] * 2
    operators = spark.createDataFrame([("a", "two", "A"), ("b", "two", "B"), ("c", "blank", "  "), ("d", "ok", "D"), ("e", "ok2", "E")],
                                      "cnpj string, registro_operadora string, razao_social string")
    totals = jobs.backlog_totals(spark.createDataFrame(rows, STATEMENTS), operators).collect()
    assert {(r.reg_ans, r.ano, r.trimestre): r.motivo for r in totals} == {
        (None, 2024, 1): "REGISTRO_VAZIO;VALOR_NAO_POSITIVO", ("no", 2024, 1): "OPERADORA_AUSENTE",
        ("two", 2024, 1): "OPERADORA_AMBIGUA;VALOR_NAO_POSITIVO", ("blank", 2024, 1): "RAZAO_SOCIAL_VAZIA", ("ok", 2024, 1): None,
        ("ok2", 2024, 1): "VALOR_NAO_POSITIVO", ("ok", 1999, 1): "ANO_INVALIDO", ("ok", 2024, 2): "VALOR_EXCESSIVO"}


def test_amounts_beside_their_neighbours(spark):
    key = "11222333000181"
    stored = spark.createDataFrame([(key, "N", q, y, Decimal(v)) for y, q, v in
                                    ((2022, 4, 900), (2023, 1, 10), (2023, 4, 30), (2024, 1, 20), (2025, 1, 40), (2025, 2, 900))],
                                   "cnpj string, razao_social string, trimestre int, ano int, valor_despesas decimal(18,5)")
    batches = spark.createDataFrame([(1, key, "N", "1", "2024", "25000"), (1, key, "N", "1", "2024", "25000"), (2, "9" * 14, "N", "1", "2024", "1")],
                                    "batch_id long, cnpj string, razao_social string, trimestre string, ano string, valor_despesas string")
    got = sorted((r.batch_id, r.vizinhos, r.valor_tipico, r.razao) for r in warehouse.load_outliers(batches, stored).collect())
    assert got == [(1, 4, 25.0, 1000.0), (1, 4, 25.0, 1000.0), (2, 0, None, None)]


def test_gaps_between_downloads(spark):
    times = [dt.datetime(2024, m, 1) for m in range(1, 7)]
    held = {"1" * 14: (1, 2, 5), "2" * 14: (2, 3, 5, 6), "3" * 14: (1, 2), "4" * 14: (4,), "5": (1, 3)}
    rows = spark.createDataFrame([(f" {c} ", times[m - 1]) for c, months in held.items() for m in months] * 2,
                                 "cnpj string, snapshot_at timestamp")
    # The download of April has one row, that of March counts twice.
    downloads = spark.createDataFrame([(t,) for t in [*times, times[2]]], "snapshot_at timestamp")
    got = sorted((r.cnpj[0], r.snapshot_at.month, r.last_seen.month, r.next_seen.month, r.missing_operators, r.expected_operators)
                 for r in history.missing_from_downloads(rows, downloads).collect())
    assert got == [("1", 3, 2, 5, 1, 2), ("1", 4, 2, 5, 2, 2), ("2", 4, 3, 5, 2, 2)]
    assert history.missing_from_downloads(rows.limit(0), downloads).count() == 0
