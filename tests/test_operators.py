"""Hand-worked end-to-end case plus properties of the registry, warehouse and ranking steps."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import analytics, ledger, registry, validation, warehouse
from ledgerlens.operators.ranking import global_rank
from ledgerlens.schemas import OPERATOR_SCHEMA, REGISTRY_COLUMNS


def _registry(spark, rows):
    full = []
    for reg, cnpj, name, uf, date in rows:
        rec = dict.fromkeys(REGISTRY_COLUMNS)
        rec.update(registro_operadora=reg, cnpj=cnpj, razao_social=name, uf=uf, data_registro_ans=date,
                   modalidade="Medicina de Grupo")
        full.append(tuple(rec[c] for c in REGISTRY_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))


def _lines(spark, rows):
    schema = ("source_path string, line_no bigint, file_modified_at timestamp, data string, reg_ans string, "
              "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")
    landed = dt.datetime(2026, 1, 5)
    out = []
    for i, (period, reg, amount, desc) in enumerate(rows):
        path = f"{period[-4:]}/{period}/{period}_lote/{period}.csv"
        out.append((path, i + 2, landed, None, reg, "411", desc, None, amount))
    return spark.createDataFrame(out, schema)


CLAIMS = "Despesas com Eventos"


def test_consolidate_validate_enrich_aggregate(spark):
    reg = _registry(spark, [
        ("100001", "11222333000181", "ALFA", "SP", "2010-01-01"),
        ("100009", "11222333000181", "ALFA NOVA", "SP", "2020-01-01"),
        ("100002", "11444777000161", "BETA", "RJ", "2015-06-30"),
        ("100003", "11222333000182", "DELTA", "MG", "2012-03-04"),
    ])
    rows = [("4T2024", "100001", "999,00", CLAIMS), ("1T2025", "100001", "60,00", CLAIMS),
            ("1T2025", "100001", "40,00", CLAIMS), ("2T2025", "100001", "200,00", CLAIMS),
            ("3T2025", "100001", "300,00", CLAIMS), ("1T2025", "100002", "1.000,00", CLAIMS),
            ("2T2025", "100002", "-5,00", CLAIMS), ("3T2025", "100002", "1.500,00", CLAIMS),
            ("1T2025", "100003", "50,00", CLAIMS), ("3T2025", "100003", "200,00", CLAIMS),
            ("2T2025", "100777", "10,00", CLAIMS)]
    rows += [(p, "100001", "123,00", "Despesas administrativas") for p in ("1T2025", "2T2025", "3T2025")]
    lines = _lines(spark, rows)
    cons = ledger.consolidate_quarters(lines, reg, 3)
    got = {(r.cnpj, r.razao_social, r.ano, r.trimestre): r.valor_despesas for r in cons.collect()}
    assert len(got) == 9
    assert all(k[2] == 2025 for k in got)
    assert got[("11222333000181", "ALFA NOVA", 2025, 1)] == Decimal("100.00000")
    assert got[(None, None, 2025, 2)] == Decimal("10.00000")

    stage = cons.select(F.lit(1).cast("long").alias("batch_id"), "cnpj", "razao_social",
                        F.col("trimestre").cast("string").alias("trimestre"), F.col("ano").cast("string").alias("ano"),
                        F.col("valor_despesas").cast("string").alias("valor_despesas"))
    checked = validation.validate_consolidated(stage)
    reasons = sorted((r.razao_social or "", r.motivo) for r in checked.where(~F.col("valid")).collect())
    assert reasons == [("", "CNPJ_INVALIDO;RAZAO_SOCIAL_VAZIA"), ("BETA", "VALOR_NAO_POSITIVO"),
                       ("DELTA", "CNPJ_INVALIDO"), ("DELTA", "CNPJ_INVALIDO")]
    assert checked.where("valid").count() == 5

    enriched = validation.enrich(validation.valid_rows(checked), reg)
    assert enriched.count() == 5 and enriched.where("unmatched").count() == 0
    assert {r.registro_ans for r in enriched.where(F.col("razao_social") == "ALFA NOVA").collect()} == {"100009"}

    summary = {(r.razao_social, r.uf): r for r in validation.aggregate_operator_state(enriched).collect()}
    beta, alfa = summary[("BETA", "RJ")], summary[("ALFA NOVA", "SP")]
    assert (beta.total_despesas, beta.media_despesas, beta.desvio_padrao_despesas, beta.rank) == (2500, 1250, 250, 1)
    assert (alfa.total_despesas, alfa.media_despesas, alfa.rank) == (600, 200, 2)
    assert round(alfa.desvio_padrao_despesas, 5) == 81.64966


def test_latest_registry_rows_disagree_on_undated(spark):
    reg = _registry(spark, [("1", "11222333000181", "A2010", "SP", "2010-01-01"),
                            ("2", "11222333000181", "A2020", "SP", "2020-01-01"),
                            ("3", "11222333000181", "AUNDATED", "SP", None)])
    assert registry.registry_latest(reg).first().razao_social == "AUNDATED"
    assert registry.registry_latest_dated(reg).first().razao_social == "A2020"
    assert registry.canonical_name(reg).first().razao_social == "AUNDATED"


def _dim(spark, rows):
    full = []
    for cnpj, name, date in rows:
        rec = {f.name: None for f in OPERATOR_SCHEMA.fields}
        rec.update(cnpj=cnpj, razao_social=name, data_registro_ans=date)
        full.append(tuple(rec[f.name] for f in OPERATOR_SCHEMA.fields))
    return spark.createDataFrame(full, OPERATOR_SCHEMA)


def test_registry_merge_rule(spark):
    d = dt.date
    stored = _dim(spark, [("11222333000181", "S1", d(2020, 1, 1)), ("11444777000161", "S2", d(2020, 1, 1)),
                          ("12345678000195", "S3", None), ("00000000000191", "S4", d(2020, 1, 1)),
                          ("11222333000262", "S5", None)])
    incoming = _dim(spark, [("11222333000181", "N1", d(2021, 1, 1)), ("11444777000161", "N2", d(2019, 1, 1)),
                            ("12345678000195", "N3", d(2019, 1, 1)), ("00000000000191", "N4", None),
                            ("11222333000262", "N5", None), ("99999999000191", "N6", None)])
    merged = {r.cnpj: r.razao_social for r in warehouse.merge_registry(stored, incoming).collect()}
    assert merged == {"11222333000181": "N1", "11444777000161": "S2", "12345678000195": "N3",
                      "00000000000191": "S4", "11222333000262": "S5", "99999999000191": "N6"}
    again = {r.cnpj: r.razao_social for r in warehouse.merge_registry(
        warehouse.merge_registry(stored, incoming), incoming).collect()}
    assert again == merged


def test_load_expenses_quarantines_and_is_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet")
         for n in ("expense_batches", "stored_expenses", "stored_operators")}
    merged, quarantined = warehouse.load_expenses(t["expense_batches"], t["stored_expenses"], t["stored_operators"])
    assert merged.groupBy("cnpj", "ano", "trimestre").count().where("count > 1").count() == 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    again, _ = warehouse.load_expenses(t["expense_batches"], merged, t["stored_operators"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_global_rank_matches_sorted_order(spark):
    random.seed(7)
    rows = [(random.randint(0, 50), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(13)
    ranked = global_rank(df, [F.desc("v"), F.asc("k")])
    got = [(r.rank, r.v, r.k) for r in ranked.orderBy("rank").collect()]
    expected = [(i + 1, v, k) for i, (v, k) in enumerate(sorted(rows, key=lambda x: (-x[0], x[1])))]
    assert got == expected


def test_paging_is_disjoint_and_complete(spark, data_root):
    ops = spark.read.parquet(f"{data_root}/sf0.01/stored_operators.parquet")
    total = analytics.page_meta(ops, 1, 7).first()
    seen = []
    for page in range(1, total.total_pages + 2):
        seen += [r.cnpj for r in analytics.operators_page(ops, page, 7).collect()]
    assert len(seen) == total.total == len(set(seen))


def test_empty_facts_give_zero_totals(spark):
    empty = spark.createDataFrame([], "cnpj string, razao_social string, trimestre int, ano int, "
                                      "valor_despesas decimal(18,5)")
    assert tuple(analytics.global_totals(empty).first()) == (0.0, 0.0)
    ops = _dim(spark, [])
    row = analytics.statistics_summary(empty, ops).first()
    assert row.top_operadoras == [] and row.total == 0.0


def test_options_undated_policy_strict_loads_and_collation(spark, data_root):
    import pytest

    reg = _registry(spark, [("1", "11222333000181", "A2020", "SP", "2020-01-01"),
                            ("2", "11222333000181", "AUNDATED", "SP", None)])
    assert registry.registry_latest(reg, undated_wins=False).first().razao_social == "A2020"
    clean = registry.registry_clean(reg)
    assert registry.best_dated_per_cnpj(clean, undated_wins=True).first().razao_social == "AUNDATED"

    folder = f"{data_root}/odd"
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet")
         for n in ("expense_batches", "stored_expenses", "stored_operators")}
    with pytest.raises(warehouse.QuarantineError):
        warehouse.load_expenses(t["expense_batches"], t["stored_expenses"], t["stored_operators"], strict=True)

    ops = _dim(spark, [("1", "Ébano", None), ("2", "Zeta", None), ("3", "Alfa", None)])
    binary = [r.razao_social for r in analytics.operators_page(ops, 1, 10).collect()]
    assert binary == ["Alfa", "Zeta", "Ébano"]
    localized = [r.razao_social for r in analytics.operators_page(ops, 1, 10, collation="pt").collect()]
    assert localized == ["Alfa", "Ébano", "Zeta"]


def test_blank_registration_is_a_null_key_that_never_joins(spark):
    reg = _registry(spark, [("", "11222333000181", "VAZIO", "SP", "2020-01-01"),
                            ("100001", "11444777000161", "BETA", "RJ", "2020-01-01")])
    lines = _lines(spark, [("1T2025", "  ", "10,00", CLAIMS), ("1T2025", None, "5,00", CLAIMS),
                           ("1T2025", " 100001\t", "1,00", CLAIMS)])
    totals = {r.reg_ans: (r.valor_despesas, r.lines) for r in ledger.quarterly_totals(lines).collect()}
    assert totals == {None: (Decimal("15.00000"), 2), "100001": (Decimal("1.00000"), 1)}
    named = {(r.cnpj, r.razao_social) for r in ledger.consolidate_quarters(lines, reg).collect()}
    assert named == {(None, None), ("11444777000161", "BETA")}


def test_fact_gate_checks_length_not_check_digits(spark):
    batches = spark.createDataFrame(
        [("11.222.333/0001-82", " DELTA ", "1", "2025", "10,5", 1, None),
         ("11222333000182", "DELTA", "1", "2025", "10,5", 1, None),
         ("1122233300018", "CURTO", "1", "2025", "1", 1, None)],
        "cnpj string, razao_social string, trimestre string, ano string, valor_despesas string, batch_id long, "
        "loaded_at timestamp")
    gated = warehouse.expense_gate(batches).collect()
    assert [(r.cnpj, r.razao_social, r.valor_despesas) for r in gated] == \
        [("11222333000182", "DELTA", Decimal("10.50000"))] * 2
    ops = _dim(spark, [("11222333000182", "DELTA", None)])
    empty = spark.createDataFrame([], "cnpj string, razao_social string, trimestre int, ano int, "
                                      "valor_despesas decimal(18,5)")
    merged, quarantined = warehouse.load_expenses(batches, empty, ops)
    # The same key twice in one run is quarantined, not summed.
    assert merged.count() == 0
    assert {r.reason for r in quarantined.collect()} == {"duplicate_key"}


def test_ties_are_broken_by_key(spark):
    facts = spark.createDataFrame(
        [("c", "N", 1, 2025, Decimal("5")), ("a", "N", 1, 2025, Decimal("5")), ("b", "N", 1, 2025, Decimal("5"))],
        "cnpj string, razao_social string, trimestre int, ano int, valor_despesas decimal(18,5)")
    ops = _dim(spark, [])
    assert [r.cnpj for r in analytics.top_operators(facts, ops, 2).collect()] == ["a", "b"]
