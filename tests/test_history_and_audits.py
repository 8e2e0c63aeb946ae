"""Hand-worked answers for history, audit, gate and raw-file rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import warnings
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import analytics, history, ledger, ledger_audit, warehouse
from ledgerlens.plans import jobs
from ledgerlens.sources import archives, delimited, ingest
from ledgerlens.sources.registry_files import read_registry_files, registry_report, registry_rows
from ledgerlens.sources.stage_files import read_registry_file

FACTS = "cnpj string, razao_social string, trimestre int, ano int, valor_despesas decimal(18,5)"
LINES = ("source_path string, line_no long, file_modified_at timestamp, data string, reg_ans string, "
         "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")
CLAIM = "Despesas com eventos"


def _facts(spark, rows):
    return spark.createDataFrame([(c, "N", q, y, Decimal(v)) for c, y, q, v in rows], FACTS)


def _line(path, no, reg="1", code="4", description=CLAIM, opening="0", closing="0", landed=dt.datetime(2024, 5, 1)):
    return path, no, landed, "2024-01-01", reg, code, description, opening, closing


def _files(spark, contents):
    rows = [(p, dt.datetime(2024, 1, 1 + i), len(c), bytearray(c)) for i, (p, c) in enumerate(contents.items())]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_rolling_years_treat_missing_quarters_as_gaps(spark):
    rows = [("a", 2023, q, "100") for q in (1, 2, 3, 4)] + [("a", 2024, q, "150.005") for q in (1, 2, 3, 4)]
    rows += [("b", 2023, 1, "5"), ("b", 2024, 1, "7")]
    got = {(r.cnpj, r.ano, r.trimestre): r[3:] for r in history.rolling_year_expenses(_facts(spark, rows)).collect()}
    # (600.02 - 400) / 400 = 50.005 %, which rounds away from zero.
    assert got["a", 2024, 4] == (Decimal("600.02000"), 4, Decimal("400.00000"), 50.01)
    assert got["a", 2023, 4] == (Decimal("400.00000"), 4, None, None)
    assert got["b", 2024, 1] == (Decimal("7.00000"), 1, None, None)


REGISTRY = {
    "1.csv": "\ufeffREGISTRO_OPERADORA;C.N.P.J.;Razao_Social;Modalidade;UF;Extra\n1;11.222.333/0001-81;Alfa;M;sp;x\n\n",
    "2.csv": "UF;Razão Social;cnpj;registro operadora;MODALIDADE\nSP ;Alfa;11222333000181;1;M\nRJ;\"B;eta\";99888777000166;2;\n",
    "3.csv": "cnpj;razao_social;registro_operadora\n11222333000181;Alfa;1\n",
    "4.csv": "registro_operadora;cnpj;razao_social;modalidade;uf\n1;11222333000181;Alfa Saúde;M;SP\n",
    "5.csv": "registro_operadora;cnpj;razao_social;modalidade;uf\n1;11222333000181;Alfa;M;SP\n",
}


def test_registry_downloads_in_any_spelling_and_their_history(spark):
    contents = {p: t.encode("latin-1" if p == "4.csv" else "utf-8") for p, t in REGISTRY.items()}
    raw = read_registry_files(_files(spark, contents)).cache()
    report = {r.path: (r.status, r.missing) for r in registry_report(raw).collect()}
    assert report == {**{p: ("read", None) for p in REGISTRY}, "3.csv": ("refused", "modalidade, uf")}
    rows = registry_rows(raw)
    beta = rows.where("cnpj = '99888777000166'").first()
    assert (beta.razao_social, beta.uf, beta.modalidade, beta.snapshot_at) == ("B;eta", "RJ", None, dt.datetime(2024, 1, 2))
    versions = history.registry_history(rows).cache()
    got = [(r.version, r.razao_social, r.uf, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots)
           for r in versions.where("cnpj = '11222333000181'").orderBy("version").collect()]
    assert got == [(1, "Alfa", "SP", 1, 4, 2), (2, "Alfa Saúde", "SP", 4, 5, 1), (3, "Alfa", "SP", 5, None, 1)]
    facts = _facts(spark, [("11222333000181", 2023, 4, "1"), ("11222333000181", 2024, 1, "2"), ("0", 2024, 1, "3")])
    held = {(r.cnpj, r.ano): r.version for r in history.expenses_as_registered(facts, versions).collect()}
    assert held == {("11222333000181", 2023): None, ("11222333000181", 2024): 3, ("0", 2024): None}


def test_statement_audit_counts_each_line_once(spark):
    rows = [_line("2024/1T2024/a.csv", 1, closing="x"), _line("2024/1T2024/a.csv", 1, closing="x"),
            _line("2024/1T2024/a.csv", 2, reg="  ", description="Outra", closing="1,5"), _line("none.bin", 1, reg=None, closing=None)]
    got = {r.source_path: r[1:] for r in ledger_audit.statement_line_audit(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {"2024/1T2024/a.csv": (2024, 1, 2, 1, 1, 1), "none.bin": (None, None, 1, 1, 1, 1)}


def test_nested_accounts_add_no_movement(spark):
    path = "2024/1T2024/a.csv"
    rows = [_line(path, 1, code="411", opening="10", closing="110"), _line(path, 2, code="4111", opening="0", closing="70"),
            _line(path, 3, code=" 42 ", opening="n/d", closing="5"), _line(path, 4, code=None, opening="1", closing="3"),
            _line(path, 5, reg=None, code="4111", opening="1", closing="2")]
    got = {r.reg_ans: r[3:] for r in ledger_audit.claims_expense_restated(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {"1": (Decimal("188.00000"), Decimal("102.00000"), 1, 1), None: (Decimal("2.00000"), Decimal("1.00000"), 0, 0)}


def test_reconciliation_names_each_disagreement(spark):
    path = "2024/1T2024/a.csv"
    lines = spark.createDataFrame([_line(path, i, reg=str(i), closing="10") for i in range(1, 5)], LINES)
    operators = spark.createDataFrame([("a", "1", "A"), ("b", "2", "B"), ("c", "3", "C"), ("d", "4", "D"), ("e", "4", "E")],
                                      "cnpj string, registro_operadora string, razao_social string")
    facts = _facts(spark, [("a", 2024, 1, "10"), ("b", 2024, 1, "12"), ("z", 2024, 1, "1")])
    got = {r.cnpj: (r.status, r.diferenca) for r in ledger_audit.reconcile_facts(lines, operators, facts).collect()}
    assert got == {"b": ("different", Decimal("-2.00000")), "c": ("not_stored", Decimal("10.00000")),
                   "z": ("not_in_ledger", Decimal("-1.00000"))}


def test_lateness_does_not_depend_on_the_session_zone(spark):
    threshold = 1_722_470_400  # 2024-08-01 00:00 UTC, seven months after the quarter began
    landed = F.when(F.col("source_path").endswith("a.csv"), threshold).otherwise(threshold - 1)
    lines = (spark.createDataFrame([_line("2024/1T2024/a.csv", 1), _line("2024/1T2024/b.csv", 1)], LINES)
             .withColumn("file_modified_at", F.timestamp_seconds(landed)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [(r.source_path, r.days_late) for r in ledger.late_files(lines).collect()] == [("2024/1T2024/a.csv", 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_gates_look_at_every_character(spark):
    rows = [("1" * 14, "N", "1", "2024", "10\n"), ("1" * 14, "N", "1", "2024", "10")]
    batches = spark.createDataFrame([(1, *r) for r in rows], "batch_id long, cnpj string, razao_social string, "
                                    "trimestre string, ano string, valor_despesas string")
    assert warehouse.expense_gate(batches).count() == 1
    summaries = spark.createDataFrame([(1, "N", uf, "1", "1", "0") for uf in ("ß", "sp", "spx")], "batch_id long, razao_social string, "
                                      "uf string, total_despesas string, media_despesas string, desvio_padrao_despesas string")
    assert [r.uf for r in warehouse.aggregate_gate(summaries).collect()] == ["SP"]


def test_stray_quotes_keep_lines_apart(spark):
    text = 'REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;Tubo 5" de;10\n2;Tubo 7" de;2\n   \n;;\n'
    files = _files(spark, {"2024/1T2024/a.csv": text.encode()})
    assert [tuple(r)[1:] for r in delimited.text_rows(files).collect()] == \
        [("1", 'Tubo 5" de', "10"), ("2", 'Tubo 7" de', "2"), ("", "", "")]
    assert delimited.delimited_scan(files).first().data_lines == 3


def _damaged_archives() -> dict[str, bytes]:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n" + "1;x;2\n" * 99)
    good, start = buffer.getvalue(), 30 + len("a.csv")
    directory = good.rindex(b"PK\x01\x02")
    damaged, encrypted, method = bytearray(good), bytearray(good), bytearray(good)
    damaged[start:start + 12] = b"\xff" * 12
    encrypted[6] |= 1
    encrypted[directory + 8] |= 1
    method[8] = method[directory + 10] = 97
    return {"2024/1T2024/damaged.zip": bytes(damaged), "2024/1T2024/encrypted.zip": bytes(encrypted),
            "2024/1T2024/method.zip": bytes(method), "2024/1T2024/cut.zip": good[:-40]}


def test_unreadable_archives_are_reported_and_stop_nothing(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a..csv", "x")
        archive.writestr("b.csv", f"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;{CLAIM};2\n")
    broken = _damaged_archives()
    files = _files(spark, {**broken, "2024/2T2024/good.ZIP": buffer.getvalue()})
    assert {r.archive for r in archives.archive_report(files).collect()} == set(broken)
    assert [r.path for r in archives.zip_scan(files).collect()] == ["2024/2T2024/good/b.csv"]
    assert {r.path: r.status for r in ingest.ingest_report(files).collect()} == \
        {**{p: "unreadable" for p in broken}, "2024/2T2024/good/b.csv": "read"}
    assert ingest.ledger_ingest_files(files, [(2024, 1)]).count() == 0
    assert ingest.ledger_ingest_files(files, [(2024, 2)]).count() == 1


def test_a_member_name_that_repeats_counts_once_with_its_last_content(spark, scratch):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")  # zipfile warns of the repeated name
        for amount in (10, 25):
            archive.writestr("a.csv", f"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;{CLAIM};{amount}\n")
    files = _files(spark, {"2024/1T2024/twice.zip": buffer.getvalue()})
    assert [(r.path, r.content[-3:]) for r in archives.zip_scan(files).collect()] == [("2024/1T2024/twice/a.csv", b"25\n")]
    assert ingest.file_manifest(files).count() == 1
    operators = spark.createDataFrame([("a", "1", "Alfa")], "cnpj string, registro_operadora string, razao_social string")
    facts = jobs.backfill_history(files, operators, _facts(spark, [("b", 2023, 1, "2")]), scratch)
    assert {r.cnpj: int(r.valor_despesas) for r in facts.collect()} == {"a": 25, "b": 2}


def test_backlog_loads_into_the_facts_and_again_changes_nothing(spark, scratch):
    files = _files(spark, {"2024/1T2024/a.csv": f"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n 1 ;{CLAIM};10\n1;{CLAIM};-3\n9;{CLAIM};1\n".encode()})
    operators = spark.createDataFrame([("a", "1", " Alfa ")], "cnpj string, registro_operadora string, razao_social string")
    stored = _facts(spark, [("a", 2024, 1, "1"), ("a", 2023, 1, "2")])
    once = jobs.backfill_history(files, operators, stored, f"{scratch}/1")
    twice = jobs.backfill_history(files, operators, once, f"{scratch}/2")
    expected = [("a", "Alfa", 1, 2024, Decimal("7.00000")), ("a", "N", 1, 2023, Decimal("2.00000"))]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == expected
    assert [r.motivo for r in spark.read.parquet(f"{scratch}/1/quarantine").collect()] == ["OPERADORA_AUSENTE"]


def test_a_load_rewrites_only_the_periods_that_it_holds(spark, scratch):
    table = f"{scratch}/facts"
    operators = spark.createDataFrame([("1" * 14,)], "cnpj string")
    stored = _facts(spark, [("1" * 14, 2023, q, "5") for q in (1, 2, 3, 4)])
    columns = "batch_id long, cnpj string, razao_social string, trimestre string, ano string, valor_despesas string"
    jobs.load_facts(spark, table, spark.createDataFrame([], columns), operators, stored)

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/ano=*/trimestre=*/*.parquet")}

    before = files()
    batches = spark.createDataFrame([(1, "1" * 14, "N", "4", "2023", "9"), (1, "1" * 14, "N", "1", "2024", "7")], columns)
    for _ in range(2):
        jobs.load_facts(spark, table, batches, operators, stored)
        got = {(r.ano, r.trimestre): int(r.valor_despesas) for r in jobs.read_facts(spark, table).collect()}
        assert got == {(2023, 1): 5, (2023, 2): 5, (2023, 3): 5, (2023, 4): 9, (2024, 1): 7}
    kept = {p for p in before if "trimestre=4" not in p}
    assert len(kept) == 3 and {p: before[p] for p in kept} == {p: t for p, t in files().items() if p in kept}


def test_a_stopped_first_load_starts_again_from_the_stored_facts(spark, scratch):
    stored = _facts(spark, [("1" * 14, 2023, q, "5") for q in (1, 2)])
    # One partition in place and no marker, as a job leaves them that stops while it commits.
    stored.where("trimestre = 1").write.partitionBy("ano", "trimestre").parquet(f"{scratch}/facts")
    os.remove(f"{scratch}/facts/_SUCCESS")
    assert jobs.read_facts(spark, f"{scratch}/facts").count() == 0
    jobs.update_facts(spark, f"{scratch}/facts", stored, lambda facts: ([], facts.limit(0)))
    assert jobs.read_facts(spark, f"{scratch}/facts").count() == 2


def test_published_file_is_read_back_alike(spark, scratch):
    rows = [("1", 'A "B", C', 1, 2024, Decimal("1.5")), (None, " D ", 2, 2024, Decimal("2"))]
    jobs.publish_consolidated(spark.createDataFrame(rows, FACTS), scratch)
    for name in ("consolidado_despesas", "consolidado_despesas_gz"):
        lines = [r.value for r in spark.read.text(f"{scratch}/{name}").collect()]
        assert lines[0].removeprefix("\ufeff") == "CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas"
        assert sorted(lines[1:]) == [', D ,2,2024,2.00000', '1,"A ""B"", C",1,2024,1.50000']


def test_stage_jobs_write_both_parts_and_their_counts(spark, scratch):
    batches = spark.createDataFrame([(1, "11222333000181", "A", "1", "2024", "5"), (1, "1", " ", "1", "2024", "0")],
                                    "batch_id long, cnpj string, razao_social string, trimestre string, ano string, valor_despesas string")
    assert jobs.validate_job(batches, scratch).count() == 2
    assert {r.output: r.rows for r in spark.read.parquet(f"{scratch}/report").collect()} == {"valid": 1, "rejects": 1}
    assert "motivo" not in spark.read.parquet(f"{scratch}/valid").columns


def test_growth_and_state_answers_worked_by_hand(spark):
    facts = _facts(spark, [("a", 2023, 1, "100"), ("a", 2024, 1, "150"), ("b", 2023, 1, "10"), ("b", 2024, 1, "40"),
                           ("c", 2024, 1, "9")])
    assert [r.cnpj for r in analytics.growth_top5(facts).orderBy("rank").collect()] == ["b", "a"]
    change = {(r.cnpj, r.ano): r.change_pct for r in analytics.period_over_period(facts).collect()}
    assert change == {("a", 2023): None, ("a", 2024): 50.0, ("b", 2023): None, ("b", 2024): 300.0, ("c", 2024): None}


def test_registry_file_in_upper_case_latin1_and_without_a_needed_column(spark, scratch):
    path = f"{scratch}/registry.csv"
    with open(path, "w", encoding="latin-1") as file:
        file.write("REGISTRO_OPERADORA;C.N.P.J.;Razão Social\n1;2;São\n")
    row = read_registry_file(spark, path).first()
    assert (row.registro_operadora, row.cnpj, row.razao_social, row.uf) == ("1", "2", "São", None)
    with pytest.raises(ValueError, match="uf"):
        read_registry_file(spark, path, needed=("cnpj", "uf"))
