"""Hand-worked cases for the column rules, including dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import (cnpj_is_valid, digits_only, is_claims_line, ledger_amount,
                                  ledger_amount_parsed, loader_amount, path_quarter, path_year, registry_date,
                                  strip_ws, workbook_text_amount)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_cnpj_check_digits(spark):
    good = ["11.222.333/0001-81", "11444777000161", "12345678000195", "00000000000191"]
    bad = ["11222333000182", "00000000000000", "123", "", None, "11.222.333/0001-8x"]
    assert _one_col(spark, good, cnpj_is_valid) == [True] * 4
    assert _one_col(spark, bad, cnpj_is_valid) == [False] * len(bad)


def test_digits_only_keeps_nulls_and_empties(spark):
    assert _one_col(spark, ["76837-898", "(11)", "", None, "--"], digits_only) == ["76837898", "11", "", None, ""]


def test_ledger_amounts(spark):
    values = ["1.234,56", "1234,56", "1234.56", "1.234", "1,234.56", "-10,5", " 7,5\t", "1.234.567", "1,234,567",
              "R$ 5", "", None, "nan", "inf", "n/d", "+3", "1.000005", "150234.55000000002"]
    got = _one_col(spark, values, ledger_amount)
    assert got == [Decimal(x) for x in ("1234.56000", "1234.56000", "1234.56000", "1.23400", "1.23456",
                                        "-10.50000", "7.50000", "0.00000", "0.00000", "0.00000", "0.00000",
                                        "0.00000", "0.00000", "0.00000", "0.00000", "3.00000", "1.00001",
                                        "150234.55000")]
    parsed = _one_col(spark, ["1.234.567", "12", None], ledger_amount_parsed)
    assert parsed == [None, Decimal("12.00000"), None]


def test_loader_and_workbook_amounts(spark):
    assert _one_col(spark, ["1.2.3", "1.234,50", "-5", "5,0,0", "12a", None], loader_amount) == \
        [None, Decimal("1234.50000"), Decimal("-5.00000"), None, None, None]
    assert _one_col(spark, ["1.234", "1.234,5", "abc", None], workbook_text_amount) == \
        [Decimal("1234.00000"), Decimal("1234.50000"), Decimal("0.00000"), Decimal("0.00000")]


def test_registry_dates(spark):
    values = ["2020-12-31", "31/12/2020", "2023-2-3", "2023-02-03 10:00", "2023-02-30", "", None, " 2020-12-31"]
    assert _one_col(spark, values, registry_date) == [dt.date(2020, 12, 31), dt.date(2020, 12, 31)] + [None] * 6


def test_period_from_path(spark):
    paths = ["1T2020/f_4T2022.csv", "2t2024_3T2021/f.csv", "5T2024/f.csv", "2025/3T2025/x/13T2025.CSV", None]
    assert _one_col(spark, paths, path_year) == [2022, 2024, None, 2025, None]
    assert _one_col(spark, paths, path_quarter) == [4, 2, None, 3, None]


def test_claims_filter(spark):
    kept = ["Despesas com Eventos", "SINISTROS - DESPESA", "despesa de sinistro"]
    dropped = ["Despesas administrativas", "Eventos a liquidar", None, "Despésa com evento"]
    assert _one_col(spark, kept + dropped, is_claims_line) == [True] * 3 + [False] * 4


def test_strip_any_white_space(spark):
    assert _one_col(spark, ["  SP\t", "\n", " a  b "], strip_ws) == ["SP", "", "a  b"]
