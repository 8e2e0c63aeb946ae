"""Checks of statement lines: per file, against the stored facts, and free of nested accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import AMOUNT_TYPE, is_claims_line, ledger_amount, ledger_amount_parsed, strip_ws
from .history import exact_percent
from .ledger import claims_filter, distinct_lines, eligible_lines, quarterly_totals, registration_key, with_path_period

GROUP = ["reg_ans", "ano", "trimestre"]
#: First digits of the accounts that hold premium revenue.
PREMIUM_ACCOUNTS = "31"


def statement_line_audit(lines: DataFrame) -> DataFrame:
    """Per statement file: lines, claims lines, unreadable amounts and blank registrations."""
    judged = distinct_lines(lines.select(
        "source_path", "line_no", F.coalesce(is_claims_line("descricao"), F.lit(False)).alias("claims"),
        ledger_amount_parsed("vl_saldo_final").isNull().alias("unreadable"), registration_key().isNull().alias("blank")))
    per_file = judged.groupBy("source_path").agg(
        F.count("*").alias("lines"), F.count_if("claims").alias("claims_lines"),
        F.count_if("unreadable").alias("unreadable_amounts"), F.count_if("blank").alias("blank_registrations"))
    return with_path_period(per_file).select("source_path", "ano", "trimestre", "lines", "claims_lines",
                                             "unreadable_amounts", "blank_registrations")


def operators_by_registration(operators: DataFrame) -> DataFrame:
    """``reg_ans, cnpj, razao_social, operators`` per registration text; only one operator makes it usable."""
    return (operators.where(F.col("registro_operadora").isNotNull())
            .groupBy(F.col("registro_operadora").alias("reg_ans"))
            .agg(F.min("cnpj").alias("cnpj"), F.min("razao_social").alias("razao_social"), F.count("*").alias("operators")))


def reconcile_facts(lines: DataFrame, operators: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts that the stored table and the statement lines don't agree on, with both amounts."""
    key = ["cnpj", "ano", "trimestre"]
    known = operators_by_registration(operators).where("operators = 1").select("reg_ans", "cnpj")
    ledger = (quarterly_totals(lines).where("valor_despesas > 0").join(known, "reg_ans")
              .select(*key, F.col("valor_despesas").alias("valor_ledger")))
    both = ledger.join(facts.select(*key, F.col("valor_despesas").alias("valor_stored")), key, "full_outer")
    status = (F.when(F.col("valor_stored").isNull(), "not_stored").when(F.col("valor_ledger").isNull(), "not_in_ledger")
              .when(F.col("valor_ledger") != F.col("valor_stored"), "different"))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    change = (F.coalesce("valor_ledger", zero) - F.coalesce("valor_stored", zero)).cast(AMOUNT_TYPE)
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*key, "status", "valor_ledger", "valor_stored", change.alias("diferenca")))


def top_level_movement(lines: DataFrame) -> DataFrame:
    """Per registration and quarter, the movement of top-level accounts beside the sum of closing balances.

    Only accounts among these lines nest each other. Lines are added up per account first. An account is nested if a proper prefix of its code
    is itself an account of the group, found by an equi-join on all its prefixes.
    """
    opening, closing = ledger_amount_parsed("vl_saldo_inicial"), ledger_amount_parsed("vl_saldo_final")
    picked = distinct_lines(eligible_lines(lines).select(
        "source_path", "line_no", "ano", "trimestre", F.coalesce(registration_key(), F.lit("")).alias("reg_ans"),
        F.coalesce(strip_ws("cd_conta_contabil"), F.lit("")).alias("code"),
        ledger_amount("vl_saldo_final").alias("saldo"), (closing - opening).alias("movimento")))
    accounts = picked.groupBy(*GROUP, "code").agg(
        F.count("*").alias("lines"), F.sum("saldo").alias("saldo"), F.sum("movimento").alias("movimento"),
        F.count_if(F.col("movimento").isNull()).alias("unreadable"))
    codes = accounts.where("code != ''").select(*GROUP, "code")
    prefixes = codes.where(F.length("code") > 1).withColumn(
        "prefix", F.explode(F.transform(F.sequence(F.lit(1), F.length("code") - 1), lambda n: F.substring("code", F.lit(1), n))))
    nested = (prefixes.join(codes.withColumnRenamed("code", "prefix"), [*GROUP, "prefix"], "left_semi")
              .select(*GROUP, "code").distinct().withColumn("nested", F.lit(True)))
    tagged = accounts.join(nested, [*GROUP, "code"], "left").withColumn("nested", F.coalesce("nested", F.lit(False)))
    totals = tagged.groupBy(*GROUP).agg(
        F.sum("saldo").cast(AMOUNT_TYPE).alias("valor_saldo"),
        F.coalesce(F.sum(F.when(~F.col("nested"), F.col("movimento"))), F.lit(0)).cast(AMOUNT_TYPE).alias("valor_movimento"),
        F.sum(F.when(F.col("nested"), F.col("lines")).otherwise(0)).alias("nested_lines"),
        F.sum(F.when(F.col("nested"), 0).otherwise(F.col("unreadable"))).alias("unreadable_lines"))
    return totals.withColumn("reg_ans", F.nullif("reg_ans", F.lit("")))


def claims_expense_restated(lines: DataFrame) -> DataFrame:
    """Quarterly claims expense as the movement of top-level accounts, beside the sum of closing balances."""
    return top_level_movement(claims_filter(lines))


def loss_ratio(lines: DataFrame) -> DataFrame:
    """Claims expense in per cent of premium revenue, per registration and quarter.

    Premium accounts are those whose code begins with ``PREMIUM_ACCOUNTS``. A side without any line
    is NULL, as is the ratio then and when the revenue is not above 0.
    """
    def side(picked: DataFrame, name: str) -> DataFrame:
        return top_level_movement(picked).where("reg_ans is not null").select(*GROUP, F.col("valor_movimento").alias(name))

    premiums = lines.where(strip_ws("cd_conta_contabil").startswith(PREMIUM_ACCOUNTS))
    both = side(claims_filter(lines), "eventos").join(side(premiums, "contraprestacoes"), GROUP, "full_outer")
    ratio = exact_percent(F.col("eventos"), F.col("contraprestacoes"))
    return both.withColumn("sinistralidade", F.when(F.col("contraprestacoes") > 0, ratio))
