"""Validation, enrichment and per-state summaries of consolidated stage rows.

Stage rows are text: ``cnpj, razao_social, trimestre, ano, valor_despesas`` plus the run
``batch_id``. Validation tags each row with every rule it fails instead of stopping at
the first one, and the valid and rejected outputs are two filters over one tagged frame,
so together they always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cnpj_digits_valid, digits_only, ledger_amount, strip_ws
from .ranking import global_rank
from .registry import registry_latest

# Rejection codes, in the order they are listed in a reason.
CNPJ_INVALID = "CNPJ_INVALIDO"
NAME_EMPTY = "RAZAO_SOCIAL_VAZIA"
AMOUNT_NOT_POSITIVE = "VALOR_NAO_POSITIVO"
REASON_CODES = (CNPJ_INVALID, NAME_EMPTY, AMOUNT_NOT_POSITIVE)

STAGE_COLUMNS = ["batch_id", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas"]


def validate_consolidated(rows: DataFrame) -> DataFrame:
    """Every input row with digits-only cnpj, its ``motivo`` (NULL when valid) and ``valid``."""
    digits = F.coalesce(digits_only("cnpj"), F.lit(""))
    name_blank = F.col("razao_social").isNull() | (strip_ws("razao_social") == "")
    amount_ok = ledger_amount("valor_despesas") > 0
    tagged = rows.select(
        *[c for c in STAGE_COLUMNS if c != "cnpj" and c in rows.columns],
        digits.alias("cnpj"),
    )
    reasons = F.concat_ws(
        ";",
        F.when(~cnpj_digits_valid(F.col("cnpj")), F.lit(CNPJ_INVALID)),
        F.when(name_blank, F.lit(NAME_EMPTY)),
        F.when(~amount_ok, F.lit(AMOUNT_NOT_POSITIVE)),
    )
    out = tagged.withColumn("motivo", F.when(reasons != "", reasons))
    out = out.withColumn("valid", F.col("motivo").isNull())
    cols = [c for c in STAGE_COLUMNS if c in out.columns] + ["motivo", "valid"]
    return out.select(*cols)


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid")).drop("motivo", "valid")


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("valid")).drop("valid")


def validation_reasons(validated: DataFrame) -> DataFrame:
    """Rows failing each rule; all codes listed, 0 when none fails."""
    counts = validated.agg(*[
        F.count_if(F.coalesce(F.array_contains(F.split("motivo", ";"), code), F.lit(False))).alias(code)
        for code in REASON_CODES
    ])
    pairs = F.explode(F.array(*[F.struct(F.lit(code).alias("motivo"), F.col(code).cast("long").alias("rows"))
                                for code in REASON_CODES]))
    return counts.select(pairs.alias("p")).select("p.motivo", "p.rows")


def enrich(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid rows plus registration, category, state and date of the latest registry row.

    A left join on the digits-only CNPJ against one registry row per CNPJ, so the row
    count is unchanged. ``unmatched`` marks rows left without a registration, whether
    nothing matched or the match has none.
    """
    latest = registry_latest(registry).select(
        "cnpj", F.col("registro_operadora").alias("registro_ans"), "modalidade", "uf", "data_registro_ans")
    joined = valid.join(latest, "cnpj", "left")
    cols = [c for c in STAGE_COLUMNS if c in valid.columns]
    return joined.select(*cols, "registro_ans", "modalidade", "uf", "data_registro_ans",
                         F.col("registro_ans").isNull().alias("unmatched"))


def enrich_validated(rows: DataFrame, registry: DataFrame) -> DataFrame:
    return enrich(valid_rows(validate_consolidated(rows)), registry)


def unmatched_rows(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("unmatched"))


def aggregate_operator_state(enriched: DataFrame) -> DataFrame:
    """Sum, mean and population deviation per (trimmed name, trimmed state), ranked by total.

    Case is kept, so states differing only in case are separate groups.
    """
    rows = enriched.select(
        strip_ws("razao_social").alias("razao_social"), strip_ws("uf").alias("uf"),
        ledger_amount("valor_despesas").alias("valor"),
    ).where(F.col("razao_social").isNotNull() & (F.col("razao_social") != "")
            & F.col("uf").isNotNull() & (F.col("uf") != ""))
    stats = rows.groupBy("razao_social", "uf").agg(
        F.sum("valor").alias("_total"),
        F.avg("valor").alias("_mean"),
        F.coalesce(F.stddev_pop("valor"), F.lit(0.0)).alias("desvio_padrao_despesas"),
    )
    ranked = global_rank(stats, [F.desc("_total"), F.asc("razao_social"), F.asc("uf")])
    return ranked.select(
        "razao_social", "uf",
        F.col("_total").cast("double").alias("total_despesas"),
        F.col("_mean").cast("double").alias("media_despesas"),
        "desvio_padrao_despesas", "rank",
    )


def quality_counts(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Input, valid, rejected and unmatched row counts of one run, in one pass.

    Rows are counted per CNPJ before the join, so the many rows without one add a single row to it.
    """
    counts = validate_consolidated(rows).groupBy("cnpj").agg(F.count("*").alias("rows"), F.count_if("valid").alias("ok"))
    latest = registry_latest(registry).select("cnpj", F.col("registro_operadora").alias("registro_ans"))
    joined = counts.join(latest, "cnpj", "left")

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return joined.agg(
        total(F.col("rows")).alias("input_rows"), total(F.col("ok")).alias("valid_rows"),
        total(F.col("rows") - F.col("ok")).alias("rejected_rows"),
        total(F.when(F.col("registro_ans").isNull(), F.col("ok"))).alias("unmatched_rows"),
    )
