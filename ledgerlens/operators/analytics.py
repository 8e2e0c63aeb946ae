"""Analytical questions over the three warehouse tables.

Inputs are the stored tables: facts ``(cnpj, razao_social, trimestre, ano,
valor_despesas)``, the operator dimension keyed by ``cnpj`` and the summary keyed by
``(razao_social, uf)``. Money stays decimal until the output edge, where answers are
rounded half away from zero and returned as doubles.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import five_decimals, strip_ws
from ..schemas import OPERATOR_COLUMNS
from .ranking import global_rank, latest_periods, period_filter, top_k


def _period(ano: str = "ano", tri: str = "trimestre") -> Column:
    return F.struct(F.col(ano).alias("ano"), F.col(tri).alias("trimestre"))


def percent_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100, exact decimal arithmetic, rounded half up to 2 places."""
    return F.round(F.try_divide((new - old) * F.lit(100), old), 2).cast("double")


def growth_top5(facts: DataFrame, k: int = 5) -> DataFrame:
    """Operators growing most between the table's first and last period.

    First and last are the smallest and greatest periods of the whole table. They are found
    first and filter as literals, so a table stored by period reads only those two. An
    operator needs a row in both with a first value above 0; the name comes from the last period.
    """
    ends = facts.agg(F.min(_period()), F.max(_period())).first()
    first_period, last_period = (period_filter([tuple(end)] if end else []) for end in ends)
    first = (facts.where(first_period & (F.col("valor_despesas") > 0))
             .select("cnpj", F.col("valor_despesas").alias("valor_inicial")))
    last = (facts.where(last_period)
            .select("cnpj", "razao_social", F.col("valor_despesas").alias("valor_final")))
    growth = (first.join(last, "cnpj")
              .withColumn("crescimento_percentual", percent_change(F.col("valor_final"), F.col("valor_inicial"))))
    ranked = top_k(growth, [F.desc("crescimento_percentual"), F.asc("cnpj")], k)
    return ranked.select(
        "rank", "cnpj", "razao_social",
        F.col("valor_inicial").cast("double").alias("valor_inicial"),
        F.col("valor_final").cast("double").alias("valor_final"),
        "crescimento_percentual",
    )


def state_top5(summaries: DataFrame, k: int = 5) -> DataFrame:
    """States with the largest summed summary totals, with the mean total per row."""
    per_state = (summaries.where(F.col("uf").isNotNull())
                 .groupBy("uf")
                 .agg(F.sum("total_despesas").alias("total_despesas_uf"),
                      F.round(F.avg("total_despesas"), 2).alias("media_por_operadora_uf")))
    ranked = top_k(per_state, [F.desc("total_despesas_uf"), F.asc("uf")], k)
    return ranked.select(
        "rank", "uf",
        F.col("total_despesas_uf").cast("double").alias("total_despesas_uf"),
        F.col("media_por_operadora_uf").cast("double").alias("media_por_operadora_uf"),
    )


def above_average_count(facts: DataFrame, periods: int = 3, min_hits: int = 2) -> DataFrame:
    """Operators above the pooled mean of the latest periods in at least ``min_hits`` of them.

    The mean is one figure over all recent rows. The comparison ``v * n > sum`` is exact
    in decimals, so no rounded mean decides a borderline row.
    """
    recent = latest_periods(facts, periods)
    pooled_sum = recent.agg(F.sum("valor_despesas")).scalar()
    pooled_n = recent.agg(F.count(F.lit(1))).scalar()
    above = recent.where(F.col("valor_despesas") * pooled_n > pooled_sum)
    hits = above.groupBy("cnpj").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") >= min_hits)
    return hits.agg(F.count(F.lit(1)).cast("long").alias("operadoras_acima_media_2_de_3"))


def global_totals(facts: DataFrame) -> DataFrame:
    """Sum and mean of all facts; both 0 on an empty table."""
    return facts.agg(
        F.coalesce(F.sum("valor_despesas"), F.lit(0)).cast("double").alias("total"),
        F.coalesce(F.avg("valor_despesas"), F.lit(0)).cast("double").alias("media"),
    )


def top_operators(facts: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """Operators with the largest all-time totals, named from the dimension when matched.

    Facts are summed per (cnpj, fact name) before the join, so the join sees one row per
    operator and name instead of one per quarter.
    """
    pre = facts.groupBy("cnpj", "razao_social").agg(F.sum("valor_despesas").alias("_sub"))
    dim = operators.select("cnpj", F.col("razao_social").alias("_dim_name"))
    named = (pre.join(dim, "cnpj", "left")
             .withColumn("name", F.coalesce(F.col("_dim_name"), F.col("razao_social"))))
    totals = named.groupBy("cnpj", F.col("name").alias("razao_social")).agg(F.sum("_sub").alias("total_despesas"))
    ranked = top_k(totals, [F.desc("total_despesas"), F.asc("cnpj"), F.asc("razao_social")], k)
    return ranked.select("rank", "cnpj", "razao_social", F.col("total_despesas").cast("double").alias("total_despesas"))


def statistics_summary(facts: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """One record: global total and mean plus the ordered top-operator list.

    Both parts are one-row aggregates; they are stacked and folded into one row rather
    than joined.
    """
    totals = global_totals(facts)
    top = top_operators(facts, operators, k)
    item = F.struct("cnpj", "razao_social", "total_despesas")
    top_list = top.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", item.alias("item")))),
                                   lambda x: x["item"]).alias("top_operadoras"))
    stacked = (totals.withColumn("top_operadoras", F.lit(None).cast(top_list.schema["top_operadoras"].dataType))
               .unionByName(top_list.withColumn("total", F.lit(None).cast("double"))
                            .withColumn("media", F.lit(None).cast("double"))))
    return stacked.agg(F.max("total").alias("total"), F.max("media").alias("media"),
                       F.first("top_operadoras", ignorenulls=True).alias("top_operadoras"))


def ranked_aggregates(summaries: DataFrame) -> DataFrame:
    """Every summary row numbered by total descending, then name and state ascending."""
    order = [F.desc("total_despesas"), F.asc("razao_social"), F.asc("uf")]
    ranked = global_rank(summaries.select("razao_social", "uf", "total_despesas", "media_despesas",
                                          "desvio_padrao_despesas"), order)
    return ranked.select("rank", "razao_social", "uf", "total_despesas", "media_despesas", "desvio_padrao_despesas")


def operators_page(operators: DataFrame, page: int = 1, limit: int = 10, collation: str | None = None) -> DataFrame:
    """One page of operators ordered by legal name (ties by cnpj), numbered by position.

    Names sort by code point; ``collation`` (for example ``"pt"``) sorts them by a
    language's rules instead.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    rows = operators.select("cnpj", "razao_social", "modalidade", "uf")
    name = F.col("razao_social") if collation is None else F.collate(F.col("razao_social"), collation)
    paged = top_k(rows, [name.asc(), F.asc("cnpj")], limit, rank_col="pos", offset=(page - 1) * limit)
    return paged.select("pos", "cnpj", "razao_social", "modalidade", "uf")


def page_meta(operators: DataFrame, page: int = 1, limit: int = 10) -> DataFrame:
    """Page, limit, operator count and ``ceil(total / limit)`` pages."""
    if page < 1 or not 1 <= limit <= 100:
        raise ValueError("page must be at least 1 and limit between 1 and 100")
    return operators.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"),
        F.col("total").cast("long").alias("total"),
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages"),
    )


def cnpj_parameter(value: str) -> str:
    """A CNPJ given in any punctuation reduced to its ASCII digits."""
    return re.sub(r"[^0-9]", "", value or "")


def operator_detail(operators: DataFrame, cnpj: str) -> DataFrame:
    """All columns of the operator with this CNPJ; zero or one row."""
    key = cnpj_parameter(cnpj)
    return operators.where(F.col("cnpj") == F.lit(key)).select(*OPERATOR_COLUMNS)


def expense_history(facts: DataFrame, cnpj: str) -> DataFrame:
    """Quarterly amounts of one operator, oldest first, numbered from 1."""
    key = cnpj_parameter(cnpj)
    if not key:
        raise ValueError("the CNPJ parameter holds no digits")
    rows = facts.where(F.col("cnpj") == F.lit(key)).select("ano", "trimestre", "valor_despesas")
    # One operator has at most one row per quarter, so this window is small.
    w = Window.orderBy("ano", "trimestre")
    return rows.withColumn("pos", F.row_number().over(w).cast("int")).select("pos", "ano", "trimestre",
                                                                               "valor_despesas")


def with_state(facts: DataFrame, operators: DataFrame, how: str = "left") -> DataFrame:
    """Facts with the dimension's state attached by cnpj."""
    return facts.join(operators.select("cnpj", "uf"), "cnpj", how)


def operator_state_stats(facts: DataFrame, operators: DataFrame) -> DataFrame:
    """Sum, mean and population deviation per (trimmed fact name, dimension state)."""
    rows = (with_state(facts, operators, "inner")
            .withColumn("razao_social", strip_ws("razao_social"))
            .where(F.col("uf").isNotNull() & F.col("razao_social").isNotNull() & (F.col("razao_social") != "")))
    return rows.groupBy("razao_social", "uf").agg(
        F.sum("valor_despesas").cast("double").alias("total_despesas"),
        F.avg("valor_despesas").cast("double").alias("media_despesas"),
        F.coalesce(F.stddev_pop("valor_despesas"), F.lit(0.0)).alias("desvio_padrao_despesas"),
    )


def state_period_totals(facts: DataFrame, operators: DataFrame) -> DataFrame:
    """Total and operator count per (state, year, quarter); unknown state is its own group."""
    rows = with_state(facts, operators, "left")
    return rows.groupBy("uf", "ano", "trimestre").agg(
        F.sum("valor_despesas").cast("double").alias("total_despesas"),
        F.count("*").alias("operators"),  # an operator has one fact a period
    )


def operator_growth_all(facts: DataFrame) -> DataFrame:
    """Growth of each operator between its own first and last stored period."""
    point = F.struct("ano", "trimestre", "valor_despesas")
    per_op = facts.groupBy("cnpj").agg(F.min(point).alias("f"), F.max(point).alias("l"),
                                       F.count(F.lit(1)).alias("periods"))
    return per_op.select(
        "cnpj",
        F.col("f.ano").alias("ano_inicial"), F.col("f.trimestre").alias("trimestre_inicial"),
        F.col("l.ano").alias("ano_final"), F.col("l.trimestre").alias("trimestre_final"),
        F.col("f.valor_despesas").cast("double").alias("valor_inicial"),
        F.col("l.valor_despesas").cast("double").alias("valor_final"),
        F.when(F.col("periods") > 1, percent_change(F.col("l.valor_despesas"), F.col("f.valor_despesas")))
        .alias("crescimento_percentual"),
        F.col("periods").cast("long").alias("periods"),
    )


def period_over_period(facts: DataFrame) -> DataFrame:
    """Each fact next to the operator's previous stored period and the change in percent.

    The window is partitioned by operator, so each task orders at most one row per
    quarter of an operator.
    """
    w = Window.partitionBy("cnpj").orderBy("ano", "trimestre")
    prev = F.lag("valor_despesas").over(w)
    rows = facts.select("cnpj", "ano", "trimestre", "valor_despesas").withColumn("_prev", prev)
    return rows.select(
        "cnpj", "ano", "trimestre",
        F.col("valor_despesas").cast("double").alias("valor_despesas"),
        F.col("_prev").cast("double").alias("prev_valor"),
        percent_change(F.col("valor_despesas"), F.col("_prev")).alias("change_pct"),
    )


def approx_expense_quantiles(facts: DataFrame, operators: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median and 90th percentile per state with mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges partial summaries,
    so a state holding a third of all rows never gathers its values in one task.
    """
    rows = with_state(facts, operators, "inner").where(F.col("uf").isNotNull())
    q = F.percentile_approx(F.col("valor_despesas").cast("double"), [0.5, 0.9], accuracy)
    per_uf = rows.groupBy("uf").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
    return per_uf.select("uf", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                         F.col("rows").cast("long").alias("rows"))


def orphan_facts(facts: DataFrame, operators: DataFrame) -> DataFrame:
    """Facts whose cnpj matches no dimension row."""
    return facts.join(operators.select("cnpj"), "cnpj", "left_anti").select(*facts.columns)


def format_measures(summaries: DataFrame) -> DataFrame:
    """The three summary measures as plain text with exactly five decimals."""
    return summaries.select(
        "razao_social", "uf",
        five_decimals("total_despesas").alias("total_text"),
        five_decimals("media_despesas").alias("media_text"),
        five_decimals("desvio_padrao_despesas").alias("desvio_text"),
    )


def period_gaps(facts: DataFrame) -> DataFrame:
    """Quarters missing inside each operator's stored history (between its first and last period).

    Each operator's span is expanded from two aggregates (its first and last period
    index), so the candidate rows number operators times quarters, never facts; an
    anti-join against the facts keeps the missing ones.
    """
    index = F.col("ano") * 4 + F.col("trimestre") - 1
    spans = facts.groupBy("cnpj").agg(F.min(index).alias("_lo"), F.max(index).alias("_hi"))
    candidates = spans.select("cnpj", F.explode(F.sequence("_lo", "_hi")).alias("_i"))
    present = facts.select("cnpj", index.alias("_i"))
    missing = candidates.join(present, ["cnpj", "_i"], "left_anti")
    return missing.select("cnpj", F.floor(F.col("_i") / 4).cast("int").alias("ano"),
                          ((F.col("_i") % 4) + 1).cast("int").alias("trimestre"))
