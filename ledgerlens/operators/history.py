"""Operators over time: registry versions, expenses by the registry of their day, rolling years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_as_null, clean_state, digits_only, quarter_start, strip_ws
from ..schemas import EXPENSE_COLUMNS
from .registry import latest_order

STATE = ["registro_operadora", "razao_social", "modalidade", "uf"]
VERSION_COLUMNS = ["cnpj", "version", *STATE, "valid_from", "valid_to", "snapshots"]


def registry_history(rows: DataFrame) -> DataFrame:
    """One row per version of an operator: the time through which its registry entry stayed the same.

    ``rows`` are registry rows with ``snapshot_at``. Of an operator's rows in one snapshot the
    latest registration counts. Snapshots without the operator end nothing; an entry that
    comes back later is a new version. Windows hold one operator's snapshots, one row each.
    """
    kept = (rows.withColumn("cnpj", digits_only("cnpj")).where(F.length("cnpj") == 14)
            .groupBy("cnpj", "snapshot_at").agg(F.max_by(F.struct(*STATE), latest_order()).alias("s")))
    states = kept.select("cnpj", "snapshot_at", *(blank_as_null(strip_ws(f"s.{c}")).alias(c) for c in STATE if c != "uf"),
                         clean_state("s.uf").alias("uf"))
    by_time = Window.partitionBy("cnpj").orderBy("snapshot_at")
    state = F.struct(*STATE)
    changed = F.row_number().over(by_time).eqNullSafe(1) | ~F.lag(state).over(by_time).eqNullSafe(state)
    numbered = (states.withColumn("_changed", changed.cast("int"))
                .withColumn("version", F.sum("_changed").over(by_time).cast("int")))
    versions = numbered.groupBy("cnpj", "version", *STATE).agg(
        F.min("snapshot_at").alias("valid_from"), F.count(F.lit(1)).cast("long").alias("snapshots"))
    following = F.lead("valid_from").over(Window.partitionBy("cnpj").orderBy("version"))
    return versions.withColumn("valid_to", following).select(*VERSION_COLUMNS)


def expenses_as_registered(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored expense with its operator's registration, category and state at the quarter's end.

    An operator's versions follow each other without gaps, so at most one holds at any time
    and no expense is repeated.
    """
    end = F.when(F.col("trimestre").between(1, 4), F.timestamp_seconds(
        F.unix_date(F.add_months(quarter_start(F.col("ano"), F.col("trimestre")), 3)).cast("long") * 86_400))
    versions = history.select(F.col("cnpj").alias("_cnpj"), "registro_operadora", "modalidade", "uf", "version",
                              "valid_from", "valid_to")
    held = (F.col("cnpj") == F.col("_cnpj")) & (F.col("valid_from") < F.col("_end")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_end")))
    return (facts.withColumn("_end", end).join(versions, held, "left")
            .select(*EXPENSE_COLUMNS, "registro_operadora", "modalidade", "uf", "version"))


def exact_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` with two places, half away from zero, by whole-number division."""
    hundredths = F.abs(part).cast("decimal(28,5)") * F.lit(10 ** 5).cast("decimal(6,0)")
    base = whole * F.lit(10 ** 5).cast("decimal(6,0)")
    twice = (hundredths.cast("decimal(33,0)") * F.lit(20_000).cast("decimal(5,0)") + base).cast("decimal(38,0)")
    rounded = F.floor(F.try_divide(twice, (2 * base).cast("decimal(34,0)")))
    return F.signum(part).cast("double") * rounded.cast("double") / 100


def rolling_year_expenses(facts: DataFrame) -> DataFrame:
    """Each fact with its operator's sum over four quarters, the four before, and the growth between.

    Windows go by quarter number, so a missing quarter is a gap and no older one takes its place.
    """
    quarter = 4 * F.col("ano") + F.col("trimestre")
    by_time = Window.partitionBy("cnpj").orderBy(quarter)
    year, before = by_time.rangeBetween(-3, 0), by_time.rangeBetween(-7, -4)

    def total(window) -> Column:
        return F.sum("valor_despesas").over(window).cast("decimal(28,5)")

    rows = facts.select(
        "cnpj", "ano", "trimestre", total(year).alias("valor_12m"), F.count("*").over(year).alias("quarters"),
        F.when(F.count("*").over(before) == 4, total(before)).alias("valor_12m_anterior"))
    growth = exact_percent(F.col("valor_12m") - F.col("valor_12m_anterior"), F.col("valor_12m_anterior"))
    return rows.withColumn("crescimento_percentual",
                           F.when((F.col("quarters") == 4) & (F.col("valor_12m_anterior") != 0), growth))


def missing_from_downloads(rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """Operators that a registry download lacks, though an earlier and a later one hold them.

    ``rows`` are registry rows and ``downloads`` the times of all usable files, both with
    ``snapshot_at``. ``missing_operators`` counts the operators that the download lacks and
    ``expected_operators`` those that it should hold.
    """
    numbered = downloads.select("snapshot_at").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("snapshot_at")))  # one row per download
    seen = (rows.select(digits_only("cnpj").alias("cnpj"), "snapshot_at").where(F.length("cnpj") == 14).distinct()
            .join(F.broadcast(numbered), "snapshot_at"))
    by_time = Window.partitionBy("cnpj").orderBy("number")
    gaps = (seen.withColumns({"next_number": F.lead("number").over(by_time), "next_seen": F.lead("snapshot_at").over(by_time)})
            .where("next_number > number + 1")
            .select("cnpj", F.col("snapshot_at").alias("last_seen"), "next_seen",
                    F.explode(F.sequence(F.col("number") + 1, F.col("next_number") - 1)).alias("number")))
    missing = gaps.groupBy("number").agg(F.count("*").alias("missing_operators"))
    # An operator is expected after its first download and before its last.
    spans = seen.groupBy("cnpj").agg(F.min("number").alias("first"), F.max("number").alias("last")).where("last > first")
    steps = spans.select(F.explode(F.array(F.struct((F.col("first") + 1).alias("number"), F.lit(1).alias("step")),
                                           F.struct(F.col("last").alias("number"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.groupBy("s.number").agg(F.sum("s.step").alias("step"))
    expected = (numbered.join(changes, "number", "left")
                .select("number", "snapshot_at", F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("number"))
                        .alias("expected_operators")))
    return (gaps.join(F.broadcast(expected.join(missing, "number")), "number")
            .select("cnpj", "snapshot_at", "last_seen", "next_seen", "missing_operators", "expected_operators"))
