"""Operator registry steps: cleaning, latest row per CNPJ, canonical names and enrichment.

Picking one row per key is an aggregate (``max_by`` over an explicit ordering struct),
not a window: it combines partially on the map side, so a CNPJ with many registry rows
never lands whole in one task, and ties are broken by a total order instead of file
order. The two pickers differ on undated rows, as the two consumers do: enrichment
treats an undated row as the latest, the warehouse loader ranks it below every date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (blank_as_null, clean_state, digits_only, empty_as_null, loader_text, registry_date,
                         strip_ws)
from ..schemas import OPERATOR_COLUMNS, REGISTRY_COLUMNS


def registry_clean(registry: DataFrame) -> DataFrame:
    """Typed, trimmed dimension columns; rows with a 14-digit CNPJ and a name are kept.

    No check-digit test and no de-duplication: repeated rows stay.
    """
    cols = []
    for c in OPERATOR_COLUMNS:
        if c in ("cnpj", "cep", "ddd"):
            cols.append(digits_only(c).alias(c))
        elif c == "uf":
            cols.append(F.upper(loader_text(c)).alias(c))
        elif c == "data_registro_ans":
            cols.append(registry_date(c).alias(c))
        else:
            cols.append(loader_text(c).alias(c))
    cleaned = registry.select(*cols)
    return cleaned.where((F.length("cnpj") == 14) & F.col("razao_social").isNotNull())


def _undated_first_key(date_col: Column, tie_cols: list[Column]) -> Column:
    """Ordering struct: undated rows above any date, then the date, then the ties."""
    fields = [date_col.isNull().alias("_undated"), date_col.alias("_date")]
    fields += [c.alias(f"_t{i}") for i, c in enumerate(tie_cols)]
    return F.struct(*fields)


def _dated_first_key(date_col: Column, tie_cols: list[Column]) -> Column:
    """Ordering struct: greatest date wins, NULL dates below every date (struct NULL sorts lowest)."""
    fields = [date_col.alias("_date")] + [c.alias(f"_t{i}") for i, c in enumerate(tie_cols)]
    return F.struct(*fields)


def _order_key(date_col: Column, tie_cols: list[Column], undated_wins: bool) -> Column:
    return _undated_first_key(date_col, tie_cols) if undated_wins else _dated_first_key(date_col, tie_cols)


def latest_order(undated_wins: bool = True) -> Column:
    """Ordering of registry rows by date as written, then registration, then the remaining columns."""
    ties = [F.col("registro_operadora")] + [F.col(c) for c in REGISTRY_COLUMNS if c != "registro_operadora"]
    return _order_key(registry_date("data_registro_ans"), ties, undated_wins)


def registry_latest(registry: DataFrame, undated_wins: bool = True) -> DataFrame:
    """One row per digits-only CNPJ; the latest registration date wins.

    By default an undated row counts as the latest (the enrichment rule); with
    ``undated_wins=False`` it ranks below every date (the loader rule).
    Ties: greater registration, then the remaining columns as written, greater first.
    Values come back as written with empty text as NULL, plus the parsed date.
    """
    digits = digits_only("cnpj")
    rows = registry.withColumn("_cnpj", digits).where(F.col("_cnpj") != "")
    key = latest_order(undated_wins)
    payload = F.struct(*[F.col(c) for c in ("registro_operadora", "razao_social", "modalidade", "uf",
                                            "data_registro_ans")])
    best = rows.groupBy("_cnpj").agg(F.max_by(payload, key).alias("r"))
    return best.select(
        F.col("_cnpj").alias("cnpj"),
        empty_as_null("r.registro_operadora").alias("registro_operadora"),
        empty_as_null("r.razao_social").alias("razao_social"),
        empty_as_null("r.modalidade").alias("modalidade"),
        empty_as_null("r.uf").alias("uf"),
        registry_date("r.data_registro_ans").alias("data_registro_ans"),
    )


def best_dated_per_cnpj(clean: DataFrame, undated_wins: bool = False) -> DataFrame:
    """One cleaned row per CNPJ with the greatest date; by default undated rows lose.

    Ties: greater registration, then the remaining columns greater first, NULL lowest.
    """
    ties = [F.col("registro_operadora")] + [F.col(c) for c in OPERATOR_COLUMNS
                                            if c not in ("cnpj", "registro_operadora", "data_registro_ans")]
    key = _order_key(F.col("data_registro_ans"), ties, undated_wins)
    payload = F.struct(*[F.col(c) for c in OPERATOR_COLUMNS])
    best = clean.groupBy("cnpj").agg(F.max_by(payload, key).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in OPERATOR_COLUMNS])


def registry_latest_dated(registry: DataFrame) -> DataFrame:
    """Cleaned registry reduced to its best-dated row per CNPJ, as the warehouse loader keeps it."""
    return best_dated_per_cnpj(registry_clean(registry))


def canonical_name(registry: DataFrame) -> DataFrame:
    """Current legal name per CNPJ text as written, from its latest-dated registration.

    Undated rows rank above every date; ties by greater registration, then greater name.
    """
    rows = registry.where(F.col("cnpj").isNotNull() & F.col("razao_social").isNotNull()
                          & (strip_ws("razao_social") != ""))
    key = _undated_first_key(registry_date("data_registro_ans"),
                             [F.col("registro_operadora"), F.col("razao_social")])
    return rows.groupBy("cnpj").agg(F.max_by("razao_social", key).alias("razao_social"))


def attach_registry(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Totals left-joined to every registry row with exactly the same registration text.

    Repeated registry rows repeat output rows; unmatched totals keep NULL cnpj and name.
    """
    reg = registry.select(F.col("registro_operadora").alias("reg_ans"), "cnpj", "razao_social")
    return totals.join(reg, "reg_ans", "left")


def apply_canonical_names(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Replace each name with the canonical name of the same CNPJ text, else keep it."""
    names = canonical_name(registry).withColumnRenamed("razao_social", "_canonical")
    return (rows.join(names, "cnpj", "left")
            .withColumn("razao_social", F.coalesce(F.col("_canonical"), F.col("razao_social")))
            .drop("_canonical"))


def cnpj_audit(registry: DataFrame) -> DataFrame:
    """Every distinct registry CNPJ text with its digits and the check-digit verdict."""
    from ..functions import cnpj_digits_valid
    rows = registry.select("cnpj").where(F.col("cnpj").isNotNull()).distinct()
    return rows.withColumn("digits", digits_only("cnpj")).withColumn("valid", cnpj_digits_valid(F.col("digits")))


def normalize_dates(registry: DataFrame) -> DataFrame:
    """Every distinct registration-date text with its parsed date."""
    rows = registry.select(F.col("data_registro_ans").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return rows.withColumn("parsed", registry_date("raw"))


def _stack(registry: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column name, distinct non-NULL value) of the given text columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns]))
    return (registry.select(pairs.alias("p")).select("p.column_name", "p.raw")
            .where(F.col("raw").isNotNull()).distinct())


def normalize_ids(registry: DataFrame) -> DataFrame:
    """CNPJ, postal code and area code texts reduced to their digits."""
    return _stack(registry, ["cnpj", "cep", "ddd"]).withColumn("digits", digits_only("raw"))


def normalize_text(registry: DataFrame) -> DataFrame:
    """Names and states trimmed of any white space, blank as NULL, states upper-cased."""
    rows = _stack(registry, ["razao_social", "uf"])
    clean = F.when(F.col("column_name") == "uf", clean_state("raw")).otherwise(blank_as_null(strip_ws("raw")))
    return rows.withColumn("clean", clean)


def registration_changes(registry: DataFrame) -> DataFrame:
    """CNPJs filed under two or more distinct registration numbers."""
    rows = registry.select(
        digits_only("cnpj").alias("cnpj"),
        blank_as_null(strip_ws("registro_operadora")).alias("reg"),
        blank_as_null(strip_ws("razao_social")).alias("name"),
    ).where((F.col("cnpj") != "") & F.col("reg").isNotNull())
    per_cnpj = rows.groupBy("cnpj").agg(
        F.countDistinct("reg").cast("long").alias("registrations"),
        F.countDistinct("name").cast("long").alias("names"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    return per_cnpj.where(F.col("registrations") >= 2)
