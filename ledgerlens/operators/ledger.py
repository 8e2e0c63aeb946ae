"""Statement-line steps: eligibility, de-duplication, the claims filter and quarterly totals.

A statement line is identified by ``(source_path, line_no)``; repeated copies of a line
are identical rows and count once. Filters on the path and the description run before
the de-duplicating shuffle, so only claims lines of eligible files, narrowed to the
few columns the totals need, cross the network. The totals aggregate is partial on the
map side, so a registration holding a large share of all lines adds at most one row per
task and period to the final shuffle.

As in the published statements, the closing balance of every claims account is summed
as the quarter's expense; parent and child accounts that both match the filter both
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (AMOUNT_TYPE, blank_as_null, is_claims_line, is_data_file, ledger_amount,
                         ledger_amount_parsed, path_quarter, path_year, period_label, quarter_start, strip_ws)
from ..functions.periods import path_token

LINE_KEY = ["source_path", "line_no"]


def with_path_period(lines: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Adds ``ano`` and ``trimestre`` parsed from the file path (never from the data column).

    Lines stored partitioned by period (see ``store_lines_by_period``) already carry both
    columns, derived by this same rule; they are kept, so filters on the period prune
    whole partition folders.
    """
    if "ano" in lines.columns and "trimestre" in lines.columns:
        return lines
    return lines.withColumn("ano", path_year(path_col)).withColumn("trimestre", path_quarter(path_col))


def store_lines_by_period(lines: DataFrame, path: str) -> None:
    """Write statement lines partitioned by the period of their file path.

    Lines whose path has no period land in the NULL-period folder. Readers that pick the
    latest periods then read only those folders (dynamic partition pruning).
    """
    from ..sources.table_store import store_partitioned

    store_partitioned(with_path_period(lines), path, ["ano", "trimestre"], ["source_path", "line_no"])


def eligible_lines(lines: DataFrame, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Lines of .csv/.txt/.xlsx files whose path carries a period, tagged with it.

    With ``periods`` only lines of those periods are kept. The path pattern runs once
    in the filter (a filter does not share repeated subexpressions, a projection does),
    and year and quarter are derived afterwards in one projection. Lines stored by
    period are filtered on their period columns, which prunes partitions.
    """
    from .ranking import period_filter

    if "ano" in lines.columns and "trimestre" in lines.columns:
        cond = is_data_file("source_path") & F.col("ano").isNotNull() & F.col("trimestre").isNotNull()
        if periods is not None:
            cond = cond & period_filter(periods)
        return lines.where(cond)
    token = path_token("source_path")
    if periods is None:
        cond = is_data_file("source_path") & (token != "")
    else:
        labels = [f"{q}T{y}" for y, q in periods]
        cond = is_data_file("source_path") & (F.upper(token).isin(*labels) if labels else F.lit(False))
    return with_path_period(lines.where(cond))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_path, line_no).

    Copies of a line are identical rows, so a ``distinct`` over columns derived from the
    line keeps exactly one row per line. It plans as a hash aggregate on the grouping
    keys alone (partial on the map side), where ``dropDuplicates`` on the key would
    carry ``first()`` buffers for the string columns and fall back to sorting.
    """
    return lines.distinct()


def claims_filter(lines: DataFrame) -> DataFrame:
    """Lines whose description names a claims expense; every column unchanged, repeats kept."""
    return lines.where(is_claims_line("descricao"))


def registration_key(col: str = "reg_ans"):
    """Registration trimmed of white space; blank becomes NULL (one NULL group per period)."""
    return blank_as_null(strip_ws(col))


def claims_lines(lines: DataFrame) -> DataFrame:
    """Distinct claims lines of eligible files with the trimmed key and the parsed amount.

    The description test runs before the path pattern, so the pattern only sees claims lines.
    """
    picked = eligible_lines(claims_filter(lines)).select(
        "source_path", "line_no", "file_modified_at", "ano", "trimestre",
        registration_key().alias("reg_ans"), ledger_amount("vl_saldo_final").alias("valor"),
    )
    return distinct_lines(picked)


def quarterly_totals(lines: DataFrame) -> DataFrame:
    """Claims-expense total and line count per (registration, year, quarter), all periods."""
    return (claims_lines(lines)
            .groupBy("reg_ans", "ano", "trimestre")
            .agg(F.sum("valor").cast(AMOUNT_TYPE).alias("valor_despesas"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


def latest_path_periods(lines: DataFrame, n: int = 3) -> list[tuple[int, int]]:
    """The ``n`` most recent periods among eligible file paths, chosen before any amount is read.

    Only ``source_path`` (and stored period columns) is scanned; the distinct paths
    collapse to one row per period, and at most ``n`` pairs reach the driver.
    """
    from .ranking import newest_periods

    cols = ["source_path"] + [c for c in ("ano", "trimestre") if c in lines.columns]
    paths = with_path_period(lines.select(*cols).distinct())
    data = is_data_file("source_path")
    periods = paths.select(F.when(data, F.col("ano")).alias("ano"), F.when(data, F.col("trimestre")).alias("trimestre"))
    return newest_periods(periods, n)


def period_totals_latest(lines: DataFrame, n: int = 3) -> DataFrame:
    """Quarterly totals restricted to the ``n`` latest periods present in file paths.

    The chosen periods filter the lines as literals before the de-duplicating shuffle;
    lines stored partitioned by period are read only from those folders.
    """
    chosen = latest_path_periods(lines, n)
    picked = eligible_lines(claims_filter(lines), chosen).select(
        "source_path", "line_no", "ano", "trimestre",
        registration_key().alias("reg_ans"), ledger_amount("vl_saldo_final").alias("valor"),
    )
    return (distinct_lines(picked)
            .groupBy("reg_ans", "ano", "trimestre")
            .agg(F.sum("valor").cast(AMOUNT_TYPE).alias("valor_despesas")))


def normalize_amounts(lines: DataFrame) -> DataFrame:
    """Each distinct line's closing-balance text read by the ledger rule, with a readable flag."""
    rows = distinct_lines(lines.select("source_path", "line_no", "vl_saldo_final"))
    parsed = ledger_amount_parsed("vl_saldo_final")
    return rows.select(
        "source_path", "line_no", F.col("vl_saldo_final").alias("raw"),
        F.coalesce(parsed, F.lit(0).cast(AMOUNT_TYPE)).alias("value"),
        parsed.isNotNull().alias("readable"),
    )


def period_from_path(lines: DataFrame) -> DataFrame:
    """Year, quarter and label of each distinct source path."""
    paths = with_path_period(lines.select("source_path").distinct())
    return paths.select(
        "source_path", "ano", "trimestre",
        F.when(F.col("ano").isNotNull(), period_label(F.col("ano"), F.col("trimestre"))).alias("label"),
    )


def _late_threshold(months: int):
    """Timestamp at 00:00 UTC of the first day of the line's quarter plus ``months``, whatever the session's zone."""
    day = F.add_months(quarter_start(F.col("ano"), F.col("trimestre")), months)
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def late_restatements(lines: DataFrame, months: int = 7) -> DataFrame:
    """Per key of the quarterly totals that has late lines: on-time total, full total, late count."""
    tagged = claims_lines(lines).withColumn("_late", F.col("file_modified_at") >= _late_threshold(months))
    per_key = tagged.groupBy("reg_ans", "ano", "trimestre").agg(
        F.coalesce(F.sum(F.when(~F.col("_late"), F.col("valor"))), F.lit(0)).cast(AMOUNT_TYPE).alias("valor_on_time"),
        F.sum("valor").cast(AMOUNT_TYPE).alias("valor_total"),
        F.count_if(F.col("_late")).cast("long").alias("late_lines"),
    )
    return per_key.where(F.col("late_lines") > 0)


def late_files(lines: DataFrame, months: int = 7) -> DataFrame:
    """Files that landed at or after their period's first day plus ``months`` (restatements)."""
    threshold = _late_threshold(months)
    # A file lands at one time, so lines of files that came on time go before the count.
    late = (with_path_period(lines.select("source_path", "line_no", "file_modified_at"))
            .where(F.col("ano").isNotNull() & (F.col("file_modified_at") >= threshold)))
    per_file = late.groupBy("source_path", "ano", "trimestre").agg(
        F.max("file_modified_at").alias("file_modified_at"), F.countDistinct("line_no").cast("long").alias("lines"))
    days = F.floor((F.unix_micros(F.col("file_modified_at")) - F.unix_micros(threshold)) / F.lit(86_400_000_000))
    return per_file.select("source_path", "ano", "trimestre", "file_modified_at", "lines",
                           days.cast("int").alias("days_late"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines ingested more than once, with their copy count."""
    return (lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") > 1))


def files_with_claims(lines: DataFrame) -> DataFrame:
    """Files holding at least one claims line, with their distinct claims-line count."""
    picked = distinct_lines(claims_filter(lines).select(*LINE_KEY))
    return picked.groupBy("source_path").agg(F.count(F.lit(1)).cast("long").alias("claims_lines"))


def approx_operators_per_period(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registrations with claims lines per period.

    The sketch is merged from partial aggregates, so a period's registrations are never
    gathered in one place; ``rsd`` bounds the relative standard error.
    """
    picked = eligible_lines(claims_filter(lines)).select("ano", "trimestre", registration_key().alias("reg"))
    return (picked.where(F.col("reg").isNotNull())
            .groupBy("ano", "trimestre")
            .agg(F.approx_count_distinct("reg", rsd).cast("double").alias("approx_operators")))


def unmatched_registrations(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Registrations with claims lines that no registry row carries.

    Lines are reduced to one row per registration before the anti-join, so the join
    sees one row per registration rather than one per line.
    """
    per_reg = (claims_lines(lines).where(F.col("reg_ans").isNotNull())
               .groupBy("reg_ans")
               .agg(F.count(F.lit(1)).cast("long").alias("claims_lines"),
                    F.countDistinct("ano", "trimestre").cast("long").alias("periods")))
    known = registry.select(F.col("registro_operadora").alias("reg_ans")).where(F.col("reg_ans").isNotNull())
    return per_reg.join(known, "reg_ans", "left_anti")


def consolidate_quarters(lines: DataFrame, registry: DataFrame, n: int = 3) -> DataFrame:
    """Claims totals of the ``n`` latest periods named from the registry.

    Totals are computed before the registry join, so the join sees one row per
    registration and period. Each total joins every registry row carrying its exact
    registration text; the name is then replaced by the canonical name of that CNPJ
    text. With no matching lines the result is empty but keeps the full schema.
    """
    from .registry import apply_canonical_names, attach_registry

    totals = period_totals_latest(lines, n)
    named = apply_canonical_names(attach_registry(totals, registry), registry)
    return named.select("cnpj", "razao_social", "trimestre", "ano", "valor_despesas")


def consolidate_statements(statements: DataFrame, periods: list[tuple[int, int]], registry: DataFrame) -> DataFrame:
    """Claims totals of freshly read statement rows for the given periods, named from the registry.

    ``statements`` are rows read from raw files (``source_path, ano, trimestre, reg_ans,
    descricao, vl_saldo_final``), each a distinct data line, so nothing is de-duplicated.
    ``periods`` lists the chosen ``(ano, trimestre)`` pairs.
    """
    from .ranking import period_filter
    from .registry import apply_canonical_names, attach_registry

    recent = statements.where(period_filter(periods))
    totals = (claims_filter(recent)
              .groupBy(registration_key().alias("reg_ans"), "ano", "trimestre")
              .agg(F.sum("vl_saldo_final").cast(AMOUNT_TYPE).alias("valor_despesas")))
    named = apply_canonical_names(attach_registry(totals, registry), registry)
    return named.select("cnpj", "razao_social", "trimestre", "ano", "valor_despesas")
