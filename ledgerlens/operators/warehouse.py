"""Gates, quarantine rules and merges that load stage rows into the three warehouse tables.

Loading is split in three steps. The gate types stage text and drops rows that cannot be
loaded at all. The table rules then quarantine, with a reason, the rows a constrained
table would refuse (instead of aborting the whole load). Finally the surviving rows are
merged: because every run replaces the values of the keys it carries, applying runs in
ascending ``batch_id`` equals keeping, per key, the row of the greatest ``batch_id``,
with the stored row as the oldest run. That is one aggregate with ``max_by`` over the union of
stored and incoming rows, so the merge needs no loop over runs and no join.

Rows whose key occurs twice in one run are quarantined rather than summed: a repeated
key in a run comes from a registry fan-out, and summing it would double count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import digits_only, loader_amount, loader_charset_ok, strip_spaces
from ..schemas import EXPENSE_COLUMNS, OPERATOR_COLUMNS, SUMMARY_COLUMNS, SUMMARY_MEASURES
from .ranking import period_filter
from .registry import best_dated_per_cnpj, registry_clean

EXPENSE_KEY = ["cnpj", "ano", "trimestre"]
SUMMARY_KEY = ["razao_social", "uf"]


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """``;``-joined codes of the rules that fail, NULL when none fails."""
    joined = F.concat_ws(";", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in pairs])
    return F.when(joined != "", joined)


# ---------------------------------------------------------------- operator dimension

def dimension_violations() -> list[tuple[Column, str]]:
    """Rules of the operator table, as (violated condition, code)."""
    def bad_digits(c: str, n: int) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(rf"^[0-9]{{{n}}}\z")
    return [
        (bad_digits("cep", 8), "cep_format"),
        (bad_digits("ddd", 2), "ddd_format"),
        (F.col("uf").isNotNull() & ~F.col("uf").rlike(r"^[A-Z]{2}\z"), "uf_format"),
        (F.col("registro_operadora").isNotNull() & ~F.col("registro_operadora").rlike(r"^[0-9]+\z"),
         "registro_format"),
    ]


def registry_candidates(registry: DataFrame) -> DataFrame:
    """Cleaned registry, one best-dated row per CNPJ, tagged with its rule violations."""
    best = best_dated_per_cnpj(registry_clean(registry))
    return best.withColumn("reason", _reasons(*dimension_violations()))


def merge_registry(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new CNPJs; replace a stored row only when the incoming date is set and not older.

    A full outer join on the key: both sides hold one row per CNPJ.
    """
    new = incoming.select(F.col("cnpj"), F.struct(*[F.col(c) for c in OPERATOR_COLUMNS]).alias("n"))
    old = stored.select(F.col("cnpj"), F.struct(*[F.col(c) for c in OPERATOR_COLUMNS]).alias("o"))
    both = old.join(new, "cnpj", "full_outer")
    take_new = F.col("o").isNull() | (
        F.col("n").isNotNull() & F.col("n.data_registro_ans").isNotNull()
        & (F.col("o.data_registro_ans").isNull() | (F.col("o.data_registro_ans") <= F.col("n.data_registro_ans"))))
    chosen = F.when(take_new, F.col("n")).otherwise(F.col("o"))
    return both.select(chosen.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in OPERATOR_COLUMNS])


class QuarantineError(ValueError):
    """Raised by a strict load when rows break the table rules."""


def _materialize(candidates: DataFrame, checkpoint: bool) -> DataFrame:
    """Checkpoint tagged rows that feed both the merge and the quarantine, so the gate,
    the dimension join and the duplicate check run once; the copy sits in the shared
    checkpoint folder and survives a lost executor."""
    if not checkpoint:
        return candidates
    from ..session import work_dir
    work_dir(candidates.sparkSession)
    return candidates.checkpoint(eager=True)


def _check_strict(quarantined: DataFrame, strict: bool, table: str) -> None:
    if strict and not quarantined.isEmpty():
        sample = [r.asDict() for r in quarantined.limit(5).collect()]
        raise QuarantineError(f"{table}: rows break the table rules, for example {sample}")


def load_registry(registry: DataFrame, stored: DataFrame, strict: bool = False,
                  checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(merged dimension, quarantined rows with ``reason``); ``strict`` raises instead of quarantining.

    ``checkpoint`` materializes the tagged rows once when both outputs will be written.
    """
    candidates = _materialize(registry_candidates(registry), checkpoint)
    accepted = candidates.where(F.col("reason").isNull()).drop("reason")
    quarantined = candidates.where(F.col("reason").isNotNull())
    _check_strict(quarantined, strict, "operators")
    return merge_registry(stored.select(*OPERATOR_COLUMNS), accepted), quarantined


# ---------------------------------------------------------------- expense facts

def _expense_gate_columns(batches: DataFrame) -> DataFrame:
    digits = digits_only("cnpj")
    name = strip_spaces("razao_social")
    amount = loader_amount("valor_despesas")
    shape_ok = (
        F.coalesce(F.length(digits) == 14, F.lit(False))
        & F.coalesce(name != "", F.lit(False))
        & F.coalesce(F.col("trimestre").rlike(r"^[1-4]\z"), F.lit(False))
        & F.coalesce(F.col("ano").rlike(r"^[0-9]{4}\z"), F.lit(False))
        & loader_charset_ok("valor_despesas")
    )
    return batches.select(
        "batch_id",
        digits.alias("cnpj"), name.alias("razao_social"),
        F.when(shape_ok, F.col("trimestre").cast("int")).alias("trimestre"),
        F.when(shape_ok, F.col("ano").cast("int")).alias("ano"),
        amount.alias("valor_despesas"),
        shape_ok.alias("_shape_ok"),
    )


def expense_gate(batches: DataFrame) -> DataFrame:
    """Typed stage rows fit for the fact table: shape checks pass and the amount reads above 0."""
    typed = _expense_gate_columns(batches)
    return (typed.where(F.col("_shape_ok") & F.coalesce(F.col("valor_despesas") > 0, F.lit(False)))
            .select("batch_id", *EXPENSE_COLUMNS))


def _key_counts(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows per (batch_id, key): an aggregate that combines on the map side, so a key
    repeated in a third of all rows still adds one row per task to the shuffle."""
    return df.groupBy("batch_id", *key).agg(F.count(F.lit(1)).alias("_n"))


def flag_duplicates(df: DataFrame, key: list[str], counted: Column | None = None, out: str = "_dup") -> DataFrame:
    """Adds ``out``: the row is counted and another counted row of its run has the same key.

    Only the keys that do repeat are joined back; that side is small, so the join is
    planned as a broadcast at run time, and a hot key is split by AQE otherwise.
    """
    tagged = df.withColumn("_counted", F.coalesce(counted, F.lit(False)) if counted is not None else F.lit(True))
    repeated = (_key_counts(tagged.where("_counted"), key).where(F.col("_n") > 1)
                .select("batch_id", *key, F.lit(True).alias("_many")))
    joined = tagged.join(repeated, ["batch_id", *key], "left")
    return (joined.withColumn(out, F.col("_counted") & F.coalesce(F.col("_many"), F.lit(False)))
            .drop("_counted", "_many"))


def expense_candidates(batches: DataFrame, operators: DataFrame) -> DataFrame:
    """Gated rows with their quarantine reason (NULL when loadable).

    Rows failing the shape gate, or whose readable amount is not above 0, are dropped;
    rows with an unreadable amount pass the gate and are quarantined.
    """
    typed = _expense_gate_columns(batches).where(
        F.col("_shape_ok") & (F.col("valor_despesas").isNull() | (F.col("valor_despesas") > 0)))
    known = operators.select("cnpj").distinct().withColumn("_known", F.lit(True))
    tagged = flag_duplicates(typed.join(known, "cnpj", "left"), EXPENSE_KEY, F.col("valor_despesas").isNotNull())
    reason = _reasons(
        (F.col("valor_despesas").isNull(), "amount_unreadable"),
        ((F.col("ano") < 2000) | (F.col("ano") > 2100), "ano_range"),
        (F.col("_known").isNull(), "orphan_cnpj"),
        (F.col("_dup"), "duplicate_key"),
    )
    return tagged.select("batch_id", *EXPENSE_COLUMNS, reason.alias("reason"))


def apply_batches(stored: DataFrame, incoming: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Replay runs in ascending ``batch_id`` over the stored rows, as one aggregate.

    The stored rows act as a run older than any other; per key the values of the greatest batch win.
    ``incoming`` holds at most one row per (batch_id, key).
    """
    payload = F.struct(*[F.col(c) for c in values])
    stacked = (stored.select(*key, payload.alias("p"), F.lit(-(2 ** 63)).cast("long").alias("batch_id"))
               .unionByName(incoming.select(*key, payload.alias("p"), F.col("batch_id").cast("long"))))
    merged = stacked.groupBy(*key).agg(F.max_by("p", "batch_id").alias("p"))
    return merged.select(*key, *[F.col(f"p.{c}").alias(c) for c in values])


def merge_periods(stored: DataFrame, incoming: DataFrame) -> tuple[list[tuple[int, int]], DataFrame]:
    """The periods that incoming facts hold, and the new rows of these periods; others are neither read nor shuffled."""
    # One row per quarter reaches the driver.
    periods = [(r.ano, r.trimestre) for r in incoming.select("ano", "trimestre").distinct().collect()]
    touched = stored.select(*EXPENSE_COLUMNS).where(period_filter(periods))
    return periods, apply_batches(touched, incoming, EXPENSE_KEY, ["razao_social", "valor_despesas"]).select(*EXPENSE_COLUMNS)


class ExpenseLoad(NamedTuple):
    """What a load changes: the periods it touches, their new rows, and the rows it refuses."""

    periods: list[tuple[int, int]]
    changed: DataFrame
    quarantined: DataFrame


def expense_changes(batches: DataFrame, stored: DataFrame, operators: DataFrame,
                    strict: bool = False, checkpoint: bool = False) -> ExpenseLoad:
    """Merge runs into the periods that they hold. Other periods are neither read nor shuffled."""
    candidates = _materialize(expense_candidates(batches, operators), checkpoint)
    accepted = candidates.where(F.col("reason").isNull())
    quarantined = candidates.where(F.col("reason").isNotNull())
    _check_strict(quarantined, strict, "expenses")
    return ExpenseLoad(*merge_periods(stored, accepted), quarantined)


def load_expenses(batches: DataFrame, stored: DataFrame, operators: DataFrame,
                  strict: bool = False, checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(merged fact table, quarantined rows with ``reason``); ``strict`` raises instead of quarantining."""
    load = expense_changes(batches, stored, operators, strict, checkpoint)
    untouched = stored.select(*EXPENSE_COLUMNS).where(~period_filter(load.periods))
    return load.changed.unionByName(untouched), load.quarantined


# ---------------------------------------------------------------- summaries

def _summary_gate_columns(batches: DataFrame) -> DataFrame:
    name = strip_spaces("razao_social")
    state = strip_spaces("uf")
    measures = {m: loader_amount(m) for m in SUMMARY_MEASURES}
    shape_ok = (F.coalesce(name != "", F.lit(False)) & F.coalesce(F.length(state) == 2, F.lit(False)))
    for m in SUMMARY_MEASURES:
        shape_ok = shape_ok & loader_charset_ok(m)
    return batches.select("batch_id", name.alias("razao_social"), F.upper(state).alias("uf"),
                          *[v.alias(m) for m, v in measures.items()], shape_ok.alias("_shape_ok"))


def _measures_in_range() -> Column:
    return ((F.col("total_despesas") > 0) & (F.col("media_despesas") > 0) & (F.col("desvio_padrao_despesas") >= 0))


def _measures_readable() -> Column:
    ok = None
    for m in SUMMARY_MEASURES:
        term = F.col(m).isNotNull()
        ok = term if ok is None else ok & term
    return ok


def aggregate_gate(batches: DataFrame) -> DataFrame:
    """Typed summary rows fit for the summary table."""
    typed = _summary_gate_columns(batches)
    ok = F.col("_shape_ok") & F.coalesce(_measures_readable() & _measures_in_range(), F.lit(False))
    return typed.where(ok).select("batch_id", *SUMMARY_COLUMNS)


def summary_candidates(batches: DataFrame) -> DataFrame:
    """Gated summary rows with their quarantine reason (NULL when loadable)."""
    typed = _summary_gate_columns(batches)
    readable = _measures_readable()
    gated = typed.where(F.col("_shape_ok") & (~readable | _measures_in_range()))
    tagged = flag_duplicates(gated, SUMMARY_KEY, readable)
    reason = _reasons(
        (~readable, "amount_unreadable"),
        (~F.col("uf").rlike(r"^[A-Z]{2}\z"), "uf_format"),
        (F.col("_dup"), "duplicate_key"),
    )
    return tagged.select("batch_id", *SUMMARY_COLUMNS, reason.alias("reason"))


def load_aggregates(batches: DataFrame, stored: DataFrame, strict: bool = False,
                    checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(merged summary table, quarantined rows with ``reason``); ``strict`` raises instead of quarantining."""
    candidates = _materialize(summary_candidates(batches), checkpoint)
    accepted = candidates.where(F.col("reason").isNull())
    quarantined = candidates.where(F.col("reason").isNotNull())
    _check_strict(quarantined, strict, "summaries")
    merged = apply_batches(stored.select(*SUMMARY_COLUMNS), accepted, SUMMARY_KEY,
                           SUMMARY_MEASURES)
    return merged.select(*SUMMARY_COLUMNS), quarantined


# ---------------------------------------------------------------- audits

def constraint_violations(registry: DataFrame, expense_batches: DataFrame, summary_batches: DataFrame,
                          operators: DataFrame) -> DataFrame:
    """Rows breaking each table rule, per table and rule (rules with no violation omitted)."""
    dim = best_dated_per_cnpj(registry_clean(registry))
    dim_counts = dim.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(code)
                           for cond, code in dimension_violations()])

    facts = expense_gate(expense_batches)
    known = operators.select("cnpj").distinct().withColumn("_known", F.lit(True))
    facts = flag_duplicates(facts.join(known, "cnpj", "left"), EXPENSE_KEY)
    fact_counts = facts.agg(
        F.count_if((F.col("ano") < 2000) | (F.col("ano") > 2100)).alias("ano_range"),
        F.count_if(F.col("_known").isNull()).alias("orphan_cnpj"),
        F.count_if(F.col("_dup")).alias("duplicate_key"),
    )

    sums = flag_duplicates(aggregate_gate(summary_batches), SUMMARY_KEY)
    sum_counts = sums.agg(
        F.count_if(~F.col("uf").rlike(r"^[A-Z]{2}\z")).alias("uf_format"),
        F.count_if(F.col("_dup")).alias("duplicate_key"),
    )

    def melt(counts: DataFrame, table: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("rows"))
                                    for c in counts.columns]))
        return counts.select(pairs.alias("p")).select(F.lit(table).alias("table_name"), "p.rule", "p.rows")

    out = melt(dim_counts, "operators").unionByName(melt(fact_counts, "expenses")).unionByName(
        melt(sum_counts, "summaries"))
    return out.where(F.col("rows") > 0)


def duplicate_key_report(batches: DataFrame) -> DataFrame:
    """Fact keys occurring more than once within one run, with their distinct value pairs."""
    gated = expense_gate(batches)
    per_key = gated.groupBy("batch_id", *EXPENSE_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.countDistinct("razao_social", "valor_despesas").cast("long").alias("distinct_values"),
    )
    return per_key.where(F.col("copies") > 1).select("batch_id", "cnpj", "ano", "trimestre", "copies",
                                                     "distinct_values")


def expense_restatements(batches: DataFrame) -> DataFrame:
    """Fact keys whose amount changed from the previous run that carried them.

    Only keys occurring once in their run count, and one aggregate gives both the count and
    the amount. The window is partitioned by fact key and then holds at most one row per run.
    """
    once = (expense_gate(batches).groupBy("batch_id", *EXPENSE_KEY)
            .agg(F.count("*").alias("_n"), F.max("valor_despesas").alias("valor_despesas")).where("_n = 1"))
    w = Window.partitionBy(*EXPENSE_KEY).orderBy("batch_id")
    prev = (once.withColumn("previous_batch_id", F.lag("batch_id").over(w))
            .withColumn("previous_valor", F.lag("valor_despesas").over(w)))
    return prev.where(F.col("previous_batch_id").isNotNull() & (F.col("previous_valor") != F.col("valor_despesas"))) \
        .select("batch_id", "cnpj", "ano", "trimestre", "previous_batch_id", "previous_valor", "valor_despesas")


def load_outliers(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Each loadable stage row beside the median of its operator's stored quarters within a year of it.

    ``vizinhos`` counts these quarters, the row's own included; a missing quarter is a gap. Stored
    rows are taken as they are, without the effect of earlier runs. Each key that arrives looks up
    nine quarters, so a group holds nine rows whatever the length of the history.
    """
    quarter = 4 * F.col("ano") + F.col("trimestre")
    rows = expense_gate(batches).select("batch_id", *EXPENSE_KEY, "valor_despesas", quarter.alias("quarter"))
    wanted = rows.select("cnpj", "quarter").distinct().withColumn(
        "near", F.explode(F.sequence(F.col("quarter") - 4, F.col("quarter") + 4)))
    facts = stored.select("cnpj", quarter.alias("near"), F.col("valor_despesas").alias("valor"))
    typical = wanted.join(facts, ["cnpj", "near"]).groupBy("cnpj", "quarter").agg(
        F.count("*").alias("vizinhos"), F.median("valor").alias("valor_tipico"))
    return (rows.join(typical, ["cnpj", "quarter"], "left")
            .select("batch_id", *EXPENSE_KEY, "valor_despesas", F.coalesce("vizinhos", F.lit(0)).alias("vizinhos"), "valor_tipico",
                    F.try_divide(F.col("valor_despesas").cast("double"), "valor_tipico").alias("razao")))
