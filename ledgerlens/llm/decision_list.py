"""Quality rules learned as a decision list over text statistics.

Sequential covering learns one rule at a time from labelled documents: it grows a
conjunction of thresholds until it covers no good document, prunes it on rows held back,
keeps it if it is precise there, and goes on with the documents that it doesn't cover. The
rules are few and readable, and run as one ordered Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_documents
from .text_counts import text_statistics


def measures() -> dict[str, Column]:
    """What rules compare with thresholds, by name: figures that don't depend on the text's length."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": share("n_symbols", "n_words"), "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "characters_per_word": share("word_chars", "n_words"),
        "distinct_words": share("n_distinct_words", "n_words"), "capital_words": share("n_capital_words", "n_words"),
        "exclamations_per_word": share("n_exclamations", "n_words"), "words_per_line": share("n_words", "n_lines"),
    }


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    held = np.ones(len(rows), dtype=bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _grow(rows: pd.DataFrame, bad: np.ndarray, names: list[str], longest: int) -> Rule:
    """Add the condition of greatest information gain until no good document is covered."""
    rule: Rule = ()
    while len(rule) < longest and bad.any() and not bad.all():
        before, best, gain = np.log2(bad.mean()), None, 1e-9
        for name in names:
            values = rows[name].to_numpy()
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 65)[1:-1])):
                low = values <= threshold
                for above, held in ((False, low), (True, ~low)):
                    hits = int((bad & held).sum())
                    if hits and (new := hits * (np.log2(hits / held.sum()) - before)) > gain:
                        best, gain = Condition(name, above, float(threshold)), new
        if best is None:
            break
        rule += (best,)
        held = best.holds(rows)
        rows, bad = rows[held], bad[held]
    return rule


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, names: list[str], precision: float = 0.9, longest: int = 4,
                most: int = 12, seed: int = 1) -> list[Rule]:
    """An ordered list of rules that cover bad rows, each precise on rows held back from growing it."""
    back = np.random.default_rng(seed).random(len(rows)) < 1 / 3
    rules: list[Rule] = []
    while len(rules) < most:
        rule = _grow(rows[~back], bad[~back], names, longest)
        if not rule:
            break

        def worth(cut: Rule, held_back: pd.DataFrame = rows[back], wrong: np.ndarray = bad[back]) -> tuple[float, int]:
            hit = _covered(cut, held_back)
            right = int((hit & wrong).sum())
            return (2 * right - hit.sum()) / max(hit.sum(), 1), right

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        if worth(rule)[0] < 2 * precision - 1:
            break
        rules.append(rule)
        left = ~_covered(rule, rows)
        rows, bad, back = rows[left], bad[left], back[left]
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a row (from 1), or 0, as one conditional expression."""
    columns = measures()
    chosen = F
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for name, above, threshold in rule:
            test &= columns[name] > threshold if above else columns[name] <= threshold
        chosen = chosen.when(test, F.lit(number))
    return chosen.otherwise(F.lit(0)) if rules else F.lit(0)


def judge_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, counts, ``base_failed``, ``rule`` and ``kept``.

    A document fails the base test with fewer than 20 words or over 30 % of its words in
    repeated runs. The others are kept unless a learned rule, whose number ``rule`` gives,
    covers them. Rules are learned from at most about ``sample`` labelled rows, where
    ``label`` is 0 for bad ones; rows with a NULL label are left out, and without bad rows no
    rule is learned. A NULL or empty text has counts of 0 and fails the base test. Repeated
    rows are judged alike; an empty table gives an empty result. Other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    docs = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
    columns = measures()
    taught = (text_statistics(labelled_documents(docs, known, sample, key)).where(~failed)
              .select("label", *(c.alias(name) for name, c in columns.items())).toPandas())
    # Sorted, so that the rules don't depend on how the table is cut into files.
    taught = taught.sort_values(list(taught.columns), ignore_index=True)
    rules = learn_rules(taught, taught["label"].to_numpy() == 0, list(columns))
    return (text_statistics(docs).withColumn("base_failed", failed).withColumn("rule", rules_expression(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
