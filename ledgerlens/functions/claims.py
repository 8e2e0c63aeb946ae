"""The claims-expense line test on account descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of a claims-expense account: the description must hold the first one and at
# least one of the other two, as plain lower-case substrings (accents not folded).
EXPENSE_WORD = "despesa"
CLAIM_WORDS = ("evento", "sinistro")


def is_claims_line(col: Column | str, expense_word: str = EXPENSE_WORD,
                   claim_words: tuple[str, ...] = CLAIM_WORDS) -> Column:
    """True for descriptions of claims expenses; NULL descriptions are false."""
    d = F.lower(F.col(col) if isinstance(col, str) else col)
    any_claim = None
    for w in claim_words:
        term = d.contains(w)
        any_claim = term if any_claim is None else (any_claim | term)
    return F.coalesce(d.contains(expense_word) & any_claim, F.lit(False))
