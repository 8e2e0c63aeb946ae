"""Identifier rules: digits-only reduction and the CNPJ check-digit test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights of the CNPJ: the 13th digit uses the first list over digits 1-12,
# the 14th digit uses the second list over digits 1-13.
CNPJ_WEIGHTS_FIRST = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_SECOND = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def digits_only(col: Column | str) -> Column:
    """Every character that is not an ASCII digit removed; NULL stays NULL, no padding."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[^0-9]", "")


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = F.substring(digits, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    m = total % 11
    return F.when(m < 2, F.lit(0)).otherwise(F.lit(11) - m)


def cnpj_digits_valid(digits: Column) -> Column:
    """True when ``digits`` (already digits-only) is a well-formed CNPJ.

    Fourteen digits, not all equal, and both check digits right. NULL input gives false.
    The arithmetic only runs inside the 14-digit branch, so no cast ever sees a short
    string.
    """
    shape_ok = (F.length(digits) == 14) & ~digits.rlike(r"^([0-9])\1{13}$")
    first = _check_digit(digits, CNPJ_WEIGHTS_FIRST)
    second = _check_digit(digits, CNPJ_WEIGHTS_SECOND)
    checks = (first == F.substring(digits, 13, 1).cast("int")) & (second == F.substring(digits, 14, 1).cast("int"))
    return F.coalesce(F.when(shape_ok, checks).otherwise(F.lit(False)), F.lit(False))


def cnpj_is_valid(col: Column | str) -> Column:
    """CNPJ test on raw text in any punctuation."""
    return cnpj_digits_valid(digits_only(col))
