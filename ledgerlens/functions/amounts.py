"""Amount rules for statement balances and stage measures.

Everything stays decimal(18,5): text is never parsed through double, so ``nan`` and
``inf`` are unreadable rather than silently accepted, and rounding is half away from
zero (Spark's string-to-decimal cast rounds HALF_UP).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

AMOUNT_TYPE = "decimal(18,5)"

_READABLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_LOADER_READABLE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_LOADER_CHARSET = r"^[0-9.,-]+\z"


def _comma_as_point(text: Column) -> Column:
    """With a comma present every '.' is a thousands mark and the comma is the point."""
    return F.when(text.contains(","), F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))\
        .otherwise(text)


def ledger_amount_parsed(col: Column | str) -> Column:
    """Ledger rule; NULL when the text is not a readable number."""
    c = F.col(col) if isinstance(col, str) else col
    text = _comma_as_point(strip_ws(c))
    return F.when(text.rlike(_READABLE), text.try_cast(AMOUNT_TYPE))


def ledger_amount(col: Column | str) -> Column:
    """Ledger rule with unreadable text counting as 0 (so it adds nothing to a sum)."""
    return F.coalesce(ledger_amount_parsed(col), F.lit(0).cast(AMOUNT_TYPE))


def workbook_text_amount(col: Column | str) -> Column:
    """Text cells of workbooks: every dot dropped, a comma becomes the point; else 0."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.replace(F.replace(strip_ws(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.coalesce(F.when(text.rlike(_READABLE), text.try_cast(AMOUNT_TYPE)), F.lit(0).cast(AMOUNT_TYPE))


def loader_charset_ok(col: Column | str) -> Column:
    """The warehouse loader only looks at amounts made of digits, '.', ',' and '-'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_LOADER_CHARSET), F.lit(False))


def loader_amount(col: Column | str) -> Column:
    """Loader rule: comma means decimal comma; NULL when unreadable (such as ``1.2.3``)."""
    c = F.col(col) if isinstance(col, str) else col
    text = _comma_as_point(c)
    return F.when(loader_charset_ok(c) & text.rlike(_LOADER_READABLE), text.try_cast(AMOUNT_TYPE))
