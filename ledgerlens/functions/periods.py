"""Quarter periods: parsing ``3T2025`` tokens out of file paths and ordering periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last path segment holding a token wins, and the first token within it: the greedy
# prefix reaches the last '/' whose following segment still matches.
TOKEN_IN_PATH = r"(?i)^(?:.*/)?[^/]*?([1-4]T[0-9]{4})"
# Statement file extensions, compared in lower case.
DATA_SUFFIXES = ("csv", "txt", "xlsx")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path_token(col: Column | str) -> Column:
    """The period token (such as ``3t2025``) of a path, or ``''`` when it has none.

    Year and quarter are substrings of this one expression, so a projection that needs
    both runs the pattern once per row (Spark shares common subexpressions).
    """
    return F.regexp_extract(_c(col), TOKEN_IN_PATH, 1)


def path_quarter(col: Column | str) -> Column:
    """Quarter digit of the path's period, NULL when the path carries none."""
    tok = path_token(col)
    return F.when(tok != "", F.substring(tok, 1, 1).cast("int"))


def path_year(col: Column | str) -> Column:
    tok = path_token(col)
    return F.when(tok != "", F.substring(tok, 3, 4).cast("int"))


def period_label(year: Column, quarter: Column) -> Column:
    """``3T2025`` for year 2025, quarter 3."""
    return F.concat(quarter.cast("string"), F.lit("T"), year.cast("string"))


def is_data_file(col: Column | str) -> Column:
    """Statement files are .csv, .txt and .xlsx in any case (compared without a regex)."""
    c = _c(col)
    ext = F.lower(F.substring_index(c, ".", -1))
    return F.coalesce(c.contains(".") & ~ext.contains("/") & ext.isin(*DATA_SUFFIXES), F.lit(False))


def period_index(year: Column, quarter: Column) -> Column:
    """A single sortable integer for a period (year * 4 + quarter - 1)."""
    return year * 4 + quarter - 1


def quarter_start(year: Column, quarter: Column) -> Column:
    """First day of the quarter as a date."""
    return F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))
