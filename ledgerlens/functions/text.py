"""Text rules: white-space trimming, blank-as-missing and state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: Unicode white space plus the ASCII
# separators U+001C..U+001F, the same set Python's str.strip() removes.
_EDGE_WS = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"

# The same characters listed one by one: tab, line feed, vertical tab, form feed, carriage
# return, U+001C..U+001F, space, next line, no-break space, ogham space, U+2000..U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = ("\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", " ", "\x85", "\xa0",
               "\u1680", "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006", "\u2007",
               "\u2008", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces, breaks).

    The pattern only runs when the first or last character is white space, which a
    one-character set lookup decides; most values pass through untouched.
    """
    c = _c(col)
    padded = F.substring(c, 1, 1).isin(*WHITE_SPACE) | F.substring(c, -1, 1).isin(*WHITE_SPACE)
    return F.when(padded, F.regexp_replace(c, _EDGE_WS, "")).otherwise(c)


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only, as a SQL ``trim`` does."""
    return F.trim(_c(col))


def blank_as_null(col: Column) -> Column:
    return F.when(col != "", col)


def clean_text(col: Column | str) -> Column:
    """White-space trimmed, empty result as NULL, inner spacing and accents kept."""
    return blank_as_null(strip_ws(col))


def clean_state(col: Column | str) -> Column:
    """State code trimmed of any white space, empty as NULL, upper-cased."""
    return F.upper(clean_text(col))


def loader_text(col: Column | str) -> Column:
    """Loader rule for text columns: spaces trimmed, empty as NULL."""
    return blank_as_null(strip_spaces(col))


def empty_as_null(col: Column | str) -> Column:
    """Empty text read as missing, nothing else changed."""
    c = _c(col)
    return F.when(c != "", c)
