"""Registry date rule: ``YYYY-MM-DD`` or ``DD/MM/YYYY``, a real calendar day, else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def registry_date(col: Column | str) -> Column:
    """Parse a registration date written in one of the two accepted shapes.

    No trimming: a date with a time, single-digit parts or an impossible day gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    br = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, "dd/MM/yyyy"))
    return F.coalesce(iso, br)
