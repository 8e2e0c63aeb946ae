"""Exact positions in very large ordered groups without gathering a group in one task.

A row's place in its group is the number of rows in earlier slices of the group plus its
place in its own slice. Slices cut a unit interval on which rows lie evenly (a hash, or a
fractional rank), so every slice is small even when one group holds most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts for one slice.
ROWS_PER_SLICE = 50_000
#: Slices at least, so that small tables also use every core.
LEAST_SLICES = 512


def slice_count(rows: int) -> int:
    return max(LEAST_SLICES, rows // ROWS_PER_SLICE)


def add_positions(rows: DataFrame, slices: int, unit: Column, order: Sequence[Column],
                  group: str | None = None) -> DataFrame:
    """Add ``_position`` (0-based place in the group) and ``_total`` (rows in the group).

    ``unit`` is a value in [0, 1) that grows with the wanted order; ``order`` sorts the rows
    of one slice. Without ``group`` all rows form one group.
    """
    sliced = rows.withColumn("_slice", F.least(F.floor(unit * slices), F.lit(slices - 1)))
    names = [group] if group else []
    keys = [*names, "_slice"]
    counts = sliced.groupBy(*keys).agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(*names)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(whole).alias("_total"))
    matching = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (sliced.join(offsets, matching)
            .withColumn("_position", F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_before", "_slice", *(f"_of_{k}" for k in keys)))
