"""Ordering helpers: top-k, global row numbers and the latest-N-periods filter.

Top-k answers go through ``orderBy().limit(k)`` (planned as ``TakeOrderedAndProject``:
each task keeps k rows, so only k rows per task reach the final merge) and are numbered
afterwards, over k rows. A full ranking of an unbounded table never uses a window
without a partition: rows are range-partitioned and sorted in parallel, and each row's
rank is its position inside its partition plus the row count of the partitions before
it (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank",
          offset: int = 0) -> DataFrame:
    """The first ``k`` rows after ``offset`` in ``order``, numbered from ``offset + 1``."""
    picked = df.orderBy(*order)
    if offset:
        picked = picked.offset(offset)
    picked = picked.limit(k)
    # At most k rows remain, so an unpartitioned window here is bounded by k.
    w = Window.orderBy(*order)
    return picked.withColumn(rank_col, (F.row_number().over(w) + F.lit(offset)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row from 1 in ``order`` (a total order) without a single-task window.

    The globally sorted frame is checkpointed to the shared checkpoint folder so that
    both the per-partition counts and the rows see the same partitioning.
    """
    from ..session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    with_pos = (ordered
                .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum is over the partition count, not the data.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    ranked = with_pos.join(F.broadcast(offsets), "_pid")
    return (ranked
            .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_mid", "_pid", "_local", "_offset"))


def period_filter(periods: list[tuple[int, int]], year_col: str = "ano", quarter_col: str = "trimestre") -> Column:
    """A literal predicate selecting the given (year, quarter) periods."""
    cond = F.lit(False)
    for year, quarter in periods:
        cond = cond | ((F.col(year_col) == F.lit(year)) & (F.col(quarter_col) == F.lit(quarter)))
    return cond


def newest_periods(periods: DataFrame, n: int, year_col: str = "ano", quarter_col: str = "trimestre") -> list:
    """The ``n`` greatest non-NULL (year, quarter) pairs of ``periods``.

    At most ``n + 1`` rows reach the driver. Missing periods sort last and are dropped
    there rather than by a filter, because Catalyst would push a filter on derived
    columns below the distinct and evaluate it once per input row.
    """
    top = (periods.select(year_col, quarter_col).distinct()
           .orderBy(F.desc_nulls_last(year_col), F.desc_nulls_last(quarter_col)).limit(n + 1))
    found = [(r[0], r[1]) for r in top.collect() if r[0] is not None and r[1] is not None]
    return found[:n]


def latest_periods(df: DataFrame, n: int = 3, year_col: str = "ano", quarter_col: str = "trimestre") -> DataFrame:
    """Rows whose (year, quarter) is among the ``n`` greatest distinct periods present.

    The distinct periods are a tiny aggregate (one row per quarter); the chosen ``n``
    come back as literals, so the large side is filtered without a join, and a table
    partitioned by period reads only those partitions.
    """
    chosen = newest_periods(df, n, year_col, quarter_col)
    return df.where(period_filter(chosen, year_col, quarter_col))
