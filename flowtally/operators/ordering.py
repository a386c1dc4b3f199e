"""Global ordering without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into one task.
``global_rank`` range-partitions the rows instead, counts each slice, turns the counts into
offsets (one small row per slice) and numbers rows inside their slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.sequences import SLICE, slice_by_range


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must make rows unique for a stable rank."""
    sliced = slice_by_range(df, [], order)
    counts = sliced.groupBy(SLICE).agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: its size is bounded by the shuffle partition count.
    offsets = counts.select(SLICE, F.coalesce(
        F.sum("_n").over(Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    local = sliced.withColumn("_pos", F.row_number().over(Window.partitionBy(SLICE).orderBy(*order)))
    return (local.join(F.broadcast(offsets), SLICE)
            .withColumn(name, (F.col("_pos") + F.col("_offset")).cast("bigint"))
            .drop(SLICE, "_pos", "_offset"))


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (a bounded top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
