"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task, so a key with a
third of the data becomes a third of the job on one core.  Here rows are instead
range-partitioned on ``(key, order)`` into slices: a hot key spans many consecutive slices.
Each slice computes its local running values, and a small per-``(slice, key)`` summary
supplies what came before the slice (a running-total carry or the previous row).

Because slices hold contiguous ranges of the sort order, only the first key of a slice can
have rows in earlier slices.  The carry table therefore has at most one row per slice: its
size is bounded by the slice count, so it is broadcast and the rows are never shuffled for
the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.session import reliable_checkpoint

SLICE = "_slice"


def slice_by_range(df: DataFrame, keys: list[str], order: list[Column | str],
                   slices: int | None = None) -> DataFrame:
    """Range-partition on keys then order, tag each row with its slice, and checkpoint.

    The checkpoint fixes the slice of every row, so the summary and the rows read the same
    assignment even when tasks are retried on other executors.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    return reliable_checkpoint(ranged.withColumn(SLICE, F.spark_partition_id()))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with the per-slice carry (at most one row per slice, broadcast) on the slice
    and keys, treating null keys as equal (a null key is a group)."""
    r = right.select(*[F.col(c).alias(f"_r{c}") for c in [SLICE, *keys]],
                     *[c for c in right.columns if c not in (SLICE, *keys)])
    cond = [left[c].eqNullSafe(r[f"_r{c}"]) for c in [SLICE, *keys]]
    joined = left.join(F.broadcast(r), cond, "left")
    return joined.drop(*[f"_r{c}" for c in [SLICE, *keys]])


def _local_window(keys, order):
    return Window.partitionBy(SLICE, *keys).orderBy(*order)


def running_total(sliced: DataFrame, keys: list[str], order: list[Column | str], value: str,
                  total_name: str, seq_name: str, total_type: str | None = None) -> DataFrame:
    """Add the running sum of ``value`` and the 1-based position of each row within its key."""
    w = _local_window(keys, order)
    local = (sliced
             .withColumn("_lsum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_lseq", F.row_number().over(w)))
    summary = sliced.groupBy(SLICE, *keys).agg(F.sum(value).alias("_psum"), F.count(F.lit(1)).alias("_pcnt"))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary.select(SLICE, *keys,
                            F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_csum"),
                            F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_ccnt"))
             .where(F.col("_ccnt") > 0))
    joined = _join_on_keys(local, carry, keys)
    total = F.coalesce(F.col("_lsum"), F.lit(0)) + F.coalesce(F.col("_csum"), F.lit(0))
    if total_type:
        total = total.cast(total_type)
    return (joined.withColumn(total_name, total)
            .withColumn(seq_name, (F.col("_lseq") + F.coalesce(F.col("_ccnt"), F.lit(0))).cast("bigint"))
            .drop("_lsum", "_lseq", "_csum", "_ccnt"))


def previous_value(sliced: DataFrame, keys: list[str], order: list[Column | str], value: str,
                   name: str) -> DataFrame:
    """Add the ``value`` of the previous row of the same key (null for the key's first row)."""
    return previous_values(sliced, keys, order, {value: name})


def previous_values(sliced: DataFrame, keys: list[str], order: list[Column | str],
                    columns: dict[str, str], back: int = 1) -> DataFrame:
    """Add, for each ``{value: name}``, the value ``back`` rows earlier within the same key.

    Rows near the start of a slice take it from the last ``back`` rows of the key in earlier
    slices, gathered from the per-slice summary (at most ``back`` values per slice).
    """
    w = _local_window(keys, order)
    local = (sliced.withColumn("_lpos", F.row_number().over(w))
             .withColumn("_lcnt", F.count(F.lit(1)).over(Window.partitionBy(SLICE, *keys))))
    for value, name in columns.items():
        local = local.withColumn(f"_lprev_{name}", F.lag(value, back).over(w))
    entry = F.struct(F.col("_lpos"), *[F.col(v).alias(n) for v, n in columns.items()])
    # Only the last ``back`` rows of each slice and key are collected: a bounded array.
    tail = local.where(F.col("_lpos") > F.col("_lcnt") - back)
    summary = tail.groupBy(SLICE, *keys).agg(F.sort_array(F.collect_list(entry)).alias("_ptail"))
    by_slice = Window.partitionBy(*keys).orderBy(SLICE)
    # Every slice in the summary holds a row of the key, so ``back`` slices reach far enough.
    earlier = F.flatten(F.collect_list("_ptail").over(by_slice.rowsBetween(-back, -1)))
    last_k = F.slice(earlier, F.greatest(F.lit(1), F.size(earlier) - back + 1), back)
    carry = (summary.select(SLICE, *keys, last_k.alias("_ctail"),
                            F.lag(SLICE).over(by_slice).alias("_earlier"))
             .where(F.col("_earlier").isNotNull()).drop("_earlier"))
    joined = _join_on_keys(local, carry, keys)
    for name in columns.values():
        from_carry = F.try_element_at(F.col("_ctail"), F.col("_lpos") - F.lit(back + 1))[name]
        joined = joined.withColumn(name, F.when(F.col("_lpos") <= back, from_carry)
                                   .otherwise(F.col(f"_lprev_{name}"))).drop(f"_lprev_{name}")
    return joined.drop("_lpos", "_lcnt", "_ctail")


def session_starts(sliced: DataFrame, keys: list[str], order: list[Column | str], ts: str,
                   gap_seconds: int, name: str = "session_start") -> DataFrame:
    """Add the start time of each row's session: a session starts at a key's first row and
    at every row more than ``gap_seconds`` after the previous row of the same key.

    One local window gives each row the latest start within its slice; the per-slice summary
    says whether a slice's first row starts a session (by the previous slice's last time) and
    carries the latest start of earlier slices for rows whose session began before the slice.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    t = F.col(ts)
    w = _local_window(keys, order)
    local = (sliced
             .withColumn("_lstart", F.when(F.unix_micros(t) - F.unix_micros(F.lag(ts).over(w)) > gap, t))
             .withColumn("_lrun", F.max("_lstart").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_lfirst", F.min(ts).over(Window.partitionBy(SLICE, *keys))))
    summary = local.groupBy(SLICE, *keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                              F.max("_lstart").alias("_last_local"))
    by_slice = Window.partitionBy(*keys).orderBy(SLICE)
    prev_last = F.lag("_last").over(by_slice)
    with_prev = summary.withColumn("_prev_last", prev_last)
    first_starts = F.col("_prev_last").isNull() | (F.unix_micros("_first") - F.unix_micros("_prev_last") > gap)
    slice_last_start = F.coalesce(F.col("_last_local"), F.when(first_starts, F.col("_first")))
    carry = (with_prev.withColumn("_slice_last_start", slice_last_start)
             .select(SLICE, *keys, "_prev_last",
                     F.last("_slice_last_start", ignorenulls=True)
                     .over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_start"))
             .where(F.col("_prev_last").isNotNull()))
    joined = _join_on_keys(local, carry, keys)
    group_first_starts = F.col("_prev_last").isNull() | (
        F.unix_micros("_lfirst") - F.unix_micros("_prev_last") > gap)
    start = F.coalesce(F.col("_lrun"), F.when(group_first_starts, F.col("_lfirst")), F.col("_carry_start"))
    return joined.withColumn(name, start).drop("_lstart", "_lrun", "_lfirst", "_prev_last", "_carry_start")
