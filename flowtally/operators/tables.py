"""Whole-table steps: unions and layout controls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union matching columns by name; every row is kept, duplicates included; a column
    missing from one side is null there."""
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def partition_sizes(df: DataFrame, parts: int) -> DataFrame:
    """Deal all rows evenly over ``parts`` partitions and count them: ``part`` from 0, and ``rows``.

    Partitions without rows are listed with 0.  Only the rows are dealt, none of their columns,
    so the numbers are cheap to get before ``df.repartition(parts)`` is used for heavy work.
    """
    if parts < 1:
        raise ValueError(f"there must be at least one part: {parts}")
    dealt = df.select(F.lit(1)).repartition(parts).groupBy(F.spark_partition_id().cast("bigint").alias("part")).agg(F.count("*").alias("rows"))
    return (df.sparkSession.range(parts).withColumnRenamed("id", "part").join(dealt, "part", "left")
            .select(F.col("part").cast("int").alias("part"), F.coalesce("rows", F.lit(0)).alias("rows")))


def compare_tables(sent: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows by which a stored table differs from what was sent: ``key``, ``fault``, ``stored_rows`` and ``changed_columns``.

    ``sent`` has one row per key.  A fault is ``missing`` (nothing stored), ``unknown`` (never sent), ``repeated`` (stored
    several times) or ``changed``, with the names of the differing columns in ascending order.  Null equals
    null and nothing else.  Both tables are brought together in one grouping, not a join in each direction.
    """
    columns = sorted(c for c in sent.columns if c != key)
    sides = [df.select(key, F.struct(*columns).alias("row"), F.lit(is_sent).alias("sent")) for df, is_sent in ((sent, True), (stored, False))]
    both = sides[0].union(sides[1]).groupBy(key).agg(
        F.count_if("sent").alias("sent_rows"), F.count_if(~F.col("sent")).alias("stored_rows"),
        F.first(F.when(F.col("sent"), F.col("row")), ignorenulls=True).alias("a"),
        F.first(F.when(~F.col("sent"), F.col("row")), ignorenulls=True).alias("b"))
    different = F.array_compact(F.array(*(F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in columns)))
    fault = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("sent_rows") == 0, "unknown")
             .when(F.col("stored_rows") > 1, "repeated").when(F.size(different) > 0, "changed"))
    found = both.select(key, fault.alias("fault"), "stored_rows", different.alias("changed_columns")).where("fault IS NOT NULL")
    return found.withColumn("changed_columns", F.when(F.col("fault") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))
