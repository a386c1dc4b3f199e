"""Number lines: integer tokens read leniently, list totals and integer sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions import tokens as tk


def integer_tokens(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace token that reads as a 32-bit integer.

    ``position`` is the token's 0-based place among the line's non-empty tokens.
    """
    exploded = lines.select(*(keep or ["line_id"]),
                            F.posexplode(tk.whitespace_tokens(line)).alias("position", "token"))
    return (exploded.withColumn("value", tk.lenient_int("token"))
            .where(F.col("value").isNotNull())
            .withColumn("position", F.col("position").cast("int")))


def list_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    pieces = tk.number_list(line)
    return lines.select("line_id", F.size(pieces).cast("int").alias("elements"),
                        tk.number_list_total(line).alias("total"))


def mapped_sums(values: DataFrame, value: str = "value") -> DataFrame:
    """Count, sum, doubled sum and sum of squares, in 64-bit integers (ANSI mode raises on overflow)."""
    x = F.col(value).cast("bigint")
    return values.agg(F.count(x).alias("n"), F.sum(x).alias("total"),
                      F.sum(x * 2).alias("doubled"), F.sum(x * x).alias("squares"))


def class_sums(values: DataFrame, value: str = "value") -> DataFrame:
    klass = F.when(F.pmod(F.col(value), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))
    return (values.groupBy(klass.alias("class"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("bigint")).alias("total")))


def line_maxima(values: DataFrame, value: str = "value") -> DataFrame:
    """Largest value per line, with the overall largest value on every row.

    The overall maximum is a scalar subquery over the per-line maxima: it is computed once
    and shipped to every task as a literal, with no single-partition window.
    """
    per_line = values.groupBy("line_id").agg(F.max(value).alias("line_max"))
    overall = per_line.select(F.max("line_max")).scalar()
    return per_line.withColumn("overall_max", overall)


def divisible_by(values: DataFrame, divisors: tuple[int, ...], value: str = "value") -> DataFrame:
    """Rows whose value is a multiple of every divisor; 0 and negative multiples are kept.

    The sum of the kept values (64-bit, null for none) is reported as the observed metric
    ``total`` under the name ``divisible``, in the same pass that writes the rows.
    """
    if not divisors or 0 in divisors:
        raise ValueError("give one or more divisors other than 0")
    for divisor in divisors:
        values = values.where(F.col(value).cast("bigint") % divisor == 0)
    return values.observe("divisible", F.sum(F.col(value).cast("bigint")).alias("total"))


def multiples_sum(values: DataFrame, divisor: int, value: str = "id") -> DataFrame:
    """Sum of the values divisible by ``divisor`` (64-bit), e.g. over ``spark.range``."""
    return values.where(F.col(value) % divisor == 0).agg(F.sum(value).alias("total"))
