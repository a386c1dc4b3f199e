"""Spark SQL text over DataFrames.

Statements name their inputs in braces (``FROM {products}``); each DataFrame is bound for
that statement only, so no session-wide view names are taken.  Column names with spaces or
punctuation are quoted with backticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, statement: str, **inputs: DataFrame) -> DataFrame:
    return spark.sql(statement, **inputs)
