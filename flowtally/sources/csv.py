"""CSV readers for producer files and catalogue tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.sinks.files import CSV_READ_OPTIONS


def snake_case(name: str) -> str:
    """``Use Chip`` -> ``use_chip``, ``Errors?`` -> ``errors``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every value as text, as the producer reads its file: no type inference, empty fields
    (and nulls written as empty fields) read as empty strings, headers in snake case."""
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    df = df.toDF(*[snake_case(c) for c in df.columns])
    return df.fillna("")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Types inferred from the values (one extra pass over the file), header names trimmed."""
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return df.toDF(*[c.strip() for c in df.columns])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types (integers are widened)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
