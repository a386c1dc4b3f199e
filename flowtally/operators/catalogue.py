"""Product catalogue: filters, per-category aggregates and checked column totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.operators.ordering import global_rank

PRODUCT_COLUMNS = ["product_id", "name", "price", "quantity", "category"]
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("category", T.StringType()),
])


# A number in plain or scientific notation, with nothing but white space around it.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def over_threshold(products: DataFrame, threshold: int = 100) -> DataFrame:
    """Products priced strictly above ``threshold``, ranked by price (highest first), then id."""
    kept = products.where(F.col("price") > threshold)
    ranked = global_rank(kept, [F.desc("price"), F.asc("product_id")])
    return ranked.select("rank", *PRODUCT_COLUMNS)


def price_totals(products: DataFrame, threshold: int = 100) -> DataFrame:
    kept = F.col("price") > threshold
    return products.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept"),
        F.sum(F.when(kept, F.col("price"))).cast("bigint").alias("price_sum"),
        F.avg(F.when(kept, F.col("price"))).alias("price_avg"),
        F.max("price").alias("max_price"))


def with_stock_value(products: DataFrame) -> DataFrame:
    """price x quantity in 64-bit integers (the quantity is widened before multiplying)."""
    return products.withColumn("stock_value", F.col("price") * F.col("quantity").cast("bigint"))


def category_counts(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("products"))


def category_quantity(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"))


def category_avg_price(products: DataFrame) -> DataFrame:
    """Mean price from partial (sum, count) pairs, merged per category."""
    return (products.groupBy("category")
            .agg(F.count("price").alias("priced"), F.sum("price").cast("bigint").alias("price_sum"))
            .withColumn("avg_price", F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced"))))


def name_longer_than(products: DataFrame, n: int = 5) -> DataFrame:
    length = F.length("name")
    return products.where(length > n).select("product_id", "name", length.cast("int").alias("name_length"))


def name_contains(products: DataFrame, s: str) -> DataFrame:
    if not s:
        raise ValueError("the search text must not be empty")
    return products.where(F.col("name").contains(F.lit(s))).select("product_id", "name")


def name_starts_with(products: DataFrame, p: str) -> DataFrame:
    if not p:
        raise ValueError("the prefix must not be empty")
    return products.where(F.col("name").startswith(F.lit(p))).select("product_id", "name")


def first_rows(products: DataFrame, n: int = 5) -> DataFrame:
    return products.orderBy("product_id").limit(n)


def validated_aggregate(table: DataFrame, column: str) -> DataFrame:
    """Sum and mean of one column, refused (null) when any value is missing or not numeric.

    An unknown column raises.  One pass: invalid rows, total and mean are computed together.
    """
    if column not in table.columns:
        raise ValueError(f"unknown column: {column}")
    value = F.col(column)
    if isinstance(table.schema[column].dataType, T.StringType):
        number = F.when(value.rlike(NUMBER_TEXT), value.try_cast("double"))
    else:
        number = value.cast("double")
    invalid = number.isNull() | F.isnan(number) | (F.abs(number) == float("inf"))
    stats = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if(invalid).alias("invalid_rows"),
                      F.sum(number).alias("_total"), F.avg(number).alias("_mean"))
    ok = F.col("invalid_rows") == 0
    return stats.select(F.lit(column).alias("column_name"), "rows", "invalid_rows",
                        F.when(ok, F.col("_total")).alias("total"), F.when(ok, F.col("_mean")).alias("mean"))
