"""Product catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import catalogue as cat
from flowtally.operators.sql import run_sql
from flowtally.session import read_table, use_utc

# Parameters of the registered jobs: a price threshold in VND and name searches.
PRICE_THRESHOLD = 100
NAME_LENGTH = 5
NAME_CONTAINS = "chuột"
NAME_PREFIX = "Loa"


def products(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "products")


def category_counts(spark, root):
    """Number of products per category value as stored."""
    return cat.category_counts(products(spark, root))


CATEGORY_COUNTS_SQL = "SELECT category, count(*)::BIGINT AS products FROM products GROUP BY category"


def category_quantity(spark, root):
    """Total stock quantity per category."""
    return cat.category_quantity(products(spark, root))


CATEGORY_QUANTITY_SQL = """SELECT category, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM products GROUP BY category"""


def category_avg_price(spark, root):
    """Mean and total price per category, merged from partial sums and counts."""
    return cat.category_avg_price(products(spark, root))


CATEGORY_AVG_PRICE_SQL = """SELECT category, count(price)::BIGINT AS priced, CAST(sum(price) AS BIGINT) AS price_sum,
  CASE WHEN count(price) > 0 THEN sum(price)::DOUBLE / count(price) END AS avg_price
FROM products GROUP BY category"""


def products_over_threshold(spark, root, threshold: int = PRICE_THRESHOLD):
    """Products priced above a threshold, ranked most expensive first."""
    return cat.over_threshold(products(spark, root), threshold)


PRODUCTS_OVER_THRESHOLD_SQL = """SELECT CAST(row_number() OVER (ORDER BY price DESC, product_id) AS BIGINT) AS rank,
  product_id, name, price, quantity, category FROM products WHERE price > 100"""


def product_price_totals(spark, root, threshold: int = PRICE_THRESHOLD):
    """Rows, products above a price threshold, and their total, mean and the overall maximum price."""
    return cat.price_totals(products(spark, root), threshold)


PRODUCT_PRICE_TOTALS_SQL = """SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE price > 100)::BIGINT AS kept,
  CAST(sum(price) FILTER (WHERE price > 100) AS BIGINT) AS price_sum,
  avg(price) FILTER (WHERE price > 100)::DOUBLE AS price_avg, max(price)::BIGINT AS max_price FROM products"""


def product_line_totals(spark, root):
    """Every product with its stock value, price times quantity in 64-bit integers."""
    return cat.with_stock_value(products(spark, root))


PRODUCT_LINE_TOTALS_SQL = """SELECT product_id, name, price, quantity, category,
  price * CAST(quantity AS BIGINT) AS stock_value FROM products"""


def name_length_filter(spark, root, n: int = NAME_LENGTH):
    """Products whose name is longer than a number of code points."""
    return cat.name_longer_than(products(spark, root), n)


NAME_LENGTH_FILTER_SQL = """SELECT product_id, name, CAST(length(name) AS INTEGER) AS name_length
FROM products WHERE length(name) > 5"""


def name_contains_filter(spark, root, s: str = NAME_CONTAINS):
    """Products whose name contains a text, literally and case-sensitively."""
    return cat.name_contains(products(spark, root), s)


NAME_CONTAINS_FILTER_SQL = """SELECT product_id, name FROM products WHERE contains(name, 'chuột')"""


def name_prefix_filter(spark, root, p: str = NAME_PREFIX):
    """Products whose name starts with a text exactly."""
    return cat.name_starts_with(products(spark, root), p)


NAME_PREFIX_FILTER_SQL = """SELECT product_id, name FROM products WHERE starts_with(name, 'Loa')"""


def first_rows(spark, root, n: int = 5):
    """The first products in product id order."""
    return cat.first_rows(products(spark, root), n)


FIRST_ROWS_SQL = "SELECT * FROM products ORDER BY product_id LIMIT 5"


def validated_column_aggregate(spark, root, column: str = "price"):
    """Sum and mean of a named column, refused when any value is missing or not numeric."""
    return cat.validated_aggregate(products(spark, root), column)


VALIDATED_COLUMN_AGGREGATE_SQL = """SELECT 'price' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE price IS NULL)::BIGINT AS invalid_rows,
  CASE WHEN count(*) FILTER (WHERE price IS NULL) = 0 THEN sum(price)::DOUBLE END AS total,
  CASE WHEN count(*) FILTER (WHERE price IS NULL) = 0 THEN avg(price)::DOUBLE END AS mean
FROM products"""


# The per-category catalogue report as Spark SQL text.
CATEGORY_REPORT_SPARK_SQL = """
SELECT category, count(*) AS products, count(price) AS priced, CAST(sum(price) AS BIGINT) AS price_sum,
       CAST(sum(CAST(quantity AS BIGINT)) AS BIGINT) AS total_quantity
FROM {products}
GROUP BY category"""


def category_report_sql(spark, root):
    """Products, priced products, price total and stock per category, written as SQL text."""
    return run_sql(spark, CATEGORY_REPORT_SPARK_SQL, products=products(spark, root))


CATEGORY_REPORT_SQL_SQL = """SELECT category, count(*)::BIGINT AS products, count(price)::BIGINT AS priced,
  CAST(sum(price) AS BIGINT) AS price_sum, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM products GROUP BY category"""
