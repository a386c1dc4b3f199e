"""Number-line jobs: lenient integer tokens and their sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import numbers as nb
from flowtally.session import read_table, use_utc


def number_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "number_lines")


def integer_tokens(spark, root) -> DataFrame:
    return nb.integer_tokens(number_lines(spark, root))


_TOKENS = """t AS (SELECT line_id, list_filter(regexp_split_to_array(line, '\\s+'), lambda x: x <> '') AS toks
       FROM number_lines),
u AS (SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM t),
w AS (SELECT *, regexp_extract(token, '^[+-]?[0-9]*') AS whole FROM u),
v AS (SELECT line_id, position, token,
  CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER)
       WHEN regexp_full_match(token, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)')
       THEN TRY_CAST(CASE WHEN regexp_matches(whole, '[0-9]$') THEN whole ELSE whole || '0' END AS INTEGER)
  END AS value FROM w),
tokens AS (SELECT * FROM v WHERE value IS NOT NULL)"""


def number_token_parse(spark, root):
    """Whitespace tokens of the number lines read leniently as 32-bit integers."""
    return integer_tokens(spark, root).select("line_id", "position", "token", "value")


NUMBER_TOKEN_PARSE_SQL = f"WITH {_TOKENS} SELECT line_id, position, token, value FROM tokens"


def number_divisible_filter(spark, root, divisors: tuple[int, ...] = (3, 5)):
    """Integer tokens divisible by every divisor; their sum is reported as an observed metric."""
    return nb.divisible_by(number_token_parse(spark, root), divisors)


NUMBER_DIVISIBLE_FILTER_SQL = f"""WITH {_TOKENS}
SELECT line_id, position, token, value FROM tokens WHERE value % 3 = 0 AND value % 5 = 0"""


def number_list_total(spark, root):
    """Total of each line read as a list of numbers split by single spaces or commas, or null if any piece is bad."""
    return nb.list_totals(number_lines(spark, root))


NUMBER_LIST_TOTAL_SQL = """WITH p AS (SELECT line_id, line, string_split_regex(line, '[ ,]') AS pieces FROM number_lines)
SELECT line_id, CAST(len(pieces) AS INTEGER) AS elements,
  CASE WHEN line <> '' AND list_bool_and(list_transform(pieces, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?')))
       THEN list_sum(list_transform(pieces, lambda x: CAST(x AS DOUBLE))) END AS total
FROM p"""


def mapped_sum(spark, root):
    """Count, sum, doubled sum and sum of squares of all integer tokens, without overflow."""
    return nb.mapped_sums(integer_tokens(spark, root))


MAPPED_SUM_SQL = f"""WITH {_TOKENS}
SELECT count(value)::BIGINT AS n, CAST(sum(value::BIGINT) AS BIGINT) AS total,
  CAST(sum(2 * value::BIGINT) AS BIGINT) AS doubled, CAST(sum(value::BIGINT * value::BIGINT) AS BIGINT) AS squares
FROM tokens"""


def class_sum(spark, root):
    """Count and sum of the integer tokens of the number lines by class, even or odd."""
    return nb.class_sums(integer_tokens(spark, root))


CLASS_SUM_SQL = f"""WITH {_TOKENS}
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS class, count(*)::BIGINT AS n,
  CAST(sum(value::BIGINT) AS BIGINT) AS total FROM tokens GROUP BY 1"""


def global_max(spark, root):
    """Largest integer token per number line, with the largest of the whole table."""
    return nb.line_maxima(integer_tokens(spark, root))


GLOBAL_MAX_SQL = f"""WITH {_TOKENS}, m AS (SELECT line_id, max(value) AS line_max FROM tokens GROUP BY line_id)
SELECT line_id, line_max, (SELECT max(line_max) FROM m) AS overall_max FROM m"""
