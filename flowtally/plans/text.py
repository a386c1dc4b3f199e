"""Document text jobs: word counts, top words, stop-word removal and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import text as tx
from flowtally.session import read_table, use_utc


def documents(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "documents")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def word_count(spark, root):
    """Occurrences of every space-separated word in all documents, case-sensitively."""
    return tx.word_counts(documents(spark, root))


WORD_COUNT_SQL = """SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(text, ' ')) AS w FROM documents) WHERE w <> '' GROUP BY w"""

_CONTENT = """tk AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS token FROM documents),
kept AS (SELECT doc_id, token FROM tk WHERE token <> '' AND NOT regexp_full_match(token, '[0-9]+')
         AND lower(token) NOT IN (SELECT word FROM stop_words))"""


def top_words(spark, root, k: int = 10):
    """The most frequent lower-cased content words of the documents."""
    return tx.top_words(documents(spark, root), stop_words(spark, root), k)


TOP_WORDS_SQL = f"""WITH {_CONTENT},
c AS (SELECT lower(token) AS word, count(*)::BIGINT AS count FROM kept GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10"""


def stop_word_filter(spark, root):
    """Per document, occurrences of each word token that is neither a stop word nor a number."""
    kept = tx.content_words(documents(spark, root), stop_words(spark, root))
    return kept.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("occurrences"))


STOP_WORD_FILTER_SQL = f"""WITH {_CONTENT}
SELECT doc_id, token, count(*)::BIGINT AS occurrences FROM kept GROUP BY ALL"""


def heavy_hitter_words_approx(spark, root, support: float = 0.003):
    """Frequent content words of the documents (above a share of all kept words) with approximate counts."""
    return tx.frequent_words(documents(spark, root), stop_words(spark, root), support)


# Jobs without an exact statement: their results are estimates checked against error bounds.
EXTRA_JOBS = ["heavy_hitter_words_approx"]


def document_tokens(spark, root):
    """Per document: token counts under space, ASCII-word and Unicode-word tokenisation, and distinct lower-case words."""
    return tx.token_counts(documents(spark, root))


_UNI = "list_filter(regexp_split_to_array(coalesce(text, ''), '[^\\pL\\pM\\pN_]+'), lambda x: x <> '')"
DOCUMENT_TOKENS_SQL = f"""SELECT doc_id,
  len(list_filter(string_split(coalesce(text, ''), ' '), lambda x: x <> ''))::BIGINT AS space_tokens,
  len(list_filter(regexp_split_to_array(coalesce(text, ''), '[^A-Za-z0-9_]+'), lambda x: x <> ''))::BIGINT AS ascii_tokens,
  len({_UNI})::BIGINT AS unicode_tokens,
  len(list_distinct(list_transform({_UNI}, lambda x: lower(x))))::BIGINT AS distinct_lower
FROM documents"""

_WORDS = """w AS (SELECT DISTINCT unnest(regexp_split_to_array(text, '[^\\pL\\pM\\pN_]+')) AS word FROM documents),
words AS (SELECT word FROM w WHERE word <> '')"""


def distinct_word_lengths(spark, root):
    """Every distinct Unicode word of the documents with its length in code points."""
    return tx.word_lengths(documents(spark, root))


DISTINCT_WORD_LENGTHS_SQL = f"WITH {_WORDS} SELECT word, CAST(length(word) AS INTEGER) AS length FROM words"


def palindrome_words(spark, root):
    """Every distinct Unicode word reversed, with a case-insensitive palindrome flag."""
    return tx.palindromes(documents(spark, root))


PALINDROME_WORDS_SQL = f"""WITH {_WORDS}
SELECT word, reverse(word) AS reversed, lower(word) = reverse(lower(word)) AS is_palindrome FROM words"""
