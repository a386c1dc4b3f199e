"""Document text: tokens, word counts, stop-word removal and frequent words.

Tokenisation keeps whole texts; arrays are counted with ``size`` where rows are not needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions import tokens as tk
from flowtally.operators.joins import bounded_broadcast
from flowtally.operators.ordering import top_k

# Stop lists are small by nature; past this many words the anti join is left to Spark.
STOP_WORDS_BROADCAST_ROWS = 100_000

WORDS_TRACKED = 12_000  # by each summary of frequent words, which has room for 16,384
MERGING_TASKS = 256


def word_counts(docs: DataFrame, words_fn=tk.space_tokens) -> DataFrame:
    words = docs.select(F.explode(words_fn("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame, token: str = "token") -> DataFrame:
    """Remove tokens whose lower-case form is a stop word, and all-digit tokens."""
    stop = bounded_broadcast(stop_words.select(F.col("word").alias("_stop")).distinct(),
                             STOP_WORDS_BROADCAST_ROWS)
    kept = tokens.where(~F.col(token).rlike(tk.ALL_DIGITS))
    return kept.join(stop, F.lower(F.col(token)) == F.col("_stop"), "left_anti")


def content_words(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """ASCII word tokens with stop words and numbers removed, case kept."""
    toks = docs.select("doc_id", F.explode(tk.ascii_words("text")).alias("token"))
    return drop_stop_words(toks, stop_words)


def lower_word_counts(docs: DataFrame, stop_words: DataFrame, name: str = "count") -> DataFrame:
    """Occurrences of each lower-cased ASCII word that is neither a stop word nor a number.

    Both removal rules depend only on the lower-cased form, so words are counted first (a
    map-side combined aggregation) and the rules are applied to distinct words only.
    """
    tokens = docs.select(F.explode(tk.ascii_words("text")).alias("token"))
    words = tokens.select(F.lower("token").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias(name))
    return drop_stop_words(counts, stop_words, token="word")


def top_words(docs: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    counts = lower_word_counts(docs, stop_words)
    return top_k(counts, k, [F.desc("count"), F.asc("word")]).select("rank", "word", "count")


def frequent_words(docs: DataFrame, stop_words: DataFrame, support: float = 0.003) -> DataFrame:
    """Words whose share of all kept tokens is above ``support``, with counts that may be slightly too high.

    Every task counts its words in a summary of bounded size, and only summaries are shuffled and
    merged, so the cost doesn't grow with the vocabulary.  A count is never too low, and too
    high by at most ``3.5 / 16384`` (0.021%) of all kept tokens; up to 12,000 distinct words are
    counted exactly.
    """
    words = docs.select(F.explode(tk.ascii_words("text")).alias("token")).select(F.lower("token").alias("word"))
    # Merging in two steps keeps the summaries of a large job out of a single task.
    group = F.pmod(F.spark_partition_id(), F.lit(MERGING_TASKS)).alias("_group")
    counted = (drop_stop_words(words, stop_words, token="word").select("word", group).groupBy("_group")
               .agg(F.count(F.lit(1)).alias("tokens"), F.expr(f"approx_top_k_accumulate(word, {WORDS_TRACKED})").alias("summary")))
    # Grouped by a constant, a table without words gives no row, which the last step couldn't take.
    merged = counted.groupBy(F.lit("all")).agg(F.sum("tokens").alias("tokens"),
                                               F.expr(f"approx_top_k_combine(summary, {WORDS_TRACKED})").alias("summary"))
    most = math.ceil(1 / support) + 1
    return (merged.select("tokens", F.expr(f"inline(approx_top_k_estimate(summary, {most}))"))
            .where(F.col("count") > F.col("tokens") * F.lit(support))
            .select(F.col("item").alias("word"), F.col("count").alias("approx_count")))


def token_counts(docs: DataFrame) -> DataFrame:
    """Per document: tokens under three tokenisations and distinct lower-case Unicode words.

    Counts are regex match counts over the whole text (no token arrays are built); only the
    distinct count materialises the document's words.
    """
    uni = tk.unicode_words("text")
    return docs.select(
        "doc_id",
        tk.count_tokens("text", tk.NON_SPACE).cast("bigint").alias("space_tokens"),
        tk.count_tokens("text", tk.ASCII_WORD).cast("bigint").alias("ascii_tokens"),
        tk.count_tokens("text", tk.UNICODE_WORD).cast("bigint").alias("unicode_tokens"),
        F.size(F.array_distinct(F.transform(uni, F.lower))).cast("bigint").alias("distinct_lower"))


def distinct_words(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(tk.unicode_words("text")).alias("word")).distinct()


def word_lengths(docs: DataFrame) -> DataFrame:
    return distinct_words(docs).withColumn("length", F.length("word").cast("int"))


def palindromes(docs: DataFrame) -> DataFrame:
    w = F.col("word")
    return distinct_words(docs).select(
        "word", F.reverse(w).alias("reversed"),
        (F.lower(w) == F.reverse(F.lower(w))).alias("is_palindrome"))
