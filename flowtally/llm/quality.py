"""Quality rules for training text, run as a cascade that rejects bad documents cheaply."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.session import read_table, reliable_checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 10  # in a good document
WINDOW = 5  # words in the windows looked at for repetition
SAMPLE_ROWS = 2000  # documents on which rules are timed; they decide the order, not the result


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending starts cover together."""
    steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def repeated_starts(windows: Column) -> Column:
    """The ascending positions of all hashes that occur more than once."""
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return bind(ordered, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))), lambda x: x["at"])))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column ``measures`` by what the rules look at; a null text counts as empty.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts the words in
    windows of five words that occur at least twice in the text, the first time included;
    ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW),
                         lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))
    # The measures come out of explode() so that a filter on them is applied to their values;
    # moved below this point, it would compute every measure again for each mention.
    return (docs
            .withColumn("_words", F.array_remove(F.split(body, WHITE_SPACE), ""))
            .withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("_windows", F.when(F.size("_words") >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
            .withColumn("measures", F.explode(F.array(F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0)
                .otherwise(bind(repeated_starts(F.col("_windows")), covered_words)).cast("long").alias("n_repeat_words")))))
            .drop("_lines", "_windows"))


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    m = F.col("measures")
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def style_rules(text: str = "text") -> dict[str, Column]:
    """Each rule is true for a document that it rejects."""
    m, words = F.col("measures"), F.col("_words")
    stutter = F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False))))
    capitals = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\P{Lu}+", ""))
    return {
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "word_length": (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
        "repeated_lines": 10 * m["n_dup_lines"] > 4 * m["n_lines"],
        "capitals": 10 * capitals > 3 * m["word_chars"],
        "stutter": 10 * stutter > 2 * m["n_words"],
    }


def cascade_order(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Order the style rules by how many documents they reject per second, as timed on a sample.

    About ``sample_rows`` documents are drawn from the whole table.  They only set the order:
    every order rejects the same documents.
    """
    share = min(1.0, sample_rows / max(1, docs.select(text).count()))
    sample = reliable_checkpoint(text_measures(docs.select(text).sample(share, seed=1), text))
    rules, worth = style_rules(text), {}
    for name, rejects in rules.items():
        check = sample.agg(F.count_if(rejects), F.count("*"))
        seconds = []
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected, rows = check.first()
            seconds.append(time.perf_counter() - began)
        worth[name] = (rejected + 0.5) / (rows + 1) / min(seconds)
    return sorted(rules, key=worth.__getitem__, reverse=True)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures`` and the booleans ``base_failed`` and ``kept`` to the documents.

    A document that fails the base rule isn't looked at further; the others go through the
    style rules, the most rewarding first, up to the first that rejects them.  Columns of
    these names, or named ``_words``, ``_lines`` or ``_windows``, are replaced.  Null and
    empty texts fail the base rule.
    """
    measured = text_measures(docs, text)
    rules = style_rules(text)
    kept = F.when(base_failed(), False)
    for name in cascade_order(docs, text):
        kept = kept.when(rules[name], False)
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", kept.otherwise(True)).drop("_words")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their own columns."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge_quality(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")
