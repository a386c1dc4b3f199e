"""Removal of passages that repeat line by line, within a document or across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import quality
from flowtally.llm.storage import stored, without_repeats
from flowtally.session import read_table

LEAST_WORDS = 50  # shorter repeated runs, such as licence lines, stay
WORD = r"[^\x20\x09-\x0D]"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that occur more than once anywhere: ``doc_id``, ``nth`` (blank lines not
    counted), ``place`` in the text, ``line`` (an id for equal lines) and ``words``."""
    numbered = F.transform(text_lines(F.col("text")), lambda line, i: F.struct(i.alias("place"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike(WORD))
    lines = docs.select("doc_id", F.posexplode(filled).alias("nth", "at")).select(
        "doc_id", "nth", "at.place", F.xxhash64("at.line").alias("line"),
        (F.size(F.split(F.trim(F.regexp_replace("at.line", r"[\x20\x09-\x0D]+", " ")), " "))).alias("words"))
    lines = stored(lines, "lines")
    repeated = lines.groupBy("line").count().where("count > 1").select("line")
    return stored(lines.join(stored(repeated, "repeated"), "line"), "repeated-lines")


def least_windows(lines: DataFrame, least_words: int) -> DataFrame:
    """The shortest windows of neighbouring repeated lines with enough words.

    There is one from every line onwards and one from every line backwards, as far as the
    neighbours reach.  Together they cover every run that is long enough.  Returns ``doc_id``,
    ``nth`` (the first line) and ``size`` in lines.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, lines in zip(batch.column(0), batch.column(1)):
                nth = lines.values.field(0).to_numpy()
                total = np.concatenate([[0], np.cumsum(lines.values.field(1).to_numpy())])
                island = np.cumsum(np.diff(nth, prepend=nth[0]) != 1)
                last = np.searchsorted(total, total[:-1] + least_words) - 1
                first = np.searchsorted(total, total[1:] - least_words, "right") - 1
                index = np.arange(len(nth))
                spans = np.concatenate([np.stack([index, last], 1)[last < len(nth)], np.stack([first, index], 1)[first >= 0]])
                spans = np.unique(spans[island[spans[:, 0]] == island[spans[:, 1]]], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(spans), doc_id.as_py(), np.int64)), pa.array(nth[spans[:, 0]], pa.int32()),
                     pa.array(spans[:, 1] - spans[:, 0] + 1, pa.int32())], names=["doc_id", "nth", "size"])

    by_doc = lines.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("nth", "words"))).alias("lines"))
    return by_doc.mapInArrow(find, "doc_id long, nth int, size int")


def first_places(suffixes: DataFrame, *key: str) -> DataFrame:
    """Add ``first``, the earliest place (``doc_id``, ``nth``) with the same key; drop unique rows."""
    groups = suffixes.groupBy(*key).agg(F.min(F.struct("doc_id", "nth")).alias("first"), F.count("*").alias("copies"))
    return suffixes.join(stored(groups.where("copies > 1").drop("copies"), "intervals"), list(key))


def ranks_at(ranks: DataFrame, shift: Column | int, name: str) -> DataFrame:
    """The rank of the suffix that starts ``shift`` lines later, under another name."""
    return ranks.select("doc_id", (F.col("nth") - shift).alias("nth"), F.col("rank").alias(name))


def later_copies(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The lines (``doc_id``, ``place``) of repeated runs that have an earlier copy.

    Suffixes of the documents, taken as sequences of lines, are ranked by prefix doubling: the
    rank of a suffix by its first 2n lines follows from the ranks, by n lines, of itself and of
    the suffix n lines on.  A rank is the earliest place with the same lines, so the suffixes
    of one rank are an interval of the suffix array with that common prefix, and the rank names
    the copy that stays.  Suffixes that are alone in their interval drop out.  Two overlapping
    ranks tell whether windows of any size in between are equal.
    """
    lines = repeated_lines(docs)
    windows = stored(least_windows(lines, least_words), "windows")
    largest = windows.agg(F.max("size")).first()[0] or 0
    ranks, step, copies = lines.select("doc_id", "nth", F.struct(F.col("line").alias("doc_id"), F.lit(0).alias("nth")).alias("rank")), 1, []
    while step <= largest:
        due = windows.where((F.col("size") >= step) & (F.col("size") < 2 * step))
        due = due.join(ranks_at(ranks, 0, "head"), ["doc_id", "nth"]).withColumn("end", F.col("nth") + F.col("size"))
        due = due.join(ranks_at(ranks, -step, "tail").withColumnRenamed("nth", "end"), ["doc_id", "end"])
        copies.append(stored(first_places(stored(due, "due"), "head", "tail", "size")
                             .where(F.col("first") != F.struct("doc_id", "nth")).select("doc_id", "nth", "size", "first"), "copies"))
        if 2 * step <= largest:
            pairs = (ranks.withColumnRenamed("rank", "head").join(ranks_at(ranks, step, "tail"), ["doc_id", "nth"]))
            ranks = stored(first_places(stored(pairs, "pairs"), "head", "tail").select("doc_id", "nth", F.col("first").alias("rank")), "ranks")
        step *= 2
    if not copies:
        return lines.select("doc_id", "place").limit(0)
    found = copies[0]
    for more in copies[1:]:
        found = found.union(more)
    # A copy that overlaps the first one, in the same document, starts after its end.
    start = F.when(F.col("first.doc_id") == F.col("doc_id"), F.greatest("nth", F.col("first.nth") + F.col("size"))).otherwise(F.col("nth"))
    covered = found.select("doc_id", F.explode(F.sequence(start, F.col("nth") + F.col("size") - 1)).alias("nth")).distinct()
    return lines.join(covered, ["doc_id", "nth"]).select("doc_id", "place")


def remove_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Delete later copies of line runs with at least ``least_words`` words from the texts.

    The first copy, by ``doc_id`` and place, stays.  Lines are equal if all their characters
    are; blank lines stay and don't part a run.  Adds ``removed_lines`` (replacing a column of
    that name).  Null texts stay null.  Rows with the same id and text lose the same lines; of
    rows with the same id and different texts, none loses lines to another.
    """
    removed = later_copies(without_repeats(docs.select(F.col("doc_id").cast("long"), "text")), least_words)
    removed = removed.groupBy("doc_id").agg(F.collect_set("place").alias("_removed"))
    lines = text_lines(F.col("text"))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed")), lambda i: F.get("_lines", i))
    # Both sides grow with the corpus, so the join is planned as a shuffle at every size.
    joined = docs.join(stored(removed, "removed").hint("merge"), "doc_id", "left").withColumn("_lines", F.when(F.col("_removed").isNotNull(), lines))
    cleaned = joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    return cleaned.withColumn("removed_lines", F.coalesce(F.size("_removed"), F.lit(0))).select(
        *(c for c in docs.columns if c != "removed_lines"), "removed_lines")


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """Documents without later copies of passages, with their own columns.

    What is left of a shortened text must still have as many words as any good document; if it
    hasn't, the document is dropped.
    """
    words_left = F.size(F.array_remove(F.split("text", quality.WHITE_SPACE), ""))
    cleaned = remove_repeated_runs(docs).where((F.col("removed_lines") == 0) | (words_left >= quality.LEAST_WORDS))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def document_repeated_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its later copies of passages of 50 words or more."""
    return remove_repeated_runs(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
