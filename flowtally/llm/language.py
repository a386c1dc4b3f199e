"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.encoding import text_slices
from flowtally.session import read_table

BUCKETS = 1 << 15
LONGEST = 3  # characters in the longest n-grams
TRAINING_ROWS = 5000  # about so many labelled documents are learned from
SMOOTHING = 0.1
SLICE_BYTES = 2_000_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each n-gram bucket by language, and of the languages."""

    languages: list[str]
    grams: np.ndarray
    priors: np.ndarray


def hashed_grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram size, the bucket of the n-gram at every character; and where texts begin.

    Two line ends after each text keep its n-grams apart from those of the next.
    """
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), "\n\n", "")
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(padded).to_numpy(), dtype=np.int64)[:-1]])
    chars = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    chars = np.concatenate([chars, np.full(LONGEST, 10, np.uint32)])
    n, state, buckets = len(chars) - LONGEST, np.uint32(0), []
    for size in range(LONGEST):
        state = (state + chars[size:size + n]) * np.uint32(0x9E3779B1)
        state ^= state >> np.uint32(15)
        buckets.append((state * np.uint32(0x85EBCA6B) >> np.uint32(17)).astype(np.int32))
    return buckets, starts


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` of the given documents (``doc_id``, ``text``, ``lang``).

    The documents are picked by a hash of their id, so the same ones each time.  Rows without
    text or language are no examples; without any, every text is of unknown language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    share = min(1.0, rows / max(1, labelled.select("doc_id", "lang").count()))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, texts in text_slices(batches, SLICE_BYTES):
            buckets, starts = hashed_grams(texts)
            languages, edges = part.column(1).to_pylist(), [*starts.tolist(), len(buckets[0])]
            for lang, start, stop in zip(languages, edges, edges[1:]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in buckets:
                    total += np.bincount(grams[start:stop], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                names=["lang", "bucket", "n"])

    counted = picked.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    docs = dict(picked.groupBy("lang").count().collect())
    languages = sorted(docs)
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    counts[table["lang"].map(languages.index).to_numpy(int), table["bucket"].to_numpy(int)] += table["n"].to_numpy()
    grams = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, grams, np.log([docs[lang] / sum(docs.values()) for lang in languages]))


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score``, the probability of that language, for a text column.

    Texts are read whole.  The language is ``und``, with score 0, for null texts, texts
    without a letter, and if the model has seen no example.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        model, found = shared.value, []
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for _, texts in text_slices([pa.RecordBatch.from_arrays([column], names=["text"])], SLICE_BYTES):
            buckets, starts = hashed_grams(texts)
            scores = np.repeat(model.priors[:, None], len(texts), axis=1)
            for row, grams in zip(scores, model.grams):
                at_char = grams[buckets[0]]
                for longer in buckets[1:]:
                    at_char += grams[longer]
                row += np.add.reduceat(at_char, starts, dtype=np.float64)
            unknown = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            if not len(scores):
                scores, unknown = np.zeros((1, len(texts))), np.ones(len(texts), bool)
            best = scores.argmax(axis=0)
            chance = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            found.append(pa.StructArray.from_arrays(
                [names.take(pa.array(np.where(unknown, len(model.languages), best))),
                 pa.array(np.where(unknown, 0.0, chance))], names=["lang", "score"]))
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        return pa.concat_arrays(found) if found else pa.array([], kind)

    return predict(F.col(text))


def held_out() -> Column:
    """A fifth of the documents, by their id, that a model is tested on and never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def keep_known_languages(spark: SparkSession, docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised, by a model learned from their own labels.

    Without labels to learn from, no language can be told apart, and all texts with a letter stay.
    """
    model = train(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn("_language", language_of(spark, model))
    return judged.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= least_score)).select(*docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
