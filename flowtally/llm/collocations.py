"""Phrases whose words occur together more often than by chance, counted without loss.

Words get numbers, and a phrase is a few packed numbers.  These are scrambled by a permutation
that can be undone, which spreads frequent words evenly over all values.  Each task keeps its phrases in a
counting quotient filter: sorted, with the upper bits of a value (its quotient) given by how many
values each quotient has, and the rest (the remainder) stored in full beside its count.  Nothing is
lost, so filters of all tasks can be merged range by range, and the phrases read back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.encoding import id_bytes, text_slices
from flowtally.llm.sieve import SIEVE_BITS, passes, sieve_of
from flowtally.llm.storage import stored
from flowtally.llm.words import byte_table, split_words, translate
from flowtally.operators.ordering import global_rank
from flowtally.session import read_table

LEAST_COUNT = 100  # occurrences of a phrase
LONGEST = 5  # words in a phrase
TOP_PHRASES = 2000
UNKNOWN = "und"
WORDS_AT_ONCE = 2_000_000  # frequent words sent to every task; more are looked up in several rounds
PHRASES_AT_ONCE = 2_000_000  # occurrences merged at once
RANKING_SHARES = 64
RUN_BITS = 8  # of the quotient, within a range
ODD, INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
HALF = np.uint64(32)
# Full stops stand for all marks that end a phrase, line ends included.
MARKS = byte_table({9: 32} | {ord(c): ord(".") for c in ",;:!?\n\x0b\x0c\r"})


def word_keys(part: pa.RecordBatch, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """All words of the texts in order: for each the index of its text and of its key; and the keys with their words.

    A key is a word with its language.  A full stop stands between pieces and after each text.
    """
    pieces = pc.replace_substring(translate(pc.binary_join_element_wise(texts, ".", ""), MARKS), ".", " . ")
    owner, index, words = split_words(pieces)
    langs = pc.fill_null(part.column(0), UNKNOWN).dictionary_encode()
    pairs, place = np.unique(langs.indices.to_numpy()[owner].astype(np.int64) * len(words) + index, return_inverse=True)
    lang, word = np.divmod(pairs, max(1, len(words)))
    names = words.take(pa.array(word))
    return owner, place, pc.binary_join_element_wise(names, langs.dictionary.take(pa.array(lang)), "\t"), names


def count_words(docs: DataFrame) -> DataFrame:
    """The occurrences ``n`` of every word (``lang``, ``word``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            _, place, keys, names = word_keys(part, texts)
            found = pc.not_equal(names, ".")
            n = pa.array(np.bincount(place, minlength=len(keys)))
            yield pa.RecordBatch.from_arrays([keys.filter(found), n.filter(found)], names=["key", "n"])

    counted = docs.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.select(F.substring_index("key", "\t", 1).alias("word"),
                          F.expr("substring(key, instr(key, '\t') + 1)").alias("lang"), "key", "n")


def number_words(docs: DataFrame, frequent: DataFrame, at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """The texts as word numbers: binary ``ids`` of unsigned 32-bit integers.

    0 stands for the end of a piece and for words that aren't in ``frequent`` (``key``, ``id`` from 1).
    At most ``at_once`` of these are held by a task; if there are more, the texts are read again
    for the next ones.
    """
    numbered = docs.withColumn("ids", F.lit(None).cast("binary"))
    last = frequent.agg(F.max("id")).first()[0] or 1
    for first in range(0, last, at_once):
        some = frequent.where((F.col("id") > first) & (F.col("id") <= first + at_once)).select("key", "id").toArrow()
        words = docs.sparkSession.sparkContext.broadcast((some["key"].combine_chunks(), some["id"].to_numpy().astype(np.uint32)))

        def number(batches: Iterator[pa.RecordBatch], words=words, more=first + at_once < last) -> Iterator[pa.RecordBatch]:
            known, ids = words.value
            for part, texts in text_slices(batches):
                owner, place, keys, _ = word_keys(part, texts)
                found = pc.fill_null(pc.index_in(keys, known), len(known)).to_numpy()
                numbers = np.append(ids, np.uint32(0))[found][place]
                if part.column(2).null_count == 0:
                    numbers |= np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint32)
                if not more:  # one 0 parts phrases as well as several
                    filled = (numbers != 0) | (np.append(1, numbers[:-1]) != 0)
                    owner, numbers = owner[filled], numbers[filled]
                edges = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), texts if more else pa.nulls(len(texts), pa.string()), id_bytes(numbers, edges)],
                    names=["lang", "text", "ids"])

        numbered = stored(numbered.mapInArrow(number, "lang string, text string, ids binary"), "numbered")
    return numbered.select("ids")


def packed(ids: np.ndarray, n: int) -> list[np.ndarray]:
    """The phrases of ``n`` words that start at every place, two word numbers in each value."""
    size = max(0, len(ids) - n + 1)
    wide = [ids[i:i + size].astype(np.uint64) for i in range(n)] + [np.zeros(size, np.uint64)] * (n % 2)
    return [wide[i] << HALF | wide[i + 1] for i in range(0, len(wide), 2)]


def scramble(values: list[np.ndarray]) -> list[np.ndarray]:
    """A permutation of all packed phrases; the upper bits of the last value depend on all words."""
    out, before = [], np.uint64(0)
    for value in values:
        value = (value ^ before) * ODD
        before = (value ^ value >> HALF) * ODD
        out.append(before)
    return out


def restore(values: list[np.ndarray]) -> list[np.ndarray]:
    """Undo ``scramble``."""
    out, before = [], np.uint64(0)
    for scrambled in values:
        value = scrambled * INVERSE
        out.append((value ^ value >> HALF) * INVERSE ^ before)
        before = scrambled
    return out


def add_up(values: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct phrases, sorted by their last value first, with the sums of their counts."""
    order = np.lexsort(values) if len(values) > 1 else np.argsort(values[0])
    values = [v[order] for v in values]
    new = np.ones(len(order), bool)
    new[1:] = np.any([v[1:] != v[:-1] for v in values], axis=0)
    starts = np.flatnonzero(new)
    return [v[starts] for v in values], np.add.reduceat(counts[order], starts) if len(starts) else counts


def filter_rows(values: list[np.ndarray], counts: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """A counting quotient filter of sorted distinct phrases, one row for each range of quotients."""
    low = 64 - range_bits - RUN_BITS
    quotient = (values[-1] >> np.uint64(low)).astype(np.int64)
    ranges = np.unique(quotient >> RUN_BITS)
    edges = np.append(np.searchsorted(quotient, ranges << RUN_BITS), len(quotient))
    rows = {"range": ranges, "runs": [], "remainders": [], "others": [], "counts": []}
    width = -(-low // 8)
    remainders = (values[-1] & np.uint64((1 << low) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    others = np.stack([*values[:-1], *[np.empty(len(counts), np.uint64)] * (len(values) == 1)])[:len(values) - 1]
    for start, stop, part in zip(edges, edges[1:], ranges):
        rows["runs"].append(np.bincount(quotient[start:stop] - (part << RUN_BITS), minlength=1 << RUN_BITS).astype("<u4").tobytes())
        rows["remainders"].append(remainders[start:stop].tobytes())
        rows["others"].append(others[:, start:stop].astype("<u8").tobytes())
        rows["counts"].append(counts[start:stop].astype("<u4").tobytes())
    return pa.RecordBatch.from_pydict(rows, pa.schema([("range", pa.int64())] + [(c, pa.binary()) for c in list(rows)[1:]]))


def read_filter(row: dict, range_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases and counts in one row of a filter."""
    low, counts = 64 - range_bits - RUN_BITS, np.frombuffer(row["counts"], "<u4").astype(np.int64)
    runs = np.frombuffer(row["runs"], "<u4")
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64) | np.uint64(row["range"] << RUN_BITS), runs)
    remainders = np.zeros((len(counts), 8), np.uint8)
    remainders[:, :-(-low // 8)] = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), -(-low // 8))
    others = np.frombuffer(row["others"], "<u8")
    others = others.reshape(-1, len(counts)) if len(counts) else others.reshape(0, 0)
    return [*others, quotient << np.uint64(low) | remainders.view("<u8").ravel()], counts


def count_phrases(numbered: DataFrame, n: int, sieve: np.ndarray | None, total: int, least_count: int = LEAST_COUNT) -> DataFrame:
    """The phrases of ``n`` words that occur ``least_count`` times: ``phrase``, ``count`` and ``slot``.

    ``phrase`` holds the word numbers as big-endian 32-bit integers; ``slot`` is its place in a sieve.
    With ``sieve``, only phrases are counted whose parts of ``n - 1`` words are both in it.  ``total`` is
    the number of words in all texts, by which phrases are dealt to more or fewer merging steps.
    """
    range_bits = max(0, (total // PHRASES_AT_ONCE).bit_length())
    shared = None if sieve is None else numbered.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            size = max(0, len(ids) - n + 1)
            whole = np.ones(size, bool)
            for i in range(n):
                whole &= ids[i:i + size] != 0
            if shared is not None and size:
                slots = scramble(packed(ids, n - 1))[-1] >> np.uint64(64 - SIEVE_BITS)
                frequent = passes(shared.value, slots)
                whole &= frequent[:-1] & frequent[1:]
            found = scramble([v[whole] for v in packed(ids, n)])
            if len(found[0]):
                yield filter_rows(*add_up(found, np.ones(len(found[0]), np.int64)), range_bits)

    def merge(filters: pa.Table) -> pa.Table:
        parts = [read_filter(row, range_bits) for row in filters.to_pylist()]
        values, counts = add_up([np.concatenate(v) for v in zip(*(values for values, _ in parts))], np.concatenate([c for _, c in parts]))
        often = counts >= least_count
        values, slots = [v[often] for v in values], (values[-1][often] >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
        ids = np.stack([half for v in restore(values) for half in (v >> HALF, v & np.uint64(0xFFFFFFFF))][:n], axis=1)
        phrases = id_bytes(np.ascontiguousarray(ids).astype(">u4").view("<u4").ravel(), np.arange(len(slots) + 1) * n)
        return pa.table([phrases, pa.array(counts[often]), pa.array(slots)], names=["phrase", "count", "slot"])

    filters = numbered.mapInArrow(count, "range long, runs binary, remainders binary, others binary, counts binary")
    return filters.groupBy("range").applyInArrow(merge, "phrase binary, count long, slot long")


def part_of(phrase: str, first: Column | int, words: Column | int) -> Column:
    """``words`` words of a packed phrase, from the one numbered ``first`` (from 0)."""
    return F.substring(F.col(phrase), F.lit(first) * 4 + 1, F.lit(words) * 4)


def all_phrases(docs: DataFrame, words: DataFrame, least_count: int, longest: int) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur ``least_count`` times, ``n_words`` long."""
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("id").isNotNull())
    numbered, sieve, found = number_words(docs, frequent), None, None
    for n in range(2, longest + 1):
        level = stored(count_phrases(numbered, n, sieve, total, least_count).withColumn("n_words", F.lit(n)), "phrases")
        found = level if found is None else found.union(level)
        sieve = sieve_of(level)
        if not sieve.any():
            break
    return found.drop("slot")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut at which a phrase holds together least, and its ``lang`` and ``n``."""
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where(F.col("id").isNotNull()).select(F.unhex(F.lpad(F.hex("id"), 8, "0")).alias("phrase"), "lang", F.col("n").alias("count"))
    counts = known.select("phrase", "count").union(phrases.select("phrase", "count"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumns({"head": part_of("phrase", 0, F.col("k")), "tail": part_of("phrase", F.col("k"), F.col("n_words") - F.col("k")),
                             "word": part_of("phrase", 0, 1)})
    cuts = (cuts.join(counts.select(F.col("phrase").alias("head"), F.col("count").alias("l")), "head")
            .join(counts.select(F.col("phrase").alias("tail"), F.col("count").alias("r")), "tail")
            .join(known.select(F.col("phrase").alias("word"), "lang"), "word").join(totals, "lang"))
    product = (F.col("count") * 1000).cast("decimal(19,0)") * F.col("total").cast("decimal(18,0)")
    score = F.call_function("div", product, F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)"))
    return (cuts.groupBy("phrase", "n_words", "lang", F.col("count").alias("a"), F.col("total").alias("n"))
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("phrase", "n_words", "lang", "a", "n", "cut.l", "cut.r", "cut.score"))


def drop_parts(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that occur only as part of a longer one."""
    shorter = F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(0), F.col("n_words") - size), lambda first: part_of("phrase", first, size))))
    covered = (phrases.where("n_words > 2").select(F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
               .groupBy("phrase").agg(F.max("longer").alias("longer")))
    return phrases.join(covered, "phrase", "left").where("longer IS NULL OR longer < a").drop("longer")


def spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the packed ``phrase`` by its words, joined by spaces."""
    places = F.sequence(F.lit(0), F.col("n_words") - 1)
    parts = phrases.select("phrase", F.posexplode(F.transform(places, lambda i: part_of("phrase", i, 1))).alias("place", "number"))
    parts = parts.join(words.where(F.col("id").isNotNull()).select(F.unhex(F.lpad(F.hex("id"), 8, "0")).alias("number"), "word"), "number")
    texts = parts.groupBy("phrase").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("text"))
    return phrases.join(texts, "phrase").drop("phrase").withColumnRenamed("text", "phrase")


def mine_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words hold together most.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are left out, null and empty texts have
    no words, and repeated rows count as often as they come.  A phrase has 2 to ``longest`` words
    without a punctuation mark or line end in between, A to Z in lower case, and occurs at least
    ``least_count`` times in its language (``a``).  Cut in two, its parts occur ``l`` and ``r`` times; the score is a
    thousand times how much more often they meet than by chance among the ``n`` words of the
    language, for the cut where that is least.  Phrases that only occur within a longer one are
    left out.  Ties are in order of ``a``, then of the phrase.  An empty table gives no rows.
    """
    docs = docs.select("lang", "text")
    counted = stored(count_words(docs), "words")
    numbers = global_rank(counted.where(F.col("n") >= least_count).select("key", "n"), [F.desc("n"), F.asc("key")], "id")
    words = stored(counted.join(numbers.drop("n"), "key", "left"), "numbered-words")
    phrases = all_phrases(docs, words, least_count, longest)
    best = spell(drop_parts(stored(score_phrases(phrases, words), "scored")), words)
    # The best of each share of a language come first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.crc32("phrase") % RANKING_SHARES], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
