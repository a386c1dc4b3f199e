"""How far the sources of a language differ in their words, and by which words.

Texts that occur many times are cut into words once and counted as often as they occur in each
source.  Shares are whole numbers of parts in a billion, so results don't depend on the order of
additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.encoding import text_slices
from flowtally.llm.sieve import SIEVE_BITS, passes, sieve_of
from flowtally.llm.storage import stored
from flowtally.llm.words import byte_table, count_keys, split_words, translate
from flowtally.operators.joins import bounded_broadcast
from flowtally.session import read_table

LEAST_DOCUMENTS = 30  # of its language that a term must occur in
PRIOR = 5  # added to every count, so that a rare term isn't taken for a difference
TOP_TERMS = 50
TERMS_AT_ONCE = 2000  # compared between all sources in one step
SLICE_BYTES = 2_000_000  # text counted at once
MERGED_AT_ONCE = 250_000  # counts of terms that a task gathers before it adds them up
MAX_GROUPS = 100_000  # sources by language whose totals are sent to every task
# Terms are runs of letters; every character outside ASCII counts as a letter.
LETTERS = byte_table({b: 32 for b in range(128) if not chr(b).isalpha()})


def repeated_texts(docs: DataFrame) -> np.ndarray:
    """A sieve that lets all texts through that a language has more than once, and few others."""
    hashes = docs.groupBy(F.xxhash64("lang", "text").alias("hash")).count().where("count > 1")
    return sieve_of(hashes.select(F.shiftrightunsigned("hash", 64 - SIEVE_BITS).alias("slot")))


def with_slots(docs: DataFrame) -> DataFrame:
    """The documents with their place in the sieve and, as yet, their own source alone as ``copies``."""
    return docs.select("lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias("copies"),
                       F.shiftrightunsigned(F.xxhash64("lang", "text"), 64 - SIEVE_BITS).alias("slot"))


def collapse_copies(docs: DataFrame, repeated: np.ndarray) -> DataFrame:
    """One row per distinct repeated text of a language, with ``copies``: how often each source has it.

    Copies are counted by a digest of the text, and texts are reduced to one before they are
    shuffled, so a text that makes up much of the corpus is no burden.  Texts that surely occur
    only once are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(shared.value, batch.column(3).to_numpy())))

    rows = with_slots(docs)
    rows = rows.mapInArrow(pick, rows.schema).withColumn("digest", F.unhex(F.md5("text")))
    counted = rows.groupBy("lang", "digest", F.get("copies", F.lit(0))["source"].alias("source")).agg(F.count("*").alias("n"))
    copies = counted.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = rows.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(copies.hint("merge"), ["lang", "digest"]).select("lang", "text", "copies", F.lit(-1).cast("long").alias("slot"))


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs by language and source, many terms to a row.

    Each distinct text is cut into words once.  One that isn't repeated is counted where it is read.
    All rows with a term have the same ``block``.  ``terms`` are joined by spaces; ``numbers`` has for each
    its place in ``groups``, its count there and the documents with it.
    """
    repeated = repeated_texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(repeated)
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            slots = part.column(3).to_numpy()
            due = pa.array((slots < 0) | ~passes(shared.value, np.maximum(slots, 0)))
            part, texts = part.filter(due), texts.filter(due)
            owner, index, terms = split_words(translate(texts, LETTERS))
            if not len(index):
                continue
            # Terms are renumbered by block, so that those of a block stay together.
            block = np.fromiter((crc32(t.encode()) % blocks for t in terms.to_pylist()), np.int64, len(terms))
            order = np.argsort(block, kind="stable")
            terms, block, number = terms.take(pa.array(order)), block[order], np.argsort(order)
            pairs, times = count_keys(owner * len(terms) + number[index], np.ones(len(index), np.int64))
            owner, term = np.divmod(pairs, len(terms))
            copies = part.column(2)
            edges = copies.offsets.to_numpy() - copies.offsets[0].as_py()
            sources, n = copies.flatten().field(0).dictionary_encode(), copies.flatten().field(1).to_numpy()
            langs = part.column(0).dictionary_encode()
            # A term of a text with copies in several sources counts in each of them.
            many = np.diff(edges)[owner]
            place = np.repeat(edges[owner] - np.cumsum(many) + many, many) + np.arange(many.sum())
            owner, term, times, n = np.repeat(owner, many), np.repeat(term, many), np.repeat(times, many), n[place]
            groups, group = np.unique(langs.indices.to_numpy()[owner].astype(np.int64) * len(sources.dictionary)
                                      + sources.indices.to_numpy()[place], return_inverse=True)
            keys, counts, docs = count_keys(term * len(groups) + group, times * n, n)
            term, group = np.divmod(keys, len(groups))
            numbers = np.stack([group, counts, docs], axis=1).astype("<i8")
            groups = [{"lang": langs.dictionary[i].as_py(), "source": sources.dictionary[j].as_py()}
                      for i, j in zip(*(part.tolist() for part in np.divmod(groups, len(sources.dictionary))))]
            starts = np.flatnonzero(np.diff(block[term], prepend=-1))
            ends = np.append(starts[1:], len(term))
            names = terms.take(pa.array(term))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[term[starts]]), pa.array([groups] * len(starts)),
                 pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(term)), pa.int32()), names), " "),
                 pa.array([numbers[i:j].tobytes() for i, j in zip(starts, ends)])],
                names=["block", "groups", "terms", "numbers"])
        # The worker lives on, and the next stage needs the memory.
        pa.default_memory_pool().release_unused()

    return with_slots(docs).union(collapse_copies(docs, repeated)).mapInArrow(
        count, "block long, groups array<struct<lang: string, source: string>>, terms string, numbers binary")


def added_up(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["term", "group"], use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
    return summed.select(["term", "group", "count_sum", "docs_sum"]).rename_columns(["term", "group", "count", "docs"])


def frequent_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms in enough documents of their language: ``lang``, ``term``, ``count`` and ``sources``.

    ``sources`` lists the sources that have the term, with its count there.  A task adds up what it
    reads as it goes, so it holds its distinct terms, however often they come.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, rows, known = [], 0, {}
        for batch in batches:
            for groups, terms, numbers in zip(*(batch.column(i) for i in (1, 2, 3))):
                numbers = np.frombuffer(numbers.as_buffer(), "<i8").reshape(-1, 3)
                group = np.array([known.setdefault((g["lang"], g["source"]), len(known)) for g in groups.as_py()])[numbers[:, 0]]
                terms = pc.split_pattern(pa.array([terms.as_py()]), " ").flatten()
                tables.append(pa.table([terms, group, numbers[:, 1], numbers[:, 2]], names=["term", "group", "count", "docs"]))
                rows += len(terms)
                if rows > 2 * max(MERGED_AT_ONCE, len(tables[0])):
                    tables = [added_up(tables)]
                    rows = len(tables[0])
        if not tables:
            return
        table = added_up(tables)
        names = sorted({lang for lang, _ in known})
        lang = np.array([names.index(lang) for lang, _ in known])[table["group"].to_numpy()]
        terms = table["term"].combine_chunks().dictionary_encode()
        keys = lang * len(terms.dictionary) + terms.indices.to_numpy()
        distinct, found = count_keys(keys, table["docs"].to_numpy())
        often = np.flatnonzero(np.isin(keys, distinct[found >= least_documents]))
        order = often[np.argsort(keys[often], kind="stable")]
        kept, counts = keys[order], table["count"].to_numpy()[order]
        sources = pa.array([source for _, source in known], pa.string()).take(pa.array(table["group"].to_numpy()[order]))
        starts = np.flatnonzero(np.diff(kept, prepend=-1))
        lang, term = np.divmod(kept[starts], len(terms.dictionary))
        sources = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.StructArray.from_arrays(
            [sources, pa.array(counts)], names=["source", "count"]))
        yield from pa.table([pa.array(names, pa.string()).take(pa.array(lang)), terms.dictionary.take(pa.array(term)),
                             np.add.reduceat(counts, starts) if len(starts) else counts, sources],
                            names=["lang", "term", "count", "sources"]).to_batches(max_chunksize=10_000)

    # With their number given, small parts aren't put together again, which keeps a task's share small.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return count_terms(docs).repartition(parts, "block").mapInArrow(
        merge, "lang string, term string, count long, sources array<struct<source: string, count: long>>")


def share(count: Column | int, total: Column, terms: Column) -> Column:
    """The share of a term in parts in a billion, exact however large the counts are."""
    above = (F.lit(count) if isinstance(count, int) else count).cast("decimal(18,0)") + PRIOR
    return F.call_function("div", above * F.lit(1_000_000_000).cast("decimal(10,0)"), F.greatest(F.lit(1), total + PRIOR * terms).cast("decimal(19,0)")) + 1


def source_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every source of every language, with its ``total`` of kept terms, the language's ``lang_total`` and its number of ``terms``."""
    groups = docs.select("lang", "source").distinct()
    by_source = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    by_lang = terms.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("*").alias("terms"))
    return groups.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0)


def pair_distances(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """The sum over all terms of how far two sources of a language are apart, for every pair.

    Terms are dealt into blocks, each with the sources that have its terms; the others' shares are
    all alike.  A block gives one sum per pair, however many terms it has.
    """

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        row = {name: i for i, name in enumerate(names)}
        coded = terms["term"].combine_chunks().dictionary_encode()
        none = sources["share_of_none"].to_numpy()
        apart = np.zeros((len(names), len(names)), np.int64)
        if len(terms):
            table = np.repeat(none[:, None], len(coded.dictionary), axis=1)
            table[[row[s] for s in terms["source"].to_pylist()], coded.indices.to_numpy()] = terms["share"].to_numpy()
            for i in range(len(names)):
                apart[i] = np.abs(table - table[i]).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        names = sources["source"].combine_chunks()
        lang = sources["lang"].combine_chunks().take(pa.array(one))
        return pa.table([lang, names.take(pa.array(one)), names.take(pa.array(other)), pa.array(apart[one, other])],
                        names=["lang", "source", "item", "value"])

    spread = totals.select("lang", "source", share(0, F.col("total"), F.col("terms")).alias("share_of_none"),
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    sums = (shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"))
            .groupBy("lang", "block").cogroup(spread.groupBy("lang", "block"))
            .applyInArrow(compare, "lang string, source string, item string, value long"))
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with each other and with the whole language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and other columns are left out.
    Terms are runs of letters, A to Z in lower case; those in fewer than ``least_documents``
    documents of their language don't count.  A repeated row is a document of its own.

    For every source, ``part`` is ``pair`` for all other sources (``item``) of the language, the most
    different first, with the summed difference of all terms' shares; or ``term`` for its
    ``top_terms`` most typical terms, with how far their share is above that in the language.
    ``value`` counts parts in a billion and ``rank`` starts with 1; ties are in order of ``item``.
    An empty table gives no rows, a source without terms only pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Every part keeps few terms; together they fill fewer files.
    terms = stored(frequent_terms(docs, least_documents).hint("rebalance"), "terms")
    totals = stored(source_totals(docs, terms).withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_AT_ONCE))), "totals")
    shares = (terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))
              .join(bounded_broadcast(totals, MAX_GROUPS), ["lang", "source"])
              .withColumn("share", share(F.col("count"), F.col("total"), F.col("terms"))))
    above = F.col("share") - share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    typical = shares.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pair_distances(shares, totals), typical)]
    return (ranked[0].withColumn("part", F.lit("pair")).unionByName(ranked[1].where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
