"""Token ids stored as small grammars: compact files that still allow random access.

The stored table has a row for each shard of some million ids, in ascending order of
``doc_id``: ``part`` and ``shard`` give the order; ``doc_ids`` and ``doc_ends`` the documents
and where each ends, in ids from the start of the shard; ``rules`` two symbols for each
nonterminal, numbered from ``first_rule``; ``lengths`` how many ids each nonterminal stands
for; and ``symbols`` the compressed sequence.  All arrays are little-endian binary values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.encoding import id_bytes, load_encoder, text_slices, tokenizer_path
from flowtally.operators.joins import bounded_broadcast
from flowtally.session import read_table, work_dir

END_ID = 1
SHARDS = ("part int, shard int, n_ids long, doc_ids binary, doc_ends binary, first_rule long, "
          "rules binary, lengths binary, symbols binary")
PAIRS_PER_PASS = 16_384
LEAST_COUNT = 8  # a rule takes three values, so rarer pairs save next to nothing
MAX_SHARDS = 1_000_000  # whose places are sent to every task
FEW_PLACES = 600_000  # fewer places are looked at exactly
COUNTED_AT_ONCE = 1_000_000  # places, since counting takes a wider copy of them
LEAST_USES = 4  # a rule used less often, since its pairs overlap others, takes more than it saves


def frequent_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent of many pairs of neighbours, roughly, and all places that may matter later.

    Returns the pairs as 64-bit keys; where they occur; which one does; and for every place if its
    pair may occur ``LEAST_COUNT`` times.
    """
    bucket = left * np.uint32(0x9E3779B1)
    bucket ^= right * np.uint32(0x85EBCA6B)
    bucket >>= np.uint32(12)
    sizes = np.zeros(1 << 20, np.int64)
    for start in range(0, len(bucket), COUNTED_AT_ONCE):
        sizes += np.bincount(bucket[start:start + COUNTED_AT_ONCE], minlength=1 << 20)
    floor = max(LEAST_COUNT, int(np.partition(sizes, -PAIRS_PER_PASS)[-PAIRS_PER_PASS]))
    grade = np.take((sizes >= LEAST_COUNT).view(np.uint8) + (sizes >= floor), bucket)
    largest = np.flatnonzero(grade == 2)
    bucket_of = bucket[largest]
    del bucket
    # Of the pairs that share a bucket, the one that comes last is taken: most likely the most frequent.
    last = np.zeros(1 << 20, np.int64)
    last[bucket_of] = largest
    taken = left[largest] == left[last][bucket_of]
    taken &= right[largest] == right[last][bucket_of]
    largest, bucket_of = largest[taken], bucket_of[taken]
    frequent = np.bincount(bucket_of, minlength=1 << 20) >= floor
    chosen = frequent[bucket_of]
    pairs = left[last[frequent]].astype(np.uint64) << np.uint64(32) | right[last[frequent]]
    return pairs, largest[chosen], (np.cumsum(frequent) - 1)[bucket_of[chosen]], grade != 0


def remaining_pairs(left: np.ndarray, right: np.ndarray,
                    places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``frequent_pairs``, but exactly the pairs that occur ``LEAST_COUNT`` times or more."""
    # In a run of one symbol, only every other pair can be replaced.
    same = np.flatnonzero(left == right)
    runs = np.cumsum(np.diff(places[same], prepend=-2) != 1)
    starts = np.flatnonzero(np.diff(runs, prepend=0))
    odd = same[(np.arange(len(same)) - starts[runs - 1]) % 2 == 1]
    pairs, which = np.unique(left.astype(np.uint64) << np.uint64(32) | right, return_inverse=True)
    frequent = np.bincount(np.delete(which, odd), minlength=len(pairs)) >= LEAST_COUNT
    stay = frequent[which]
    chosen = stay.copy()
    chosen[odd] = False
    return pairs[frequent], np.flatnonzero(chosen), (np.cumsum(frequent) - 1)[which[chosen]], stay


def replace_pairs(symbols: np.ndarray, due: np.ndarray, rules: np.ndarray, lengths: np.ndarray,
                  first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """One pass of ``compress``: the new values of the first four arguments, or None if no pair is left."""
    places = np.flatnonzero(due[:-1])
    if not len(places):
        return None
    everywhere = len(places) == len(symbols) - 1
    left, right = (symbols[:-1], symbols[1:]) if everywhere else (symbols[places], symbols[places + 1])
    pairs = ()
    if len(places) > FEW_PLACES:
        pairs, chosen, which, stay = frequent_pairs(left, right)
    if not len(pairs):  # few places are left, or pairs only seem frequent since they share a bucket
        pairs, chosen, which, stay = remaining_pairs(left, right, places)
    if not len(chosen):
        return None
    due[places] = stay
    places = places[chosen]
    index = np.arange(len(places))
    run_starts = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, index, 0))
    free = (index - run_starts) % 2 == 0
    places, which = places[free], which[free]
    uses = np.bincount(which, minlength=len(pairs))
    worth = uses >= min(LEAST_USES, uses.max())
    pairs, places, which = pairs[worth], places[worth[which]], (np.cumsum(worth) - 1)[which[worth[which]]]
    new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
    symbols[places] = first_rule + len(rules) + which
    known = np.where(new < first_rule, 1, 0)
    older = new >= first_rule
    known[older] = lengths[new[older] - first_rule]
    due[places] = due[places - 1] = True
    left_over = np.ones(len(symbols), bool)
    left_over[places + 1] = False
    return (symbols[left_over], due[left_over], np.concatenate([rules, new]),
            np.concatenate([lengths, known.sum(axis=1)]))


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by nonterminals, until no pair occurs ``LEAST_COUNT`` times.

    Each pass replaces the most frequent pairs together; where two occurrences overlap, the
    left one is taken, and pairs that are left with few occurrences wait for a later pass.

    No pair ever becomes more frequent, except for new ones beside a symbol that was just put in.  So a
    pass only looks at the ``due`` places: those, and the ones whose pairs were frequent before.
    Returns the symbols, the rules (two symbols each) and their lengths in ids.
    """
    symbols, due = ids.astype(np.uint32), np.ones(len(ids), bool)
    rules, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    while shorter := replace_pairs(symbols, due, rules, lengths, first_rule):
        symbols, due, rules, lengths = shorter
    return symbols, rules, lengths


def expand_rules(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids of all nonterminals, one after the other."""
    symbols = np.arange(first_rule, first_rule + len(rules), dtype=np.uint32)
    while (nested := symbols >= first_rule).any():
        places = np.cumsum(nested + 1) - nested - 1
        longer = np.empty(len(symbols) + int(nested.sum()), np.uint32)
        longer[places] = symbols
        pairs = rules[symbols[nested] - first_rule]
        longer[places[nested]], longer[places[nested] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = longer
    return symbols


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only the symbols that cover them are decoded."""
    nested = symbols >= first_rule
    sizes = np.ones(len(symbols), np.int64)
    sizes[nested] = lengths[symbols[nested] - first_rule]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.uint32)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    before = int(ends[first] - sizes[first])
    symbols, sizes, nested = symbols[first:last + 1], sizes[first:last + 1], nested[first:last + 1]
    # Every symbol is a stretch of one table: the ids of all rules, then the plain ids as they come.
    table = np.concatenate([expand_rules(rules, first_rule), symbols[~nested]])
    begins = np.empty(len(symbols), np.int64)
    begins[nested] = (np.cumsum(lengths) - lengths)[symbols[nested] - first_rule]
    begins[~nested] = len(table) - np.arange(int((~nested).sum()), 0, -1)
    ids = table[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return ids[start - before:stop - before]


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode documents, end each with id 1 and store all ids at ``path`` in ascending id order.

    A null or empty text is its end id alone.  Repeated ids are stored as often as they come.
    Other columns of ``docs`` are left out; an empty table gives an empty folder.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer), TaskContext.get().partitionId()
        for shard, (rows, texts) in enumerate(text_slices(batches)):
            ids, edges = encoder.encode(texts)
            ids = np.insert(ids, edges[1:], END_ID)
            pa.default_memory_pool().release_unused()  # the pieces of the texts, before the pairs take as much
            first_rule = int(ids.max()) + 1
            symbols, rules, lengths = compress(ids, first_rule)
            doc_ids = rows.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            doc_ends = (edges + np.arange(len(edges)))[1:].astype("<i8")
            row = [part, shard, len(ids), doc_ids.tobytes(), doc_ends.tobytes(), first_rule,
                   rules.astype("<u4").tobytes(), lengths.astype("<i8").tobytes(), symbols.astype("<u4").tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(),
                                                        pa.int64(), pa.binary(), pa.binary(), pa.binary()])],
                names=[field.split()[0] for field in SHARDS.split(", ")])

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARDS).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read stored documents: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], "<u4"), rules, np.frombuffer(row["lengths"], "<i8"),
                             row["first_rule"])
                edges = np.concatenate([[0], np.frombuffer(row["doc_ends"], "<i8")])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                     pa.array(edges[:-1] + row["start"]), id_bytes(ids, edges)], names=["doc_id", "start", "ids"])

    shards = spark.read.schema(SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    starts = (shards.select("part", "shard", "n_ids").withColumn("in_part", in_part).join(parts, "part")
              .select("part", "shard", (F.col("before") + F.col("in_part")).alias("start")))
    # A few numbers for each shard, of millions of ids, are sent to the shards and not the other way.
    return shards.join(bounded_broadcast(starts, MAX_SHARDS), ["part", "shard"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the token ids of all documents as grammars, and describe what is read back."""
    path = work_dir(spark, "token-ids") + "/shards"
    write_token_ids(read_table(spark, sf_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
