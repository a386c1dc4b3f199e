"""Near-duplicate documents, found with an LSH forest over MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import connected_components
from flowtally.llm.encoding import text_slices
from flowtally.llm.storage import stored, without_repeats
from flowtally.session import read_table

TREES = 16
STEP = 6  # hash values from the start of one tree's order to that of the next
ORDER_VALUES = 12  # hash values in a sort key
SHARED_VALUES = 5  # first values that two candidates have in common at least
SLICE_BYTES = 1_000_000
BROADCAST_ROWS = 1_000_000  # ids sent to all executors at most, some 20 MB; beyond it they are shuffled
COUNTERS = 1 << 20  # shingles are counted by so many values of their hash
SKETCH = "doc_id long, n_shingles long, digest binary, signature binary, shingles binary"
MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, TREES * STEP, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    cut = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = cut.flatten().dictionary_encode()
    filled = np.array([bool(w) for w in words.dictionary.to_pylist()], bool)
    hashes = pd.util.hash_array(np.array(words.dictionary.to_pylist(), object), categorize=False)
    index = words.indices.to_numpy()
    edges = cut.offsets.to_numpy().astype(np.int64) - cut.offsets[0].as_py()
    real = filled[index] if len(index) else np.zeros(0, bool)
    edges = np.concatenate([[0], np.cumsum(real)])[edges]
    row = hashes[index[real]] if len(index) else np.zeros(0, np.uint64)
    factor, mixed = np.uint64(0x9E3779B97F4A7C15), np.zeros(max(0, len(row) - size + 1), np.uint64)

    def add(state: np.ndarray, word: np.ndarray) -> np.ndarray:
        state = (state ^ word) * factor
        return state ^ (state >> np.uint64(29))

    for k in range(size):
        mixed = add(mixed, row[k:k + len(mixed)])
    found = []
    for start, stop in zip(edges.tolist(), edges[1:].tolist()):
        if stop - start >= size:
            found.append(np.unique(mixed[start:stop - size + 1]))
        else:
            state = np.full(min(1, stop - start), stop - start, np.uint64)
            for k in range(start, stop):
                state = add(state, row[k:k + 1])
            found.append(state)
    return found


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document the number of its shingles, a digest of the set, its MinHash values and the set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            sets = shingle_hashes(texts, size)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            signatures = np.zeros((len(sets), len(MULTIPLIERS)), ">u4")
            if len(some):
                row, starts = np.concatenate(sets), np.cumsum(sizes)[some] - sizes[some]
                for k, multiplier in enumerate(MULTIPLIERS):
                    values = (row * multiplier >> np.uint64(32)).astype(np.uint32)
                    signatures[some, k] = np.minimum.reduceat(values, starts)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([s.tobytes() for s in signatures], pa.binary()),
                 pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "signature", "shingles"])

    return docs.mapInArrow(build, SKETCH)


def forest_neighbours(signatures: DataFrame) -> DataFrame:
    """Sort documents by each tree's order of hash values and keep those with close neighbours.

    Returns a row per document and tree in which another document shares the first values:
    that shared ``branch``, how ``crowded`` it is, and the neighbour before (``near``), which in
    this order has the longest common prefix.  So the depth that counts adapts to each region.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, held = 4 * SHARED_VALUES, None
        for batch in batches:
            table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            yield from rows_of(table.slice(0, cut := last_branch(table, width)), width)
            held = table.slice(cut)
        if held is not None:
            yield from rows_of(held, width)

    def branches(table: pa.RecordBatch, width: int) -> np.ndarray:
        keys = np.array([bytes([tree]) + key[:width] for tree, key in zip(*map(pa.Array.to_pylist, table.columns[:2]))],
                        f"S{width + 1}")
        return np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)

    def last_branch(table: pa.RecordBatch, width: int) -> int:
        starts = np.flatnonzero(branches(table, width))
        # A crowded branch is passed on in parts, so that it needn't fit in memory.
        return int(starts[-1]) if len(starts) > 1 else (len(table) if len(table) > 100_000 else 0)

    def rows_of(table: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
        new = branches(table, width)
        run = np.cumsum(new) - 1
        crowded = np.bincount(run, minlength=1)[run] if len(run) else np.zeros(0, np.int64)
        ids = table.column(2).to_numpy(zero_copy_only=False)
        near = pa.array(np.roll(ids, 1), pa.int64(), mask=new)
        keep = crowded > 1
        keep[:1] = keep[-1:] = True  # the branch may go on in the part before or after
        out = pa.RecordBatch.from_arrays(
            [pa.array(ids), table.column(0), pc.binary_slice(table.column(1), 0, width),
             pa.array(crowded, pa.int64()), near], names=["doc_id", "tree", "branch", "crowded", "near"])
        yield out.filter(pa.array(keep))

    # Each tree's order starts further on in the signature, and goes round at its end.
    ring = F.concat("signature", "signature")
    keys = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)),
                       lambda t: F.substring(ring, t * (4 * STEP) + 1, F.lit(4 * ORDER_VALUES)))
    order = signatures.select("doc_id", F.posexplode(keys).alias("tree", "key")).select("tree", "key", "doc_id")
    order = order.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    return order.mapInArrow(scan, "doc_id long, tree int, branch binary, crowded long, near long")


def candidate_pairs(near: DataFrame) -> DataFrame:
    """Pairs worth comparing first: with the neighbour in each order, and with each branch's centre.

    Copies of one original are often more like it than like each other.  The original shares
    branches with most of them, so the centre of a branch is the document whose branches are
    the most crowded.  Comparing all others with it links a group without looking at all pairs.
    """
    weights = near.groupBy("doc_id").agg(F.sum("crowded").alias("weight"))
    weighted = near.select("doc_id", "tree", "branch").join(stored(weights, "weights"), "doc_id")
    centres = weighted.groupBy("tree", "branch").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("centre"))
    with_centre = near.join(stored(centres, "centres"), ["tree", "branch"]).select("doc_id", F.col("centre").alias("other"))
    pairs = with_centre.union(near.select("doc_id", "near")).where("doc_id != other")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def unsettled_documents(near: DataFrame, components: DataFrame) -> DataFrame:
    """Documents, with their ``component``, in branches that the first links leave in several parts.

    A branch of two needs no second look, since its only pair has been compared.
    """
    places = near.select("doc_id", "tree", "branch").join(components, "doc_id", "left")
    places = stored(places.withColumn("component", F.coalesce("component", "doc_id")), "places")
    parts = places.groupBy("tree", "branch").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    parts = stored(parts.where("n > 2 and low != high").select("tree", "branch"), "parts")
    return stored(places.join(parts, ["tree", "branch"]).select("doc_id", "component").distinct(), "unsettled")


def rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents from different components that may reach ``percent``.

    Every set is put in the same order, rare shingles first.  If the first shingle that two
    sets share comes late in one of them, too little is left for a link.  So only the first
    shingles of each set are looked up, each for partners up to the size that it allows.  Text
    that many documents share comes last and brings none of them together, unless it makes up
    enough of both.  The counts only set the order; any order finds all links.
    """

    def counters(shingles: np.ndarray) -> np.ndarray:
        return (shingles % COUNTERS).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in batch.column(0):
                np.add.at(total, counters(np.frombuffer(shingles.as_buffer(), "<u8")), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["counter", "n"])

    table = sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[table["counter"].to_numpy(int)] = table["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, component, shingles in zip(*batch.columns):
                shingles = np.frombuffer(shingles.as_buffer(), "<u8")
                often, size = shared.value[counters(shingles)], len(shingles)
                order = np.argsort(often, kind="stable")
                # With k shingles left to share, a partner of m has (100 + percent) * k >= percent * (size + m).
                largest = ((100 + percent) * (size - np.arange(size)) - percent * size) // percent
                useful = (100 * largest >= percent * size) & (often[order] > 1)
                order, largest = order[useful], largest[useful]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[order].astype(np.int64)), pa.array(np.full(len(order), doc_id.as_py())),
                     pa.array(np.full(len(order), component.as_py())), pa.array(np.full(len(order), size)), pa.array(largest)],
                    names=["shingle", "doc_id", "component", "size", "largest"])

    places = stored(sets.select("doc_id", "component", "shingles").mapInArrow(
        first_shingles, "shingle long, doc_id long, component long, size long, largest long"), "first-shingles")
    left, right = places.alias("l"), places.alias("r")
    fits = "l.shingle = r.shingle and l.doc_id < r.doc_id and l.component != r.component and l.size <= r.largest and r.size <= l.largest"
    return left.join(right, F.expr(fits)).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets have at least ``percent`` of their union in common."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u8")
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            found.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(found, pa.bool_())

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = stored(wanted, "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = stored(sets.join(wanted, "doc_id", "left_semi"), "sets")
    sized = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))
    small, large = F.least(F.octet_length("left"), F.octet_length("right")), F.greatest(F.octet_length("left"), F.octet_length("right"))
    return sized.where(100 * small >= percent * large).where(alike("left", "right")).select("a", "b")


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents are linked if the sets of their runs of ``size`` words have at least
    ``percent`` of the union in common.  Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to) and ``kept``, true for that one.  Texts that are null
    or have no words are linked with nothing.  Repeated rows come back as often as they come;
    other columns are left out.  Equal sets are compared once, so thousands of copies cost no
    more than one.  Two documents just at the limit are missed about once in 10,000 times.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(sketch(texts, size), "sketches")
    groups = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    groups = stored(groups, "groups")
    first = sketches.join(groups.select("digest", "doc_id"), ["digest", "doc_id"], "left_semi")
    near = stored(forest_neighbours(first.select("doc_id", "signature")), "neighbours")
    sets = sketches.select("doc_id", "shingles")
    links = stored(confirmed_links(stored(candidate_pairs(near), "pairs"), sets, percent), "links")
    components = stored(connected_components(links).withColumnRenamed("node", "doc_id"), "components")
    unsettled = unsettled_documents(near, components)
    if not unsettled.isEmpty():
        more = stored(rare_shingle_pairs(stored(sets.join(unsettled, "doc_id"), "unsettled-sets"), percent), "more-pairs")
        links = links.union(confirmed_links(more, sets, percent))
        components = connected_components(links).withColumnRenamed("node", "doc_id")
    labels = (groups.join(components, "doc_id", "left").where("n > 1 or component is not null")
              .select("digest", F.coalesce("component", "doc_id").alias("component")))
    labelled = sketches.select("doc_id", "n_shingles", "digest").join(stored(labels, "labels"), "digest", "left")
    component = F.coalesce("component", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with its own columns.

    Rows with the same id and text are copies too.  Null and empty texts stay.
    """
    docs = without_repeats(docs)
    extra = near_copy_groups(docs).where("not kept").select("doc_id")
    return docs.join(stored(extra.distinct(), "extra").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that have 85% of their three-word runs in common."""
    return near_copy_groups(read_table(spark, sf_dir, "documents"), size=3, percent=85)
