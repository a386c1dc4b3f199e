"""Exact nearest neighbours by inner product, as a join over Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.storage import stored
from flowtally.session import read_table

SCALE = 1024
PIVOTS = 64
SAMPLE_ROWS = 16_384  # vectors that give every query a score to reach; all others are compared with it
BLOCK_ROWS = 8192  # larger cells are split
QUERY_ROWS = 4096
COMPARED_AT_ONCE = 512  # queries, so that the scores of a block take little memory
LARGEST = float(2**63)  # a scaled component or a score must be smaller
LEAST = -2**63


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part: no null and no infinite component."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & finite)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Scaled whole-number vectors as rows; shorter ones are filled up with zeros."""
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    lengths = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise OverflowError("a vector has a component too large for whole-number scores")
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``; an error if one doesn't fit into 64 bits.

    They are whole numbers in the smallest type that holds every partial sum.  None of those
    exceeds the product of the two lengths.
    """
    a_long, b_long = (np.sqrt(np.square(rows, dtype=np.float64).sum(axis=1).max(initial=0)) for rows in (a, b))
    longest = a_long * b_long * (1 + 1e-9)
    for kind, limit in ((np.float32, 2**24), (np.float64, 2**53)):
        if longest < limit:
            return a.astype(kind) @ b.T.astype(kind)
    if longest < LARGEST / 2:
        return a.astype(np.int64) @ b.T.astype(np.int64)
    exact = a.astype(object) @ b.T.astype(object)
    if exact.size and max(exact.max(), -exact.min()) >= 2**63:
        raise OverflowError("two vectors have a score that doesn't fit into 64 bits")
    return exact.astype(np.int64)


def scores_to_reach(ids: np.ndarray, asked: np.ndarray, known: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each query among the sampled vectors other than itself."""
    if len(known) < k:
        return np.full(len(ids), LEAST)
    reached = []
    for i in range(0, len(ids), COMPARED_AT_ONCE):
        scores = products(asked[i:i + COMPARED_AT_ONCE], sample)
        scores[ids[i:i + COMPARED_AT_ONCE, None] == known] = LEAST
        reached.append(np.partition(scores, -k, axis=1)[:, -k].astype(np.int64))
    return np.concatenate(reached)


def best_of_block(ids: np.ndarray, asked: np.ndarray, floor: np.ndarray, known: np.ndarray, data: np.ndarray,
                  k: int) -> Iterator[pa.RecordBatch]:
    """Each query's ``k`` best vectors of a block, as far as they reach its ``floor``."""
    for i in range(0, len(ids), COMPARED_AT_ONCE):
        part = slice(i, i + COMPARED_AT_ONCE)
        scores = products(asked[part], data)
        query, other = np.nonzero(scores >= floor[part, None].astype(scores.dtype))
        differs = ids[part][query] != known[other]
        query, other = query[differs], other[differs]
        found = scores[query, other].astype(np.int64)
        best = np.lexsort((known[other], -found, query))
        nth = np.arange(len(best)) - np.searchsorted(query[best], query[best])
        best = best[nth < k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[part][query[best]]), pa.array(known[other[best]]), pa.array(found[best])],
            names=["query_id", "vec_id", "score"])


def assign_cells(vectors: DataFrame, pivots: np.ndarray, kind: str) -> DataFrame:
    """Each vector with its nearest pivot's number and distance, and packed as numbers of ``kind``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.astype(np.float64)
        for batch in batches:
            rows = matrix(batch.column(1), pivots.shape[1])
            cell = (np.square(centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            distance = np.linalg.norm(rows - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cell, pa.int32()), pa.array(distance),
                 pa.array([r.tobytes() for r in rows.astype(kind)], pa.binary())],
                names=["vec_id", "cell", "distance", "vector"])

    return vectors.mapInArrow(assign, "vec_id long, cell int, distance double, vector binary")


def chain(pivots: np.ndarray) -> list[int]:
    """The pivots' numbers in an order in which neighbours are close."""
    order, left = [0], set(range(1, len(pivots)))
    while left:
        order.append(min(left, key=lambda p: float(np.square((pivots[p] - pivots[order[-1]]).astype(float)).sum())))
        left.remove(order[-1])
    return order


def packed(rows: DataFrame, *key: str) -> DataFrame:
    """One row per key with its vectors in order of their ids."""
    return rows.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))


def unpack(rows: pa.StructArray, width: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of packed rows; equal rows, which follow one another, count once."""
    ids, vectors = rows.field(0).to_numpy(), np.frombuffer(b"".join(rows.field(1).to_pylist()), kind).reshape(-1, width)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    return ids[new], vectors[new]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query row, exactly.

    Vectors (``vec_id``, ``embedding``) are scaled by 1,024 and rounded down.  Each belongs to
    the cell of its nearest pivot.  A bounded sample gives every query a score that its last
    result reaches at least, and the cells' radii give each cell a score that it can't exceed.  Queries of nearby cells form groups; a group receives only the cells that
    may hold a result, in blocks of bounded size, so a crowded cell is spread over many tasks.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors that are null or hold a null or non-finite component take no part, and of shorter
    ones the missing components count as 0.  Equal rows count once.  Other columns are left out.
    Scores are exact; if one doesn't fit into 64 bits, that is an error.
    """
    vectors = whole_vectors(vectors.where(F.col("embedding").isNotNull()))
    count, width, largest = vectors.agg(
        F.count("*"), F.max(F.size("embedding")),
        F.max(F.greatest(F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, kind = max(1, width), "<i2" if (largest or 0) * SCALE < 2**15 - 1 else "<i8"
    share = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count // (2 * SAMPLE_ROWS)))) == 0
    chosen = vectors.where(share).orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample = matrix(chosen["embedding"].combine_chunks(), width)
    sample_ids = chosen["vec_id"].to_numpy()
    # Equal rows count once, or the score to reach would be too high.
    first = np.sort(np.unique(np.column_stack([sample_ids, sample]), axis=0, return_index=True)[1])
    sample_ids, sample = sample_ids[first], sample[first].astype(kind)
    pivots = sample[:PIVOTS].astype(np.int64)
    result = "query_id long, vec_id long, score long"

    cells = stored(assign_cells(vectors, pivots, kind), "cells")
    summary = cells.groupBy("cell").agg(F.count("*"), F.max("distance"), F.count_if(is_query)).collect()
    size, radius, queries = np.zeros(len(pivots), np.int64), np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
    for cell, n, distance, asked in summary:
        size[cell], radius[cell], queries[cell] = n, distance, asked
    lengths = np.linalg.norm(pivots.astype(np.float64), axis=1) + radius
    order = chain(pivots)
    before = np.zeros(len(pivots), np.int64)
    before[order] = np.cumsum(queries[order]) - queries[order]
    blocks = -(-size // BLOCK_ROWS)

    def per_cell(values: np.ndarray) -> Column:
        return F.get(F.array(*(F.lit(int(v)) for v in values)), F.col("cell"))

    spread = F.pmod(F.xxhash64("vec_id"), per_cell(np.maximum(1, blocks)).cast("long")).cast("int")
    data = packed(cells.withColumn("block", spread), "cell", "block")
    place = per_cell(before) + F.pmod(F.xxhash64("vec_id", F.lit(1)), per_cell(np.maximum(1, queries)).cast("long"))
    groups = packed(cells.where(is_query).withColumn("group", F.floor(place / QUERY_ROWS)), "group")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each group of queries to the blocks that may hold one of its results."""
        for batch in batches:
            for rows in batch.column(1):
                ids, asked = unpack(rows.values, width, kind)
                to_pivot = products(asked, pivots).astype(np.float64)
                # The second part makes up for rounding where vectors are long.
                slack = np.linalg.norm(asked.astype(np.float64), axis=1)[:, None] * (radius * (1 + 1e-9) + 1e-12 * lengths) + 1
                floor = scores_to_reach(ids, asked, sample_ids, sample, k)
                needed = np.flatnonzero(((to_pivot + slack >= floor[:, None]) & (size > 0)).any(axis=0))
                cell = np.repeat(needed, blocks[needed])
                block = np.concatenate([np.arange(blocks[c]) for c in needed])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(block, pa.int32()), pa.array([ids.tobytes()] * len(cell)),
                     pa.array([asked.tobytes()] * len(cell)), pa.array([floor.tobytes()] * len(cell))],
                    names=["cell", "block", "ids", "asked", "floor"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, asked, floor in zip(*batch.columns):
                ids, floor = np.frombuffer(ids.as_py(), "<i8"), np.frombuffer(floor.as_py(), "<i8")
                known, data = unpack(rows.values, width, kind)
                asked = np.frombuffer(asked.as_py(), kind).reshape(-1, width)
                yield from best_of_block(ids, asked, floor, known, data, k)

    asked = groups.mapInArrow(reach, "cell int, block int, ids binary, asked binary, floor binary")
    found = data.join(asked, ["cell", "block"]).select("rows", "ids", "asked", "floor").mapInArrow(solve, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth vector."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
