"""Packing of documents into training sequences of equal length and similar cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.encoding import id_bytes, load_encoder, text_slices, tokenizer_path
from flowtally.session import read_table

CAPACITY = 2048
END_ID = 1
LINEAR_COST = 1.0
QUADRATIC_COST = 1 / 1024  # attention costs as much as the rest at 1,024 tokens
PACKED = ("doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def balance(lengths: np.ndarray, capacity: int = CAPACITY, linear: float = LINEAR_COST,
            quadratic: float = QUADRATIC_COST) -> np.ndarray:
    """Place documents of the given token lengths into as few sequences as they fill.

    Whole stretches of ``capacity`` tokens take a sequence of their own.  The rests go, the
    longest first, to the sequence of lowest cost with room left, and are cut where that room
    ends.  The cost of a stretch of n tokens is ``linear * n + quadratic * n * n``.  Returns
    rows of (document, start, length, sequence, offset), by document and start.
    """
    lengths = np.asarray(lengths, np.int64)
    full, rest = lengths // capacity, lengths % capacity
    owners = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.stack([owners, nth * capacity, np.full(len(owners), capacity),
                      np.arange(len(owners)), np.zeros(len(owners), np.int64)], axis=1)
    n_open = -(-int(rest.sum()) // capacity)
    room = [capacity] * n_open
    cheapest = [(0.0, sequence) for sequence in range(n_open)]
    placed = []
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            cost, sequence = heapq.heappop(cheapest)
            taken = min(left, room[sequence])
            placed.append((doc, start, taken, len(owners) + sequence, capacity - room[sequence]))
            room[sequence] -= taken
            start, left = start + taken, left - taken
            if room[sequence]:
                heapq.heappush(cheapest, (cost + linear * taken + quadratic * taken * taken, sequence))
    rows = np.concatenate([whole, np.array(placed, np.int64).reshape(-1, 5)])
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, end each with id 1 and pack them into sequences of 2,048 tokens.

    Each task packs its own documents, some thousand sequences at a time, so nothing is
    shuffled and at most one sequence in a thousand is left partly empty.  Returns a row for
    each piece of a document: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and ``ids`` (little-endian
    unsigned 32-bit integers).  A null or empty text is its end id alone; repeated rows are
    packed as often as they come; other columns of ``docs`` are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        next_sequence = TaskContext.get().partitionId() << 36
        for part, texts in text_slices(batches):
            ids, edges = encoder.encode(texts)
            ids = np.insert(ids, edges[1:], END_ID)
            edges = edges + np.arange(len(edges))
            lengths = np.diff(edges)
            doc, start, length, sequence, offset = balance(lengths).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc]),
                 pa.array(sequence + next_sequence), pa.array(offset),
                 id_bytes(ids, np.append(edges[doc] + start, len(ids)))],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            next_sequence += int(sequence.max()) + 1

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pack, PACKED.format(kind=kind))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences; each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
