"""Token counts of every prefix of a text, for budgets and truncation without re-encoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.encoding import load_step_encoder, text_slices, tokenizer_path
from flowtally.session import read_table

TOKEN_LIMIT = 1024


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """For each text, the exact number of tokens of every prefix that ends with a token.

    The count of a prefix is the count of the prefix one token shorter plus one, so one pass
    over a text fills the whole table, also within long stretches without white space.  Tokens
    that end inside a character count with the one that completes it.  Returns ``id_column``,
    ``n_bytes`` (UTF-8) and two arrays of equal length: ``prefix_chars``, the lengths of the
    prefixes in code points, and ``prefix_tokens``, their token counts.  Both start with 0
    for the empty prefix and end with the whole text; a null or empty text has only the 0.
    Special strings inside texts are read as the tokenizer does by default.  Other columns
    of ``docs`` are left out; repeated ids give repeated rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_step_encoder(tokenizer)
        for part, texts in text_slices(batches):
            all_steps, edges = encoder.encode(texts)
            ends = pa.array(edges + np.arange(len(edges)), pa.int32())
            columns = [part.column(0), pa.compute.binary_length(texts).cast(pa.int64())]
            for steps in (all_steps >> 8, all_steps & 255):
                table = np.cumsum(np.insert(steps, edges[:-1], 0), dtype=np.int64)
                starts = ends.to_numpy()
                table -= np.repeat(table[starts[:-1]], np.diff(starts))
                columns.append(pa.ListArray.from_arrays(ends, pa.array(table, pa.int32())))
            yield pa.RecordBatch.from_arrays(
                columns, names=[id_column, "n_bytes", "prefix_chars", "prefix_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text).alias("text")).mapInArrow(
        count, f"`{id_column}` {kind}, n_bytes long, prefix_chars array<int>, prefix_tokens array<int>")


def chars_within(budget: int) -> Column:
    """The length in code points of the longest prefix of whole tokens, at most ``budget`` of them."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.get("prefix_chars", fitting - 1)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and where it would have to be cut to fit.

    ``over_limit`` marks documents of more than 1,024 tokens; ``fitting_chars`` is the length
    of the longest prefix of whole tokens within that limit.
    """
    table = prefix_token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    n_tokens = F.element_at("prefix_tokens", -1).cast("long")
    return table.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"),
                        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
                        chars_within(TOKEN_LIMIT).alias("fitting_chars"))
