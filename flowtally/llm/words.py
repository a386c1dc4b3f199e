"""Cutting many texts into words at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(changes: dict[int, int]) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A to Z and makes the given changes."""
    return bytes(changes.get(b, b + 32 if 65 <= b <= 90 else b) for b in range(256))


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace every byte of the texts (without nulls) by that of the table; only ASCII may change."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    start, stop = (int(ends[0]), int(ends[-1])) if len(ends) else (0, 0)
    changed = (data.slice(start, stop - start).to_pybytes() if data else b"").translate(table)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - start), pa.py_buffer(changed)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts at ASCII white space.

    Returns for every word, in order, the index of its text and its index in the distinct words; and those.
    """
    cut = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), cut.value_lengths().to_numpy(zero_copy_only=False))
    words = cut.flatten().dictionary_encode()
    index = words.indices.to_numpy(zero_copy_only=False)
    # White space at an end of a text leaves an empty word there.
    filled = index != pc.index(words.dictionary, "").as_py()
    return owner[filled], index[filled], words.dictionary


def count_keys(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in ascending order, and for each the sum of every array of weights."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1)) if len(keys) else np.empty(0, np.int64)
    return ordered[starts], *(np.add.reduceat(w[order], starts) if len(keys) else w for w in weights)
