"""Exact, fast encoding of whole texts with the ``tokenizers`` library inside Spark tasks.

Public vocabularies never merge characters across the end of a word, so a text can be cut
there and each distinct piece encoded once.  Natural text repeats its words, which makes
this several times faster than encoding every text from scratch, with the same ids.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space by the Unicode property, which is what the tokenizers' patterns call \s.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A piece is a word with the white space before it; white space at the end stands alone.
SPACED_PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
BARE_PIECES = re.compile(f"[^{SPACE}]+").findall

MAX_KNOWN = 2_400_000  # distinct pieces remembered by a worker, about 120 MB
LEARNT_AT_ONCE = 50_000  # the library's results take a kilobyte for each piece
SLICE_BYTES = 12_000_000  # text encoded at once, so that long texts don't pile up


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_on_spaces(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, pa.Array, np.ndarray]:
    """Cut texts before single spaces and line ends.

    Returns the cut texts; for all cut pieces in a row, their index into the distinct pieces;
    those, as they stand after the first place of a text; and which texts need the slower
    exact pattern, since white space comes before a space or line end.
    """
    cut = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
    words = cut.flatten().dictionary_encode()
    distinct, index = words.dictionary.to_pylist(), words.indices.to_numpy()
    blank = np.array([not w or w[-1].isspace() for w in distinct], bool)[index]
    edges = cut.offsets.to_numpy() - cut.offsets[0].as_py()
    blank[edges[1:] - 1] = False
    starts = pc.binary_length(pc.list_element(cut, 0)).to_numpy(zero_copy_only=False)
    blank[edges[:-1][starts == 0]] = False
    unsure = np.add.reduceat(blank, edges[:-1]) > 0
    return cut, index, pa.array([w if w[:1] == "\n" else " " + w for w in distinct], pa.string()), unsure


def split_on_white_space(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, pa.Array, np.ndarray]:
    """Cut texts at white space and drop it; returns what ``split_on_spaces`` does."""
    cut = pc.utf8_split_whitespace(texts)
    words = cut.flatten().dictionary_encode()
    unsure = pc.match_substring_regex(texts, "[\x1c-\x1f]").to_numpy(zero_copy_only=False)
    return cut, words.indices.to_numpy(), words.dictionary, unsure


class PieceEncoder:
    """Encodes texts as a concatenation of separately encoded, remembered pieces.

    Known pieces stand in an Arrow array, in the order of their numbers: a dictionary of Python
    strings would take several times the memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 split: Callable, exact_split: Callable[[str], list[str]], max_known: int = MAX_KNOWN):
        self._encode, self._split, self._exact_split = encode, split, exact_split
        self._max_known = max_known
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._chars = np.empty(0, np.int64)

    def _number(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of pieces; new ones are learnt first."""
        pieces = pieces.cast(pa.large_string()).dictionary_encode()
        distinct, numbers = pieces.dictionary, np.full(len(pieces.dictionary), -1)
        # Looking for known pieces among these is quicker than the other way, which would index all known ones.
        places = pc.index_in(self._known, value_set=distinct)
        numbers[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False))
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self._known) + np.arange(len(new))
        if len(new):
            self._learn(distinct.take(pa.array(new)))
        return numbers[pieces.indices.to_numpy()]

    def _learn(self, new: pa.Array) -> None:
        parts = [self._encode(new[i:i + LEARNT_AT_ONCE].to_numpy(zero_copy_only=False).tolist())
                 for i in range(0, len(new), LEARNT_AT_ONCE)]
        counts = np.concatenate([counts for _, counts in parts])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in parts)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
        self._chars = np.concatenate([self._chars, pc.utf8_length(new).to_numpy()])
        self._known = pa.concat_arrays([self._known, new])

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces in a row, and the offset of each text in them."""
        if len(self._known) > self._max_known:
            self._forget()
        cut, index, distinct, unsure = self._split(texts)
        edges = cut.offsets.to_numpy().astype(np.int64) - cut.offsets[0].as_py()
        filled = np.flatnonzero(np.diff(edges))
        first = pc.list_element(cut.filter(pa.array(np.diff(edges) > 0)), 0) if len(filled) else distinct[:0]
        exact = [self._exact_split(texts[i].as_py()) for i in np.flatnonzero(unsure)]
        exact_edges = np.cumsum([0, *map(len, exact)])
        known = self._number(pa.concat_arrays([distinct, first, pa.array(itertools.chain(*exact), distinct.type)]))
        numbers = known[index]
        numbers[edges[filled]] = known[len(distinct):len(distinct) + len(first)]
        if exact:
            parts = np.split(numbers, edges[1:-1])
            for i, start, stop in zip(np.flatnonzero(unsure), exact_edges, exact_edges[1:]):
                parts[i] = known[len(distinct) + len(first):][start:stop]
            numbers = np.concatenate(parts)
            edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return numbers, edges

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text in them (n + 1 values)."""
        numbers, edges = self._pieces(texts)
        counts = self._ends[numbers + 1] - self._ends[numbers]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(self._ends[numbers] - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[edges]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters and tokens of every piece in a row, and the offset of each text in them."""
        numbers, edges = self._pieces(texts)
        return self._chars[numbers], self._ends[numbers + 1] - self._ends[numbers], edges


def word_ends_encoder(tokenizer: Tokenizer, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """A faster ``encode`` for vocabularies that drop white space and mark the last token of a word.

    Pieces are encoded as one text, which is quicker than a list.  Plain words are told apart by the
    marks, all others by a rare word between them.  Where that fails, since words turn out to have
    several marks or a piece holds the rare word, the pieces are left to ``encode``.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return encode

    def encode_text(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[number for token, number in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    words = (tokenizer.id_to_token(int(number)).removesuffix(suffix) for number in np.flatnonzero(last)[::-1])
    rare = next((word for word in words if word.isalpha() and len(encode_text(word)) == 1), None)
    if rare is None:
        return encode
    rare_id = encode_text(rare)[0]

    def encode_others(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = encode_text(f" {rare} ".join([*pieces, ""]))
        between = ids == rare_id
        ends = np.flatnonzero(between)
        if len(ends) != len(pieces):
            return encode(pieces)
        return ids[~between], np.diff(ends, prepend=-1) - 1

    def encode_words(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter(map(str.isalpha, pieces), bool, len(pieces))
        words = [piece for piece, is_plain in zip(pieces, plain.tolist()) if is_plain]
        ids = encode_text(" ".join(words))
        ends = np.flatnonzero(last[ids]) + 1
        if len(ends) != len(words) or not words:
            return encode_others(pieces)
        counts = np.zeros(len(pieces), np.int64)
        counts[plain] = np.diff(ends, prepend=0)
        if len(words) == len(pieces):
            return ids, counts
        others, counts[~plain] = encode_others([piece for piece, is_plain in zip(pieces, plain.tolist()) if not is_plain])
        both = np.empty(len(ids) + len(others), np.uint32)
        of_words = np.repeat(plain, counts)
        both[of_words], both[~of_words] = ids, others
        return both, counts

    return encode_words


@functools.lru_cache(maxsize=4)
def load_encoder(path: str, keep_space: bool = False) -> PieceEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it from task to task.

    With ``keep_space``, pieces cover the whole text even if the vocabulary drops white space.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        owners = np.array([-1 if w is None else w for w in whole.word_ids], np.int64)
        return np.array(whole.ids, np.uint32), np.bincount(owners, minlength=len(pieces))

    # A vocabulary that drops white space doesn't need it in its pieces.
    if not keep_space and not tokenizer.encode(" \n ", add_special_tokens=False).ids:
        return PieceEncoder(word_ends_encoder(tokenizer, encode), split_on_white_space, BARE_PIECES)
    return PieceEncoder(encode, split_on_spaces, SPACED_PIECES)


@functools.lru_cache(maxsize=4)
def load_step_encoder(path: str) -> PieceEncoder:
    """Like ``load_encoder`` with ``keep_space``, but texts become steps from one token end to the next.

    A step is 256 times its characters plus its tokens.  It has several tokens if they share a
    character, and none for text that the vocabulary drops.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def steps(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        owners = np.array(whole.word_ids, np.int64)
        starts, ends = np.array(whole.offsets, np.int64).reshape(-1, 2).T
        last = np.append(owners[1:] != owners[:-1], True)[:len(owners)]
        at = np.flatnonzero(last | (np.append(starts[1:], 0)[:len(starts)] >= ends))
        tokens, owners = np.diff(at + 1, prepend=0), owners[at]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.where(last[at], lengths[owners], ends[at])
        silent = np.flatnonzero(np.bincount(owners, minlength=len(pieces)) == 0)
        place = np.searchsorted(owners, silent)
        owners, tokens, ends = (np.insert(a, place, b) for a, b in ((owners, silent), (tokens, 0), (ends, lengths[silent])))
        before = np.where(np.diff(owners, prepend=-1) > 0, 0, np.roll(ends, 1))
        return ((ends - before) * 256 + tokens).astype(np.uint32), np.bincount(owners, minlength=len(pieces))

    return PieceEncoder(steps, split_on_spaces, SPACED_PIECES)


def id_bytes(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value per stretch of ``ids``: its ids as little-endian unsigned 32-bit integers."""
    offsets = pa.py_buffer((edges * 4).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, data])


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one long text.

    Yields each slice with its texts, the column ``text``, where a null text is empty.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "")
        block = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start), column.slice(start, stop - start)
