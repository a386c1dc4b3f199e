"""SentencePiece models run by the ``tokenizers`` library, for encoding and decoding."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, models, normalizers

from flowtally.llm.encoding import PieceEncoder, id_bytes, split_on_spaces, text_slices, tokenizer_path
from flowtally.session import read_table

UNIGRAM, BPE = 1, 2  # model types
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6  # piece types
MARK = "▁"  # stands for a space
SLICE_BYTES = 4_000_000  # the texts go on with their ids, so less is held at once
MAX_KNOWN = 400_000  # distinct pieces remembered by a worker
ENCODED_AT_ONCE = 5_000
BREAKS = re.compile(f"[^{MARK}]{MARK}|.\n|\n.", re.DOTALL)
PIECES = re.compile(f"\n|[ {MARK}]*[^ \n{MARK}]+|[ {MARK}]+").findall


def split_texts(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, pa.Array, np.ndarray]:
    """As ``split_on_spaces``, where the mark inside a text counts as a space too."""
    cut, index, distinct, unsure = split_on_spaces(texts)
    return cut, index, distinct, unsure | pa.compute.match_substring(texts, MARK).to_numpy(zero_copy_only=False)


def read_model(path: str) -> ModelProto:
    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def merge_order(pieces: list[tuple[str, float]]) -> list[tuple[str, str]]:
    """The merges that lead to each piece, the best-scored piece first."""
    known = {piece: i for i, (piece, _) in enumerate(pieces)}
    merges = []
    for piece, score in pieces:
        halves = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
        halves = [h for h in halves if h[0] in known and h[1] in known]
        merges += [(-score, known[piece], known[a], known[b], a, b) for a, b in halves]
    return [(a, b) for *_, a, b in sorted(merges)]


def build_tokenizer(model: ModelProto) -> Tokenizer:
    """Rebuild a model's normaliser, space marker, scores and byte fallback.

    The space that SentencePiece puts before a text is left to the caller.
    """
    trainer, rules = model.trainer_spec, model.normalizer_spec
    pieces = [(p.piece, p.score) for p in model.pieces]
    if trainer.model_type == UNIGRAM:
        core = models.Unigram(pieces, trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        usable = [(p.piece, p.score) if p.type in (NORMAL, USER_DEFINED) else ("", 0.0) for p in model.pieces]
        core = models.BPE({p: i for i, (p, _) in enumerate(pieces)}, merge_order(usable), fuse_unk=True,
                          unk_token=pieces[trainer.unk_id][0], byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError(f"model type {trainer.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    return tokenizer


def check_parity(piece: str, ids: list[int], reference: SentencePieceProcessor) -> None:
    """Compare a piece that starts with a space to what SentencePiece makes of it."""
    expected = reference.encode(piece[1:])
    if ids != expected:
        raise ValueError(f"the rebuilt tokenizer gives {ids} for {piece!r}, the model {expected}")


@functools.lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceEncoder:
    """The encoder of a model.

    Every distinct piece of text is also encoded by SentencePiece itself when it is first met.
    """
    model, reference = read_model(path), SentencePieceProcessor(model_file=path)
    rules = model.normalizer_spec
    if rules.remove_extra_whitespaces or not rules.add_dummy_prefix or any(BREAKS.search(p.piece) for p in model.pieces):
        raise ValueError("texts can't be cut at spaces for this model")
    tokenizer = build_tokenizer(model)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, counts = array("I"), array("q")
        for start in range(0, len(pieces), ENCODED_AT_ONCE):
            some = pieces[start:start + ENCODED_AT_ONCE]
            for piece, encoded in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids = encoded.ids
                if piece[:1] == " " and len(piece) > 1:
                    check_parity(piece, ids, reference)
                found.extend(ids)
                counts.append(len(ids))
        return np.array(found, np.uint32), np.array(counts, np.int64)

    return PieceEncoder(encode, split_texts, PIECES, MAX_KNOWN)


@functools.lru_cache(maxsize=2)
def piece_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a model stands for."""
    stands_for = []
    for piece in read_model(path).pieces:
        if piece.type == BYTE:
            stands_for.append(bytes([int(piece.piece[3:5], 16)]))
        elif piece.type == CONTROL:
            stands_for.append(b"")
        else:
            stands_for.append(piece.piece.replace(MARK, " ").encode())
    return stands_for


def decoded_texts(column: pa.Array, stands_for: list[bytes]) -> pa.Array:
    """The texts that binary values of ids stand for, without the space that SentencePiece puts first."""
    texts = (None if not ids.is_valid else b"".join(map(stands_for.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))[1:]
             for ids in column)
    return pa.array((None if t is None else t.decode(errors="replace") for t in texts), pa.string())


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode texts; returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``round_trip``, whether decoding the ids gives the very same text.

    Null and empty texts have no ids.  Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stands_for = load_pieces(model), piece_bytes(model)
        for part, texts in text_slices(batches, SLICE_BYTES):
            spaced = pa.compute.if_else(pa.compute.equal(texts, ""), "",
                                        pa.compute.binary_join_element_wise(" ", texts, ""))
            ids = id_bytes(*encoder.encode(spaced))
            same = pa.compute.equal(texts, decoded_texts(ids, stands_for))
            yield pa.RecordBatch.from_arrays([part.column(0), ids, same], names=["doc_id", "ids", "round_trip"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, ids binary, round_trip boolean")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Add the column ``decoded``, the text that the column ``ids`` stands for; null for null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return decoded_texts(column, piece_bytes(model))

    return encoded.withColumn("decoded", decode("ids"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: its token count, a checksum and whether it came back."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"), "round_trip")
