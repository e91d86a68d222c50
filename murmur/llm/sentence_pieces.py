"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores, normaliser settings
and byte fallback are read from the wire format and rebuilt as a tokenizers
pipeline: normaliser, ``▁`` in place of spaces, unigram scores or BPE merges,
and byte tokens for characters outside the vocabulary.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from murmur.llm.piece_cache import PieceCache

SPACE = "▁"
TEXTS_PER_CALL = 256
# Kinds of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message, in file order."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        kind = tag & 7
        if kind == 0:
            value, at = varint(at)
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value, at = message[at : at + size], at + size
        elif kind == 2:
            size, at = varint(at)
            value, at = message[at : at + size], at + size
        else:
            raise ValueError(f"not a SentencePiece model: wire type {kind}")
        yield tag >> 3, value


@dataclass
class PieceModel:
    """What a model file says: pieces with score and kind, model type and normaliser settings."""

    pieces: list[tuple[str, float, int]]
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True


def parse_model(data: bytes) -> PieceModel:
    """Read a serialised SentencePiece model."""
    model = PieceModel([])
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(value))
            model.charsmap = normaliser.get(2, b"")
            model.dummy_prefix = bool(normaliser.get(3, 1))
            model.trim_spaces = bool(normaliser.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every pair of pieces that joins to a piece, best score first."""
    usable = {piece for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((-score, i, piece) for i, (piece, score, _) in enumerate(model.pieces) if piece in usable)
    return [
        (piece[:k], piece[k:])
        for _, _, piece in ranked
        for k in range(1, len(piece))
        if piece[:k] in usable and piece[k:] in usable
    ]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizers pipeline that encodes and decodes as the model does."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.model_type == UNIGRAM:
        scored = [(piece, score) for piece, score, _ in model.pieces]
        tokenizer = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=model.byte_fallback))
    elif model.model_type == BPE:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        tokenizer = Tokenizer(
            models.BPE(
                vocab=vocabulary,
                merges=_merges(model),
                unk_token=model.pieces[unknown][0],
                fuse_unk=True,
                byte_fallback=model.byte_fallback,
            )
        )
    else:
        raise ValueError(f"unsupported SentencePiece model type {model.model_type}")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if model.dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in model.pieces):
        # No piece reaches into the next word, so words can be encoded apart.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(SPACE, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
            *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []),
        ]
    )
    return tokenizer


class PieceTexts:
    """Texts of ids, joined from what the library makes of each piece.

    Ids outside the vocabulary, and byte pieces that form no character, leave
    their text to the library."""

    def __init__(self, tokenizer: Tokenizer, model: PieceModel) -> None:
        self.tokenizer, self.dummy_prefix = tokenizer, model.dummy_prefix
        # A piece is decoded behind another one, as the first space of a text is dropped.
        lead = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
        before = len(tokenizer.decode([lead], skip_special_tokens=False))
        decoded = tokenizer.decode_batch([[lead, i] for i in range(len(model.pieces))], skip_special_tokens=False)
        self.parts = np.array(
            [
                bytes([int(piece[3:5], 16)]) if kind == BYTE else text[before:].encode()
                for (piece, _, kind), text in zip(model.pieces, decoded, strict=True)
            ],
            dtype=object,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run ``ids[bounds[k]:bounds[k + 1]]``."""
        known = not len(ids) or (ids.min() >= 0 and ids.max() < len(self.parts))
        parts = self.parts[ids].tolist() if known else []
        texts = []
        for first, past in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            try:
                if not known:
                    raise ValueError("an id outside the vocabulary")
                text = b"".join(parts[first:past]).decode()
                texts.append(text[1:] if self.dummy_prefix and text.startswith(" ") else text)
            except ValueError:
                texts.append(self.tokenizer.decode(ids[first:past].tolist(), skip_special_tokens=False))
        return texts


@lru_cache(maxsize=1)
def piece_decoder(data: bytes) -> PieceTexts:
    """Decoder of a serialised model, kept between the tasks of a worker."""
    model = parse_model(data)
    return PieceTexts(build_tokenizer(model), model)


@lru_cache(maxsize=1)
def piece_encoder(data: bytes) -> Callable[[list[str]], list[bytes]]:
    """Text encoder of a serialised model, kept between the tasks of a worker."""
    model = parse_model(data)
    tokenizer = build_tokenizer(model)
    if tokenizer.pre_tokenizer is None or not model.dummy_prefix:

        def plain(texts: list[str]) -> list[bytes]:
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

        return plain
    return PieceCache(tokenizer, SPACE, first_is_marked=True).encode


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text_column: str = "text",
    ids_column: str = "token_ids",
    check_column: str | None = None,
) -> DataFrame:
    """``docs`` with the ids of every whole text in ``ids_column`` (null: no ids).

    If ``check_column`` is named, the ids are decoded again, and it tells whether they give the text back."""
    names, model = docs.columns, Path(model_file).read_bytes()
    at = names.index(text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_PER_CALL):
                rows = batch.slice(first, TEXTS_PER_CALL)
                ids = encoder([t or "" for t in rows.column(at).to_pylist()])
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                )
                columns = [*rows.columns, lists]
                if check_column is not None:
                    decoded = piece_decoder(model).decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), bounds)
                    texts = [t or "" for t in rows.column(at).to_pylist()]
                    columns.append(pa.array([a == b for a, b in zip(texts, decoded, strict=True)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    fields = [*docs.schema, StructField(ids_column, ArrayType(IntegerType()))]
    if check_column is not None:
        fields.append(StructField(check_column, BooleanType()))
    return docs.mapInArrow(encode, StructType(fields))


def decode_pieces(
    encoded: DataFrame, model_file: str, ids_column: str = "token_ids", text_column: str = "decoded"
) -> DataFrame:
    """``encoded`` with the text that its ids stand for in ``text_column``."""
    names, model = encoded.columns, Path(model_file).read_bytes()
    at = names.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_decoder(model)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_PER_CALL):
                rows = batch.slice(first, TEXTS_PER_CALL)
                lists = rows.column(at)
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))])
                texts = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), bounds)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*names, text_column])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField(text_column, StringType())]))
