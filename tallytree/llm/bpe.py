"""Byte-level BPE using a SentencePiece model built directly from a vocabulary.

SentencePiece operates on characters, so each byte is mapped to a distinct character. Every token
becomes a piece whose id is its rank and whose score is its negated rank, so merging the
highest-scoring pair first is equivalent to merging the lowest rank first. The model uses identity
normalisation and requires no training.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.errors import InputError
from tallytree.llm import arrays, corpus

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Scores are float32, which represents this many ranks exactly. This also caps the model sent to tasks.
MAX_TOKENS = 1 << 24
# Per-task cache limits: approximate number of pre-tokens, and maximum pre-token length in characters.
_REMEMBERED, _LONGEST_REMEMBERED = 250_000, 64

# Byte b maps to the character U+0100 + b. None of these is whitespace or a control character.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_TOKEN_IDS_FIELD = pa.field("token_ids", pa.list_(pa.int32()))
_DECODED_FIELD = pa.field("decoded", pa.binary())


class Tokenizer(NamedTuple):
    """A serialised SentencePiece model and its pre-tokenization regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN


def load_tokenizer(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a tokenizer from a file of base64 tokens and ranks, by default in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("give the path of a vocabulary, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
        raise InputError(f"the ranks in {path} do not count up from 0")
    return Tokenizer(
        serialise_model([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]),
        pattern,
    )


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise tokens, given in rank order, as a SentencePiece ``ModelProto``."""
    if len(tokens) > MAX_TOKENS or not {bytes([byte]) for byte in range(256)} <= set(
        tokens
    ):
        raise InputError(
            f"a vocabulary must hold every byte and at most {MAX_TOKENS} tokens"
        )
    # Field numbers and enum values from the public SentencePiece model format.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_proto_field(piece, _token_to_piece(token).encode())
        + _encode_proto_field(score, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    entries.append(
        _encode_proto_field(piece, b"<unk>") + _encode_proto_field(piece_type, unknown)
    )
    flags = (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    normalizer = _encode_proto_field(name, b"identity") + b"".join(
        _encode_proto_field(flag, 0) for flag in flags
    )
    specs = _encode_proto_field(
        trainer_spec, _encode_proto_field(model_type, bpe)
    ) + _encode_proto_field(normalizer_spec, normalizer)
    return b"".join(_encode_proto_field(pieces, entry) for entry in entries) + specs


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without special tokens.

    A null or empty text yields no tokens. Rows are encoded independently, so document ids,
    duplicate rows and other columns do not affect the result. Empty input gives empty output.
    """

    def make_batch_func():
        encoder = _Encoder(tokenizer)
        return lambda texts: pa.record_batch([encoder(texts)], [_TOKEN_IDS_FIELD.name])

    return corpus.with_arrow_columns(
        docs, corpus.text_bytes(), make_batch_func, pa.schema([_TOKEN_IDS_FIELD])
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; a partial text may not be valid UTF-8.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """

    def make_batch_func():
        decoder = _Decoder(tokenizer)
        return lambda ids: pa.record_batch([decoder(ids)], [_DECODED_FIELD.name])

    return corpus.with_arrow_columns(
        df, F.col(_TOKEN_IDS_FIELD.name), make_batch_func, pa.schema([_DECODED_FIELD])
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one pass, avoiding an extra JVM round trip for the ids."""
    schema = pa.schema([_TOKEN_IDS_FIELD, _DECODED_FIELD])

    def make_batch_func():
        encoder = _Encoder(tokenizer)
        decoder = _Decoder(tokenizer)
        return lambda texts: pa.record_batch(
            [ids := encoder(texts), decoder(ids)], schema=schema
        )

    return corpus.with_arrow_columns(docs, corpus.text_bytes(), make_batch_func, schema)


class _Encoder:
    """Encodes batches of texts, caching pre-token ids so that frequent ones are rarely re-encoded."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
        self._split = regex.compile(tokenizer.pattern).findall
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokenized = [
            self._split(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        cache_misses = list(
            set(chain.from_iterable(pre_tokenized)).difference(self._known)
        )
        self._known.update(zip(cache_misses, self._packed_ids(cache_misses)))
        packed = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        for pre_token in cache_misses:
            if len(pre_token) > _LONGEST_REMEMBERED:
                del self._known[pre_token]
        offsets = arrays.lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _packed_ids(self, pre_tokens: list[str]) -> list[bytes]:
        """Return each pre-token's packed ids. A vocabulary match is not split, even if no merges produce it."""
        if not pre_tokens:
            return []
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        bpe_id_lists = self._model.encode(pieces, num_threads=1)
        unk_id = self._model.unk_id()
        piece_ids = self._model.piece_to_id(pieces)
        ids = [
            bpe_ids if piece_id == unk_id else [piece_id]
            for piece_id, bpe_ids in zip(piece_ids, bpe_id_lists)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return arrays.pack(
            flat_ids, arrays.lengths_to_offsets(list(map(len, ids)))
        ).to_pylist()


class _Decoder:
    """Decodes batches of id lists by mapping the model's pieces back to bytes."""

    def __init__(self, tokenizer: Tokenizer):
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
        pieces = model.id_to_piece(list(range(model.unk_id())))
        tokens = [
            piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, b"")


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _encode_proto_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protocol buffer wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
