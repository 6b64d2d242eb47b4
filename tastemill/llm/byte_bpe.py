"""Byte-level BPE tokenisation using a SentencePiece model built directly from a rank file.

Each byte maps to one character, each token becomes a piece of those characters scored by its negated rank,
and normalisation is disabled. SentencePiece then merges the lowest-ranked pair first, as rank files require.
Decoding maps the characters of each piece back to bytes.
"""

import base64
import struct
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tastemill.functions.arrays import lookup_positions, list_lengths, flatten_lists
from tastemill.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_string_buffers,
    text_udf,
)
from tastemill.llm.columns import sanitize_text
from tastemill.llm.fragments import SPLIT_PATTERN, FragmentEncoder

# Byte b maps to U+0100 + b. None of these characters is whitespace or special to SentencePiece.
BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values from SentencePiece's protobuf schema, grouped by message.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
TYPE_UNKNOWN = 2
TRAINER_MODEL_TYPE, MODEL_TYPE_BPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
WIRE_VARINT, WIRE_BYTES, WIRE_FLOAT = 0, 2, 5


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line. The file is only needed on the driver."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, model: bytes, text_column: str = "text"
) -> DataFrame:
    """Tokenise each text with a model from ``build_sentencepiece_model`` and add the token ranks as ``ids``.

    Texts are not truncated, no special tokens are added, and null or empty texts yield an empty list. Rows are
    encoded independently, so duplicates are kept and empty input returns no rows. Ties between merges go to the
    leftmost pair. An existing ``ids`` column is replaced; all other columns are preserved.
    """
    pieces, ranks = _load_pieces_and_ranks(model)
    encoded_pieces = SentencePieceProcessor(model_proto=model).encode(
        pieces, num_threads=1
    )
    # A pre-token found in the vocabulary encodes as that single token, even if BPE merges cannot reach it.
    unreachable_pieces = {
        piece: [piece_id]
        for piece_id, piece in enumerate(pieces)
        if encoded_pieces[piece_id] != [piece_id]
    }
    encode_udf = text_udf(
        lambda: FragmentEncoder(_PreTokenEncoder(model, ranks, unreachable_pieces)),
        "array<int>",
    )
    return docs.withColumn("ids", encode_udf(sanitize_text(text_column)))


def decode_ids(df: DataFrame, model: bytes, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may end in the middle of a UTF-8 character.

    Null or empty lists decode to empty bytes, and null or out-of-vocabulary ids decode to U+FFFD. An
    existing ``decoded`` column is replaced.
    """
    pieces, ranks = _load_pieces_and_ranks(model)
    tokens = pa.array([*map(_piece_to_bytes, pieces), "\ufffd".encode()], pa.binary())

    def decode(ids: pa.Array) -> pa.Array:
        indices, found = lookup_positions(ranks, ids.flatten())
        data, offsets = get_string_buffers(
            tokens.take(np.where(found, indices, len(ranks)))
        )
        return to_binary_array(offsets[lengths_to_offsets(list_lengths(ids))], data)

    return df.withColumn(
        "decoded", text_udf(lambda: decode, "binary")(F.col(ids_column))
    )


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised BPE model with one piece per token, in input order, followed by the unknown piece."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    scores = {
        _bytes_to_piece(token).encode(): -float(rank) for token, rank in ranks.items()
    }
    pieces = [
        _encode_proto_message({PIECE_TEXT: text, PIECE_SCORE: score})
        for text, score in scores.items()
    ]
    pieces.append(
        _encode_proto_message({PIECE_TEXT: b"<unk>", PIECE_TYPE: TYPE_UNKNOWN})
    )
    normalizer_spec = {
        NORMALIZER_NAME: b"identity",
        ADD_DUMMY_PREFIX: 0,
        REMOVE_EXTRA_WHITESPACES: 0,
        ESCAPE_WHITESPACES: 0,
    }
    specs = {
        MODEL_TRAINER: _encode_proto_message({TRAINER_MODEL_TYPE: MODEL_TYPE_BPE}),
        MODEL_NORMALIZER: _encode_proto_message(normalizer_spec),
    }
    return b"".join(
        _encode_proto_field(MODEL_PIECE, piece) for piece in pieces
    ) + _encode_proto_message(specs)


class _PreTokenEncoder:
    """Splits fragments into pre-tokens with ``SPLIT_PATTERN`` and encodes each one independently."""

    def __init__(
        self,
        model: bytes,
        piece_ranks: np.ndarray,
        unreachable_pieces: dict[str, list[int]],
    ):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._rank_of_piece = piece_ranks
        self._beyond_merges = unreachable_pieces
        self._split = regex.compile(SPLIT_PATTERN).findall

    def __call__(self, fragments: pa.StringArray) -> pa.ListArray:
        pre_tokens = [
            self._split(fragment)
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        mapped_pre_tokens = [
            _bytes_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        piece_ids = list(
            map(
                self._beyond_merges.get,
                mapped_pre_tokens,
                self._processor.encode(mapped_pre_tokens, num_threads=1),
            )
        )
        piece_ids = pa.array(piece_ids, pa.list_(pa.int32()))
        offsets = lengths_to_offsets(list_lengths(piece_ids))[
            lengths_to_offsets(list(map(len, pre_tokens)))
        ]
        return to_list_array(offsets, self._rank_of_piece[flatten_lists(piece_ids)])


def _load_pieces_and_ranks(model: bytes) -> tuple[list[str], np.ndarray]:
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = list(range(processor.unk_id()))
    return processor.id_to_piece(piece_ids), -np.array(
        processor.get_score(piece_ids), np.int32
    )


def _bytes_to_piece(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def _piece_to_bytes(piece: str) -> bytes:
    return bytes(map(BYTE_CHARACTERS.index, piece))


def _encode_proto_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    return b"".join(
        _encode_proto_field(field_number, value)
        for field_number, value in fields.items()
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | WIRE_BYTES)
            + _encode_varint(len(value))
            + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | WIRE_FLOAT) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | WIRE_VARINT) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
