"""Documents as token ids, cut into pieces that each fit a training sequence."""

import json
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tastemill.functions.arrays import list_lengths, flatten_lists, to_values
from tastemill.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_local_indices,
    get_string_buffers,
    iter_text_batches,
)
from tastemill.llm.columns import sanitize_text
from tastemill.llm.fragments import FragmentEncoder

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
FRAGMENTS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer of the ``tokenizers`` library. Special tokens spelled out in a text are ordinary text.

    Attributes:
        definition: The content of the tokenizer's JSON file.
        end_id: The id that follows each document.
        id_type: The narrowest little-endian NumPy type that holds every id.
        token_bytes: By id, the bytes of text that a token covers, if the tokenizer is plain byte-level BPE.
    """

    definition: str = field(repr=False)
    end_id: int
    id_type: str
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Only the submitting machine needs the file."""
        definition = Path(path).read_text(encoding="utf-8")
        ids = Tokenizer.from_str(definition).get_vocab()
        token_bytes = np.zeros(max(end_id, *ids.values()) + 1, np.int32)
        token_bytes[list(ids.values())] = list(map(len, ids))
        id_type = "<u2" if len(token_bytes) <= 1 << 16 else "<u4"
        return cls(
            definition,
            end_id,
            id_type,
            token_bytes if _is_plain_byte_level(json.loads(definition)) else None,
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """A function from texts to their ids, without the end id. Like its task, it keeps to one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # Its own cache of words outlives it, so a worker that is reused would keep one for every task.
            tokenizer.model._resize_cache(0)

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            ids = [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in to_values(texts)
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        def encode_lot(lot: np.ndarray) -> list[int]:
            return tokenizer.encode_batch_fast(
                [lot.tolist()], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        def encode_fragments(fragments: pa.Array) -> pa.ListArray:
            lots = np.array_split(
                to_values(fragments), len(fragments) // FRAGMENTS_PER_CALL + 1
            )
            ids = np.concatenate([np.array(encode_lot(lot), np.int32) for lot in lots])
            return to_list_array(
                np.searchsorted(
                    lengths_to_offsets(self.token_bytes[ids]),
                    get_string_buffers(fragments)[1],
                ),
                ids,
            )

        return (
            encode_texts
            if self.token_bytes is None
            else FragmentEncoder(encode_fragments)
        )


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row of ``PIECE_SCHEMA`` for each piece of each document, without a shuffle.

    A document is its ids and then the end id. One that exceeds ``capacity`` is cut so that all pieces but the
    first are full. ``start`` counts the document's ids before the piece, ``ids`` holds the piece in the
    vocabulary's id type, and ``ids_crc32`` is its checksum as little-endian 32-bit numbers.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in iter_text_batches(batches):
            yield _build_pieces_batch(
                batch["doc_id"], encode(batch["text"]), vocabulary, capacity
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, vocabulary: Vocabulary, capacity: int
) -> pa.RecordBatch:
    n_ids = list_lengths(encoded)
    ids = np.insert(
        flatten_lists(encoded).astype("<u4"), np.cumsum(n_ids), vocabulary.end_id
    )
    n_pieces = n_ids // capacity + 1
    owners = lengths_to_parent_indices(n_pieces)
    numbers = lengths_to_local_indices(n_pieces)
    lengths = np.where(numbers == 0, n_ids[owners] % capacity + 1, capacity)
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "piece": numbers.astype(np.int32),
            "start": offsets[:-1] - lengths_to_offsets(n_ids + 1)[owners],
            "length": lengths,
            "ids_crc32": np.fromiter(
                map(zlib.crc32, np.split(ids, offsets[1:-1])), np.int64
            ),
            "ids": to_binary_array(offsets, ids.astype(vocabulary.id_type)),
        }
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether the ids of a text are those of its fragments, end to end."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
