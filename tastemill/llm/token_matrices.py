"""Build binary training data by packing documents into token id matrices with best-fit decreasing.

The best-fitting sequence is found with a segment tree over remaining capacities (Ding et al., 2024).
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_values
from tastemill.limits import get_parallelism
from tastemill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_local_indices,
    get_string_buffers,
    matrix_to_binary_array,
    run_offsets,
    rebatch_by_group,
)
from tastemill.llm.pieces import Vocabulary, tokenize_into_pieces
from tastemill.operators.skew import heavy_keys
from tastemill.sources.folders import Folder
from tastemill.sources.scratch import materialize

SEQUENCE_SCHEMA = (
    "shard int, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
)
SHARD_BYTES = 16 << 20
# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
ROW_BYTES = 64
BATCH_TOKENS = 1 << 20
# Run one task per shard, capped at this multiple of the session's parallelism.
MAX_WAVES = 8


def pack_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    width: int = 2048,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into fixed-length sequences and return one ``SEQUENCE_SCHEMA`` row per sequence.

    Pieces are hash-partitioned into shards of about ``shard_bytes`` of text, which also mixes the corpus, and each
    shard is packed independently. ``input_ids`` and ``position_ids`` each hold ``width`` values in the vocabulary's
    dtype. Segment i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` (exclusive); it holds the tokens of document
    ``doc_ids[i]`` from offset ``starts[i]``, and its position ids start at 0. Entries from ``n_tokens`` onward are
    padded with the EOS id and position id 0.

    A null or empty text yields only the EOS id, and long texts are split without truncation. Duplicate rows are
    all packed, and null document ids are passed through. Pieces of equal length are packed in document id order.
    Other columns are ignored, and empty input gives empty output.
    """
    if width - 1 > np.iinfo(vocabulary.id_type).max:
        raise ValueError(
            f"positions up to {width} do not fit the id type {vocabulary.id_type}"
        )
    n_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length(text_column)) + ROW_BYTES)).first()[
            0
        ]
        or 1
    )
    shard_keys = ["doc_id", "piece", "ids_crc32"]
    if skewed_keys := heavy_keys(
        docs.select(F.col(id_column).cast("long").alias("doc_id")), ["doc_id"]
    ):
        shard_keys.append(F.when(skewed_keys.matches, F.monotonically_increasing_id()))
    n_shards = math.ceil(n_bytes / shard_bytes)
    n_tasks = min(n_shards, MAX_WAVES * get_parallelism(docs.sparkSession))
    shard = F.pmod(F.xxhash64(*shard_keys), n_shards).cast("int")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "shard"):
            for start, end in pairwise(run_offsets(to_values(batch["shard"]))):
                yield from _pack_shard(batch[start:end], vocabulary, width)

    pieces = tokenize_into_pieces(
        docs, vocabulary, width, id_column, text_column
    ).withColumn("shard", shard)
    # The salt for skewed keys depends on row order, so materialize to keep it stable across task retries.
    partitioned = (materialize(pieces) if skewed_keys else pieces).repartitionById(
        n_tasks, "shard"
    )
    longest_first = partitioned.sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "piece", "ids_crc32"
    )
    return longest_first.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_matrices(
    docs: DataFrame, vocabulary: Vocabulary, path: str, width: int = 2048
) -> DataFrame:
    """Write the ``pack_matrices`` output to a new folder as ``sequences`` and ``layout.json``, then read it back."""
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(folder.path)

    def write(attempt_folder: Folder) -> None:
        pack_matrices(docs, vocabulary, width).write.parquet(
            (attempt_folder / "sequences").path
        )
        layout = {
            "width": width,
            "id_type": vocabulary.id_type,
            "end_id": vocabulary.end_id,
        }
        (attempt_folder / "layout.json").record(lambda: layout)

    return docs.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(
        (folder.once(write) / "sequences").path
    )


class TrainingBatch(NamedTuple):
    """A training batch with one row per sequence. ``mask`` is false at padding positions."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    mask: np.ndarray


def to_training_batch(
    sequences: pa.RecordBatch, width: int, id_type: str
) -> TrainingBatch:
    """View stored sequences as NumPy matrices. ``width`` and ``id_type`` come from their ``layout.json``."""
    matrices = (
        get_string_buffers(sequences[name])[0].view(id_type).reshape(-1, width)
        for name in TrainingBatch._fields[:2]
    )
    return TrainingBatch(
        *matrices, np.arange(width) < to_values(sequences["n_tokens"])[:, None]
    )


def best_fit(lengths: list[int], width: int) -> np.ndarray:
    """Return the sequence index of each piece, using best-fit bin packing in input order."""
    open_sequences = _CapacityTree(width)
    assignments = []
    n_sequences = 0
    for length in lengths:
        if capacity := open_sequences.least_room_for(length):
            sequence = open_sequences.take(capacity)
        else:
            sequence = n_sequences
            capacity = width
            n_sequences = n_sequences + 1
        if capacity > length:
            open_sequences.add(capacity - length, sequence)
        assignments.append(sequence)
    return np.array(assignments)


class _CapacityTree:
    """Segment tree of open sequences by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, width: int):
        self._first_leaf = 1 << width.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._sequences: list[list[int]] = [[] for _ in range(width)]

    def least_room_for(self, length: int) -> int:
        """Return the smallest available capacity that fits ``length``, or 0 if there is none."""
        if self._largest[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._first_leaf

    def add(self, capacity: int, sequence: int) -> None:
        self._sequences[capacity].append(sequence)
        self._refresh(capacity)

    def take(self, capacity: int) -> int:
        sequence = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        max_capacity = capacity if self._sequences[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def _pack_shard(
    pieces: pa.RecordBatch, vocabulary: Vocabulary, width: int
) -> Iterator[pa.RecordBatch]:
    row_indices = best_fit(to_values(pieces["length"]).tolist(), width)
    order = np.argsort(row_indices, kind="stable")
    for piece_indices in np.split(
        order, run_offsets(row_indices[order] * width // BATCH_TOKENS)[1:-1]
    ):
        yield _lay_out(
            pieces.take(piece_indices), row_indices[piece_indices], vocabulary, width
        )


def _lay_out(
    pieces: pa.RecordBatch, row_indices: np.ndarray, vocabulary: Vocabulary, width: int
) -> pa.RecordBatch:
    """Build a batch of padded sequences from pieces that are sorted by row index."""
    lengths = to_values(pieces["length"])
    row_offsets = run_offsets(row_indices)
    row_starts = row_offsets[:-1]
    token_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[row_offsets])
    mask = np.arange(width) < n_tokens[:, None]
    input_ids = np.full(mask.shape, vocabulary.end_id, vocabulary.id_type)
    input_ids[mask] = get_string_buffers(pieces["ids"])[0].view(vocabulary.id_type)
    position_ids = np.zeros_like(input_ids)
    position_ids[mask] = lengths_to_local_indices(lengths)
    cu_seqlens = np.insert(
        token_offsets[1:] - np.repeat(token_offsets[row_starts], np.diff(row_offsets)),
        row_starts,
        0,
    )
    return pa.record_batch(
        {
            "shard": pieces["shard"].take(row_starts),
            "row": row_indices[row_starts].astype(np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": matrix_to_binary_array(input_ids),
            "position_ids": matrix_to_binary_array(position_ids),
            "cu_seqlens": to_list_array(
                row_offsets + np.arange(len(row_offsets)), cu_seqlens.astype(np.int32)
            ),
            "doc_ids": to_list_array(row_offsets, pieces["doc_id"]),
            "starts": to_list_array(row_offsets, pieces["start"]),
        }
    )
