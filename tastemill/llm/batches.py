"""Helpers for slicing Arrow batches to a bounded size inside tasks and viewing them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.arrays import list_lengths, to_values

# Intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[..., pa.Array]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Wrap segments of a flat array as binary values without copying."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``SLICE_BYTES``, unless the session already sets a byte limit.

    Each batch is copied through several off-heap buffers, which at Spark's default batch size consume much of
    an executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of texts or id lists, each at most ``SLICE_BYTES`` excluding its last row."""
    sizes = (
        4 * list_lengths(texts)
        if pa.types.is_list(texts.type)
        else to_values(pc.binary_length(texts))
    )
    starts = lengths_to_offsets(sizes)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // SLICE_BYTES).tolist())
    )


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_text_slices`` to its ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise hold their peak during later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    func_factory: Callable[[], TextFunction], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a column of texts or ids. ``func_factory`` builds the function once per task."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])
        _release_freed_memory()

    return apply_to_slices


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = to_values(batch[key])
        last_group_start = int(run_offsets(keys)[-2])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def lookup_indices(known_values: pa.Array, query_values: pa.Array) -> np.ndarray:
    """Return the index of each query value in ``known_values``, or -1. Expects a small set of distinct queries."""
    matches = pc.index_in(known_values, value_set=query_values.cast(known_values.type))
    indices = np.full(len(query_values), -1)
    indices[to_values(matches.drop_null())] = np.flatnonzero(
        to_values(matches.is_valid())
    )
    return indices


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace.

    Attributes:
        values: The words of all texts, in order.
        offsets: Offsets into ``values`` that delimit the words of each text.
        starts: The start offset of each word in the data buffer from ``get_string_buffers``.
        ends: The exclusive end offset of each word.
    """

    values: pa.StringArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = get_string_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = to_binary_array(
        lengths_to_offsets(ends - starts), data[is_word_byte]
    ).view(pa.string())
    return Words(values, np.searchsorted(starts, text_offsets), starts, ends)
