"""Conversions between Arrow columns and NumPy arrays for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_values(column: ArrowColumn) -> np.ndarray:
    """Convert a flat column to a NumPy array. Floating-point nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for null lists."""
    return to_values(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single array."""
    return to_values(pc.list_flatten(column))


def distinct_values(column: ArrowColumn) -> np.ndarray:
    """Return the distinct values across all lists."""
    return to_values(pc.unique(pc.list_flatten(column)))


def list_parent_indices(column: ArrowColumn) -> np.ndarray:
    """Return the source row index of each element of ``flatten_lists(column)``."""
    return np.repeat(np.arange(len(column)), list_lengths(column))


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix with one row per list."""
    return flatten_lists(column).astype(np.float64).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_binary(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Pack consecutive groups of rows into binary values, avoiding per-element serialisation in Spark."""
    data = np.ascontiguousarray(values)
    offsets = pa.array(
        np.cumulative_sum(lengths, include_initial=True) * data[:1].nbytes, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def from_binary(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Unpack a column produced by ``to_binary`` into a single flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def lookup_positions(
    known_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each id in ``known_ids`` (-1 if missing) and a mask of the ids found."""
    indices = to_values(pc.index_in(ids, pa.array(known_ids)).fill_null(-1)).astype(
        np.int64
    )
    return indices, indices >= 0


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left``/``right`` index pair (union-find), labelling each by its lowest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels
