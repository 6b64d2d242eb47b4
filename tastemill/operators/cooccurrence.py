"""Item co-occurrence sums over shared users, computed without materializing a row per user and item pair.

Items are hashed into blocks, which partitions the item-by-item matrix into tiles and each user's items into
segments no longer than a block. A user contributes one row (two segments) to each tile they touch, and a
task accumulates a tile's rows into a dense matrix. A user who rated the whole catalog is therefore spread
across all tiles without being truncated. A tile with too many users is split across several tasks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.functions.arrays import (
    distinct_values,
    lookup_positions,
    list_lengths,
    list_parent_indices,
    flatten_lists,
)
from tastemill.functions.scores import ROUNDING_MARGIN
from tastemill.limits import get_limits, get_parallelism
from tastemill.operators.frames import sum_by
from tastemill.operators.skew import HEAVY_KEY_SAMPLE_HITS, heavy_keys
from tastemill.sources.scratch import materialize

TILE_KEYS = ["block", "other_block"]
# Rows that fill more than this fraction of a tile are cheaper to accumulate with a dense matrix product.
DENSITY_THRESHOLD = 1 / 400
PAIRS_PER_CHUNK = 1 << 20

# (p, q) denotes the sum of x**p * y**q over shared users, where x and y are a user's values for the two items.
Exponents = tuple[int, int]
COUNT_EXPONENTS: Exponents = (0, 0)


@dataclass(frozen=True)
class Tile:
    """One task's sums for one tile: a matrix per exponent pair, plus the item ids of its rows and columns."""

    labels: dict[str, int]
    block: int
    other_block: int
    items: np.ndarray
    others: np.ndarray
    sums: np.ndarray


class TileSums:
    """Aggregates the upper-triangular tiles, with a separate matrix per group of the bigint columns in ``by``.

    Attributes:
        whole: Whether each tile is summed by a single task. If not, the partial sums still need to be merged.
    """

    def __init__(self, segments: DataFrame, by: Sequence[str] = ()):
        def join_upper_triangle(df: DataFrame) -> DataFrame:
            return join_segments(df, df, by).filter("block <= other_block")

        # A user has at most one row per tile, so joining a sample of users is enough to detect skewed tiles.
        max_tile_users = get_limits(segments.sparkSession).tile_users
        sample_modulus = max(1, max_tile_users // HEAVY_KEY_SAMPLE_HITS)
        sampled = segments.filter(F.xxhash64("user_id") % sample_modulus == 0)
        heavy_tiles = heavy_keys(
            join_upper_triangle(sampled),
            [*by, *TILE_KEYS],
            max_tile_users // sample_modulus,
        )
        self.whole = heavy_tiles is None
        self._by = list(by)
        salt = F.lit(0) if self.whole else heavy_tiles.one_piece("user_id")
        self._rows = (
            join_upper_triangle(segments).withColumn("piece", salt).drop("user_id")
        )

    def map(
        self,
        powers: Sequence[Exponents],
        func: Callable[[Tile], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each aggregated tile and return the resulting rows."""
        by = self._by

        def process_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            *labels, block, other_block = (
                part.as_py() for part in key[: len(by) + len(TILE_KEYS)]
            )
            yield func(
                Tile(
                    dict(zip(by, labels)),
                    block,
                    other_block,
                    *_accumulate_tile(batches, powers),
                )
            )

        return group_by_tile_piece(self._rows, by).applyInArrow(process_tile, schema)


def count_blocks(entries: DataFrame) -> int:
    """Estimate the number of blocks needed for the distinct items in ``entries``."""
    n_items = entries.agg(F.approx_count_distinct("item_id")).first()[0]
    return max(1, math.ceil(n_items / get_limits(entries.sparkSession).tile_items))


def item_block_id(n_blocks: int, item_col: str = "item_id") -> Column:
    return F.pmod(F.xxhash64(item_col), F.lit(n_blocks)).cast("int")


def pack_segments(
    entries: DataFrame, block: Column | None = None, owner: str = "user_id"
) -> DataFrame:
    """Pack distinct ``owner, item_id`` rows into ``owner, block, items``; a ``value`` column becomes ``values``."""
    groups = entries.groupBy(
        owner,
        (item_block_id(count_blocks(entries)) if block is None else block).alias(
            "block"
        ),
    )
    if "value" not in entries.columns:
        return materialize(groups.agg(F.collect_list("item_id").alias("items")))
    packed = groups.agg(F.collect_list(F.struct("item_id", "value")).alias("entries"))
    array_cols = [
        F.col("entries.item_id").alias("items"),
        F.col("entries.value").alias("values"),
    ]
    return materialize(packed.select(owner, "block", *array_cols))


def join_segments(
    segments: DataFrame, other_segments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join two segment tables on ``user_id`` and ``by``, prefixing the right side's non-key columns with ``other_``."""
    keys = ["user_id", *by]
    renamed = other_segments.withColumnsRenamed(
        {name: f"other_{name}" for name in other_segments.columns if name not in keys}
    )
    return segments.join(renamed, keys)


def partition_tiles_round_robin(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign each tile ``piece`` to a ``task`` round-robin, as there are too few tiles for hashing to balance them."""
    n_tasks = get_parallelism(rows.sparkSession)
    tile_index = F.expr(
        "bigint(other_block) * (other_block + 1) div 2 + block"
    ) + F.hash(*by, "piece")
    return rows.withColumn(
        "task", F.pmod(tile_index, F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")


def group_by_tile_piece(rows: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group by tile and ``piece``."""
    return partition_tiles_round_robin(rows, by).groupBy(
        *by, *TILE_KEYS, "piece", "task"
    )


def aggregate_item_pairs(
    segments: DataFrame,
    measures: Mapping[str, Exponents] | None = None,
    min_shared: int = 1,
    by: Sequence[str] = (),
    best: int | None = None,
) -> DataFrame:
    """Return ``item_id, other_id, n_shared`` and ``measures`` per unordered pair with at least ``min_shared`` users.

    If ``best`` is set, a pair may be pruned when it is in neither item's top ``best`` by the first measure.
    """
    tiles, measures = TileSums(segments, by), dict(measures or {})
    fully_aggregated = tiles.whole

    def extract_pairs(tile: Tile) -> pa.RecordBatch:
        counts, *sums = tile.sums
        mask = counts >= (min_shared if fully_aggregated else 1)
        if fully_aggregated and best is not None:
            mask &= (
                _top_k_candidate_mask(sums[0], best + 1)
                | _top_k_candidate_mask(sums[0].T, best + 1).T
            )
        if tile.block == tile.other_block:
            mask &= tile.items[:, None] < tile.others
        rows, columns = np.nonzero(mask)
        labels = {
            name: np.full(len(rows), label) for name, label in tile.labels.items()
        }
        pairs = {
            "item_id": tile.items[rows],
            "other_id": tile.others[columns],
            "n_shared": np.int64(counts[mask]),
        }
        return pa.record_batch(
            labels
            | pairs
            | {name: matrix[mask] for name, matrix in zip(measures, sums)}
        )

    keys = [*by, "item_id", "other_id"]
    schema = ", ".join(
        [f"{name} bigint" for name in [*keys, "n_shared"]]
        + [f"{name} double" for name in measures]
    )
    pair_sums = tiles.map([COUNT_EXPONENTS, *measures.values()], extract_pairs, schema)
    return (
        pair_sums
        if fully_aggregated
        else sum_by(keys, pair_sums).filter(F.col("n_shared") >= min_shared)
    )


def symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Expand each unordered pair into an ``item_id, neighbor_id`` row per direction, both carrying ``columns``."""
    return pairs.select(
        F.expr(
            "stack(2, item_id, other_id, other_id, item_id) AS (item_id, neighbor_id)"
        ),
        *columns,
    )


def iter_pair_indices(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's cross product as indices into the flattened ``items`` and ``other_items``, in bounded chunks."""
    lengths = list_lengths(rows["items"])
    other_lengths = list_lengths(rows["other_items"])
    pair_counts = np.repeat(other_lengths, lengths)
    other_offsets = np.repeat(np.cumsum(other_lengths) - other_lengths, lengths)
    chunk_ends = np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIRS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(pair_counts)), chunk_ends):
        counts = pair_counts[chunk]
        shift = other_offsets[chunk] - (np.cumsum(counts) - counts)
        yield np.repeat(chunk, counts), np.arange(counts.sum()) + np.repeat(
            shift, counts
        )


def _top_k_candidate_mask(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the cells that are in their row's top ``k``, or could be after rounding."""
    kth = -min(k, matrix.shape[1])
    return matrix >= np.partition(matrix, kth, axis=1)[:, [kth]] - ROUNDING_MARGIN


class _FlatSegments(NamedTuple):
    """One side's flattened segments: each entry's row index in the batch, index in the tile, and value."""

    owners: np.ndarray
    places: np.ndarray
    values: np.ndarray


def _flatten_segments(
    rows: pa.RecordBatch, prefix: str, ids: np.ndarray
) -> _FlatSegments:
    items = rows[f"{prefix}items"]
    positions, _ = lookup_positions(ids, flatten_lists(items))
    values = (
        flatten_lists(rows[f"{prefix}values"])
        if "values" in rows.schema.names
        else np.ones(len(positions))
    )
    return _FlatSegments(list_parent_indices(items), positions, values)


def _accumulate_tile(
    batches: Iterator[pa.RecordBatch], powers: Sequence[Exponents]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Accumulate a tile's batches into its matrices, resizing them as new items appear."""
    row_ids = col_ids = np.empty(0, dtype=np.int64)
    sums = np.zeros((len(powers), 0, 0))
    for batch in batches:
        all_row_ids = np.union1d(row_ids, distinct_values(batch["items"]))
        all_col_ids = np.union1d(col_ids, distinct_values(batch["other_items"]))
        if (len(all_row_ids), len(all_col_ids)) != sums.shape[1:]:
            resized = np.zeros((len(powers), len(all_row_ids), len(all_col_ids)))
            resized[
                :,
                np.searchsorted(all_row_ids, row_ids)[:, None],
                np.searchsorted(all_col_ids, col_ids),
            ] = sums
            row_ids = all_row_ids
            col_ids = all_col_ids
            sums = resized
        is_dense = (
            list_lengths(batch["items"]) * list_lengths(batch["other_items"])
            > DENSITY_THRESHOLD * sums[0].size
        )
        for rows, add in (
            (batch.filter(is_dense), _add_dense),
            (batch.filter(~is_dense), _add_sparse),
        ):
            if rows.num_rows:
                add(
                    sums,
                    powers,
                    rows,
                    _flatten_segments(rows, "", row_ids),
                    _flatten_segments(rows, "other_", col_ids),
                )
    return row_ids, col_ids, sums


def _add_sparse(
    sums: np.ndarray,
    powers: Sequence[Exponents],
    rows: pa.RecordBatch,
    one: _FlatSegments,
    two: _FlatSegments,
) -> None:
    for left, right in iter_pair_indices(rows):
        flat_indices = one.places[left] * sums.shape[2] + two.places[right]
        for matrix, (p, q) in zip(sums, powers):
            np.add.at(
                matrix.ravel(),
                flat_indices,
                (one.values**p)[left] * (two.values**q)[right],
            )


def _add_dense(
    sums: np.ndarray,
    powers: Sequence[Exponents],
    rows: pa.RecordBatch,
    one: _FlatSegments,
    two: _FlatSegments,
) -> None:
    def to_dense(entries: _FlatSegments, width: int, power: int) -> np.ndarray:
        matrix = np.zeros((rows.num_rows, width))
        matrix[entries.owners, entries.places] = entries.values**power
        return matrix

    for matrix, (p, q) in zip(sums, powers):
        matrix += to_dense(one, sums.shape[1], p).T @ to_dense(two, sums.shape[2], q)
