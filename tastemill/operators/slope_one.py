"""Weighted Slope One (Lemire and Maclachlan, 2005), computed tile by tile."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import (
    lookup_positions,
    list_parent_indices,
    flatten_lists,
    to_values,
)
from tastemill.functions.records import USER_ITEM_KEY
from tastemill.limits import get_limits
from tastemill.operators.cooccurrence import (
    TILE_KEYS,
    item_block_id,
    count_blocks,
    partition_tiles_round_robin,
    iter_pair_indices,
    aggregate_item_pairs,
    join_segments,
    pack_segments,
)
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

# Within each salt bucket of a tile, difference rows sort before query rows.
TILE_SORT_KEYS = [*TILE_KEYS, "piece", "is_question"]
QUERY_LIST_COLUMNS = ["items", "other_items", "other_values"]


def predict_slope_one(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``support`` to distinct user-item pairs. Reads both tables more than once.

    Each item the user rated in ``train`` contributes that rating plus the mean difference between the two
    items, weighted by the number of users who rated both. Each user's segments are shuffled to the tiles
    that hold those differences, which avoids creating a row for every pair of the user's items.
    """
    n_blocks = count_blocks(train.select("item_id").union(pairs.select("item_id")))
    train_segments = pack_segments(
        train.select(*USER_ITEM_KEY, F.col("rating").alias("value")),
        item_block_id(n_blocks),
    )
    differences = aggregate_item_pairs(
        train_segments, {"total": (1, 0), "other_total": (0, 1)}
    ).select(
        *_canonical_tile_key(
            item_block_id(n_blocks), item_block_id(n_blocks, "other_id")
        ),
        "item_id",
        "other_id",
        "n_shared",
        (F.col("total") - F.col("other_total")).alias("lead"),
    )
    queries = join_segments(
        pack_segments(pairs.select(*USER_ITEM_KEY), item_block_id(n_blocks)),
        train_segments,
    )
    queries = queries.select(
        *_canonical_tile_key(*map(F.col, TILE_KEYS)),
        "user_id",
        "items",
        "other_items",
        "other_values",
    )

    support = F.sum("support")
    partial_sums = _predict_by_tile(queries, differences).groupBy(*USER_ITEM_KEY)
    predictions = partial_sums.agg(
        F.try_divide(F.sum("votes"), support).alias("prediction"),
        support.alias("support"),
    )
    return pairs.join(predictions, USER_ITEM_KEY, "left").fillna({"support": 0})


def _canonical_tile_key(block: Column, other_block: Column) -> list[Column]:
    """Order the block ids. Differences are stored once per unordered pair, so a tile also serves its transpose."""
    return [
        F.least(block, other_block).alias("block"),
        F.greatest(block, other_block).alias("other_block"),
    ]


def _predict_by_tile(queries: DataFrame, differences: DataFrame) -> DataFrame:
    """Compute partial sums per tile, salting queries into task-sized buckets and replicating the tile to each."""
    n_values = F.sum(F.size("items") + 2 * F.size("other_items"))
    n_salts = F.ceil(n_values / get_limits(queries.sparkSession).task_values)
    salt_counts = materialize(queries.groupBy(*TILE_KEYS).agg(n_salts.alias("pieces")))

    def add_salt(rows: DataFrame, salt_expr: str, is_query: bool) -> DataFrame:
        salted = (
            lookup_join(rows, salt_counts, TILE_KEYS)
            .withColumn("piece", F.expr(salt_expr))
            .drop("pieces")
        )
        return salted.withColumn("is_question", F.lit(is_query))

    query_rows = add_salt(queries, "pmod(xxhash64(user_id), pieces)", True)
    # Spark transfers long runs of null arrays to Python far more slowly than empty arrays.
    empty_arrays = {name: F.array() for name in QUERY_LIST_COLUMNS}
    diff_rows = add_salt(
        differences.withColumns(empty_arrays), "explode(sequence(0, pieces - 1))", False
    )
    rows = partition_tiles_round_robin(
        query_rows.unionByName(diff_rows, allowMissingColumns=True)
    ).sortWithinPartitions(*TILE_SORT_KEYS)
    return rows.drop("task").mapInArrow(
        _predict_batches, "user_id bigint, item_id bigint, votes double, support bigint"
    )


def _predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load one tile's differences at a time and stream its queries, so memory does not grow with the user count."""
    tile = loaded_key = None
    for (*salted_key, is_query), group in groupby(
        _split_batches_by_key(batches), itemgetter(0)
    ):
        if not is_query:
            tile, loaded_key = (
                _DifferenceMatrices(batch for _, batch in group),
                salted_key,
            )
        elif salted_key == loaded_key:
            yield from (tile.vote(batch) for _, batch in group)


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches wherever the ``TILE_SORT_KEYS`` values change, yielding each slice with its key."""
    for batch in filter(len, batches):
        keys = np.array([to_values(batch[name]) for name in TILE_SORT_KEYS])
        boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
        yield from (
            (keys[:, start].tolist(), batch[start:end])
            for start, end in pairwise([0, *boundaries, len(batch)])
        )


class _DifferenceMatrices:
    """Dense matrices for a tile and its transpose. Unknown items map to the all-zero first row and column."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        column_names = ("item_id", "other_id", "n_shared", "lead")
        chunks = [
            [to_values(batch[name]).copy() for name in column_names]
            for batch in batches
        ]
        self._ids = np.unique(
            np.concatenate(
                [
                    np.union1d(item_ids, other_ids)
                    for item_ids, other_ids, _, _ in chunks
                ]
            )
        )
        self._shared, self._lead = np.zeros((2, len(self._ids) + 1, len(self._ids) + 1))
        for item_ids, other_ids, n_shared, diff_sums in chunks:
            rows = self._places(item_ids)
            columns = self._places(other_ids)
            self._shared[rows, columns] = self._shared[columns, rows] = n_shared
            self._lead[rows, columns], self._lead[columns, rows] = diff_sums, -diff_sums

    def vote(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        item_ids, rated_ids, ratings = (
            flatten_lists(queries[name]) for name in QUERY_LIST_COLUMNS
        )
        row_offsets = self._places(item_ids) * len(self._shared)
        columns = self._places(rated_ids)
        weighted_sums, support = np.zeros((2, len(item_ids)))
        for left, right in iter_pair_indices(queries):
            flat_idx = row_offsets[left] + columns[right]
            n_shared = self._shared.take(flat_idx)
            np.add.at(
                weighted_sums,
                left,
                n_shared * ratings[right] + self._lead.take(flat_idx),
            )
            np.add.at(support, left, n_shared)
        user_ids = to_values(queries["user_id"])[list_parent_indices(queries["items"])]
        partial_sums = {"votes": weighted_sums, "support": support.astype(np.int64)}
        return pa.record_batch(
            {"user_id": user_ids, "item_id": item_ids} | partial_sums
        )

    def _places(self, ids: np.ndarray) -> np.ndarray:
        return lookup_positions(self._ids, ids)[0] + 1
