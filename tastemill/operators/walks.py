"""Related items from random walks on the user-item like graph: personalised PageRank from every item at once.

One step of the walk, item to user to item, is an item-by-item transition matrix P, whose size does not depend on
the number of users. The end probabilities E satisfy E = stop * I + (1 - stop) * P E. That equation is iterated on
a sparse E, pruning probabilities below a floor. Each row sums to at most 1, so it keeps at most 1 / floor entries
regardless of catalog size.

The rows of P also sum to 1. So if an iteration changes no entry of a column by more than r, including pruned
entries, the error is at most r * (1 - stop) / stop. Each column is iterated until this bound meets the tolerance.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import (
    lookup_positions,
    list_lengths,
    list_parent_indices,
    to_values,
)
from tastemill.functions.scores import ROUNDING_MARGIN, ranking_order, round_score
from tastemill.limits import get_limits, get_parallelism
from tastemill.operators.blocks import BlockKernel, compare_all
from tastemill.operators.cooccurrence import Tile, TileSums, pack_segments
from tastemill.operators.frames import union_tables
from tastemill.operators.ordered import top_k, with_row_index
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

STEP_SCHEMA = (
    "id bigint, endings array<struct<start: int, chance: float>>, change float"
)
# Sparse columns are multiplied in chunks of this size, using only the rows that are nonzero in the chunk.
COLUMNS_PER_CHUNK = 64


def random_walk_neighbors(
    likes: DataFrame, k: int = 10, stop: float = 0.5, tolerance: float = 0.001
) -> DataFrame:
    """Return ``item_id, rank, neighbor_id, score``: each item's most likely walk endpoints, accurate to ``tolerance``.

    Before each step, a walk ends with probability ``stop``. An item has fewer than ``k`` neighbors only if no other
    item's probability reaches twice the tolerance.
    """
    if not 0 < stop < 1 or tolerance <= ROUNDING_MARGIN:
        raise ValueError(
            f"stop must lie between 0 and 1, and the tolerance above {ROUNDING_MARGIN}"
        )
    likes = materialize(likes)
    item_degrees = likes.groupBy("item_id").agg(F.count("*").alias("n_fans"))
    items = materialize(with_row_index(item_degrees, [], ["item_id"], "index"))
    n_items = max(1, items.count())
    end_probs = _compute_end_probabilities(
        _moves(likes, items, n_items), n_items, stop, tolerance - ROUNDING_MARGIN
    )
    candidates = (
        end_probs.select("id", F.inline("endings"))
        .filter("start != id")
        .withColumn("score", round_score("chance"))
    )
    ranked = top_k(candidates, ["start"], ranking_order("id"), k)
    id_map = items.select("index", "item_id")
    neighbors = lookup_join(
        lookup_join(ranked, id_map.toDF("start", "item_id"), "start"),
        id_map.toDF("id", "neighbor_id"),
        "id",
    )
    return neighbors.select("item_id", "rank", "neighbor_id", "score")


def _moves(likes: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    """Build the float32 rows of the transition matrix P as ``id, cells``, summed per tile and assembled in row bands."""
    spark = likes.sparkSession
    tile_size = math.ceil(n_items / math.ceil(n_items / get_limits(spark).tile_items))
    band_rows = max(1, tile_size * tile_size // n_items)
    user_degrees = materialize(
        likes.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    )
    # Probability of a transition from the liked item, through this user, to any one item the user likes.
    probability = 1 / F.col("n_fans") / F.col("n_liked")
    edges = lookup_join(
        lookup_join(likes, user_degrees, "user_id"), items, "item_id"
    ).select("user_id", "index", probability)
    segments = pack_segments(
        edges.toDF("user_id", "item_id", "value"),
        F.expr(f"int(item_id div {tile_size})"),
    )
    row_slices = TileSums(segments).map(
        [(1, 0), (0, 1)], _tile_to_transitions, "id bigint, first bigint, cells binary"
    )

    def assemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.zeros((band_rows, n_items), np.float32)
        row_ids = set()
        for batch in batches:
            for row, offset, cells in zip(
                *(batch[name].to_pylist() for name in ("id", "first", "cells"))
            ):
                values = np.frombuffer(cells, np.float32)
                band[row % band_rows, offset : offset + len(values)] += values
                row_ids.add(row)
        yield pa.RecordBatch.from_pylist(
            [
                {"id": row, "cells": band[row % band_rows].tobytes()}
                for row in sorted(row_ids)
            ]
        )

    bands = row_slices.withColumn(
        "band", F.expr(f"int(id div {band_rows})")
    ).repartitionById(get_parallelism(spark), "band")
    # The rows are wide, and Parquet would otherwise buffer thousands of them at a time.
    return materialize(
        bands.groupBy("band").applyInArrow(assemble_rows, "id bigint, cells binary"),
        band_rows,
    )


def _tile_to_transitions(tile: Tile) -> pa.RecordBatch:
    """Return the transitions from one block to another, plus the reverse transitions if the blocks differ."""

    def to_row_slices(
        rows: np.ndarray, columns: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        cells = np.zeros((len(rows), columns[-1] - columns[0] + 1), np.float32)
        cells[:, columns - columns[0]] = sums
        return pa.record_batch(
            {
                "id": rows,
                "first": np.full(len(rows), columns[0]),
                "cells": list(map(bytes, cells)),
            }
        )

    forward = to_row_slices(tile.items, tile.others, tile.sums[0])
    if tile.block == tile.other_block:
        return forward
    return pa.concat_batches(
        [forward, to_row_slices(tile.others, tile.items, tile.sums[1].T)]
    )


def _compute_end_probabilities(
    moves: DataFrame, n_items: int, stop: float, tolerance: float
) -> DataFrame:
    """Return the columns of E as ``id, endings``: the probability of ending at each item, by start item."""
    threshold = tolerance * stop / (1 - stop)
    # Pruning leaves a residual of up to floor / stop, which must be below the threshold for the loop to terminate.
    floor = 0.9 * min(threshold * stop, tolerance)
    kernel = BlockKernel(partial(_random_walk_step, stop, floor), STEP_SCHEMA, n_items)
    identity_entry = F.struct(
        F.col("id").cast("int").alias("start"), F.lit(1).cast("float").alias("chance")
    )
    active = moves.select("id", F.array(identity_entry).alias("endings"))
    converged, n_entries = [], n_items
    while n_entries:
        # n_targets is the number of dense columns that would take as much memory as the sparse ones.
        partial_columns = compare_all(
            moves, active, kernel, n_targets=math.ceil(n_entries / n_items)
        ).rows
        merged = partial_columns.groupBy("id").agg(
            F.sort_array(F.flatten(F.collect_list("endings"))), F.max("change")
        )
        columns = materialize(merged.toDF("id", "endings", "change"))
        converged.append(columns.filter(F.col("change") <= threshold))
        active = columns.filter(F.col("change") > threshold).drop("change")
        n_entries = active.agg(F.sum(F.size("endings"))).first()[0]
    return union_tables(converged).select(
        "id", F.col("endings").cast("array<struct<start: bigint, chance: double>>")
    )


def _random_walk_step(
    stop: float, floor: float, moves: pa.Table, columns: pa.Table
) -> pa.Table:
    """Iterate ``columns`` of E once over the rows in ``moves``, returning new values and each column's largest change."""
    start_ids = to_values(moves["id"])
    transitions_t = np.stack(
        [np.frombuffer(cells.as_buffer(), np.float32) for cells in moves["cells"]]
    ).T.copy()

    def update_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        col_idx, (row_ids, probs) = list_parent_indices(chunk["endings"]), map(
            to_values, chunk["endings"].flatten().flatten()
        )
        unique_row_ids, inverse = np.unique(row_ids, return_inverse=True)
        weights = np.zeros((len(chunk), len(unique_row_ids)), np.float32)
        weights[col_idx, inverse] = (1 - stop) * probs
        values = weights @ transitions_t[unique_row_ids]
        is_diagonal = to_values(chunk["id"])[:, None] == start_ids
        values[is_diagonal] += stop

        keep_mask = is_diagonal | (values >= floor)
        entries = pa.StructArray.from_arrays(
            [np.int32(start_ids[keep_mask.nonzero()[1]]), values[keep_mask]],
            ["start", "chance"],
        )
        endings = pa.ListArray.from_arrays(
            np.append(0, keep_mask.sum(axis=1).cumsum()).astype(np.int32), entries
        )
        row_idx, in_block = lookup_positions(start_ids, row_ids.astype(np.int64))
        values[col_idx[in_block], row_idx[in_block]] -= probs[in_block]
        return pa.record_batch(
            {
                "id": chunk["id"],
                "endings": endings,
                "change": np.abs(values).max(axis=1),
            }
        )

    sorted_columns = columns.take(
        np.argsort(list_lengths(columns["endings"]), kind="stable")
    )
    return pa.Table.from_batches(
        map(update_chunk, sorted_columns.to_batches(COLUMNS_PER_CHUNK))
    )
