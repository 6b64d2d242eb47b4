"""Connected components under a pairwise predicate, within groups of any size, without materializing the pairs.

Each task compares the pairs in a bounded block, skips those that are already connected, and emits at most one edge
per member. A group larger than one block is hash-partitioned into blocks twice, with different seeds, which almost
always connects a large cluster of duplicates in linear work. To make the result exact, a second pass compares each
outsider (a member outside the group's largest component) with all other members, block by block. That pass costs
the number of outsiders times the size of their group.

Variants of one document, or instances of one template, are nearly all outsiders. In groups with many outsiders,
every member is therefore first compared with a few hubs, and members that provably match no other member are pruned
from the second pass.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import union_components, to_values
from tastemill.limits import get_parallelism
from tastemill.llm.batches import (
    SLICE_BYTES,
    lengths_to_parent_indices,
    run_offsets,
    rebatch_by_group,
)
from tastemill.operators.graph import label_linked_nodes
from tastemill.operators.ordered import top_k
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

# Outsiders are replicated once for every other block, so second-pass blocks are this many times larger.
OUTSIDER_FACTOR = 4
# With up to this many blocks of outsiders, comparing them directly is cheaper than pruning them first.
SMALL_GROUP_BLOCKS = 4
HUBS_PER_GROUP = 8

# Takes two arrays of row indices into a batch and returns a boolean mask of the pairs that are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    block_weight: int,
    with_bounds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node, label`` for each node linked to another node. Nodes in the same component share a label.

    Args:
        members: ``group, node, weight``. Only nodes that share a group can be linked.
        payloads: One row per node, with the columns that the predicate needs.
        make_predicate: Builds the pair predicate for a batch of rows with those columns.
        block_weight: About half the total weight of a block in the first pass.
        with_bounds: Adds the pruning bounds ``oddness`` and ``tolerance`` to the members of complete groups, such
            that no member is linked to one whose ``oddness`` exceeds its own ``tolerance``.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        def link_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _find_spanning_edges(batch, make_predicate(batch))
                for batch in rebatch_by_group(_slice_batches(batches), "tile")
            )

        partitioned = tiles.join(payloads, "node").repartition(
            get_parallelism(members.sparkSession), "tile"
        )
        return partitioned.sortWithinPartitions("tile", "label").mapInArrow(
            link_partition, "node long, other long"
        )

    sizes = members.groupBy("group").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight")
    )
    n_blocks = F.least(F.ceil(F.col("weight") / block_weight), F.col("n") - 1).alias(
        "n_blocks"
    )
    groups = materialize(sizes.filter("n > 1").select("group", n_blocks))
    candidates = materialize(lookup_join(members, groups, "group"))
    blocks = F.explode(
        F.array_distinct(
            F.array(*(_hash_block(F.col("n_blocks"), seed) for seed in (0, 1)))
        )
    )
    tiles = candidates.withColumn("block", blocks).selectExpr(
        "xxhash64(group, block) AS tile", "node", "node AS label"
    )
    labels = label_linked_nodes(materialize(find_edges(tiles).distinct()))

    if groups.filter("n_blocks > 1").isEmpty():
        return labels
    multi_block = _apply_labels(candidates.filter("n_blocks > 1"), labels)
    unresolved = materialize(
        _find_unresolved_groups(multi_block, OUTSIDER_FACTOR * block_weight)
    )
    if (
        with_bounds
        and not (
            to_prune := unresolved.filter(F.col("n_outer") > SMALL_GROUP_BLOCKS)
        ).isEmpty()
    ):
        hubs, others = _split_hubs(
            materialize(
                with_bounds(materialize(lookup_join(multi_block, to_prune, "group")))
            )
        )
        labels = label_linked_nodes(
            materialize(
                find_edges(_build_hub_tiles(hubs, others)).union(labels).distinct()
            )
        )
        resolved = hubs.select("group", "node").union(_find_unmatchable_members(others))
        multi_block = _apply_labels(
            multi_block.drop("label").join(resolved, ["group", "node"], "anti"), labels
        )
        unresolved = materialize(
            _find_unresolved_groups(multi_block, OUTSIDER_FACTOR * block_weight)
        )
    if unresolved.isEmpty():
        return labels
    outsider_edges = find_edges(
        _outsider_tiles(lookup_join(multi_block, unresolved, "group"))
    )
    return label_linked_nodes(materialize(outsider_edges.union(labels).distinct()))


def _hash_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(seed)), n_blocks)


def _apply_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        members.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )


def _split_hubs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split members into hubs and non-hubs.

    A group's hubs are the members of its heaviest component with the lowest ``oddness``. If that component is too
    small, the remaining hubs come from the rest of the group.
    """
    hubs = materialize(
        top_k(
            members,
            ["group"],
            [F.col("label") != F.col("core"), "oddness", "node"],
            HUBS_PER_GROUP,
        )
    )
    return hubs, lookup_join(
        members, hubs.select("group", "node"), ["group", "node"], "anti"
    )


def _build_hub_tiles(hubs: DataFrame, others: DataFrame) -> DataFrame:
    """Build one tile per block of non-hub members, replicating the group's hubs into each tile."""
    n_blocks = F.col("n_core") + F.col("n_outer")
    columns = ("xxhash64(group, block) AS tile", "node", "label")
    replicated = hubs.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return replicated.selectExpr(*columns).union(
        others.withColumn("block", _hash_block(n_blocks, 2)).selectExpr(*columns)
    )


def _find_unmatchable_members(members: DataFrame) -> DataFrame:
    """Return ``group, node`` for the members whose ``tolerance`` is below the minimum ``oddness`` of their group."""
    group_minimums = materialize(
        members.groupBy("group").agg(F.min("oddness").alias("least"))
    )
    return (
        lookup_join(members, group_minimums, "group")
        .filter("tolerance < least")
        .select("group", "node")
    )


def _find_unresolved_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the groups that have more than one component.

    ``core`` is the label of the heaviest component. ``n_core`` and ``n_outer`` are the number of blocks needed for
    that component and for the outsiders.
    """
    components = members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    groups = components.groupBy("group").agg(
        F.max_by("label", "weight").alias("core"),
        F.ceil(F.max("weight") / block_weight).alias("n_core"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_outer"),
    )
    return groups.filter("n_outer > 0")


def _outsider_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each pair of an outsider block and another block. Outsider blocks are numbered first."""
    in_core = F.col("label") == F.col("core")
    n_core = F.col("n_core")
    n_outer = F.col("n_outer")
    block = F.when(in_core, n_outer + _hash_block(n_core, 0)).otherwise(
        _hash_block(n_outer, 0)
    )
    partners = F.explode(
        F.sequence(F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1)
    )
    paired = (
        members.withColumn("block", block)
        .withColumn("partner", partners)
        .filter("block != partner")
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.select(tile.alias("tile"), "node", "label")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = len(batch) * SLICE_BYTES // (batch.nbytes + 1) + 1
        yield from (batch[start : start + step] for start in range(0, len(batch), step))


def _find_spanning_edges(
    batch: pa.RecordBatch, is_linked: PairPredicate
) -> pa.RecordBatch:
    """Return edges that span the connected components of each tile.

    Rows are compared at increasing distances (1, 2, ...) until their tile is fully connected or has no pairs left.
    """
    tiles = to_values(batch["tile"])
    input_labels = to_values(batch["label"])
    tile_offsets = run_offsets(tiles)
    label_offsets = run_offsets(tiles, input_labels)
    row_tiles = lengths_to_parent_indices(np.diff(tile_offsets))
    labels = np.repeat(label_offsets[:-1], np.diff(label_offsets))
    rows, distance = np.arange(len(batch)), 1
    while len(rows := rows[rows + distance < tile_offsets[row_tiles[rows] + 1]]):
        candidates = rows[labels[rows] != labels[rows + distance]]
        if len(matches := candidates[is_linked(candidates, candidates + distance)]):
            labels = union_components(labels, matches, matches + distance)
            is_connected = (
                np.maximum.reduceat(labels, tile_offsets[:-1]) == tile_offsets[:-1]
            )
            rows = rows[~is_connected[row_tiles[rows]]]
        distance += 1
    relabelled = label_offsets[:-1][
        input_labels[label_offsets[:-1]] != input_labels[labels[label_offsets[:-1]]]
    ]
    return pa.record_batch(
        {"node": input_labels[relabelled], "other": input_labels[labels[relabelled]]}
    )
