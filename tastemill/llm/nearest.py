"""Approximate nearest neighbour search by inner product, using a forest index and exact reranking.

Every row is indexed in every tree. The number of leaves to probe is calibrated by running a brute-force search on
a sample of the queries and choosing the depth at which that sample reaches the target recall.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import (
    from_matrix,
    list_lengths,
    flatten_lists,
    to_values,
)
from tastemill.limits import get_parallelism
from tastemill.llm.batches import (
    to_list_array,
    lengths_to_local_indices,
    run_offsets,
    rebatch_by_group,
)
from tastemill.llm.forest import Forest
from tastemill.sources.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOR_LISTS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
SAMPLE_POINTS_PER_LEAF = 8
MAX_SCORES_PER_BATCH = 1 << 21
MAX_PENDING_HITS = 1 << 20

# Parallel arrays of query ids, vector ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Index parameters and limits on the data held by the driver or a single task.

    Attributes:
        trees: Number of trees in the forest.
        recall: Target recall on the calibration queries.
        sample_values: Maximum number of scalar values in the vector sample used to fit the hyperplanes.
        measured_queries: Maximum number of calibration queries to evaluate by brute force.
        block_rows: Approximate maximum number of vectors, and of queries, that a task compares per tile of a leaf.
    """

    trees: int = 8
    recall: float = 0.96
    sample_values: int = 2_000_000
    measured_queries: int = 256
    block_rows: int = 2048


@dataclass(frozen=True)
class _ForestIndex:
    """A fitted forest, the indexed rows as ``id, vector, leaves``, and the row count of each leaf."""

    forest: Forest
    rows: DataFrame
    leaf_sizes: np.ndarray


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

    Scores are exact double-precision inner products, with ties broken by the smaller id. A query never matches its
    own id. A row is skipped if its id is null or its vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows that share an id are treated as one query or neighbour, using
    their best score. Other columns are ignored, and the output is empty if either input is empty.
    """
    items_df, queries_df = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    queries_df = materialize(queries_df)
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    n_items, item_dim, max_norm = items_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    query_dim = queries_df.agg(F.max(F.size("vector"))).first()[0]
    if not n_items or not query_dim:
        return _explode_with_rank(
            vectors.sparkSession.createDataFrame([], NEIGHBOR_LISTS_SCHEMA)
        )
    index = _build_index(
        items_df, n_items, max(item_dim, query_dim), max_norm, settings
    )
    probes_df = materialize(
        _with_probe_leaves(
            queries_df,
            index,
            _calibrate_search_depth(index, queries_df, k, settings),
            k,
        )
    )
    return _explode_with_rank(
        _merged(_rerank(index, probes_df, k, settings.block_rows), k)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < list_lengths(vectors)[:, None]] = flatten_lists(vectors)
    return matrix


def _sample_by_hash(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest hashes. Prefiltering keeps each task's output small."""
    unit_hash = F.pmod(F.xxhash64("id", "vector"), 1 << 52) / (1 << 52)
    return (
        df.filter(unit_hash < (2 * max_rows + 32) / n_rows)
        .orderBy(unit_hash)
        .limit(max_rows)
        .toArrow()
    )


def _build_index(
    items_df: DataFrame,
    n_items: int,
    dim: int,
    max_norm: float,
    settings: SearchSettings,
) -> _ForestIndex:
    """Build an index with about ``sqrt(n_items)`` rows per leaf, unless the sample size limits the tree depth."""
    sample = _to_padded_matrix(
        _sample_by_hash(items_df, n_items, max(1, settings.sample_values // dim))[
            "vector"
        ],
        dim,
    )
    depth = int(
        math.log2(max(1, min(math.sqrt(n_items), len(sample) / SAMPLE_POINTS_PER_LEAF)))
    )
    forest = Forest.fit(sample, max_norm, settings.trees, depth)

    @F.arrow_udf("array<int>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return from_matrix(forest.leaves_of(_to_padded_matrix(vectors, dim)))

    indexed_df = materialize(items_df.withColumn("leaves", assign_leaves("vector")))
    return _ForestIndex(forest, indexed_df, _count_by_leaf(indexed_df, forest))


def _count_by_leaf(df: DataFrame, forest: Forest) -> np.ndarray:
    counts = (
        df.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    return np.bincount(
        to_values(counts["leaf"]), to_values(counts["count"]), forest.n_leaves
    ).astype(np.int64)


def _calibrate_search_depth(
    index: _ForestIndex, queries_df: DataFrame, k: int, settings: SearchSettings
) -> int:
    """Return the number of leaves to probe for a sample of the queries to reach the target recall."""
    forest = index.forest
    sample = _sample_by_hash(queries_df, queries_df.count(), settings.measured_queries)
    ids = to_values(sample["id"])
    queries = _to_padded_matrix(sample["vector"], forest.width)

    def brute_force_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (to_values(batch["id"]), _to_padded_matrix(batch["vector"], forest.width))
            for batch in batches
        )
        return _reduce_to_top_k_lists(
            (hits for block in blocks for hits in _top_k_hits(ids, queries, *block, k)),
            k,
        )

    ground_truth = _merged(
        index.rows.select("id", "vector").mapInArrow(
            brute_force_knn, NEIGHBOR_LISTS_SCHEMA
        ),
        k,
    )
    true_neighbors = F.broadcast(
        ground_truth.select("query_id", F.explode("vec_ids").alias("id"))
    )
    neighbor_leaves = (
        index.rows.join(true_neighbors, "id")
        .groupBy("query_id", "id")
        .agg(F.min("leaves").alias("leaves"))
        .toArrow()
    )
    query_ids = to_values(neighbor_leaves["query_id"])
    leaves = flatten_lists(neighbor_leaves["leaves"]).reshape(-1, settings.trees)
    depths = [
        _compute_hit_depths(leaves[query_ids == id_], forest, query)
        for id_, query in zip(ids, queries, strict=True)
    ]
    if not len(depths := np.concatenate([[], *depths])):
        return forest.n_leaves
    depth = int(np.quantile(depths, settings.recall, method="inverted_cdf"))
    recall = np.mean(depths <= depth)
    log.info(
        "visiting %d of %d leaves; recall %.3f on %d queries",
        depth,
        forest.n_leaves,
        recall,
        len(ids),
    )
    return depth


def _compute_hit_depths(
    neighbor_leaves: np.ndarray, forest: Forest, query: np.ndarray
) -> np.ndarray:
    """Return the number of probes needed to reach a leaf containing each neighbour."""
    remaining, depths = [set(leaves) for leaves in neighbor_leaves.tolist()], []
    target_leaves = set().union(*remaining)
    for depth, leaf in enumerate(forest.search(query), 1):
        if leaf in target_leaves:
            depths += [depth for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
        if not remaining:
            break
    return np.array(depths)


def _with_probe_leaves(
    queries_df: DataFrame, index: _ForestIndex, depth: int, k: int
) -> DataFrame:
    """Add the leaves to probe per query, going past ``depth`` until a single tree yields more than ``k`` candidates."""
    forest, sizes = index.forest, index.leaf_sizes

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, candidates_per_tree = [], Counter()
        for leaf in forest.search(query):
            leaves.append(leaf)
            candidates_per_tree[leaf // forest.leaves_per_tree] += sizes[leaf]
            if len(leaves) >= depth and max(candidates_per_tree.values()) > k:
                break
        return leaves

    @F.arrow_udf("array<int>")
    def select_leaves_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            map(select_leaves, _to_padded_matrix(vectors, forest.width)),
            pa.list_(pa.int32()),
        )

    return queries_df.repartition(get_parallelism(queries_df.sparkSession)).withColumn(
        "leaves", select_leaves_udf("vector")
    )


def _rerank(
    index: _ForestIndex, probes_df: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Score each leaf's rows against the queries that probe it. Skewed leaves are tiled by both row and query."""
    dim = index.forest.width
    spark = probes_df.sparkSession
    sizes = {
        "rows": index.leaf_sizes,
        "queries": _count_by_leaf(probes_df, index.forest),
    }
    n_blocks = {
        side: np.ceil(size / block_rows).astype(int) for side, size in sizes.items()
    }
    block_counts = pa.table({"leaf": np.arange(index.forest.n_leaves)} | n_blocks)
    block_counts = F.broadcast(
        spark.createDataFrame(block_counts).filter("rows > 0 AND queries > 0")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        exploded_df = df.select("id", "vector", F.explode("leaves").alias("leaf")).join(
            block_counts, "leaf"
        )
        salted_df = exploded_df.withColumn(
            side, F.pmod(F.xxhash64("id", "vector"), F.col(side))
        )
        replicated_df = salted_df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        tile = F.xxhash64("leaf", "rows", "queries").alias("tile")
        return replicated_df.select(
            tile, F.lit(side == "queries").alias("asks"), "id", "vector"
        )

    def score_batch(batch: pa.RecordBatch) -> Iterator[Hits]:
        is_query = to_values(batch["asks"])
        ids = to_values(batch["id"])
        matrix = _to_padded_matrix(batch["vector"], dim)
        for start, end in pairwise(run_offsets(to_values(batch["tile"]))):
            split = end - np.count_nonzero(is_query[start:end])
            yield from _top_k_hits(
                ids[split:end],
                matrix[split:end],
                ids[start:split],
                matrix[start:split],
                k,
            )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_top_k_lists(
            (
                hits
                for batch in rebatch_by_group(batches, "tile")
                for hits in score_batch(batch)
            ),
            k,
        )

    tiles_df = assign_tiles(index.rows, "rows", "queries").union(
        assign_tiles(probes_df, "queries", "rows")
    )
    partitioned_df = tiles_df.repartition(
        get_parallelism(spark), "tile"
    ).sortWithinPartitions("tile", "asks")
    return partitioned_df.mapInArrow(score_partition, NEIGHBOR_LISTS_SCHEMA)


def _top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[Hits]:
    """Yield hits that include at least the top ``k`` ids for each query.

    Candidates are selected by matrix multiplication. Its rounding error depends on row position, so candidates are
    rescored by summing in dimension order, which gives identical vectors identical scores.
    """
    if not len(ids):
        return
    kth = len(ids) - min(len(ids), k + len(ids) - len(np.unique(ids)))
    tolerance = (
        4
        * np.finfo(float).eps
        * vectors.shape[1]
        * np.linalg.norm(vectors, axis=1).max()
    )
    block_size = MAX_SCORES_PER_BATCH // len(ids) + 1
    for start in range(0, len(queries), block_size):
        block_ids = query_ids[start : start + block_size]
        block = queries[start : start + block_size]
        approx_scores = np.where(block_ids[:, None] == ids, -np.inf, block @ vectors.T)
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.linalg.norm(block, axis=1)
        query_idx, vector_idx = np.nonzero(approx_scores > threshold[:, None])
        scores = np.zeros(len(vector_idx))
        for query_coords, vector_coords in zip(block.T, vectors.T, strict=True):
            scores += query_coords[query_idx] * vector_coords[vector_idx]
        yield block_ids[query_idx], ids[vector_idx], scores


def _reduce_to_top_k_lists(
    all_hits: Iterable[Hits], k: int
) -> Iterator[pa.RecordBatch]:
    """Reduce hits to partial top-``k`` lists, flushing periodically to bound memory use."""
    pending, n_pending = [], 0
    for hits in all_hits:
        pending.append(hits)
        n_pending += len(hits[0])
        if n_pending > MAX_PENDING_HITS:
            yield _build_top_k_batch(
                *map(np.concatenate, zip(*pending, strict=True)), k
            )
            pending, n_pending = [], 0
    if pending:
        yield _build_top_k_batch(*map(np.concatenate, zip(*pending, strict=True)), k)


def _build_top_k_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    pairs = pa.table({"query": query_ids, "id": ids, "score": scores}).group_by(
        ["query", "id"], use_threads=False
    )
    sort_keys = [
        ("query", "ascending"),
        ("score_max", "descending"),
        ("id", "ascending"),
    ]
    ranked = pairs.aggregate([("score", "max")]).sort_by(sort_keys)
    top_hits = ranked.filter(
        lengths_to_local_indices(np.diff(run_offsets(to_values(ranked["query"])))) < k
    )
    query_ids, ids, scores = (
        to_values(top_hits[name]) for name in ("query", "id", "score_max")
    )
    offsets = run_offsets(query_ids)
    list_columns = {
        "vec_ids": to_list_array(offsets, ids),
        "scores": to_list_array(offsets, scores),
    }
    return pa.record_batch({"query_id": query_ids[offsets[:-1]]} | list_columns)


def _merged(neighbor_lists: DataFrame, k: int) -> DataFrame:
    """Merge partial neighbour lists into one top-``k`` list per query."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "query_id"):
            query_ids = np.repeat(
                to_values(batch["query_id"]), list_lengths(batch["vec_ids"])
            )
            yield _build_top_k_batch(
                query_ids,
                flatten_lists(batch["vec_ids"]),
                flatten_lists(batch["scores"]),
                k,
            )

    return (
        neighbor_lists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, NEIGHBOR_LISTS_SCHEMA)
    )


def _explode_with_rank(neighbor_lists: DataFrame) -> DataFrame:
    hits = neighbor_lists.select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    )
    return hits.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )
