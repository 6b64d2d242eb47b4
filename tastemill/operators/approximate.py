"""Approximate top-k search: score each query only against a candidate shortlist or the nearest cells of an IVF index.

The search breadth is calibrated by running an exact search on a sample of queries, then widening the
approximate search just enough to reach the target recall on that sample. Returned scores are always exact.
"""

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import from_matrix, to_matrix
from tastemill.functions.scores import ROUNDING_MARGIN, ranking_order
from tastemill.model import FactorModel
from tastemill.operators.blocks import compare_broadcast_queries, compare_within_cells
from tastemill.operators.matching import (
    SCORES_PER_CHUNK,
    top_k_cells,
    make_top_k_kernel,
    normalize_vectors,
    match_positions,
    merge_matches,
    top_matches,
)
from tastemill.operators.ordered import top_k
from tastemill.operators.segments import fit_k_means
from tastemill.operators.skew import ensure_parallelism
from tastemill.sources.scratch import broadcast, materialize

log = logging.getLogger(__name__)

CALIBRATION_QUERIES = 1000
INITIAL_SHORTLIST_USERS = 4000
# Caps the size of the centroid matrix, which is broadcast to every executor. Past the cap, cells grow larger instead.
MAX_CENTROID_VALUES = 1_000_000
TRAINING_VECTORS_PER_CELL = 50
TRAINING_ITERATIONS = 4
CELLS_PER_TASK = 200


class CoarseQuantizer:
    """Assigns vectors to at most ``max_cells`` k-means centroids, fitted on a normalized sample of the vectors."""

    def __init__(
        self, vectors: DataFrame, n_vectors: int, width: int, max_cells: int, seed: int
    ):
        spark = vectors.sparkSession
        max_cells = min(max_cells, MAX_CENTROID_VALUES // width)
        sample = normalize_vectors(
            vectors.filter(
                _hash_sample_predicate(
                    max_cells * TRAINING_VECTORS_PER_CELL, n_vectors, seed
                )
            ),
            width,
        )
        centroids = np.ones((1, width))
        if max_cells > 1 and not sample.isEmpty():
            # Initial centroids are sampled by row position, so partitioning and row order must be deterministic.
            sorted_sample = (
                materialize(sample)
                .repartition(max_cells // CELLS_PER_TASK + 1, "id")
                .sortWithinPartitions("id")
            )
            kmeans_model = fit_k_means(
                sorted_sample, max_cells, TRAINING_ITERATIONS, seed, start="random"
            )
            centroids = np.array(kmeans_model.clusterCenters())
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
        )
        self.count = len(centroids)
        self.table = spark.createDataFrame(
            pa.table({"id": np.arange(self.count), "features": from_matrix(centroids)})
        )
        self._centres = broadcast(spark, centroids)

    def nearest(self, vectors: DataFrame, n_cells: int) -> DataFrame:
        """Add a ``cells`` column with each row's ``n_cells`` nearest cells, nearest first."""
        centroids, n_cells = self._centres, min(n_cells, self.count)

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_chunks = min(
                    len(batch),
                    len(batch) * len(centroids.value) // SCORES_PER_CHUNK + 1,
                )
                chunks = np.array_split(to_matrix(batch["features"]), n_chunks)
                cells = np.concatenate(
                    [
                        top_k_cells(chunk @ centroids.value.T, n_cells)[1]
                        for chunk in chunks
                    ]
                )
                yield batch.append_column(
                    "cells", from_matrix(cells.reshape(-1, n_cells))
                )

        schema = vectors.withColumn("cells", F.lit(None).cast("array<bigint>")).schema
        return vectors.mapInArrow(assign_cells, schema)

    def home(self, vectors: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each row's nearest cell."""
        return (
            self.nearest(vectors, 1).withColumn("cell", F.get("cells", 0)).drop("cells")
        )


def approximate_recommendations(
    model: FactorModel, k: int = 10, recall: float = 0.99, seed: int = 42
) -> DataFrame:
    """Return each user's top ``k`` items at about the target ``recall``, as ``user_id, rank, item_id, score``.

    Most items in a large catalog are in no user's top k, so users are scored only against a shortlist: the exact
    top k of a sample of users. The miss rate is a leave-one-out estimate, the share of sampled recommendations
    whose item appears for only one user. The sample grows until that rate is at most ``1 - recall``.
    """
    users = model.users.select("id", "features")
    items = model.items.select("id", "features")
    n_users = users.count()
    sample_size = INITIAL_SHORTLIST_USERS
    while True:
        exact_matches = top_matches(
            users.filter(_hash_sample_predicate(sample_size, n_users, seed)),
            items,
            model.rank,
            k,
        )
        shortlist = materialize(
            exact_matches.groupBy(F.col("match_id").alias("id"))
            .count()
            .join(items, "id")
        )
        shortlist_size, miss_rate = shortlist.agg(
            F.count("*"), F.count_if(F.col("count") == 1) / F.sum("count")
        ).first()
        if sample_size >= n_users or (miss_rate or 0) <= 1 - recall:
            break
        sample_size *= 4
    log.info("scoring %d items per user", shortlist_size)
    return top_matches(users, shortlist.drop("count"), model.rank, k).toDF(
        "user_id", "rank", "item_id", "score"
    )


def approximate_neighbors(
    vectors: DataFrame, width: int, k: int = 10, recall: float = 0.97, seed: int = 42
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbors by cosine similarity at about the target ``recall``.

    The output columns are ``id, rank, neighbor_id, score``. The number of cells grows with the square root of the
    number of vectors. Each vector probes its own cell first. Its k-th best score there is the minimum score for
    the next nearest cells, so probing those returns few rows.
    """
    unit_vectors = materialize(normalize_vectors(ensure_parallelism(vectors), width))
    n_vectors = unit_vectors.count()
    quantizer = CoarseQuantizer(
        unit_vectors, n_vectors, width, math.isqrt(n_vectors) // 2, seed
    )
    targets = materialize(quantizer.home(_drop_excess_duplicates(unit_vectors, k + 1)))
    queries = unit_vectors.withColumn("excluded", F.array("id"))

    sample = queries.filter(
        _hash_sample_predicate(CALIBRATION_QUERIES, n_vectors, seed + 1)
    )
    target_cells = targets.select(F.col("id").alias("match_id"), "cell")
    exact_matches = _find_exact_matches(sample, targets, width, k).join(
        target_cells, "match_id"
    )
    expected_cells = exact_matches.select(
        "id", "rank", F.col("cell").alias("match_id")
    ).join(sample, "id")
    n_probes = _calibrate_depth(recall, expected_cells, quantizer.table, width)
    log.info("searching %d of %d cells per vector", n_probes, quantizer.count)

    probes = materialize(quantizer.nearest(queries, n_probes))
    kernel = make_top_k_kernel(width, k)
    first_probes = probes.withColumn("cell", F.get("cells", 0)).drop("cells")
    own_cell_matches = materialize(
        compare_within_cells(first_probes, targets, kernel).rows
    )
    min_scores = (
        own_cell_matches.filter(F.col("rank") == k)
        .groupBy("id")
        .agg((F.max("score") - ROUNDING_MARGIN).alias("floor"))
    )
    remaining_probes = probes.join(min_scores, "id", "left").withColumn(
        "cell", F.explode(F.slice("cells", 2, n_probes))
    )
    other_cell_matches = compare_within_cells(
        remaining_probes.drop("cells"), targets, kernel
    ).rows
    neighbors = materialize(
        top_k(
            own_cell_matches.unionByName(other_cell_matches),
            ["id"],
            ranking_order("match_id"),
            k,
        )
    )

    # Fall back to exact search for the rare vectors whose probed cells contain fewer than k neighbors.
    incomplete_queries = materialize(
        queries.join(neighbors.filter(F.col("rank") == k), "id", "anti")
    )
    if not incomplete_queries.isEmpty():
        neighbors = neighbors.join(incomplete_queries, "id", "anti").unionByName(
            _find_exact_matches(incomplete_queries, targets, width, k)
        )
    return neighbors.withColumnRenamed("match_id", "neighbor_id")


def _hash_sample_predicate(sample_size: int, total: int, seed: int) -> Column:
    """Return a predicate that samples about ``sample_size`` of ``total`` ids, independently of partitioning."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, total))) < sample_size


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each vector. Ties are broken by lowest id, so the rest can never be in a top k."""
    digests = {f"digest_{i}": F.xxhash64(F.lit(i), "features") for i in range(2)}
    return top_k(
        vectors.withColumns(digests), list(digests), ["id"], max_copies
    ).select("id", "features")


def _find_exact_matches(
    queries: DataFrame, targets: DataFrame, width: int, k: int
) -> DataFrame:
    return merge_matches(
        compare_broadcast_queries(
            queries, targets.select("id", "features"), make_top_k_kernel(width, k)
        ),
        k,
    )


def _calibrate_depth(
    recall: float, expected_matches: DataFrame, candidates: DataFrame, width: int
) -> int:
    """Return how many top ``candidates``, ranked by each row's ``features``, cover ``recall`` of the expected matches."""
    queries = materialize(
        expected_matches.select(
            F.xxhash64("id", "rank").alias("id"), "features", "match_id"
        )
    )
    depth = (
        match_positions(queries, candidates, width)
        .agg(F.percentile("position", recall))
        .first()[0]
    )
    return math.ceil(depth or 1)
