"""Exact maximum inner product search between two tables of ``id, features``.

Matches are ordered by rounded score, with ties broken by lowest id. Queries may have two optional columns:
``excluded``, a list of target ids to skip, and ``floor``, the minimum unrounded score to consider.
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
    list_parent_indices,
    flatten_lists,
    to_matrix,
    to_values,
)
from tastemill.functions.scores import ROUNDING_MARGIN, ranking_order, round_score_array
from tastemill.functions.vectors import divide_vector, dot, l2_norm
from tastemill.operators.blocks import (
    ComparisonResult,
    BlockKernel,
    block_size,
    compare_all,
    compare_within_cells,
    with_excluded_ids,
)
from tastemill.operators.ordered import top_k, with_row_index
from tastemill.operators.skew import lookup_join
from tastemill.operators.whitening import Whitening, fit_whitening, identity_whitening
from tastemill.sources.scratch import materialize

# Small enough for a chunk of scores to stay in the CPU cache during top-k selection.
SCORES_PER_CHUNK = 1 << 18
MIN_CHUNK_QUERIES = 16
STRIPES_PER_MATCH = 16
# Blocks with at least this many targets per requested match are screened before exact scoring.
MIN_SCREENING_TARGETS_PER_MATCH = 256
SCREENING_CHUNK_QUERIES = 128
# If more than this fraction of pairs passes screening (e.g. with many ties), scoring them all is faster.
MAX_SCREENED_SHARE = 1 / 8
MIN_SCORE = np.finfo(np.float64).min


def make_top_k_kernel(width: int, k: int | None) -> BlockKernel:
    """Build a kernel that keeps each query's top ``k`` targets per block, or all that reach its floor if ``k`` is None."""
    return BlockKernel(
        partial(_top_k_in_block, k=k),
        "id bigint, rank int, match_id bigint, score double",
        width,
    )


def merge_matches(comparison: ComparisonResult, k: int) -> DataFrame:
    """Merge per-block results into each query's overall top ``k``, as ``id, rank, match_id, score``."""
    matches = comparison.rows
    return (
        matches
        if comparison.whole
        else top_k(matches, ["id"], ranking_order("match_id"), k)
    )


def top_matches(
    queries: DataFrame,
    targets: DataFrame,
    width: int,
    k: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``k`` targets, skipping the ``id, match_id`` pairs in ``excluded``.

    Targets that span several blocks are sorted by descending distance from the centre. That distance bounds the dot
    product, so a query is routed only to the blocks that could improve on its matches from the first block.
    """
    kernel = make_top_k_kernel(width, k)
    n_targets = targets.count()
    if n_targets <= (targets_per_block := block_size(targets, kernel)):
        return merge_matches(
            compare_all(queries, targets, kernel, excluded, n_targets), k
        )

    whitening = fit_whitening(targets, width, targets_per_block / n_targets)
    with_distance = materialize(targets.withColumn("length", whitening.distance()))
    indexed = with_row_index(with_distance, [], [F.desc("length"), "id"], "cell")
    queries = materialize(queries)
    targets = materialize(
        indexed.withColumn("cell", F.expr(f"int(cell div {targets_per_block})"))
    )
    first_block = targets.filter("cell = 0").select("id", "features")
    initial_matches = materialize(
        merge_matches(
            compare_all(queries, first_block, kernel, excluded, targets_per_block), k
        )
    )
    floors = initial_matches.filter(F.col("rank") == k).select(
        "id", (F.col("score") - ROUNDING_MARGIN).alias("floor")
    )
    with_floors = queries.join(floors, "id", "left")
    routed_queries = materialize(
        route_queries_to_cells(
            with_floors, targets.filter("cell > 0"), width, whitening
        )
    )
    candidate_targets = targets.filter(
        F.col("cell").between(1, routed_queries.agg(F.max("cell")).first()[0] or 0)
    )
    if excluded is not None:
        target_cells = candidate_targets.select(F.col("id").alias("match_id"), "cell")
        routed_queries = materialize(
            with_excluded_ids(
                routed_queries, lookup_join(excluded, target_cells, "match_id"), "cell"
            )
        )
    remaining_matches = compare_within_cells(
        routed_queries, candidate_targets.drop("length"), kernel
    ).rows
    return top_k(
        initial_matches.unionByName(remaining_matches),
        ["id"],
        ranking_order("match_id"),
        k,
    )


def route_queries_to_cells(
    queries: DataFrame,
    targets: DataFrame,
    width: int,
    whitening: Whitening | None = None,
) -> DataFrame:
    """Replicate each query to every ``cell`` whose targets could score at least its ``floor``.

    Cells are numbered from 1 by descending ``length``, which is the distance under ``whitening`` if one is given.
    Collects one bound per cell to the driver.
    """
    whitening = whitening or identity_whitening(width)
    bounds = sorted(
        (length for _, length in targets.groupBy("cell").max("length").collect()),
        reverse=True,
    )
    with_bound_terms = queries.withColumns(
        {"reach": whitening.reach(), "gap": F.col("floor") - whitening.base()}
    )
    candidate_bounds = F.filter(
        F.lit(bounds),
        lambda bound: F.isnull("gap") | (bound * F.col("reach") >= F.col("gap")),
    )
    routed_queries = with_bound_terms.select(
        *queries.columns, F.posexplode(candidate_bounds).alias("cell", "bound")
    )
    return routed_queries.withColumn("cell", F.col("cell") + 1).drop("bound")


def match_positions(
    queries: DataFrame,
    targets: DataFrame,
    width: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Rank each query's ``match_id`` among all its targets by counting higher-ranked ones, which avoids a sort.

    Returns ``id, match_id, position`` (1-based) and ``n_targets``, the number of targets that were not excluded.
    """
    match_vectors = targets.select(
        F.col("id").alias("match_id"), F.col("features").alias("match_features")
    )
    match_score = dot("features", "match_features", width).alias("to_beat")
    scored = lookup_join(queries, match_vectors, "match_id").select(
        "id", "features", "match_id", match_score
    )
    kernel = BlockKernel(
        _count_higher_ranked,
        "id bigint, match_id bigint, n_ahead bigint, n_targets bigint",
        width,
    )
    counts = compare_all(scored, targets, kernel, excluded).rows.groupBy(
        "id", "match_id"
    )
    return counts.agg(
        (F.sum("n_ahead") + 1).alias("position"), F.sum("n_targets").alias("n_targets")
    )


def normalize_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """L2-normalize vectors so that dot products are cosine similarities. Zero vectors are dropped."""
    with_norm = vectors.withColumn("_norm", l2_norm("features", width)).filter(
        "_norm > 0"
    )
    return with_norm.select(
        "id", divide_vector("features", "_norm", width).alias("features")
    )


def top_k_cells(
    scores: np.ndarray, k: int | None, floor: np.ndarray | float = MIN_SCORE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column, rounded score and rank of each row's top ``k`` cells, breaking ties by lowest column."""
    n_rows, n_columns = scores.shape
    lower_bound = np.broadcast_to(floor, n_rows)
    if k is not None and n_columns > k:
        # The k-th largest maximum of a few column stripes is a cheap lower bound for the k-th highest score.
        n_stripes = min(n_columns, STRIPES_PER_MATCH * k)
        stripe_maxima = (
            scores[:, : n_columns - n_columns % n_stripes]
            .reshape(n_rows, -1, n_stripes)
            .max(axis=1)
        )
        lower_bound = np.maximum(
            lower_bound,
            np.partition(stripe_maxima, -k, axis=1)[:, -k] - ROUNDING_MARGIN,
        )
    rows, columns = np.divmod(np.flatnonzero(scores >= lower_bound[:, None]), n_columns)
    return _rank_cells(
        rows, columns, scores[rows, columns], n_columns if k is None else k
    )


def _rank_cells(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Compute ``top_k_cells`` over the given cells, which must be sorted by row and column."""
    rounded_scores = round_score_array(scores)
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    in_top_k = ranks <= k
    order = np.lexsort((-rounded_scores, rows))[in_top_k]
    return (
        rows[order],
        columns[order],
        rounded_scores[order],
        ranks[in_top_k].astype(np.int32),
    )


def _excluded_indices(
    queries: pa.Table, targets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and target index of each excluded pair, sorted by query index."""
    if "excluded" not in queries.column_names:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    target_indices, is_present = lookup_positions(
        to_values(targets["id"]), flatten_lists(queries["excluded"])
    )
    return (
        list_parent_indices(queries["excluded"])[is_present],
        target_indices[is_present],
    )


def _score_chunks(
    queries: pa.Table, targets: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the scores of each query chunk against id-sorted targets; excluded pairs score ``-inf``."""
    query_matrix = to_matrix(queries["features"])
    target_matrix_t = np.ascontiguousarray(to_matrix(targets["features"]).T)
    excluded_rows, excluded_columns = _excluded_indices(queries, targets)
    chunk_size = max(MIN_CHUNK_QUERIES, SCORES_PER_CHUNK // targets.num_rows)
    for start in range(0, queries.num_rows, chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = query_matrix[chunk] @ target_matrix_t
        excluded_slice = slice(
            *np.searchsorted(excluded_rows, [chunk.start, chunk.stop])
        )
        scores[
            excluded_rows[excluded_slice] - start, excluded_columns[excluded_slice]
        ] = -np.inf
        yield chunk, scores


def _top_k_in_block(queries: pa.Table, targets: pa.Table, k: int | None) -> pa.Table:
    query_ids = to_values(queries["id"])
    target_ids = to_values(targets["id"])
    floors = np.full(queries.num_rows, MIN_SCORE)
    if "floor" in queries.column_names:
        floors = np.fmax(floors, to_values(queries["floor"]))
    matches = []
    needs_full_scan = np.ones(queries.num_rows, dtype=bool)
    if k and targets.num_rows >= MIN_SCREENING_TARGETS_PER_MATCH * k:
        for chunk, (rows, columns, rounded_scores, ranks) in _iter_screened_chunks(
            queries, targets, k, floors
        ):
            matches.append(
                (query_ids[chunk][rows], ranks, target_ids[columns], rounded_scores)
            )
            needs_full_scan[chunk] = False
    if needs_full_scan.any():
        query_ids = query_ids[needs_full_scan]
        floors = floors[needs_full_scan]
        for chunk, scores in _score_chunks(queries.filter(needs_full_scan), targets):
            rows, columns, rounded_scores, ranks = top_k_cells(scores, k, floors[chunk])
            matches.append(
                (query_ids[chunk][rows], ranks, target_ids[columns], rounded_scores)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        names=["id", "rank", "match_id", "score"],
    )


def _iter_screened_chunks(
    queries: pa.Table, targets: pa.Table, k: int, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield each chunk's query indices and their ``top_k_cells``, omitting queries for which screening fails.

    Targets are assigned round-robin to stripes, whose maximum scores are computed in single precision. Only stripes
    that could contain a match, allowing for all rounding errors, are then rescored in double precision.
    """
    query_matrix = to_matrix(queries["features"])
    target_matrix = to_matrix(targets["features"])
    n_targets, width = target_matrix.shape
    max_target_norm = np.linalg.norm(target_matrix, axis=1).max()
    query_norms = np.linalg.norm(query_matrix, axis=1)
    if not (0 < max_target_norm < np.inf and np.isfinite(query_norms).all()):
        return
    query_norms[query_norms == 0] = 1.0
    n_stripes = math.isqrt(2 * k * n_targets)
    error_bound = (width + 4) * float(np.finfo(np.float32).eps)
    layers = np.pad(target_matrix, ((0, -n_targets % n_stripes), (0, 0))).reshape(
        -1, n_stripes, width
    )
    # Pad short stripes with their own first target so that their maxima are unchanged.
    padding = slice(n_targets - (len(layers) - 1) * n_stripes, None)
    layers[-1, padding] = layers[0, padding]
    stripes = np.ascontiguousarray(layers.swapaxes(0, 1))
    layers_f32 = np.ascontiguousarray(layers.mT / max_target_norm, np.float32)
    excluded_rows, excluded_columns = _excluded_indices(queries, targets)
    for start in range(0, len(query_matrix), SCREENING_CHUNK_QUERIES):
        chunk = slice(start, start + SCREENING_CHUNK_QUERIES)
        unit_queries = (query_matrix[chunk] / query_norms[chunk, None]).astype(
            np.float32
        )
        scales = query_norms[chunk] * max_target_norm
        stripe_maxima = unit_queries @ layers_f32[0]
        scores = np.empty((len(unit_queries), n_stripes), dtype=np.float32)
        for layer in layers_f32[1:]:
            np.maximum(
                stripe_maxima,
                np.matmul(unit_queries, layer, out=scores),
                out=stripe_maxima,
            )
        excluded_slice = slice(
            *np.searchsorted(excluded_rows, [chunk.start, chunk.stop])
        )
        masked_rows = excluded_rows[excluded_slice] - start
        masked_columns = excluded_columns[excluded_slice]
        eligible_maxima = stripe_maxima.copy()
        eligible_maxima[masked_rows, masked_columns % n_stripes] = -np.inf
        eligible_maxima.partition(-k, axis=1)
        thresholds = np.maximum(
            floors[chunk],
            (eligible_maxima[:, -k].astype(np.float64) - error_bound) * scales
            - ROUNDING_MARGIN,
        )
        with np.errstate(over="ignore"):
            is_candidate = (
                stripe_maxima
                >= (thresholds / scales - error_bound).astype(np.float32)[:, None]
            )
        screened_rows = np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) <= MAX_SCREENED_SHARE * n_stripes
        )
        rows, stripe_indices = np.divmod(
            np.flatnonzero(is_candidate[screened_rows]), n_stripes
        )
        rows = screened_rows[rows]
        exact_scores = np.einsum(
            "nlw,nw->nl",
            stripes.take(stripe_indices, axis=0),
            query_matrix[chunk][rows],
        )
        hits, layer_indices = np.divmod(
            np.flatnonzero(exact_scores >= thresholds[rows, None]), len(layers)
        )
        rows = rows[hits]
        columns = layer_indices * n_stripes + stripe_indices[hits]
        exact_scores = exact_scores[hits, layer_indices]
        flat_indices = rows * n_targets + columns
        valid = np.flatnonzero(
            (columns < n_targets)
            & ~lookup_positions(masked_rows * n_targets + masked_columns, flat_indices)[
                1
            ]
        )
        valid = valid[np.argsort(flat_indices[valid])]
        yield start + screened_rows, _rank_cells(
            np.searchsorted(screened_rows, rows[valid]),
            columns[valid],
            exact_scores[valid],
            k,
        )


def _count_higher_ranked(queries: pa.Table, targets: pa.Table) -> pa.Table:
    target_ids = to_values(targets["id"])
    match_ids = to_values(queries["match_id"])
    match_scores = round_score_array(to_values(queries["to_beat"]))
    n_ahead, n_targets = np.zeros((2, queries.num_rows), dtype=np.int64)
    for chunk, scores in _score_chunks(queries, targets):
        above_margin = scores > match_scores[chunk, None] + ROUNDING_MARGIN
        rows, columns = np.nonzero(
            (scores >= match_scores[chunk, None] - ROUNDING_MARGIN) & ~above_margin
        )
        score_diff = (
            round_score_array(scores[rows, columns]) - match_scores[chunk][rows]
        )
        candidate_ids = target_ids[columns]
        reference_ids = match_ids[chunk][rows]
        ranks_higher = ((score_diff > 0) & (candidate_ids != reference_ids)) | (
            (score_diff == 0) & (candidate_ids < reference_ids)
        )
        n_ahead[chunk] = above_margin.sum(axis=1) + np.bincount(
            rows[ranks_higher], minlength=len(scores)
        )
        n_targets[chunk] = np.isfinite(scores).sum(axis=1)
    return pa.table(
        {
            "id": queries["id"],
            "match_id": match_ids,
            "n_ahead": n_ahead,
            "n_targets": n_targets,
        }
    )
