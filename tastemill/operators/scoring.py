"""Factor model inference: rating predictions, top-k recommendations and item similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scores import ROUNDING_MARGIN
from tastemill.functions.vectors import dot
from tastemill.model import FactorModel
from tastemill.operators.blocks import compare_all, compare_broadcast_queries
from tastemill.operators.matching import (
    make_top_k_kernel,
    normalize_vectors,
    merge_matches,
    top_matches,
)
from tastemill.operators.skew import lookup_join


def with_vectors(
    rows: DataFrame,
    vectors: DataFrame,
    on: str,
    output_col: str,
    how: str = "inner",
    by: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join the vector for the id in column ``on``, adding it as ``output_col``."""
    lookup = vectors.select(
        *by, F.col("id").alias(on), F.col("features").alias(output_col)
    )
    # Put the id first: a sort is fast only if its leading key has high cardinality.
    return lookup_join(rows, lookup, [on, *by], how, sized_like)


def to_match_columns(pairs: DataFrame) -> DataFrame:
    """Rename user-item pairs to the ``id, match_id`` columns that the matching operators expect."""
    return pairs.select(
        F.col("user_id").alias("id"), F.col("item_id").alias("match_id")
    )


def predict_ratings(
    pairs: DataFrame,
    model: FactorModel,
    by: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``prediction``, the unclipped dot product; null if the user or the item has no vector.

    ``by`` lists additional join keys, for a model that holds the vectors of several fits. ``sized_like``
    is the stored source table of the pairs, on which skew detection is cheaper.
    """
    sized_like = pairs if sized_like is None else sized_like
    with_users = with_vectors(
        pairs, model.users, "user_id", "_user", "left", by, sized_like
    )
    with_factors = with_vectors(
        with_users, model.items, "item_id", "_item", "left", by, sized_like
    )
    return with_factors.select(
        *pairs.columns, dot("_user", "_item", model.rank).alias("prediction")
    )


def recommend_for_users(
    model: FactorModel,
    k: int = 10,
    users: DataFrame | None = None,
    items: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` items as ``user_id, rank, item_id, score``.

    ``users`` and ``items`` restrict each side to the given ids. The pairs in ``seen`` are excluded
    during scoring, so lists stay full regardless of how many items a user has rated.
    """
    queries = _filter_by_ids(model.users, users, "user_id")
    targets = _filter_by_ids(model.items, items, "item_id")
    excluded = None if seen is None else to_match_columns(seen)
    return top_matches(queries, targets, model.rank, k, excluded).toDF(
        "user_id", "rank", "item_id", "score"
    )


def recommend_for_items(
    model: FactorModel, k: int = 10, items: DataFrame | None = None
) -> DataFrame:
    """Return each item's top ``k`` users as ``item_id, rank, user_id, score``."""
    queries = _filter_by_ids(model.items, items, "item_id")
    targets = model.users.select("id", "features")
    partial_matches = compare_broadcast_queries(
        queries, targets, make_top_k_kernel(model.rank, k)
    )
    return merge_matches(partial_matches, k).toDF("item_id", "rank", "user_id", "score")


def similar_items(item_vectors: DataFrame, rank: int, k: int = 10) -> DataFrame:
    """Return each item's ``k`` nearest neighbors by cosine similarity as ``item_id, rank, neighbor_id, score``."""
    unit_vectors = normalize_vectors(item_vectors, rank)
    matches = top_matches(
        unit_vectors.withColumn("excluded", F.array("id")), unit_vectors, rank, k
    )
    return matches.toDF("item_id", "rank", "neighbor_id", "score")


def item_similarity(item_vectors: DataFrame, rank: int, min_score: float) -> DataFrame:
    """Return ``item_id, neighbor_id, score`` for ordered pairs of distinct items with cosine >= ``min_score``."""
    unit_vectors = normalize_vectors(item_vectors, rank)
    queries = unit_vectors.withColumns(
        {"excluded": F.array("id"), "floor": F.lit(min_score - ROUNDING_MARGIN)}
    )
    matches = compare_all(
        queries, unit_vectors, make_top_k_kernel(rank, None)
    ).rows.filter(F.col("score") >= min_score)
    return matches.drop("rank").toDF("item_id", "neighbor_id", "score")


def _filter_by_ids(
    vectors: DataFrame, ids: DataFrame | None, id_column: str
) -> DataFrame:
    vectors = vectors.select("id", "features")
    return (
        vectors
        if ids is None
        else vectors.join(ids.select(F.col(id_column).alias("id")), "id", "semi")
    )
