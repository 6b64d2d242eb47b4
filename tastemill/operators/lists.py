"""Build ranked recommendation lists (``user_id, rank, item_id, score``) from scored candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, has_user_and_item
from tastemill.functions.scores import ranking_order, is_finite, round_score
from tastemill.functions.vectors import dot
from tastemill.model import FactorModel
from tastemill.operators.frames import union_with_label
from tastemill.operators.matching import normalize_vectors
from tastemill.operators.ordered import top_k, with_row_index
from tastemill.operators.scoring import recommend_for_users, with_vectors
from tastemill.operators.skew import lookup_join, salted_join
from tastemill.sources.scratch import materialize

LIST_COLUMNS = ["user_id", "rank", "item_id", "score"]
# Reciprocal ranks are much closer together than ordinary scores, so they need more decimal places.
BLEND_SCORE_PLACES = 9


def filter_valid_candidates(candidates: DataFrame) -> DataFrame:
    """Keep rows that have both ids and a finite score, without deduplicating."""
    return candidates.filter(has_user_and_item() & is_finite("score"))


def clean_candidates(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate valid candidates by user, item and ``extra_keys``, keeping the highest score, rounded."""
    return (
        filter_valid_candidates(candidates)
        .groupBy(*USER_ITEM_KEY, *extra_keys)
        .agg(round_score(F.max("score")).alias("score"))
    )


def top_k_per_user(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` items by score."""
    return top_k(scored, ["user_id"], ranking_order(), k).select(*LIST_COLUMNS)


def exclude_seen(candidates: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` valid candidates among the items they have not rated."""
    return top_k_per_user(candidates.join(ratings, USER_ITEM_KEY, "anti"), k)


def popular_fallback(
    users: DataFrame, recs: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the ``k`` most-rated items, scored by rating count, to every user with no row in ``recs``."""
    rating_counts = ratings.groupBy("item_id").agg(
        F.count("*").cast("double").alias("score")
    )
    entry = F.struct((-F.col("score")).alias("order"), "item_id", "score")
    top_items = (
        rating_counts.orderBy(*ranking_order())
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)))
    )
    return (
        users.join(recs.select("user_id").distinct(), "user_id", "anti")
        .select("user_id", top_items.scalar().alias("chart"))
        .select("user_id", F.posexplode("chart").alias("place", "entry"))
        .select(
            "user_id",
            (F.col("place") + 1).alias("rank"),
            "entry.item_id",
            "entry.score",
        )
    )


def recommend_with_fallback(
    users: DataFrame,
    offered: DataFrame,
    ratings: DataFrame,
    model: FactorModel,
    k: int = 10,
) -> DataFrame:
    """Recommend offered, unrated items to all ``users``, with ``basis`` set to ``model`` or, as a fallback, ``popular``.

    Popularity is expressed as a rank-one factor model, so both kinds of list exclude rated items the same way.
    """
    rating_counts = materialize(
        ratings.groupBy("item_id")
        .agg(F.array(F.count("*").cast("double")))
        .toDF("id", "features")
    )
    cold_start_users = materialize(
        users.select(F.col("user_id").alias("id")).join(model.users, "id", "anti")
    )
    cold_start_ratings = lookup_join(
        ratings, cold_start_users.toDF("user_id"), "user_id", "semi"
    )
    popularity_model = FactorModel(
        cold_start_users.withColumn("features", F.array(F.lit(1.0))),
        rating_counts,
        rank=1,
    )
    lists_by_basis = {
        "model": recommend_for_users(model, k, users, offered, seen=ratings),
        "popular": recommend_for_users(
            popularity_model, k, items=offered, seen=cold_start_ratings
        ),
    }
    return union_with_label("basis", lists_by_basis).select(*LIST_COLUMNS, "basis")


def reciprocal_rank_fusion(
    candidates: DataFrame, k: int = 10, rank_offset: int = 60
) -> DataFrame:
    """Blend candidates by reciprocal rank fusion, summing ``1 / (rank_offset + rank)`` over each item's origins."""
    candidates_with_origin = candidates.filter(F.col("origin").isNotNull())
    scored = clean_candidates(candidates_with_origin, "origin")
    ranked = with_row_index(
        scored,
        ["user_id", "origin"],
        ranking_order(),
        "ahead",
        sized_like=candidates_with_origin,
    )
    blended = ranked.groupBy(*USER_ITEM_KEY).agg(
        round_score(
            F.sum(1 / (F.col("ahead") + 1 + rank_offset)), BLEND_SCORE_PLACES
        ).alias("score"),
        F.count("*").cast("int").alias("n_origins"),
    )
    return top_k(blended, ["user_id"], ranking_order(), k).select(
        *LIST_COLUMNS, "n_origins"
    )


def explain_lists(
    lists: DataFrame, likes: DataFrame, item_vectors: DataFrame, rank: int
) -> DataFrame:
    """For each recommendation, find the user's other liked item with the highest cosine similarity, if any.

    Each like joins only to its user's short list, so the cost is linear in the number of likes.
    """
    recommended = materialize(lists.select(*USER_ITEM_KEY))
    unit_vectors = materialize(normalize_vectors(item_vectors, rank))
    liked = materialize(
        likes.select("user_id", F.col("item_id").alias("because_item_id"))
    )
    pairs = salted_join(liked, recommended, ["user_id"]).filter(
        "item_id != because_item_id"
    )
    pairs = with_vectors(
        with_vectors(pairs, unit_vectors, "item_id", "_listed"),
        unit_vectors,
        "because_item_id",
        "_liked",
    )
    scored = pairs.select(
        *USER_ITEM_KEY,
        "because_item_id",
        round_score(dot("_listed", "_liked", rank)).alias("similarity")
    )
    nearest = top_k(
        scored, USER_ITEM_KEY, ranking_order("because_item_id", "similarity"), 1
    ).drop("rank")
    return recommended.join(nearest, USER_ITEM_KEY, "left")
