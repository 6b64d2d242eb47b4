"""Item-based collaborative filtering: neighbors and recommendations computed from ratings, without a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, is_like
from tastemill.functions.scores import SCORE_DECIMALS, ranking_order, round_score
from tastemill.operators.cooccurrence import (
    item_block_id,
    symmetrize_pairs,
    count_blocks,
    aggregate_item_pairs,
    pack_segments,
)
from tastemill.operators.lists import top_k_per_user
from tastemill.operators.ordered import top_k
from tastemill.operators.ratings import centre_by_user
from tastemill.operators.skew import repartition_unless_skewed, lookup_join
from tastemill.sources.scratch import materialize

# Rounded similarities sum exactly as decimals, so the sums need no rounding before ranking.
SIMILARITY_TYPE = f"decimal({SCORE_DECIMALS + 1}, {SCORE_DECIMALS})"


def jaccard_neighbors(likes: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Return each item's top ``k`` neighbors by Jaccard similarity of the users who like them."""
    likes = materialize(likes.select(*USER_ITEM_KEY))
    user_counts = _count_item_users(likes, min_shared)
    pairs = _with_user_counts(
        aggregate_item_pairs(
            _build_segments(likes, user_counts), min_shared=min_shared
        ),
        user_counts,
    )
    return _top_k_neighbors(
        pairs.withColumn("score", F.expr("n_shared / (n_item + n_other - n_shared)")), k
    )


def cosine_neighbors(likes: DataFrame, k: int = 20) -> DataFrame:
    """Return each item's top ``k`` neighbors by cosine similarity of their binary like vectors."""
    likes = materialize(likes.select(*USER_ITEM_KEY))
    user_counts = _count_item_users(likes, 1)
    # These weights approximate the cosine closely enough for each tile to prune pairs that cannot reach the top k.
    segments = _build_segments(
        likes, user_counts.withColumn("value", 1 / F.sqrt("n_item"))
    )
    pairs = _with_user_counts(
        aggregate_item_pairs(segments, {"rough_cosine": (1, 1)}, best=k), user_counts
    )
    return _top_k_neighbors(
        pairs.withColumn(
            "score", round_score(F.expr("n_shared / sqrt(double(n_item) * n_other)"))
        ),
        k,
    )


def centred_cosine_neighbors(
    ratings: DataFrame, k: int = 20, min_shared: int = 3, shrinkage: float = 10.0
) -> DataFrame:
    """Return each item's top ``k`` neighbors by adjusted cosine similarity, keeping only positive scores.

    Centring ratings on each user's mean removes user bias; ``shrinkage`` down-weights pairs with few shared users.
    """
    ratings = materialize(ratings)
    segments = _build_segments(
        centre_by_user(ratings), _count_item_users(ratings, min_shared)
    )
    pair_sums = aggregate_item_pairs(
        segments,
        {"product": (1, 1), "squares": (2, 0), "other_squares": (0, 2)},
        min_shared,
    )
    cosine = F.try_divide("product", F.sqrt(F.col("squares") * F.col("other_squares")))
    score = round_score(cosine * F.col("n_shared") / (F.col("n_shared") + shrinkage))
    return _top_k_neighbors(
        pair_sums.filter("product > 0").withColumn("score", score), k
    ).filter("score > 0")


def recommend_from_neighbors(
    ratings: DataFrame, neighbors: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` unrated items, scored by summed similarity to the items they like.

    Each rating also emits a null-similarity row for its own item, which marks the item as seen in the
    same aggregation that sums the similarities.
    """
    neighbor = F.struct(
        F.col("neighbor_id").alias("item_id"),
        F.col("score").cast(SIMILARITY_TYPE).alias("similarity"),
    )
    neighbor_lists = materialize(
        neighbors.groupBy("item_id").agg(F.collect_list(neighbor).alias("votes"))
    )
    seen_marker = F.struct(
        "item_id", F.lit(None).cast(SIMILARITY_TYPE).alias("similarity")
    )
    contributions = F.coalesce(
        F.when(is_like(), F.array_append("votes", seen_marker)), F.array(seen_marker)
    )
    unseen = (
        lookup_join(
            repartition_unless_skewed(ratings, "user_id"),
            neighbor_lists,
            "item_id",
            "left",
        )
        .select("user_id", F.inline(contributions))
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum("similarity").alias("score"),
            F.bool_or(F.isnull("similarity")).alias("seen"),
        )
        .filter("NOT seen")
    )
    return top_k_per_user(unseen, k).withColumn("score", F.col("score").cast("double"))


def _count_item_users(interactions: DataFrame, min_users: int) -> DataFrame:
    """Count users per item as ``item_id, n_item``, dropping items with too few to share ``min_users`` with another."""
    return materialize(
        interactions.groupBy("item_id")
        .agg(F.count("*").alias("n_item"))
        .filter(F.col("n_item") >= min_users)
    )


def _build_segments(interactions: DataFrame, items: DataFrame) -> DataFrame:
    return pack_segments(
        lookup_join(interactions, items, "item_id"), item_block_id(count_blocks(items))
    )


def _with_user_counts(pairs: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Add the number of users who like each item of the pair, as ``n_item`` and ``n_other``."""
    return lookup_join(
        lookup_join(pairs, user_counts, "item_id"),
        user_counts.toDF("other_id", "n_other"),
        "other_id",
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_k(
        symmetrize_pairs(pairs, "n_shared", "score"),
        ["item_id"],
        ranking_order("neighbor_id"),
        k,
    )
    return ranked.select("item_id", "rank", "neighbor_id", "n_shared", "score")
