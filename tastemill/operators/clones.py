"""Near-duplicate account detection using MinHash LSH over rated items, verified by exact Jaccard similarity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.limits import get_limits
from tastemill.operators.cooccurrence import pack_segments
from tastemill.operators.skew import repartition_unless_skewed, lookup_join, salted_join
from tastemill.sources.scratch import materialize

# Assumed maximum Jaccard similarity of unrelated users; LSH bands are sized so that such pairs rarely collide.
BACKGROUND_JACCARD = 0.15
MIN_BAND_HASHES = 6


def cloned_raters(
    ratings: DataFrame,
    min_ratings: int = 20,
    min_jaccard: float = 0.8,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Return ``user_id, other_user_id, n_shared, jaccard`` for pairs of users with nearly identical item sets.

    Identical sets are deduplicated before the search, so their users are never missed. Any other pair is missed
    with a probability of at most ``miss_rate``. All returned counts and similarities are exact.
    """
    user_items = materialize(ratings.select(*USER_ITEM_KEY))
    fingerprint = [
        F.bit_xor(F.xxhash64("item_id", F.lit(i))).alias(f"print_{i}") for i in range(2)
    ]
    users = user_items.groupBy("user_id").agg(
        F.count("*").alias("n_items"), *fingerprint
    )
    users = materialize(users.filter(F.col("n_items") >= min_ratings))
    set_key = users.drop("user_id").columns
    distinct_sets = materialize(
        users.groupBy(*set_key).agg(
            F.min("user_id").alias("set_id"), F.count("*").alias("n_users")
        )
    )
    set_users = materialize(
        lookup_join(users, distinct_sets, set_key).select("set_id", "user_id")
    )

    set_sizes = distinct_sets.select("set_id", "n_items")
    set_items = lookup_join(
        user_items.withColumnRenamed("user_id", "set_id"), set_sizes, "set_id"
    )
    similar_pairs = _verify_candidate_pairs(
        _find_candidate_pairs(set_items, distinct_sets.count(), min_jaccard, miss_rate),
        set_items,
        min_jaccard,
    )
    identical_pairs = distinct_sets.filter("n_users > 1").select(
        "set_id", "set_id", "n_items", F.lit(1.0)
    )
    return _expand_to_user_pairs(
        materialize(similar_pairs.union(identical_pairs)), set_users
    )


def _find_candidate_pairs(
    set_items: DataFrame, n_sets: int, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return pairs of sets of compatible size whose MinHash signatures match in at least one LSH band.

    Band size grows with the number of sets, so that random collisions stay roughly linear in the number of sets.
    """
    band_size = max(
        MIN_BAND_HASHES, math.ceil(math.log(n_sets + 1) / -math.log(BACKGROUND_JACCARD))
    )
    n_bands = (
        1
        if min_jaccard >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(min_jaccard**band_size)))
    )
    minhash_exprs = ", ".join(
        f"min(xxhash64(item_id, band, {i}))" for i in range(band_size)
    )
    banded = repartition_unless_skewed(set_items, "set_id").withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(n_bands)))
    )
    signatures = banded.groupBy("set_id", "n_items", "band").agg(
        F.expr(f"xxhash64({minhash_exprs})").alias("bucket")
    )
    buckets = materialize(signatures.drop("band"))
    collisions = _join_skewed_groups(
        buckets, buckets.toDF("other_set_id", "other_n_items", "bucket"), "bucket"
    )
    size_ratio = F.least("n_items", "other_n_items") / F.greatest(
        "n_items", "other_n_items"
    )
    return materialize(
        collisions.filter("set_id < other_set_id")
        .filter(size_ratio >= min_jaccard)
        .drop("bucket")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, set_items: DataFrame, min_jaccard: float
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity reaches ``min_jaccard``, counting overlap per segment."""
    candidate_ids = materialize(
        candidates.select(
            F.explode(F.array("set_id", "other_set_id")).alias("set_id")
        ).distinct()
    )
    segments = pack_segments(
        lookup_join(set_items, candidate_ids, "set_id", "semi"), owner="set_id"
    )
    other_segments = segments.toDF("other_set_id", "block", "other_items")
    segment_pairs = lookup_join(
        lookup_join(candidates, segments, "set_id"),
        other_segments,
        ["other_set_id", "block"],
    )
    intersection_size = F.size(F.array_intersect("items", "other_items"))
    overlaps = segment_pairs.groupBy(*candidates.columns).agg(
        F.sum(intersection_size).alias("n_shared")
    )
    jaccard = F.col("n_shared") / (
        F.col("n_items") + F.col("other_n_items") - F.col("n_shared")
    )
    return overlaps.filter(jaccard >= min_jaccard).select(
        "set_id", "other_set_id", "n_shared", jaccard.alias("jaccard")
    )


def _expand_to_user_pairs(set_pairs: DataFrame, set_users: DataFrame) -> DataFrame:
    """Expand each pair of sets into all pairs of their users."""
    left_expanded = materialize(_join_skewed_groups(set_users, set_pairs, "set_id"))
    user_pairs = _join_skewed_groups(
        left_expanded, set_users.toDF("other_set_id", "other_user_id"), "other_set_id"
    )
    return user_pairs.filter(
        "set_id != other_set_id OR user_id < other_user_id"
    ).select(
        F.least("user_id", "other_user_id").alias("user_id"),
        F.greatest("user_id", "other_user_id").alias("other_user_id"),
        "n_shared",
        "jaccard",
    )


def _join_skewed_groups(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Run a salted join at the square root of the usual skew threshold, since output is quadratic in group size."""
    skew_threshold = math.isqrt(get_limits(left.sparkSession).group_rows)
    # Force a sort-merge join: a broadcast join would skip the shuffle that redistributes the salted rows.
    return salted_join(left, right.hint("merge"), [join_key], limit=skew_threshold)
