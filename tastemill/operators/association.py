"""Association rules over itemsets of two or three liked items.

MLlib's FP-growth cannot limit itemset size, and a few accounts that like the same forty items
make all 2^40 subsets frequent. Pairs and triples are counted directly instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scores import ceil_fraction
from tastemill.operators.cooccurrence import (
    item_block_id,
    symmetrize_pairs,
    count_blocks,
    aggregate_item_pairs,
    pack_segments,
)
from tastemill.operators.skew import lookup_join, salted_join, ensure_parallelism
from tastemill.sources.scratch import materialize


def association_rules(
    likes: DataFrame,
    min_users: int = 5,
    min_share: float = 0.0005,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Return rules as ``antecedent, item_id, n_users, confidence, lift``; the antecedent is one or two ids, ascending.

    An itemset is frequent if at least ``min_users``, and at least ``min_share`` of the users, like all its items.
    """
    likes = materialize(likes)
    n_users = likes.select("user_id").distinct().count()
    min_support = max(min_users, ceil_fraction(n_users, min_share))
    frequent_items = materialize(
        likes.groupBy("item_id")
        .agg(F.count("*").alias("n_item"))
        .filter(F.col("n_item") >= min_support)
    )

    likes = lookup_join(likes, frequent_items, "item_id", "semi")
    block_id = item_block_id(count_blocks(frequent_items))
    segments = pack_segments(likes, block_id)
    pairs = symmetrize_pairs(
        aggregate_item_pairs(segments, min_shared=min_support), "n_shared"
    )
    pairs = lookup_join(pairs, frequent_items, "item_id")
    pairs = materialize(
        lookup_join(
            pairs, frequent_items.toDF("neighbor_id", "n_neighbor"), "neighbor_id"
        )
    )
    triples = aggregate_item_pairs(
        _segments_by_anchor(likes, segments, pairs, block_id),
        min_shared=min_support,
        by=["anchor"],
    )

    confidence = F.col("n_shared") / F.col("n_antecedent")
    return (
        _build_pair_rules(pairs)
        .unionByName(
            lookup_join(_build_triple_rules(triples, pairs), frequent_items, "item_id")
        )
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "item_id",
            F.col("n_shared").alias("n_users"),
            confidence.alias("confidence"),
            (confidence * n_users / F.col("n_item")).alias("lift"),
        )
    )


def _segments_by_anchor(
    likes: DataFrame, segments: DataFrame, pairs: DataFrame, block_id: Column
) -> DataFrame:
    """For each liked ``anchor`` item, return the user's more popular items that form a frequent pair with it.

    Counting pairs within these segments yields every frequent triple exactly once, keyed by its least
    frequent item. Popular items are therefore rarely anchors, and the most popular one never is.
    """
    ordered_pairs = pairs.filter(
        "n_item < n_neighbor OR (n_item = n_neighbor AND item_id < neighbor_id)"
    )
    anchor_pairs = ordered_pairs.select(
        F.col("item_id").alias("anchor"), F.col("neighbor_id").alias("item_id")
    )
    partner_segments = pack_segments(
        anchor_pairs, block_id, owner="anchor"
    ).withColumnRenamed("items", "partners")
    anchor_segments = salted_join(
        ensure_parallelism(likes.select("user_id", F.col("item_id").alias("anchor"))),
        segments,
        ["user_id"],
    )
    liked_partners = F.array_intersect("items", "partners").alias("items")
    pruned_segments = lookup_join(
        anchor_segments, partner_segments, ["anchor", "block"]
    ).select("user_id", "anchor", "block", liked_partners)
    return materialize(pruned_segments).filter("size(items) > 0")


def _build_pair_rules(pairs: DataFrame) -> DataFrame:
    antecedent = F.col("neighbor_id").cast("string").alias("antecedent")
    return pairs.select(
        antecedent,
        "item_id",
        "n_shared",
        F.col("n_neighbor").alias("n_antecedent"),
        "n_item",
    )


def _build_triple_rules(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build three rules per triple, each with one item as the consequent and the other two as the antecedent."""
    stack_expr = "stack(3, anchor, item_id, other_id, item_id, anchor, other_id, other_id, anchor, item_id)"
    rules = triples.select(
        F.expr(f"{stack_expr} AS (item_id, first, second)"), "n_shared"
    )
    antecedent_counts = pairs.select("item_id", "neighbor_id", "n_shared").toDF(
        "first", "second", "n_antecedent"
    )
    antecedent = F.concat_ws(
        ",", F.least("first", "second"), F.greatest("first", "second")
    ).alias("antecedent")
    return lookup_join(rules, antecedent_counts, ["first", "second"]).select(
        antecedent, "item_id", "n_shared", "n_antecedent"
    )
