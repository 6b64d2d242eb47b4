"""Ranking quality and catalog coverage metrics for recommendation lists."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import EVENT_ORDER, USER_ITEM_KEY, is_like
from tastemill.model import FactorModel
from tastemill.operators.events import filter_rate_events
from tastemill.operators.matching import match_positions
from tastemill.operators.ordered import latest, with_exclusive_cumsum
from tastemill.operators.scoring import to_match_columns
from tastemill.operators.skew import lookup_join, salted_join
from tastemill.sources.scratch import materialize


def ranking_metrics(
    recs: DataFrame, relevant: DataFrame, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_users, precision, recall, map, ndcg`` at ``k`` over the ``users`` who have a relevant item.

    ``users`` defaults to those with recommendations. ``relevant`` must contain distinct user-item pairs.
    Precision divides by ``k`` even when a list is shorter.
    """
    # Misses only identify which users have a list, so drop them before grouping when users are given.
    hits = (
        recs.filter(F.col("rank") <= k)
        .join(
            relevant.select(*USER_ITEM_KEY, F.lit(True).alias("hit")),
            USER_ITEM_KEY,
            "left" if users is None else "inner",
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("hit"), F.col("rank")))).alias(
                "hits"
            )
        )
    )
    if users is not None:
        all_users = users.select("user_id").distinct().join(hits, "user_id", "left")
        hits = all_users.withColumn("hits", F.coalesce("hits", F.array()))
    evaluated_users = hits.join(
        relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant")), "user_id"
    )

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    max_hits = F.least("n_relevant", F.lit(k)).cast("int")
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    precision_sum = array_sum(
        F.transform("hits", lambda rank, index: (index + 1) / rank)
    )
    dcg = array_sum(F.transform("hits", lambda rank: 1 / F.log2(rank + 1)))
    return evaluated_users.agg(
        F.count("*").alias("n_users"),
        F.avg(F.size("hits") / k).alias("precision"),
        F.avg(F.size("hits") / F.col("n_relevant")).alias("recall"),
        F.avg(precision_sum / max_hits).alias("map"),
        F.avg(dcg / F.element_at(ideal_dcgs, max_hits)).alias("ndcg"),
    )


def last_like_positions(
    events: DataFrame, seen: DataFrame, model: FactorModel
) -> DataFrame:
    """Return the model's rank for each user's most recently liked unseen item among all their unseen items.

    The full candidate pool is scored because negative sampling inflates the metrics. ``auc`` is the
    fraction of the other candidates that rank lower.
    """
    model_items = model.items.select(F.col("id").alias("item_id"))
    likes = lookup_join(
        filter_rate_events(events).filter(is_like()), model_items, "item_id", "semi"
    )
    latest_likes = latest(
        salted_join(likes, seen, USER_ITEM_KEY, "anti"), ["user_id"], EVENT_ORDER
    )
    queries = to_match_columns(latest_likes).join(model.users, "id")
    positions = match_positions(
        queries, model.items, model.rank, to_match_columns(seen)
    ).toDF(*USER_ITEM_KEY, "position", "n_pool")
    return positions.withColumn(
        "auc", F.try_divide(F.col("n_pool") - F.col("position"), F.col("n_pool") - 1)
    )


def list_coverage(
    lists: DataFrame, offered: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row of coverage, Gini and popularity metrics for the lists against the ``offered`` items."""
    item_stats = materialize(
        lists.groupBy("item_id")
        .agg(
            F.count("*").cast("double").alias("exposure"),
            F.count_if(F.col("rank") == 1).alias("n_tops"),
        )
        .join(
            offered.select("item_id", F.lit(True).alias("offered")), "item_id", "full"
        )
        .join(
            ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings")),
            "item_id",
            "left",
        )
        .fillna({"exposure": 0.0, "n_tops": 0, "offered": False, "n_ratings": 0})
    )
    exposure = F.col("exposure")
    is_offered = F.col("offered")
    totals = item_stats.agg(
        F.zeroifnull(F.sum("n_tops")).alias("n_lists"),
        F.count_if(is_offered).alias("n_available"),
        F.try_divide(
            F.count_if(is_offered & (exposure > 0)), F.count_if(is_offered)
        ).alias("coverage"),
        F.try_divide(
            F.sum(F.when(is_offered, 0.0).otherwise(exposure)), F.sum(exposure)
        ).alias("unavailable_share"),
        F.try_divide(F.sum(exposure * F.col("n_ratings")), F.sum(exposure)).alias(
            "mean_popularity"
        ),
    )
    gini = _gini(item_stats.filter(is_offered), "exposure").alias("gini")
    return totals.select(
        "n_lists",
        "n_available",
        "coverage",
        gini,
        "unavailable_share",
        "mean_popularity",
    )


def _gini(df: DataFrame, value_col: str) -> Column:
    """Compute the Gini coefficient from a histogram to avoid pairwise row comparisons."""
    histogram = with_exclusive_cumsum(
        df.groupBy(value_col).count(), [], [value_col], F.col("count"), "below"
    )
    bin_total = F.col("count") * F.col(value_col)
    rank_weighted_sum = F.sum(bin_total * (2 * F.col("below") + F.col("count")))
    return histogram.agg(
        F.try_divide(rank_weighted_sum, F.sum("count") * F.sum(bin_total)) - 1
    ).scalar()
