"""Jobs that compute item similarities and rankings directly from ratings, events and genres."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.records import is_like
from tastemill.operators import association, charts, events, neighbors, slope_one, walks
from tastemill.operators.ratings import split_ratings, get_train_and_test
from tastemill.plans.inputs import InputTables
from tastemill.sources.scratch import materialize


def also_liked_items(
    spark: SparkSession, tables_dir: str, *, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Find each item's nearest neighbors by Jaccard similarity of the users who like them."""
    return neighbors.jaccard_neighbors(
        InputTables(spark, tables_dir).likes(), k, min_shared
    )


def item_rating_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = 20,
    min_shared: int = 3,
    shrinkage: float = 10.0
) -> DataFrame:
    """Find each item's nearest neighbors by cosine similarity of ratings, centred to remove user bias."""
    return neighbors.centred_cosine_neighbors(
        InputTables(spark, tables_dir).ratings(), k, min_shared, shrinkage
    )


def item_based_recommend(
    spark: SparkSession, tables_dir: str, *, k: int = 10, n_neighbors: int = 20
) -> DataFrame:
    """Recommend unseen items from the neighbors of the items a user likes."""
    ratings = InputTables(spark, tables_dir).stored_ratings()
    item_neighbors = neighbors.cosine_neighbors(ratings.filter(is_like()), n_neighbors)
    return neighbors.recommend_from_neighbors(ratings, item_neighbors, k)


def slope_one_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict held-out ratings with Slope One (average differences between items) as a baseline for other models."""
    return slope_one.predict_slope_one(
        *get_train_and_test(
            materialize(split_ratings(InputTables(spark, tables_dir).ratings()))
        )
    )


def related_items_by_walk(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = 10,
    stop: float = 0.5,
    tolerance: float = 0.001
) -> DataFrame:
    """Find related items by random walks on the like graph, so that items with few ratings also get good neighbors."""
    return walks.random_walk_neighbors(
        InputTables(spark, tables_dir).likes(), k, stop, tolerance
    )


def liked_together_rules(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_users: int = 5,
    min_share: float = 0.0005,
    min_confidence: float = 0.2
) -> DataFrame:
    """Mine association rules of the form "users who like these one or two items also like that one"."""
    return association.association_rules(
        InputTables(spark, tables_dir).likes(), min_users, min_share, min_confidence
    )


def rated_next_items(
    spark: SparkSession, tables_dir: str, *, k: int = 10, gap_minutes: int = 30
) -> DataFrame:
    """For each item, list the items users most often rate immediately after it, for "up next" suggestions."""
    return events.top_next_items(
        InputTables(spark, tables_dir).table("rating_events"),
        k,
        timedelta(minutes=gap_minutes),
    )


def top_rated_by_genre(
    spark: SparkSession, tables_dir: str, *, k: int = 20, prior_ratings: int = 20
) -> DataFrame:
    """Rank the top-rated available items per genre, using a prior so that a few high ratings cannot dominate."""
    inputs = InputTables(spark, tables_dir)
    return charts.top_rated_by_genre(
        inputs.ratings(), inputs.offered(), k, prior_ratings
    )


def trending_items(
    spark: SparkSession, tables_dir: str, *, k: int = 10, days: int = 7
) -> DataFrame:
    """For each day, list the items whose rater count increased most compared with the preceding days."""
    return charts.trending_items(
        InputTables(spark, tables_dir).table("rating_events"), k, days
    )


def recommend_unrated_items(
    spark: SparkSession, tables_dir: str, *, k: int = 5
) -> DataFrame:
    """Recommend cold-start items, which have no ratings yet, to users whose liked genres match them."""
    inputs = InputTables(spark, tables_dir)
    return charts.recommend_new_items(inputs.ratings(), inputs.table("item_catalog"), k)
