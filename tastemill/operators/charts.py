"""Rankings that need no trained model: top items by genre, daily trending items and cold-start recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, clean_genres, is_like
from tastemill.functions.scores import ranking_order, round_score
from tastemill.functions.times import calendar_date
from tastemill.operators.events import filter_rate_events
from tastemill.operators.matching import top_matches
from tastemill.operators.ordered import top_k, with_row_index
from tastemill.operators.ratings import rating_totals
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

# Genre profiles are non-negative, so any positive score implies a shared genre.
MIN_POSITIVE_SCORE = 1e-300


def explode_item_genres(catalog: DataFrame) -> DataFrame:
    """Return one ``item_id, genre`` row for each of an item's distinct cleaned genres."""
    return catalog.select("item_id", F.explode(clean_genres()).alias("genre"))


def top_rated_by_genre(
    ratings: DataFrame, offered: DataFrame, k: int = 20, prior_ratings: int = 20
) -> DataFrame:
    """Return each genre's top ``k`` items by Bayesian average, with ``prior_ratings`` pseudo-ratings at the global mean."""
    totals = materialize(rating_totals(ratings, "item_id"))
    global_mean = totals.agg(F.sum("total") / F.sum("n_ratings")).scalar()
    score = round_score(
        (F.col("total") + prior_ratings * global_mean)
        / (F.col("n_ratings") + prior_ratings)
    )
    candidates = totals.withColumn("score", score).join(
        explode_item_genres(offered), "item_id"
    )
    return top_k(candidates, ["genre"], ranking_order(), k).select(
        "genre", "rank", "item_id", "n_ratings", "score"
    )


def trending_items(
    events: DataFrame, k: int = 10, days: int = 7, min_users: int = 2
) -> DataFrame:
    """Return each day's top ``k`` items by ``distinct raters / (1 + daily average over the preceding days)``."""
    raters = (
        filter_rate_events(events)
        .select(*USER_ITEM_KEY, calendar_date("event_time").alias("day"))
        .distinct()
    )
    daily_counts = raters.groupBy("item_id", "day").agg(F.count("*").alias("n_users"))
    lookback_window = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    with_history = daily_counts.withColumn(
        "n_before", F.coalesce(F.sum("n_users").over(lookback_window), F.lit(0))
    )
    scored = with_history.withColumn(
        "score", days * F.col("n_users") / (F.col("n_before") + days)
    )
    ranked = top_k(
        scored.filter(F.col("n_users") >= min_users), ["day"], ranking_order(), k
    )
    return ranked.select("day", "rank", "item_id", "n_users", "n_before", "score")


def recommend_new_items(
    ratings: DataFrame, catalog: DataFrame, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` available, never-rated items by cosine similarity of genre profiles.

    Profiles are normalized vectors over the genres of the new items. They are matched like factor
    vectors, which avoids the row explosion of joining users to items on a common genre.
    """
    ratings = materialize(ratings)
    item_genres = materialize(explode_item_genres(catalog))
    unrated_items = catalog.filter("available").join(
        ratings.select("item_id").distinct(), "item_id", "anti"
    )
    new_item_genres = materialize(item_genres.join(unrated_items, "item_id", "semi"))
    genre_index = materialize(
        with_row_index(
            new_item_genres.select("genre").distinct(), [], ["genre"], "dimension"
        )
    )
    width = max(1, genre_index.count())

    liked_genres = lookup_join(ratings.filter(is_like()), item_genres, "item_id")
    user_profiles = _build_genre_profiles(
        liked_genres, "user_id", genre_index, width
    ).withColumn("floor", F.lit(MIN_POSITIVE_SCORE))
    item_profiles = materialize(
        _build_genre_profiles(new_item_genres, "item_id", genre_index, width)
    )
    return top_matches(user_profiles, item_profiles, width, k).toDF(
        "user_id", "rank", "item_id", "score"
    )


def _build_genre_profiles(
    genres: DataFrame, id_col: str, genre_index: DataFrame, width: int
) -> DataFrame:
    """Build an L2-normalized vector of genre counts per id. Genres not in ``genre_index`` still count toward the norm."""
    entry = F.when(F.isnotnull("dimension"), F.struct("dimension", "count"))
    normalized_vector = F.expr(
        f"transform(sequence(0L, {width - 1}L), at -> zeroifnull(try_element_at(counts, at)) / norm)"
    )
    return (
        lookup_join(genres, genre_index, "genre", "left")
        .groupBy(id_col, "genre", "dimension")
        .count()
        .groupBy(id_col)
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("counts"),
            F.sqrt(F.sum(F.pow("count", 2))).alias("norm"),
        )
        .select(F.col(id_col).alias("id"), normalized_vector.alias("features"))
    )
