"""Turning raw rows into ratings tables: ``user_id, item_id, rating`` with one row per pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import (
    USER_ITEM_KEY,
    has_user_and_item,
    is_like,
    is_valid_rating,
    user_item_bucket,
)
from tastemill.functions.scores import is_finite
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

# A centred rating this close to zero is floating-point error from the mean and is treated as zero.
CENTRING_TOLERANCE = 1e-9
# Doubles of this magnitude or greater have no fractional part.
MAX_FRACTIONAL_DOUBLE = 2.0**52


def deduplicate_ratings(rows: DataFrame) -> DataFrame:
    """Keep the highest rating per user-item pair, since the rows have no timestamp to order by."""
    return rows.groupBy(*USER_ITEM_KEY).agg(F.max("rating").alias("rating"))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Drop rows with a missing id or an invalid rating, then deduplicate by user and item."""
    return deduplicate_ratings(raw.filter(is_valid_rating()))


def rated_pairs(raw: DataFrame) -> DataFrame:
    """Return the user-item pairs with a valid rating. Duplicates are kept, for consumers that ignore them anyway."""
    return raw.filter(is_valid_rating()).select(*USER_ITEM_KEY)


def liked_pairs(raw: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with at least one rating that counts as a like."""
    return raw.filter(has_user_and_item() & is_like()).select(*USER_ITEM_KEY).distinct()


def ratings_from_orders(
    orders: DataFrame, lineitem: DataFrame, units_per_star: float = 10.0
) -> DataFrame:
    """Rate each purchased part as the customer's largest line quantity divided by ``units_per_star``, rounded up."""
    order_lines = lineitem.filter(is_finite("l_quantity")).join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    )
    stars = F.col("l_quantity") / units_per_star
    rating = F.when(
        F.abs(stars) < MAX_FRACTIONAL_DOUBLE, F.ceil(stars).cast("double")
    ).otherwise(stars)
    rows = order_lines.select("o_custkey", "l_partkey", rating).toDF(
        *USER_ITEM_KEY, "rating"
    )
    return deduplicate_ratings(rows.filter(has_user_and_item()))


def split_ratings(ratings: DataFrame, train_pct: int = 80, seed: int = 42) -> DataFrame:
    """Add a ``split`` column, either ``train`` or ``test``. Each pair's assignment is stable as the data grows."""
    return ratings.withColumn(
        "split",
        F.when(user_item_bucket(100, seed) < train_pct, "train").otherwise("test"),
    )


def get_train_and_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a table labelled by ``split_ratings``."""
    return labelled.filter("split = 'train'").drop("split"), labelled.filter(
        "split = 'test'"
    ).drop("split")


def rating_totals(ratings: DataFrame, by: str) -> DataFrame:
    """Return the count (``n_ratings``) and sum (``total``) of ratings per user or per item."""
    return ratings.groupBy(by).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )


def centre_by_user(ratings: DataFrame) -> DataFrame:
    """Subtract the user's mean from each rating, returning ``user_id, item_id, value``. Reads ``ratings`` twice."""
    totals = materialize(rating_totals(ratings, "user_id"))
    deviation = F.col("rating") - F.col("total") / F.col("n_ratings")
    centred = F.when(F.abs(deviation) > CENTRING_TOLERANCE, deviation).otherwise(0.0)
    return lookup_join(ratings, totals, "user_id").select(
        *USER_ITEM_KEY, centred.alias("value")
    )
