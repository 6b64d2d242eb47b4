"""Validation rules and helper expressions for ratings, likes and events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_ITEM_KEY = ["user_id", "item_id"]
EVENT_ORDER = ["event_time", "event_id"]

MIN_RATING = 1.0
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def has_user_and_item() -> Column:
    """Check that both ``user_id`` and ``item_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that both ids are non-null and the rating is in range. NaN is out of range."""
    return has_user_and_item() & F.col("rating").between(MIN_RATING, MAX_RATING)


def is_like() -> Column:
    """Check that the rating is in range and meets the like threshold."""
    return F.col("rating").between(LIKE_THRESHOLD, MAX_RATING)


def is_valid_rate_event() -> Column:
    """Check that the row is a ``rate`` event with a valid rating and a non-null event time."""
    return (
        (F.col("kind") == "rate") & is_valid_rating() & F.col("event_time").isNotNull()
    )


def event_rejection_reason() -> Column:
    """Return the reason an event is rejected, or null for a valid ``rate`` or ``delete`` event."""
    kind = F.coalesce("kind", F.lit(""))
    return (
        F.when(~has_user_and_item(), "bad_id")
        .when(F.col("event_time").isNull(), "no_time")
        .when(~kind.isin("rate", "delete"), "bad_kind")
        .when((kind == "rate") & ~is_valid_rating().eqNullSafe(True), "bad_rating")
    )


def user_item_bucket(n_buckets: int, seed: int) -> Column:
    """Hash the user-item pair and seed to a deterministic bucket. Uses MD5 so other tools can reproduce it."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *USER_ITEM_KEY))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets


def clean_genres(genres: str = "genres") -> Column:
    """Trim and lowercase free-text genre tags, dropping blanks and duplicates."""
    tags = F.transform(genres, lambda tag: F.lower(F.trim(tag)))
    return F.array_distinct(F.filter(tags, lambda tag: tag != ""))
