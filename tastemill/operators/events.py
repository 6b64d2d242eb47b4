"""Event-time processing of the change feed: latest states, histories, sessions and transitions.

The feed has at-least-once delivery, so every function here that takes ``events`` accepts the raw feed
and does not double-count duplicates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import (
    EVENT_ORDER,
    USER_ITEM_KEY,
    event_rejection_reason,
    is_valid_rate_event,
)
from tastemill.functions.scores import ranking_order
from tastemill.functions.times import span
from tastemill.operators.ordered import latest, top_k, with_previous_value
from tastemill.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
CHANGE_SCHEMA = "user_id bigint, item_id bigint, rating double, event_time timestamp_ntz, event_id bigint"


def filter_rate_events(events: DataFrame) -> DataFrame:
    """Return the valid rate events, without deduplicating."""
    return events.filter(is_valid_rate_event()).drop("kind")


def rate_events(events: DataFrame) -> DataFrame:
    """Return the valid rate events, deduplicated."""
    return filter_rate_events(events).distinct()


def to_rating_changes(events: DataFrame) -> DataFrame:
    """Convert valid events to ``CHANGE_SCHEMA``, without deduplicating. A null rating marks a deletion."""
    rating = F.when(F.col("kind") == "rate", F.col("rating")).alias("rating")
    return events.filter(event_rejection_reason().isNull()).select(
        *USER_ITEM_KEY, rating, *EVENT_ORDER
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that ``to_rating_changes`` rejects, deduplicated and with a ``reason``."""
    return (
        events.withColumn("reason", event_rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def snapshot_to_changes(ratings: DataFrame) -> DataFrame:
    """Convert a snapshot to changes with a null event time, so that any real event supersedes them."""
    null_event_cols = {
        "event_time": F.lit(None).cast("timestamp_ntz"),
        "event_id": F.lit(None).cast("bigint"),
    }
    return ratings.select(*USER_ITEM_KEY, "rating").withColumns(null_event_cols)


def pair_states(changes: DataFrame) -> DataFrame:
    """Return the latest change per pair. Tombstones are kept so that a late, older rating cannot undo a deletion."""
    return latest(changes, USER_ITEM_KEY, EVENT_ORDER)


def states_to_ratings(states: DataFrame) -> DataFrame:
    """Convert ``pair_states`` output to a ratings table, with ``updated_at`` set for ratings that came from an event."""
    return states.filter(F.isnotnull("rating")).select(
        *USER_ITEM_KEY, "rating", F.col("event_time").alias("updated_at")
    )


def rating_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 rating history of each user-item pair; ``valid_to`` is null for the current rating."""
    changes = to_rating_changes(events)
    state = F.struct("rating")
    with_previous = with_previous_value(
        changes.distinct(),
        USER_ITEM_KEY,
        EVENT_ORDER,
        state,
        "before",
        sized_like=changes,
    )
    state_changes = with_previous.filter(~state.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    descending = [F.desc(column) for column in EVENT_ORDER]
    periods = with_previous_value(
        state_changes,
        USER_ITEM_KEY,
        descending,
        F.col("event_time"),
        "valid_to",
        sized_like=changes,
    )
    valid_periods = periods.filter(
        F.col("rating").isNotNull() & ~F.col("event_time").eqNullSafe(F.col("valid_to"))
    )
    return valid_periods.select(
        "event_id",
        *USER_ITEM_KEY,
        "rating",
        F.col("event_time").alias("valid_from"),
        "valid_to"
    )


def with_session_start(rated: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_start`` to deduplicated rate events. Inactivity longer than ``gap`` starts a new session."""
    event_time = F.col("event_time")
    with_previous = with_previous_value(
        rated, ["user_id"], EVENT_ORDER, event_time, "before"
    )
    new_session_start = F.when(
        F.isnull("before") | (event_time - F.col("before") > span(gap)), event_time
    )
    filled = with_previous_value(
        with_previous,
        ["user_id"],
        EVENT_ORDER,
        new_session_start,
        "opened",
        sized_like=rated,
    )
    return filled.withColumn(
        "session_start", F.coalesce(new_session_start, "opened")
    ).drop("before", "opened")


def aggregate_sessions(rated: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated rate events into one row per session, with no limit on session length."""
    last_event = F.struct(*EVENT_ORDER, "item_id")
    per_item = with_session_start(rated, gap).groupBy(
        "user_id", "session_start", "item_id"
    )
    item_stats = per_item.agg(F.count("*").alias("n"), F.max(last_event).alias("last"))
    return item_stats.groupBy("user_id", "session_start").agg(
        F.max("last.event_time").alias("session_end"),
        F.sum("n").alias("n_events"),
        F.count("*").alias("n_items"),
        F.max("last")["item_id"].alias("last_item_id"),
    )


def transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count how often users rated one item directly after another within ``gap``, as ``item_id, next_item_id, n``."""
    rated = filter_rate_events(events).select(*USER_ITEM_KEY, *EVENT_ORDER)
    item_event = F.struct("item_id", "event_time")
    return (
        with_previous_value(
            rated.distinct(),
            ["user_id"],
            EVENT_ORDER,
            item_event,
            "before",
            sized_like=rated,
        )
        .filter(F.col("item_id") != F.col("before.item_id"))
        .filter(F.col("event_time") - F.col("before.event_time") <= span(gap))
        .groupBy("before.item_id", "item_id")
        .count()
        .toDF("item_id", "next_item_id", "n")
    )


def top_next_items(
    events: DataFrame, k: int = 10, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each item's ``k`` most frequent next items, with their ``share`` of its outgoing transitions."""
    counts = materialize(transitions(events, gap))
    totals = counts.groupBy("item_id").agg(F.sum("n").alias("total"))
    ranked = top_k(counts, ["item_id"], ranking_order("next_item_id", "n"), k).join(
        totals, "item_id"
    )
    return ranked.select(
        "item_id",
        "rank",
        "next_item_id",
        "n",
        (F.col("n") / F.col("total")).alias("share"),
    )
