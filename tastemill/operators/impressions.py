"""Impression analytics: conversions, attribution, A/B test results and reach."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, has_user_and_item, is_like
from tastemill.functions.times import calendar_date, moment, span, seconds_between
from tastemill.operators.events import filter_rate_events
from tastemill.operators.ordered import with_previous_value
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(hours=24)
TIMELINE_SCHEMA = "user_id bigint, item_id bigint, time timestamp_ntz, is_rating boolean, id bigint, slot int"
AUDIENCE_SCHEMA = "item_id bigint, day date, n_impressions bigint, sketch binary"
# 2^14 HyperLogLog registers give reach estimates a standard error of 0.8%.
SKETCH_BITS = 14


def clean_impressions(impressions: DataFrame) -> DataFrame:
    """Drop impressions with a missing user or item id and deduplicate the rest."""
    return impressions.filter(has_user_and_item()).distinct()


def with_conversion(
    impressions: DataFrame, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Add ``converted``: whether the user liked the item in ``[served_at, served_at + window)``.

    Time is bucketed into periods of length ``window``. Only a user-item pair's last like in the impression's
    period and its first like in the next period matter, so each impression joins to at most one row.
    """

    def period_index(time_col: str) -> Column:
        return F.floor(
            seconds_between(moment("0001-01-01"), F.col(time_col))
            / window.total_seconds()
        )

    event_time = F.col("event_time")
    is_same_period = F.col("period") == period_index("event_time")
    candidate_periods = F.explode(
        F.array(period_index("event_time"), period_index("event_time") - 1)
    )
    boundary_likes = materialize(
        filter_rate_events(events)
        .filter(is_like())
        .withColumn("period", candidate_periods)
        .groupBy(*USER_ITEM_KEY, "period")
        .agg(
            F.max(F.when(is_same_period, event_time)).alias("last"),
            F.min(F.when(~is_same_period, event_time)).alias("next"),
        )
    )
    joined = lookup_join(
        impressions.withColumn("period", period_index("served_at")),
        boundary_likes,
        [*USER_ITEM_KEY, "period"],
        "left",
    )
    converted = (F.col("last") >= F.col("served_at")) | (
        F.col("next") < F.col("served_at") + span(window)
    )
    return joined.select(
        *impressions.columns, converted.eqNullSafe(True).alias("converted")
    )


def experiment_readout(
    impressions: DataFrame, events: DataFrame, control_arm: str = "control"
) -> DataFrame:
    """Compute each arm's conversion rate, averaged over users so that highly active users do not dominate.

    Users who appear in more than one arm are excluded. ``lift`` is relative to ``control_arm``.
    """
    labelled = with_conversion(
        clean_impressions(impressions.filter(F.col("arm").isNotNull()).drop("slot")),
        events,
    )
    user_stats = (
        labelled.groupBy("user_id", "arm")
        .agg(F.count("*").alias("n"), F.count_if("converted").alias("wins"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_arms"),
            *(F.min(name).alias(name) for name in ("arm", "n", "wins")),
        )
        .filter("n_arms = 1")
    )
    conversion_rate = F.col("wins") / F.col("n")
    arm_stats = materialize(
        user_stats.groupBy("arm").agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_impressions"),
            F.sum("wins").alias("n_converted"),
            F.avg(conversion_rate).alias("mean_rate"),
            (F.stddev_samp(conversion_rate) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
    control_rate = (
        arm_stats.filter(F.col("arm") == control_arm).select("mean_rate").scalar()
    )
    return arm_stats.withColumn("lift", F.try_divide("mean_rate", control_rate))


def timeline(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Union impressions and rate events into one table or stream with ``TIMELINE_SCHEMA``, keeping duplicates."""
    impression_rows = impressions.filter(has_user_and_item()).select(
        *USER_ITEM_KEY, "served_at", F.lit(False), "impression_id", "slot"
    )
    rating_rows = filter_rate_events(events).select(
        *USER_ITEM_KEY, "event_time", F.lit(True), "event_id", F.lit(None).cast("int")
    )
    return impression_rows.union(rating_rows).toDF(
        *USER_ITEM_KEY, "time", "is_rating", "id", "slot"
    )


def attribute_ratings(
    timeline_df: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each rating to the latest impression of the same user-item pair less than ``window`` earlier.

    Expects a deduplicated ``timeline``. The as-of join forward-fills impressions, so it is linear even for a hot key.
    """
    impression = F.when(~F.col("is_rating"), F.struct("time", "id", "slot"))
    forward_filled = with_previous_value(
        timeline_df, USER_ITEM_KEY, ["time", "is_rating", "id"], impression, "showing"
    )
    return forward_filled.filter(
        F.col("is_rating") & (F.col("time") < F.col("showing.time") + span(window))
    ).select(
        F.col("id").alias("event_id"),
        F.col("showing.id").alias("impression_id"),
        *USER_ITEM_KEY,
        "showing.slot",
        seconds_between(F.col("showing.time"), F.col("time")).alias("delay_seconds"),
        F.col("showing.time").alias("served_at"),
    )


def daily_audiences(impressions: DataFrame) -> DataFrame:
    """Compute the exact ``n_impressions`` and a mergeable HyperLogLog ``sketch`` of users per item and day."""
    daily_impressions = clean_impressions(
        impressions.select(
            "impression_id", *USER_ITEM_KEY, calendar_date("served_at").alias("day")
        )
    )
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    return daily_impressions.groupBy("item_id", "day").agg(
        F.count("*").alias("n_impressions"), sketch
    )


def joint_audiences(audiences: DataFrame) -> DataFrame:
    """Merge audience summaries per item and day. The summaries must cover disjoint sets of impressions."""
    aggregates = F.sum("n_impressions").alias("n_impressions"), F.hll_union_agg(
        "sketch"
    ).alias("sketch")
    return audiences.groupBy("item_id", "day").agg(*aggregates)


def with_rolling_reach(audiences: DataFrame, window_days: int = 7) -> DataFrame:
    """Add ``reach`` to each ``daily_audiences`` row: estimated distinct users in the ``window_days`` ending that day."""
    exploded = audiences.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    windows = exploded.groupBy("item_id", F.date_add("day", "age").alias("day")).agg(
        F.sum(F.when(F.col("age") == 0, F.col("n_impressions"))).alias("n_impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
    )
    return windows.filter(F.col("n_impressions").isNotNull())
