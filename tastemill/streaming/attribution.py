"""Last-touch attribution of new ratings to recommendation impressions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.times import calendar_date, span
from tastemill.operators.impressions import (
    ATTRIBUTION_WINDOW,
    TIMELINE_SCHEMA,
    attribute_ratings,
    timeline,
)
from tastemill.operators.ordered import latest
from tastemill.operators.skew import lookup_join
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed

ATTRIBUTION_SCHEMA = (
    "event_id bigint, impression_id bigint, user_id bigint, item_id bigint, "
    "slot int, delay_seconds bigint, served_at timestamp_ntz"
)


class RatingAttribution(StreamJob):
    """Matches the impression log to the change feed, regardless of how late either side arrives.

    A stream-stream join would produce every impression-rating combination for a hot user-item key. Instead,
    both streams are written to one timeline table, and each batch reprocesses only its own keys on the days
    within the attribution window of its rows. A rating is reattributed if a more recent impression arrives late.
    """

    def __init__(
        self, folder: Folder, attribution_window: timedelta = ATTRIBUTION_WINDOW
    ):
        super().__init__(folder)
        self.within = attribution_window
        epoch_day = F.unix_date(calendar_date("time"))
        self.timeline = MergeTable(
            folder / "timeline",
            TIMELINE_SCHEMA,
            lambda df: df.distinct(),
            cluster_by=epoch_day,
        )
        self.credits = MergeTable(
            folder / "credits",
            ATTRIBUTION_SCHEMA,
            lambda df: latest(df, ["event_id"], ["served_at", "impression_id"]),
        )

    def prepare(self, impressions: DataFrame, events: DataFrame) -> DataFrame:
        return timeline(impressions, events)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.timeline.commit(version, lambda: batch)
        batch_keys = materialize(batch.select(*USER_ITEM_KEY).distinct())
        start_date, end_date = (
            (F.col("time") + span(offset)).cast("date")
            for offset in (-self.within, self.within)
        )
        days = batch.select(F.explode(F.sequence(start_date, end_date)).alias("time"))
        affected_events = self.timeline.read(
            version,
            lambda df: lookup_join(df, batch_keys, USER_ITEM_KEY, "semi"),
            near=days,
        )
        self.credits.commit(
            version,
            lambda: attribute_ratings(materialize(affected_events), self.within),
        )

    def result(self) -> DataFrame:
        return self.credits.read().drop("served_at")


def stream_rating_attribution(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    hours: int = 24,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream impressions and ratings, attributing each rating to the latest prior impression for its user and item."""
    run = IncrementalRun(
        spark, out_dir, "stream_rating_attribution", tables_dir, hours=hours
    )
    feeds = [
        table_feed(run, tables_dir, name, batches)
        for name in ("impressions", "rating_events")
    ]
    return run_on_feeds(
        RatingAttribution(run, timedelta(hours=hours)), *feeds, every=every
    )
