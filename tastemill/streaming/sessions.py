"""Sessionize ratings, handling late events that extend or merge existing sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import EVENT_ORDER, USER_ITEM_KEY
from tastemill.functions.times import moment, span
from tastemill.operators.events import (
    SESSION_GAP,
    filter_rate_events,
    aggregate_sessions,
)
from tastemill.operators.ordered import latest
from tastemill.operators.skew import lookup_join
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed

SESSION_KEYS = ["user_id", "session_start"]
EVENT_SCHEMA = (
    "user_id bigint, item_id bigint, event_time timestamp_ntz, event_id bigint"
)
SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "n_events bigint, n_items bigint, last_item_id bigint, version int"
)


class RatingSessions(StreamJob):
    """Consumes the change feed. Each batch recomputes its users' sessions, starting at the earliest affected one.

    Spark's session windows require a watermark, which would drop late events. Here, a session that is
    merged into another is deleted by writing a tombstone row with a null ``session_end``.
    """

    def __init__(self, folder: Folder, gap: timedelta = SESSION_GAP):
        super().__init__(folder)
        self.gap = gap
        user_hash = F.xxhash64("user_id")
        keep_latest = partial(latest, by=SESSION_KEYS, order=["version"])
        self.events = MergeTable(
            folder / "events",
            EVENT_SCHEMA,
            lambda df: df.distinct(),
            cluster_by=user_hash,
        )
        self.sessions = MergeTable(
            folder / "sessions", SESSION_SCHEMA, keep_latest, cluster_by=user_hash
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_rate_events(events).select(*USER_ITEM_KEY, *EVENT_ORDER)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.events.commit(version, lambda: batch)
        first_event_times = materialize(
            batch.groupBy("user_id").agg(F.min("event_time").alias("since"))
        )
        existing_sessions = self.sessions.read(
            version - 1,
            lambda sessions: lookup_join(sessions, first_event_times, "user_id"),
            near=first_event_times,
        )
        affected_keys = materialize(
            existing_sessions.filter(
                F.col("since") - F.col("session_end") <= span(self.gap)
            ).select(*SESSION_KEYS)
        )
        recompute_starts = materialize(
            first_event_times.union(affected_keys)
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        earliest_start = recompute_starts.agg(F.min("since")).first()[0]
        if earliest_start is None:
            return

        def filter_affected_events(events: DataFrame) -> DataFrame:
            recent_events = events.filter(F.col("event_time") >= moment(earliest_start))
            return (
                lookup_join(recent_events, recompute_starts, "user_id")
                .filter("event_time >= since")
                .drop("since")
            )

        recomputed_sessions = aggregate_sessions(
            materialize(
                self.events.read(
                    version, filter_affected_events, near=first_event_times
                )
            ),
            self.gap,
        )
        with_tombstones = recomputed_sessions.join(affected_keys, SESSION_KEYS, "full")
        self.sessions.commit(
            version, lambda: with_tombstones.withColumn("version", F.lit(version))
        )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter(F.col("session_end").isNotNull())
            .drop("version")
        )


def stream_rating_sessions(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    gap_minutes: int = 30,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream the change feed and group each user's ratings into sessions."""
    run = IncrementalRun(
        spark, out_dir, "stream_rating_sessions", tables_dir, gap_minutes=gap_minutes
    )
    job = RatingSessions(run, timedelta(minutes=gap_minutes))
    return run_on_feeds(
        job, table_feed(run, tables_dir, "rating_events", batches), every=every
    )
