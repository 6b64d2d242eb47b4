"""Aggregate ratings per item in hourly tumbling windows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.times import calendar_date, truncate_to_hour, span
from tastemill.operators.events import filter_rate_events
from tastemill.operators.frames import sum_by
from tastemill.sources.arrivals import SeenIds
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed

WINDOW_KEYS = ["window_start", "item_id"]
RATER_SCHEMA = "window_start timestamp_ntz, item_id bigint, user_id bigint"
HOURLY_STATS_SCHEMA = "window_start timestamp_ntz, item_id bigint, n_events bigint, n_users bigint, total double"


class ItemWindows(StreamJob):
    """Aggregates the change feed per item and hour. Events delayed by more than ``max_delay`` are written to ``late``.

    Lateness is measured per event as ``arrived_at - event_time``. A watermark would make it depend on batch
    boundaries, and a single device whose clock runs ahead could close the windows for all users.
    """

    def __init__(self, folder: Folder, max_delay: timedelta = timedelta(hours=24)):
        super().__init__(folder)
        self.max_delay = max_delay
        self.seen = SeenIds(folder / "seen", "rating_events")
        self.raters = MergeTable(
            folder / "raters",
            RATER_SCHEMA,
            cluster_by=F.unix_date(calendar_date("window_start")),
        )
        self.hours = MergeTable(
            folder / "hours", HOURLY_STATS_SCHEMA, partial(sum_by, WINDOW_KEYS)
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_rate_events(events)

    def apply(self, batch: DataFrame, version: int) -> None:
        batch = self.seen.first_deliveries(batch, version)
        is_late = F.col("arrived_at") - F.col("event_time") > span(self.max_delay)
        (self.folder / "late" / f"batch={version}").stage(lambda: batch.filter(is_late))
        on_time_events = batch.filter(~is_late).withColumn(
            "window_start", truncate_to_hour("event_time")
        )
        existing_raters = self.raters.read(version - 1, near=on_time_events)
        batch_raters = on_time_events.select(*existing_raters.columns).distinct()
        new_raters = self.raters.commit(
            version,
            lambda: batch_raters.join(existing_raters, existing_raters.columns, "anti"),
        )
        event_deltas = on_time_events.selectExpr(
            *WINDOW_KEYS, "1 AS n_events", "0 AS n_users", "rating AS total"
        )
        user_deltas = new_raters.selectExpr(
            *WINDOW_KEYS, "0 AS n_events", "1 AS n_users", "0d AS total"
        )
        self.hours.commit(
            version, lambda: sum_by(WINDOW_KEYS, event_deltas.union(user_deltas))
        )

    def result(self) -> DataFrame:
        return (
            self.hours.read()
            .withColumn("mean_rating", F.col("total") / F.col("n_events"))
            .drop("total")
        )


def stream_item_windows(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    late_hours: int = 24,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream the change feed and count ratings and distinct users per item and hour, storing late events separately."""
    run = IncrementalRun(
        spark, out_dir, "stream_item_windows", tables_dir, late_hours=late_hours
    )
    job = ItemWindows(run, timedelta(hours=late_hours))
    return run_on_feeds(
        job, table_feed(run, tables_dir, "rating_events", batches), every=every
    )
