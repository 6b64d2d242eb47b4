"""Incrementally maintain each item's rating count and mean as ratings are inserted, updated and deleted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, is_like
from tastemill.operators.events import pair_states, to_rating_changes
from tastemill.operators.frames import union_with_label, sum_by
from tastemill.operators.states import PairStates
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed

# Decimal totals make retractions exact, so floating-point error does not accumulate over the life of the stream.
TOTAL_TYPE = "decimal(38, 16)"
ITEM_SCHEMA = f"item_id bigint, n_ratings bigint, n_likes bigint, total {TOTAL_TYPE}"


class ItemAverages(StreamJob):
    """Aggregates the change feed by retracting each affected user-item pair's old state and adding its new one."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.pairs = PairStates(folder / "pairs")
        self.items = MergeTable(
            folder / "items", ITEM_SCHEMA, partial(sum_by, ["item_id"])
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return to_rating_changes(events)

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_states = self.pairs.add(batch, version)
        previous_states = materialize(
            self.pairs.of(batch_states.select(*USER_ITEM_KEY), version - 1)
        )
        signed_states = union_with_label(
            "sign",
            {
                -1: previous_states,
                1: pair_states(previous_states.unionByName(batch_states)),
            },
        )
        deltas = signed_states.filter(F.col("rating").isNotNull()).select(
            "item_id",
            F.col("sign").alias("n_ratings"),
            (F.col("sign") * is_like().cast("int")).alias("n_likes"),
            (F.col("sign") * F.col("rating")).cast(TOTAL_TYPE).alias("total"),
        )
        self.items.commit(version, lambda: sum_by(["item_id"], deltas))

    def result(self) -> DataFrame:
        mean_rating = (F.col("total").cast("double") / F.col("n_ratings")).alias(
            "mean_rating"
        )
        return (
            self.items.read()
            .filter("n_ratings > 0")
            .select("item_id", "n_ratings", "n_likes", mean_rating)
        )


def stream_item_averages(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream the change feed and maintain each item's rating count, like count and mean rating."""
    run = IncrementalRun(spark, out_dir, "stream_item_averages", tables_dir)
    job = ItemAverages(run)
    return run_on_feeds(
        job, table_feed(run, tables_dir, "rating_events", batches), every=every
    )
