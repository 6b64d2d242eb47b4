"""Refresh recommendation lists based on each user's most recent likes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import EVENT_ORDER, is_like
from tastemill.functions.vectors import mean_vector
from tastemill.model import FactorModel
from tastemill.operators.events import to_rating_changes
from tastemill.operators.ordered import top_k
from tastemill.operators.published import (
    USER_KEY_PREFIX,
    build_user_payload,
    parse_stored_lists,
)
from tastemill.operators.scoring import recommend_for_users, with_vectors
from tastemill.operators.states import PairStates
from tastemill.plans.inputs import InputTables
from tastemill.sources.folders import Folder
from tastemill.sources.runs import IncrementalRun, StoreLike
from tastemill.sources.scratch import materialize
from tastemill.sources.stores import KeyValueStore
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed


class ListRefresh(StreamJob):
    """Consumes the change feed and republishes recommendations for every user in each batch.

    A user's profile is the mean vector of the ``n_recent`` most recently liked items that they still like.
    If a user no longer has a profile, their key is deleted from the store.
    """

    def __init__(
        self,
        folder: Folder,
        store: KeyValueStore,
        item_vectors: DataFrame,
        rank: int,
        k: int = 10,
        n_recent: int = 5,
    ):
        super().__init__(folder)
        self.store = store
        self.item_vectors = item_vectors
        self.rank = rank
        self.k = k
        self.n_recent = n_recent
        self.pairs = PairStates(folder / "pairs")

    def prepare(self, events: DataFrame) -> DataFrame:
        return to_rating_changes(events)

    def apply(self, batch: DataFrame, version: int) -> None:
        users = materialize(self.pairs.add(batch, version).select("user_id").distinct())
        ratings = materialize(
            self.pairs.of(users, version).filter(F.col("rating").isNotNull())
        )
        likes = with_vectors(
            ratings.filter(is_like()), self.item_vectors, "item_id", "features"
        )
        recent_likes = top_k(
            likes,
            ["user_id"],
            [F.desc(column) for column in EVENT_ORDER],
            self.n_recent,
        )
        profiles = (
            recent_likes.groupBy("user_id")
            .agg(mean_vector("features", self.rank))
            .toDF("id", "features")
        )
        recommendations = recommend_for_users(
            FactorModel(profiles, self.item_vectors, self.rank), self.k, seen=ratings
        )
        self.store.publish(build_user_payload(users, recommendations))

    def result(self) -> DataFrame:
        return parse_stored_lists(self.store.read(USER_KEY_PREFIX))


def stream_refresh_lists(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    model_dir: str | None = None,
    k: int = 10,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream the change feed, republish a user's list whenever their ratings change, and return the stored lists."""
    run = IncrementalRun(
        spark, out_dir, "stream_refresh_lists", tables_dir, model_dir=model_dir, k=k
    )
    job = ListRefresh(
        run,
        run.store(store),
        *InputTables(spark, tables_dir).vectors("item", model_dir),
        k,
    )
    return run_on_feeds(
        job, table_feed(run, tables_dir, "rating_events", batches), every=every
    )
