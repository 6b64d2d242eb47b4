"""Nightly job that incrementally updates ratings, user vectors and published lists between full retrainings."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.operators import events, published
from tastemill.operators.factorization import refit_users, replace_user_vectors
from tastemill.operators.lists import LIST_COLUMNS
from tastemill.operators.scoring import recommend_for_users
from tastemill.operators.states import PairStates
from tastemill.plans.inputs import InputTables
from tastemill.sources.arrivals import IncrementalIngest
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.models import ModelRegistry
from tastemill.sources.runs import IncrementalRun, StoreLike
from tastemill.sources.scratch import materialize, scratch_scope

# A user with no recommendations gets one tombstone row with a null rank, which supersedes any earlier night's list.
NIGHTLY_LIST_SCHEMA = (
    "user_id bigint, rank int, item_id bigint, score double, night int"
)


def nightly_update_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    model_dir: str | None = None,
    reg: float = 0.1,
    k: int = 10,
    nights: int = 3,
) -> DataFrame:
    """Merge new rating changes, refit the affected users, save the model and republish those users' lists.

    Events not yet merged into this directory, regardless of their timestamps, are processed in arrival order in up
    to ``nights`` batches; one is enough for a job scheduled every night. Batch boundaries and duplicate events do
    not affect the result. If a user ends up with no recommendations, their key is deleted. Unaffected users'
    vectors and keys are not modified. Returns the current lists of all users refitted so far.

    The snapshot and the model are read on the first run only, so use a new directory after a full retraining.
    """
    inputs = InputTables(spark, tables_dir)
    run = IncrementalRun(
        spark,
        out_dir,
        "nightly_update_job",
        tables_dir,
        model_dir=model_dir,
        reg=reg,
        k=k,
    )
    state = NightlyState(run, reg, k)
    target = run.store(store)
    state.begin(inputs.ratings, lambda: inputs.model(model_dir))
    for night, batch in enumerate(
        IncrementalIngest(run / "intake", tables_dir, "rating_events").batches(nights),
        1,
    ):
        step = f"published-night-{night}"
        if not run.has_published(target, step):
            with scratch_scope(spark):
                run.publish(target, state.advance(night, batch), step)
    return state.lists()


class NightlyState:
    """Persistent state of the nightly job: ``ratings``, the model ``registry`` and ``lists``, versioned by night.

    Each version is written only once, so an interrupted night can be safely retried.
    """

    def __init__(self, folder: Folder, reg: float, k: int):
        self._folder = folder
        self._reg = reg
        self._k = k
        self._ratings = PairStates(folder / "ratings")
        self._registry = ModelRegistry(folder / "registry")
        self._lists = MergeTable(
            folder / "lists", NIGHTLY_LIST_SCHEMA, _get_latest_lists
        )

    def begin(
        self,
        load_snapshot: Callable[[], DataFrame],
        load_model: Callable[[], FactorModel],
    ) -> None:
        """Store the initial ratings snapshot and model as version 0, unless already initialized."""
        if self._registry.version_in_service() is None:
            self._ratings.commit(0, lambda: events.snapshot_to_changes(load_snapshot()))
            self._registry.add(_version_name(0), load_model)
            self._registry.promote(_version_name(0))

    def advance(self, night: int, batch: DataFrame) -> DataFrame:
        """Apply one night's batch of events and return the ``key, value`` rows to publish to the store."""
        lists = self._lists.commit(
            night, lambda: self._refit(night, self._merge(night, batch))
        )
        return published.build_user_payload(
            lists.filter("coalesce(rank, 1) = 1"), lists.dropna(subset="rank")
        )

    def lists(self) -> DataFrame:
        return self._lists.read().dropna(subset="rank").select(*LIST_COLUMNS)

    def _merge(self, night: int, batch: DataFrame) -> DataFrame:
        """Merge valid events, quarantine invalid ones, and return the distinct users with valid events."""
        (self._folder / "quarantine" / f"night={night}").stage(
            lambda: events.invalid_events(batch)
        )
        return materialize(
            self._ratings.add(events.to_rating_changes(batch), night)
            .select("user_id")
            .distinct()
        )

    def _refit(self, night: int, users: DataFrame) -> DataFrame:
        """Refit these users' vectors, promote the updated model, and return their lists in ``NIGHTLY_LIST_SCHEMA``."""
        previous_model = self._registry.load(_version_name(night - 1))
        current_ratings = materialize(
            events.states_to_ratings(self._ratings.of(users, night)).drop("updated_at")
        )
        vectors = materialize(refit_users(current_ratings, previous_model, self._reg))
        self._registry.add(
            _version_name(night),
            lambda: replace_user_vectors(previous_model, users, vectors),
        )
        self._registry.promote(_version_name(night))
        lists = recommend_for_users(
            replace(previous_model, users=vectors), self._k, seen=current_ratings
        )
        return users.join(lists, "user_id", "left").withColumn("night", F.lit(night))


def _version_name(night: int) -> str:
    return f"night-{night}"


def _get_latest_lists(lists: DataFrame) -> DataFrame:
    recency_rank = F.rank().over(Window.partitionBy("user_id").orderBy(F.desc("night")))
    return lists.withColumn("age", recency_rank).filter("age = 1").drop("age")
