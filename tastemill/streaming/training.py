"""Update a factor model online from new ratings between full retraining runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.vectors import mean_vector
from tastemill.model import FactorModel
from tastemill.operators.events import pair_states, to_rating_changes
from tastemill.operators.factorization import update_vectors_online
from tastemill.operators.frames import explode_by_side
from tastemill.operators.metrics import rating_error
from tastemill.operators.scoring import predict_ratings
from tastemill.operators.states import VECTOR_KEYS, PairStates, VectorTable
from tastemill.plans.inputs import InputTables
from tastemill.sources.folders import Folder
from tastemill.sources.models import ModelRegistry
from tastemill.sources.runs import IncrementalRun
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed


class OnlineTraining(StreamJob):
    """Consumes the change feed and saves one model version per batch. Version 0 is the ``start`` model.

    Each batch updates user vectors, then item vectors, from the ratings that become current in that batch.
    Duplicates and ratings that were already superseded or deleted are ignored. Items get smaller updates
    because they have more history. New IDs are initialized to the mean user or item vector. The error on each
    batch is written to ``errors`` before training on it, so it measures held-out accuracy. Updates from a
    rating that is later deleted are not reverted until the next full retraining.

    Every ``release_every`` versions, the full model is saved to ``registry`` and promoted to serving.
    """

    def __init__(
        self,
        folder: Folder,
        start: FactorModel,
        user_inertia: float = 6.0,
        item_inertia: float = 20.0,
        release_every: int = 12,
    ):
        super().__init__(folder)
        self.rank = start.rank
        self.user_inertia = user_inertia
        self.item_inertia = item_inertia
        self.release_every = release_every
        self.registry = ModelRegistry(folder / "registry")
        self.pairs = PairStates(folder / "pairs")
        self.vectors = VectorTable(folder / "vectors", start)
        mean_vectors = (
            self.vectors.read(0)
            .groupBy("side")
            .agg(mean_vector("features", self.rank).alias("typical"))
        )
        self.typical = (folder / "typical").stage(lambda: mean_vectors)

    def prepare(self, events: DataFrame) -> DataFrame:
        return to_rating_changes(events)

    def apply(self, batch: DataFrame, version: int) -> None:
        ratings = self._newly_current(batch, version)
        model = self._vectors_for(ratings, version - 1)
        predictions = materialize(predict_ratings(ratings, model))
        (self.folder / "errors" / f"version={version}").stage(
            lambda: rating_error(predictions)
        )

        model = replace(
            model,
            users=materialize(
                update_vectors_online(predictions, model, "user", self.user_inertia)
            ),
        )
        predictions = materialize(predict_ratings(ratings, model))
        self.vectors.add(
            replace(
                model,
                items=update_vectors_online(
                    predictions, model, "item", self.item_inertia
                ),
            ),
            version,
        )
        if version % self.release_every == 0:
            self.release()

    def model(self, version: int | None = None) -> FactorModel:
        """Return the model as of ``version`` (default: latest), with user and item vectors from the same version."""
        return self.vectors.as_model(self.vectors.read(version))

    def result(self) -> DataFrame:
        """Return all vectors, each with the ``version`` that last updated it."""
        return self.vectors.read()

    def release(self) -> None:
        """Register the latest version as a full model and promote it to serving."""
        version = max(self.vectors.versions())
        self.registry.add(f"online-{version}", lambda: self.model(version))
        self.registry.promote(f"online-{version}")

    def _newly_current(self, changes: DataFrame, version: int) -> DataFrame:
        batch_states = self.pairs.add(changes, version)
        previous_states = materialize(
            self.pairs.of(batch_states.select(*USER_ITEM_KEY), version - 1)
        )
        changed_states = pair_states(previous_states.unionByName(batch_states)).join(
            previous_states, "event_id", "anti"
        )
        return materialize(
            changed_states.filter(F.col("rating").isNotNull()).select(
                *USER_ITEM_KEY, "rating"
            )
        )

    def _vectors_for(self, ratings: DataFrame, version: int) -> FactorModel:
        """Load the vectors for the users and items in ``ratings`` as of ``version``, initializing missing ones."""
        ids = materialize(explode_by_side(ratings).distinct())
        ids_with_vectors = ids.join(F.broadcast(self.typical), "side", "left").join(
            self.vectors.of(ids, version), VECTOR_KEYS, "left"
        )
        features = F.coalesce(
            "features", "typical", F.array_repeat(F.lit(self.rank**-0.5), self.rank)
        )
        return self.vectors.as_model(
            materialize(
                ids_with_vectors.select(*VECTOR_KEYS, features.alias("features"))
            )
        )


def stream_online_training(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    release_every: int = 12,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream the change feed, update the model's vectors incrementally, and return the final vectors.

    The model is promoted in the run's ``registry``, which scoring jobs can read, once the stream has
    caught up and after every ``release_every`` batches.
    """
    run = IncrementalRun(
        spark, out_dir, "stream_online_training", tables_dir, model_dir=model_dir
    )
    job = OnlineTraining(
        run,
        InputTables(spark, tables_dir).model(model_dir),
        release_every=release_every,
    )
    return run_on_feeds(
        job,
        table_feed(run, tables_dir, "rating_events", batches),
        every=every,
        then=job.release,
    )
