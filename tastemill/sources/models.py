"""Factor model persistence, and a model registry that tracks the active version."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.vectors import is_valid_vector
from tastemill.model import FactorModel
from tastemill.sources.folders import Folder
from tastemill.sources.mllib import is_mllib_model, read_mllib_model
from tastemill.sources.scratch import scratch_scope


def filter_valid_vectors(factors: DataFrame, id_column: str, rank: int) -> DataFrame:
    """Return the rows of a factor table that are valid for scoring, with the id column renamed to ``id``."""
    return factors.filter(is_valid_vector("features", rank)).withColumnRenamed(
        id_column, "id"
    )


def drop_invalid_vectors(model: FactorModel) -> FactorModel:
    """Return the model without its invalid vectors."""
    users, items = (
        filter_valid_vectors(vectors, "id", model.rank)
        for vectors in (model.users, model.items)
    )
    return replace(model, users=users, items=items)


def find_invalid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Return ``id, features, reason`` for the rows that ``filter_valid_vectors`` drops."""
    reason = F.when(F.isnull("features"), "no_values").when(
        F.size("features") != rank, "bad_length"
    )
    invalid_vectors = vectors.filter(
        ~is_valid_vector("features", rank).eqNullSafe(True)
    )
    return invalid_vectors.select(
        "id", "features", reason.otherwise("bad_value").alias("reason")
    )


def from_mllib(model: ALSModel) -> FactorModel:
    """Convert a fitted ``ALSModel`` to a ``FactorModel``, casting ids to bigint and dropping invalid vectors."""
    sides = (
        factors.selectExpr("bigint(id) AS id", "features")
        for factors in (model.userFactors, model.itemFactors)
    )
    return FactorModel(
        *(filter_valid_vectors(side, "id", model.rank) for side in sides), model.rank
    )


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model written by ``persist_model``, dropping any invalid vectors.

    A ``ModelRegistry`` path resolves to its active version. A saved MLlib ``ALSModel`` is also supported,
    and its original ids are restored if it was exported by this package.
    """
    return drop_invalid_vectors(load_raw_model(spark, path))


def load_raw_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model like ``load_model``, but keep invalid vectors."""
    folder = Folder(spark, path)
    if is_mllib_model(folder):
        model = read_mllib_model(folder)
        return replace(
            model,
            users=model.users.drop("exported_id"),
            items=model.items.drop("exported_id"),
        )
    if not (folder / "model.json").exists():
        folder = ModelRegistry(folder).folder_in_service()
    metadata = (folder / "model.json").read_json()
    users, items = (
        spark.read.parquet((folder / side).path) for side in ("users", "items")
    )
    return FactorModel(users, items, metadata["rank"], metadata["params"])


def persist_model(model: FactorModel, path: str) -> FactorModel:
    """Atomically save the user vectors, item vectors and parameters, and return the reloaded model."""
    folder = Folder(model.users.sparkSession, path)
    if folder.exists():
        raise FileExistsError(
            f"{folder.path} exists; saved models are never overwritten"
        )
    return load_or_fit_model(folder, lambda: model)


def load_or_fit_model(folder: Folder, fit: Callable[[], FactorModel]) -> FactorModel:
    """Load the model in ``folder``, fitting and saving it first if it does not exist."""

    def fit_and_save(staging: Folder) -> None:
        with scratch_scope(folder.spark):
            model = fit()
            model.users.write.parquet((staging / "users").path)
            model.items.write.parquet((staging / "items").path)
        (staging / "model.json").record(
            lambda: {"rank": model.rank, "params": model.params}
        )

    return load_model(folder.spark, folder.once(fit_and_save).path)


def new_version_name() -> str:
    """Generate a unique version name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"


class ModelRegistry:
    """Stores named model versions and a log of promotions and rollbacks.

    Each log entry is one small file, so user and item vectors are switched atomically. Versions
    are never deleted. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self._path = folder.path
        self._versions = folder / "versions"
        self._switches = folder / "switches"

    def add(self, version: str, fit: Callable[[], FactorModel]) -> FactorModel:
        """Save a version without promoting it. An existing version is left unchanged."""
        return load_or_fit_model(self._versions / version, fit)

    def versions(self) -> list[str]:
        return self._versions.names()

    def version_in_service(self) -> str | None:
        lineage = self._lineage()
        return lineage[-1] if lineage else None

    def load(self, version: str) -> FactorModel:
        return load_model(self._versions.spark, (self._versions / version).path)

    def in_service(self) -> FactorModel:
        return load_model(self._versions.spark, self.folder_in_service().path)

    def folder_in_service(self) -> Folder:
        version = self.version_in_service()
        if version is None:
            raise LookupError(f"no model is saved or in service at {self._path}")
        return self._versions / version

    def promote(self, version: str) -> None:
        """Make a saved version the active one."""
        if version not in self.versions():
            raise LookupError(f"no saved model version {version!r}")
        if version != self.version_in_service():
            self._switch([*self._lineage(), version])

    def roll_back(self) -> None:
        """Roll back to the version that the active one replaced."""
        lineage = self._lineage()
        if len(lineage) < 2:
            raise LookupError("there is no earlier version to return to")
        self._switch(lineage[:-1])

    def _lineage(self) -> list[str]:
        """Return the chain of promoted versions, ending with the active one."""
        entry_ids = self._switches.numbers()
        return (self._switches / entry_ids[-1]).read_json() if entry_ids else []

    def _switch(self, lineage: list[str]) -> None:
        (self._switches / (max(self._switches.numbers(), default=0) + 1)).record(
            lambda: lineage
        )
