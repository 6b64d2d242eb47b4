"""Keyed state tables for recurring jobs, clustered so that a batch reads little data beyond its own keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.operators.events import CHANGE_SCHEMA, pair_states
from tastemill.operators.frames import SIDES, union_with_label
from tastemill.operators.ordered import latest
from tastemill.operators.skew import lookup_join
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable

VECTOR_KEYS = ["side", "id"]


class _KeyedTable(MergeTable):
    def of(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, semi-joined on all columns of ``keys``, which should be materialized."""
        return self.read(
            version, lambda df: lookup_join(df, keys, keys.columns, "semi"), near=keys
        )


class PairStates(_KeyedTable):
    """The latest change for each user-item pair, clustered by user."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder, CHANGE_SCHEMA, pair_states, cluster_by=F.xxhash64("user_id")
        )

    def add(self, changes: DataFrame, version: int) -> DataFrame:
        """Commit a batch and return the latest change for each user-item pair in it."""
        return self.commit(version, lambda: pair_states(changes))


class VectorTable(_KeyedTable):
    """The latest version of each user and item vector, as ``side, id, features, version``."""

    def __init__(self, folder: Folder, start: FactorModel):
        schema = f"side string, id bigint, features {dict(start.users.dtypes)['features']}, version int"
        super().__init__(
            folder,
            schema,
            lambda df: latest(df, VECTOR_KEYS, ["version"]),
            cluster_by=F.xxhash64("id"),
        )
        self.rank = start.rank
        self.add(start, 0)

    def add(self, model: FactorModel, version: int) -> None:
        vectors_by_side = {
            side: vectors.select("id", "features")
            for side, vectors in model.sides().items()
        }
        self.commit(
            version,
            lambda: union_with_label("side", vectors_by_side).withColumn(
                "version", F.lit(version)
            ),
        )

    def as_model(self, vectors: DataFrame) -> FactorModel:
        users, items = (
            vectors.filter(F.col("side") == side).select("id", "features")
            for side in SIDES
        )
        return FactorModel(users, items, self.rank)
