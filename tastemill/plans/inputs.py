"""Accessors for the raw and cleaned input tables used by jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemill.model import FactorModel
from tastemill.operators.events import rate_events
from tastemill.operators.frames import SIDES
from tastemill.operators.lists import top_k_per_user, clean_candidates
from tastemill.operators.ratings import clean_ratings, liked_pairs, rated_pairs
from tastemill.sources.models import (
    load_model,
    load_raw_model,
    drop_invalid_vectors,
    filter_valid_vectors,
)
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import read_table

# Dimension of the vectors in the user_factors and item_factors tables.
STORED_RANK = 12


@dataclass(frozen=True)
class InputTables:
    """A directory of input tables, read lazily on access."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.tables_dir, name)

    def ratings(self) -> DataFrame:
        """Return the cleaned snapshot, with one rating from 1 to 5 per user-item pair."""
        return clean_ratings(self.table("ratings"))

    def stored_ratings(self) -> DataFrame:
        """Materialize ``ratings`` to scratch storage, for jobs that read them several times."""
        return materialize(self.ratings())

    def rated_pairs(self) -> DataFrame:
        """Return the user-item pairs of the cleaned snapshot. May contain duplicates."""
        return rated_pairs(self.table("ratings"))

    def likes(self) -> DataFrame:
        """Return the user-item pairs rated 4 or higher in the snapshot."""
        return liked_pairs(self.table("ratings"))

    def rate_events(self) -> DataFrame:
        """Return the deduplicated change feed events that set a rating."""
        return rate_events(self.table("rating_events"))

    def open_accounts(self) -> DataFrame:
        """Return the accounts that have not been closed."""
        return self.table("accounts").filter("closed_at IS NULL")

    def offered(self) -> DataFrame:
        """Return the available catalog items."""
        return self.table("item_catalog").filter("available")

    def candidates(self) -> DataFrame:
        """Return the upstream candidates, with one scored row per user-item pair."""
        return clean_candidates(self.table("candidates"))

    def lists(self, k: int) -> DataFrame:
        """Return the top ``k`` candidates for each user."""
        return top_k_per_user(self.candidates(), k)

    def store_dump(self) -> DataFrame:
        """Return the dump of previously published store entries as ``key, value`` rows."""
        return self.table("store_entries").toDF("key", "value")

    def vectors(self, side: str, model_dir: str | None = None) -> tuple[DataFrame, int]:
        """Return the user or item vectors of ``model`` and its rank, for jobs that need only one side."""
        if model_dir is None:
            return (
                filter_valid_vectors(
                    self.table(f"{side}_factors"), f"{side}_id", STORED_RANK
                ),
                STORED_RANK,
            )
        saved_model = load_model(self.spark, model_dir)
        return saved_model.sides()[side].select("id", "features"), saved_model.rank

    def model(self, model_dir: str | None = None) -> FactorModel:
        """Load the model from ``model_dir``, or from the two factor tables by default, dropping invalid vectors."""
        return drop_invalid_vectors(self.raw_model(model_dir))

    def raw_model(self, model_dir: str | None = None) -> FactorModel:
        """Load the same model as ``model`` without dropping invalid vectors."""
        if model_dir is not None:
            return load_raw_model(self.spark, model_dir)
        users, items = (
            self.table(f"{side}_factors").toDF("id", "features") for side in SIDES
        )
        return FactorModel(users, items, STORED_RANK)
