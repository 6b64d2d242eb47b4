"""The matrix factorization model produced by training and used for scoring."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FactorModel:
    """User and item factor vectors whose dot product predicts a rating.

    Attributes:
        users: ``id, features`` rows with one valid factor vector per user.
        items: ``id, features`` rows with one valid factor vector per item.
        rank: The dimension of the factor vectors.
        params: The training parameters, saved with the model.
    """

    users: DataFrame
    items: DataFrame
    rank: int
    params: dict[str, Any] = field(default_factory=dict)

    def sides(self) -> dict[str, DataFrame]:
        """Return the factor DataFrames keyed by ``user`` and ``item``."""
        return {"user": self.users, "item": self.items}
