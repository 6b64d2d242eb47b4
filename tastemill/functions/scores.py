"""Helpers for validating, rounding and ordering scores.

Scores are rounded before comparison so that rankings do not depend on floating-point
summation order.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6
# Scores that differ by more than this cannot round to the same value.
ROUNDING_MARGIN = 1.5 * 10**-SCORE_DECIMALS
# At or above this magnitude a double has no digits left to round off, and scaling it up could overflow.
MAX_ROUNDABLE_SCORE = 2.0**53 / 10**SCORE_DECIMALS


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def round_score(score: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round the score half away from zero."""
    return F.round(score, decimals)


def round_score_array(scores: np.ndarray) -> np.ndarray:
    """Round a NumPy array like ``round_score``, for use inside tasks. Negative zero is normalised to 0.0."""
    scale = 10.0**SCORE_DECIMALS
    magnitudes = np.minimum(np.abs(scores), MAX_ROUNDABLE_SCORE)
    return (
        np.where(
            magnitudes < MAX_ROUNDABLE_SCORE,
            np.copysign(np.floor(magnitudes * scale + 0.5), scores) / scale,
            scores,
        )
        + 0.0
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def ranking_order(tie_breaker: str = "item_id", score: str = "score") -> list[Column]:
    """Return the sort order used by all rankings: score descending, then id ascending to break ties."""
    return [F.col(score).desc(), F.col(tie_breaker).asc()]


def ceil_fraction(total: int, fraction: float) -> int:
    """Return ``ceil(total * fraction)``, treating ``fraction`` as an exact decimal to avoid floating-point error."""
    return math.ceil(total * Fraction(str(fraction)))
