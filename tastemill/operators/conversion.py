"""Logistic regression model of the probability that an impression converts to a like."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import (
    MAX_RATING,
    MIN_RATING,
    USER_ITEM_KEY,
    has_user_and_item,
    is_like,
)
from tastemill.functions.scores import clamp
from tastemill.model import FactorModel
from tastemill.operators.frames import SIDES, explode_by_side, select_side
from tastemill.operators.impressions import clean_impressions
from tastemill.operators.scoring import predict_ratings
from tastemill.operators.skew import repartition_unless_skewed, lookup_join
from tastemill.sources.scratch import materialize

FEATURES = [
    "slot_depth",
    "no_slot",
    "treated",
    "affinity",
    "no_affinity",
    "rated_before",
    "liked_before",
    "user_activity",
    "user_like_share",
    "item_activity",
    "item_like_share",
]
# Clip probabilities away from 0 and 1: no outcome is certain, and log-odds must stay finite for downstream consumers.
MIN_PROBABILITY = 1e-9


def build_conversion_features(
    impression_log: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Return the cleaned impressions from a stored log, with non-null ``FEATURES`` columns added.

    Features use the ratings snapshot and the stored model, never the outcomes. The log is shuffled while its rows
    are still narrow: by user-item pair to deduplicate and join the ratings, then by user to join both the factor
    vectors and the rating statistics.
    """
    # Signed-out rows would look like a single skewed user key and add a shuffle to every join by user.
    impression_log = impression_log.filter(has_user_and_item())
    impressions = clean_impressions(
        repartition_unless_skewed(impression_log, *USER_ITEM_KEY)
    )
    ratings = materialize(ratings)
    like_share = (F.count_if(is_like()) + 1) / (F.count("*") + 2)
    ratings_by_id = explode_by_side(ratings, "rating").groupBy("side", "id")
    rating_stats = materialize(
        ratings_by_id.agg(
            F.log1p(F.count("*")).alias("activity"), like_share.alias("like_share")
        )
    )

    def with_rating_stats(df: DataFrame, side: str) -> DataFrame:
        cold_start_defaults = {f"{side}_activity": 0.0, f"{side}_like_share": 0.5}
        return lookup_join(
            df,
            select_side(rating_stats, side),
            f"{side}_id",
            "left",
            sized_like=impression_log,
        ).fillna(cold_start_defaults)

    enriched = with_rating_stats(
        lookup_join(
            impressions, ratings, USER_ITEM_KEY, "left", sized_like=impression_log
        ),
        "user",
    )
    enriched = with_rating_stats(
        predict_ratings(enriched, model, sized_like=impression_log), "item"
    )

    def to_indicator(condition: Column) -> Column:
        return condition.eqNullSafe(True).cast("double")

    derived_features = {
        "slot_depth": F.log(F.greatest("slot", F.lit(1))),
        "no_slot": to_indicator(F.isnull("slot")),
        "treated": to_indicator(F.col("arm") != "control"),
        "affinity": clamp("prediction", MIN_RATING, MAX_RATING),
        "no_affinity": to_indicator(F.isnull("prediction")),
        "rated_before": to_indicator(F.isnotnull("rating")),
        "liked_before": to_indicator(is_like()),
    }
    return enriched.withColumns(derived_features).select(
        *impressions.columns, *FEATURES
    )


def fit_conversion_model(
    examples: DataFrame, reg: float = 1e-4, iterations: int = 25
) -> PipelineModel:
    """Fit a logistic regression of ``converted`` on ``FEATURES``, or a constant smoothed rate if a class is missing."""
    n_impressions, n_converted = examples.agg(
        F.count("*"), F.count_if("converted")
    ).first()
    if 0 < n_converted < n_impressions:
        regression = LogisticRegression(
            regParam=reg, maxIter=iterations, tol=1e-4, probabilityCol="outcomes"
        )
        stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    else:
        smoothed_rate = (n_converted + 1) / (n_impressions + 2)
        constant_predictor = SQLTransformer(
            statement=f"SELECT *, {1 - smoothed_rate}d AS no, {smoothed_rate}d AS yes FROM __THIS__"
        )
        stages = [
            constant_predictor,
            VectorAssembler(inputCols=["no", "yes"], outputCol="outcomes"),
        ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", F.col("converted").cast("double"))
    )


def predict_conversion(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted conversion ``probability``, strictly between 0 and 1."""
    probability = clamp(
        F.get(vector_to_array("outcomes"), 1), MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    return model.transform(examples).select(
        *examples.columns, probability.alias("probability")
    )
