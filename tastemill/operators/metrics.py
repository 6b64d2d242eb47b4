"""Error metrics for a model's rating predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.operators.frames import SIDES, explode_by_side, select_side
from tastemill.operators.scoring import predict_ratings
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

# Minimum number of ratings for each activity band.
ACTIVITY_BANDS = {"many": 100, "some": 10, "few": 1}
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def error() -> Column:
    """Return the signed error ``prediction - rating``, or null where there is no prediction."""
    return F.col("prediction") - F.col("rating")


def root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def rating_error(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scored, n_unscored, rmse, mae``, overall or per group.

    If there is a ``baseline`` prediction column, also compute ``baseline_rmse`` over the same scored rows.
    """
    metrics = [
        F.count("prediction").alias("n_scored"),
        F.count_if(F.isnull("prediction")).alias("n_unscored"),
        root_mean_square(error()).alias("rmse"),
        F.avg(F.abs(error())).alias("mae"),
    ]
    if "baseline" in predictions.columns:
        baseline_error = F.when(
            F.isnotnull("prediction"), F.col("baseline") - F.col("rating")
        )
        metrics.append(root_mean_square(baseline_error).alias("baseline_rmse"))
    return predictions.groupBy(*by).agg(*metrics)


def compare_models(
    ratings: DataFrame, stored_model: FactorModel, new_model: FactorModel
) -> DataFrame:
    """Compare RMSE on the ratings that both models can score; ``promoted`` is true if the new model's is lower."""
    with_stored_error = predict_ratings(ratings, stored_model).select(
        *ratings.columns, error().alias("stored_error")
    )
    return (
        predict_ratings(with_stored_error, new_model, sized_like=ratings)
        .dropna(subset=["stored_error", "prediction"])
        .agg(
            F.count("*").alias("n_events"),
            root_mean_square(F.col("stored_error")).alias("stored_rmse"),
            root_mean_square(error()).alias("new_rmse"),
        )
        .withColumn(
            "promoted", (F.col("new_rmse") < F.col("stored_rmse")).eqNullSafe(True)
        )
    )


def error_by_activity(
    predictions: DataFrame, history: DataFrame, sized_like: DataFrame
) -> DataFrame:
    """Break down the error by user and item rating counts in ``history``: none, few, some or many.

    Skewed keys are detected in ``sized_like``, the stored table that the predictions are derived from.
    """
    band = F.coalesce(
        *(
            F.when(F.col("count") >= min_ratings, name)
            for name, min_ratings in ACTIVITY_BANDS.items()
        )
    )
    bands = materialize(
        explode_by_side(history)
        .groupBy("side", "id")
        .count()
        .select("side", "id", band.alias("band"))
    )
    with_bands = predictions
    for side in SIDES:
        with_bands = lookup_join(
            with_bands, select_side(bands, side), f"{side}_id", "left", sized_like
        ).fillna("none", f"{side}_band")
    return with_bands.groupBy("user_band", "item_band").agg(
        F.count("*").alias("n_events"),
        F.count("prediction").alias("n_scored"),
        root_mean_square(error()).alias("rmse"),
        F.avg(error()).alias("mean_error"),
    )


def error_quantiles(predictions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute each item's prediction count and absolute error quantiles, with a relative rank error of ``1 / accuracy``.

    Quantile sketches are small and mergeable, so a popular item's errors are never collected in one task.
    """
    quantiles = F.percentile_approx(
        F.abs(error()), list(ERROR_QUANTILES.values()), accuracy
    )
    return (
        predictions.groupBy("item_id")
        .agg(F.count("prediction").alias("n"), quantiles.alias("quantiles"))
        .filter("n > 0")
        .select(
            "item_id",
            "n",
            *(
                F.get("quantiles", index).alias(name)
                for index, name in enumerate(ERROR_QUANTILES)
            ),
        )
    )
