"""Walk-forward backtesting of weekly retraining on historical events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.times import moment, truncate_to_week
from tastemill.operators.factorization import AlsSettings, fit_als_models
from tastemill.operators.metrics import rating_error
from tastemill.operators.scoring import predict_ratings
from tastemill.sources.scratch import materialize

PREDICTION_SCHEMA = (
    "week_start date, event_id bigint, user_id bigint, item_id bigint, rating double, "
    "n_train bigint, baseline double, prediction double"
)


def list_event_weeks(rated: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks that have rate events."""
    return sorted(
        row[0]
        for row in rated.select(truncate_to_week("event_time")).distinct().collect()
    )


def predict_weeks(
    snapshot: DataFrame, rated: DataFrame, weeks: Sequence[date], settings: AlsSettings
) -> DataFrame:
    """Predict the rate events in each of ``weeks`` with a model trained on the data known at the start of that week.

    An event is known from the later of its event time and arrival time. The weekly models are trained in shared
    passes over the data. Each row also gets its model's ``n_train`` and, as a ``baseline``, its mean training rating.
    """
    known_at = F.greatest("event_time", "arrived_at").alias("known_at")
    all_ratings = rated.select(*USER_ITEM_KEY, "rating", known_at).unionByName(
        snapshot, allowMissingColumns=True
    )
    rating_columns = [f"before_{i}" for i in range(len(weeks))]

    def rating_as_of(week: date, alias: str) -> Column:
        return F.max(
            F.when(
                F.isnull("known_at") | (F.col("known_at") < moment(week)),
                F.col("rating"),
            )
        ).alias(alias)

    train_df = materialize(
        all_ratings.groupBy(*USER_ITEM_KEY).agg(
            *map(rating_as_of, weeks, rating_columns)
        )
    )
    models = fit_als_models(train_df, [(column, settings) for column in rating_columns])

    stats_exprs = (
        F.struct(F.lit(week), F.count(column), F.avg(column))
        for week, column in zip(weeks, rating_columns)
    )
    exploded_stats = train_df.agg(F.array(*stats_exprs).alias("fits")).select(
        F.posexplode("fits").alias("model", "fit")
    )
    train_stats = materialize(
        exploded_stats.select("model", "fit.*").toDF(
            "model", "week_start", "n_train", "baseline"
        )
    )
    test_df = rated.select(
        truncate_to_week("event_time").alias("week_start"),
        "event_id",
        *USER_ITEM_KEY,
        "rating",
    )
    return predict_ratings(
        test_df.join(F.broadcast(train_stats), "week_start"), models, by=["model"]
    ).drop("model")


def compute_weekly_errors(predictions: DataFrame) -> DataFrame:
    """Aggregate the output of ``predict_weeks`` into weekly row counts, model RMSE and baseline RMSE."""
    n_events = (F.col("n_scored") + F.col("n_unscored")).alias("n_events")
    errors = rating_error(predictions, by=["week_start", "n_train"])
    return errors.select(
        "week_start", "n_train", n_events, "n_scored", "baseline_rmse", "rmse"
    )
