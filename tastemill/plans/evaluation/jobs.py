"""Jobs that evaluate prediction accuracy and recommendation quality."""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import is_like
from tastemill.operators import backtest, impressions, list_metrics, metrics, scoring
from tastemill.operators.factorization import AlsSettings
from tastemill.operators.frames import union_tables
from tastemill.operators.ratings import liked_pairs, split_ratings, get_train_and_test
from tastemill.plans.inputs import InputTables
from tastemill.plans.training.jobs import stage_tuned_model
from tastemill.sources.arrivals import IncrementalIngest
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun, Run
from tastemill.sources.scratch import materialize

# Weekly models fitted per batch. They share scans of the ratings, but an interrupted batch is recomputed in full.
WEEKS_PER_FIT = 8


def evaluate_model_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    ranks: Sequence[int] = (5, 10),
    regs: Sequence[float] = (0.1, 0.3),
    folds: int = 3,
    k: int = 10,
) -> DataFrame:
    """Tune and refit on the training set, then compute error and ranking metrics on the test set.

    Writes the ``split``, the ``tuning`` results, the selected ``model``, and the ``predictions`` and
    ``lists`` used for the metrics. Returns a single row of metrics.
    """
    run = Run(
        spark,
        out_dir,
        "evaluate_model_job",
        tables_dir,
        ranks=ranks,
        regs=regs,
        folds=folds,
        k=k,
    )
    train, test = get_train_and_test(
        (run / "split").stage(
            lambda: split_ratings(InputTables(spark, tables_dir).ratings())
        )
    )
    _, model = stage_tuned_model(run, train, ranks, regs, folds)
    n_train, train_mean = train.agg(F.count("*"), F.avg("rating")).first()
    with_baseline = test.withColumn("baseline", F.lit(train_mean).cast("double"))
    predictions = (run / "predictions").stage(
        lambda: scoring.predict_ratings(with_baseline, model)
    )
    lists = (run / "lists").stage(
        lambda: scoring.recommend_for_users(model, k, seen=train)
    )

    quality = (
        list_metrics.ranking_metrics(lists, test.filter(is_like()), k, users=train)
        .select(F.struct("*"))
        .scalar()
    )
    summary = metrics.rating_error(predictions).withColumn("quality", quality)
    return summary.select(
        F.lit(model.rank).alias("rank"),
        F.lit(model.params["reg"]).alias("reg"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        (F.col("n_scored") + F.col("n_unscored")).alias("n_test"),
        "n_scored",
        "baseline_rmse",
        "rmse",
        "mae",
        "quality.*",
    )


def rolling_backtest(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    rank: int = 10,
    reg: float = 0.1,
) -> DataFrame:
    """Backtest weekly retraining: fit on the data available each Monday and measure the error on that week."""
    inputs = InputTables(spark, tables_dir)
    settings = AlsSettings(rank, reg)
    run = Run(spark, out_dir, "rolling_backtest", tables_dir, settings=settings)
    rate_events = (run / "rate_events").stage(inputs.rate_events)
    predictions = [spark.createDataFrame([], backtest.PREDICTION_SCHEMA).limit(0)]
    for weeks in batched(backtest.list_event_weeks(rate_events), WEEKS_PER_FIT):
        predict = partial(
            backtest.predict_weeks, inputs.ratings(), rate_events, weeks, settings
        )
        predictions.append(
            (run / "predictions" / f"first_week={weeks[0]}").stage(predict)
        )
    return backtest.compute_weekly_errors(union_tables(predictions))


def rating_error(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Measure the model's error on the cleaned ratings and count the user-item pairs it cannot score."""
    return metrics.rating_error(
        _predict_snapshot_ratings(InputTables(spark, tables_dir), model_dir)
    )


def approx_error_quantiles(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of the model's absolute error for each item."""
    return metrics.error_quantiles(
        _predict_snapshot_ratings(InputTables(spark, tables_dir), model_dir)
    )


def error_by_activity(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Break down the model's error on new ratings by the historical rating counts of the user and the item."""
    inputs = InputTables(spark, tables_dir)
    change_feed = inputs.table("rating_events")
    predictions = scoring.predict_ratings(
        inputs.rate_events(), inputs.model(model_dir), sized_like=change_feed
    )
    return metrics.error_by_activity(
        predictions, inputs.ratings(), sized_like=change_feed
    )


def ranking_metrics(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """Compute precision, recall, MAP and NDCG of the top-k candidates against the items users later liked."""
    inputs = InputTables(spark, tables_dir)
    relevant_pairs = liked_pairs(inputs.table("rating_events").filter("kind = 'rate'"))
    return list_metrics.ranking_metrics(inputs.lists(k), relevant_pairs, k)


def last_like_position(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Find where the model ranks each user's latest newly liked item among all the items they had not rated."""
    inputs = InputTables(spark, tables_dir)
    seen = materialize(inputs.rated_pairs().distinct())
    return list_metrics.last_like_positions(
        inputs.table("rating_events"), seen, inputs.model(model_dir)
    )


def list_coverage(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """Measure the catalog coverage and item concentration of the top-k candidate lists."""
    inputs = InputTables(spark, tables_dir)
    return list_metrics.list_coverage(
        inputs.lists(k), inputs.offered(), inputs.ratings()
    )


def experiment_readout(
    spark: SparkSession, tables_dir: str, *, control: str = "control"
) -> DataFrame:
    """Compare experiment arms by the per-user rate at which shown items were liked within a day."""
    inputs = InputTables(spark, tables_dir)
    return impressions.experiment_readout(
        inputs.table("impressions"), inputs.table("rating_events"), control
    )


def approx_item_reach(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate, for every day, how many distinct users were shown each item over the trailing ``days``.

    One sketch per item and day is stored in ``daily``. A rerun on the same directory reads only new log
    files and merges their new impressions into the matching days, however late they arrive.
    """
    run = IncrementalRun(spark, out_dir, "approx_item_reach", tables_dir)
    daily_sketches = MergeTable(
        run / "daily", impressions.AUDIENCE_SCHEMA, impressions.joint_audiences
    )
    for version, batch in enumerate(
        IncrementalIngest(run / "intake", tables_dir, "impressions").batches(1)
    ):
        daily_sketches.commit(version, partial(impressions.daily_audiences, batch))
    return impressions.with_rolling_reach(daily_sketches.read(), days)


def _predict_snapshot_ratings(inputs: InputTables, model_dir: str | None) -> DataFrame:
    return scoring.predict_ratings(
        inputs.ratings(), inputs.model(model_dir), sized_like=inputs.table("ratings")
    )
