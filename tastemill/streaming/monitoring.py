"""Monitor the serving model's daily prediction error as new ratings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.times import calendar_date
from tastemill.model import FactorModel
from tastemill.operators.events import filter_rate_events
from tastemill.operators.frames import explode_by_side, sum_by
from tastemill.operators.metrics import error
from tastemill.operators.scoring import predict_ratings
from tastemill.operators.states import VectorTable
from tastemill.plans.inputs import InputTables
from tastemill.sources.arrivals import SeenIds
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun
from tastemill.sources.scratch import materialize, new_scratch_path
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import run_on_feeds, table_feed

DAILY_ERROR_SCHEMA = (
    "day date, n_scored bigint, n_unscored bigint, squared double, absolute double"
)


class PredictionError(StreamJob):
    """Consumes the change feed and accumulates prediction error sums by event date."""

    def __init__(self, folder: Folder, model: FactorModel):
        super().__init__(folder)
        self.vectors = VectorTable(new_scratch_path(self.spark), model)
        self.seen = SeenIds(folder / "seen", "rating_events")
        self.days = MergeTable(
            folder / "days", DAILY_ERROR_SCHEMA, partial(sum_by, ["day"])
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_rate_events(events)

    def apply(self, batch: DataFrame, version: int) -> None:
        new_ratings = self.seen.first_deliveries(batch, version)
        model = self.vectors.as_model(
            materialize(
                self.vectors.of(materialize(explode_by_side(new_ratings).distinct()))
            )
        )
        errors = predict_ratings(new_ratings, model).select(
            calendar_date("event_time").alias("day"),
            F.isnotnull("prediction").cast("int").alias("n_scored"),
            F.isnull("prediction").cast("int").alias("n_unscored"),
            (error() * error()).alias("squared"),
            F.abs(error()).alias("absolute"),
        )
        self.days.commit(version, lambda: sum_by(["day"], errors))

    def result(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("squared", "n_scored"))
        mae = F.try_divide("absolute", "n_scored")
        return self.days.read().select(
            "day", "n_scored", "n_unscored", rmse.alias("rmse"), mae.alias("mae")
        )


def stream_prediction_error(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Score the change feed with the model and maintain a table of daily RMSE and MAE."""
    run = IncrementalRun(
        spark, out_dir, "stream_prediction_error", tables_dir, model_dir=model_dir
    )
    job = PredictionError(run, InputTables(spark, tables_dir).model(model_dir))
    return run_on_feeds(
        job, table_feed(run, tables_dir, "rating_events", batches), every=every
    )
