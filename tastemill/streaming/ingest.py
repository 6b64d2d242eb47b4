"""Upsert rating files into a table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.operators.lines import (
    classify_lines,
    parse_lines,
    split_valid_and_rejected,
)
from tastemill.plans.inputs import InputTables
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun, Run
from tastemill.sources.text_files import read_lines_stream
from tastemill.streaming.base import StreamJob
from tastemill.streaming.feeds import Feed, archived_files_feed, run_on_feeds

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, n_lines bigint"


class FileIngest(StreamJob):
    """Maintains the maximum rating and valid line count per user-item pair, seeded from a ratings ``snapshot``.

    Consumes ``read_lines_stream``. Invalid lines are written to ``quarantine`` with their file and rejection reason.
    """

    def __init__(self, folder: Folder, snapshot: DataFrame, sep: str = "::"):
        super().__init__(folder)
        self.sep = sep
        self.ratings = MergeTable(folder / "ratings", RATING_SCHEMA, _merge)
        self.ratings.commit(
            0, lambda: snapshot.withColumn("n_lines", F.lit(0).cast("bigint"))
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return classify_lines(parse_lines(lines, self.sep))

    def apply(self, batch: DataFrame, version: int) -> None:
        valid, rejected = split_valid_and_rejected(batch)
        (self.folder / "quarantine" / f"batch={version}").stage(lambda: rejected)
        self.ratings.commit(
            version, lambda: _merge(valid.withColumn("n_lines", F.lit(1)))
        )

    def result(self) -> DataFrame:
        return self.ratings.read()


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"), F.sum("n_lines").alias("n_lines")
    )


def stream_ingest_rating_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    sep: str = "::",
    batches: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Stream rating files from a directory and upsert their valid lines into the snapshot.

    If ``files_dir`` is omitted, replay the files archived in ``rating_lines``.
    """
    run_cls = Run if files_dir is None else IncrementalRun
    run = run_cls(
        spark,
        out_dir,
        "stream_ingest_rating_files",
        tables_dir,
        files_dir=files_dir,
        sep=sep,
        batches=batches,
    )
    feed = (
        archived_files_feed(run, tables_dir, batches)
        if files_dir is None
        else Feed(read_lines_stream(spark, files_dir))
    )
    return run_on_feeds(
        FileIngest(run, InputTables(spark, tables_dir).ratings(), sep),
        feed,
        every=every,
    )
