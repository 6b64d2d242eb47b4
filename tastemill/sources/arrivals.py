"""Incremental ingestion and deduplication for feeds with late, out-of-order and duplicate rows.

New rows are detected by source file and id, never by a timestamp watermark.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.times import calendar_date, moment
from tastemill.sources.clustering import cluster_for_write, bucket_pruning_filter
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import SCHEMAS, table_path

# Each feed's id column and a timestamp column that is identical across duplicates of a row. Neither is ever null.
FEED_KEYS = {
    "rating_events": ("event_id", "arrived_at"),
    "impressions": ("impression_id", "served_at"),
}


class SeenIds:
    """Deduplication state for a stream. A batch is checked only against the ids seen on the dates it covers."""

    def __init__(self, folder: Folder, feed: str):
        self._id, self._time = FEED_KEYS[feed]
        self._ids = MergeTable(
            folder, f"{self._id} bigint, day date", cluster_by=F.unix_date("day")
        )

    def first_deliveries(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the distinct rows whose ids no earlier version has seen, and record those ids. Idempotent."""
        dated_batch = batch.withColumn("day", calendar_date(self._time))
        new_rows = materialize(
            dated_batch.distinct().join(
                self._ids.read(version - 1, near=dated_batch), self._id, "anti"
            )
        )
        self._ids.commit(version, lambda: new_rows)
        return new_rows.select(*batch.columns)


class IncrementalIngest:
    """Ingests a feed table incrementally. Each run adds an increment with the rows not yet ingested."""

    def __init__(self, folder: Folder, tables_dir: str, feed: str):
        self._folder = folder
        self._source = Folder(folder.spark, table_path(tables_dir, feed))
        self._schema = SCHEMAS[feed]
        self._id, self._time = FEED_KEYS[feed]

    def batches(self, count: int) -> list[DataFrame]:
        """Return the batches of earlier calls, then up to ``count`` new ones of similar size in timestamp order.

        Only new or modified files are read. A batch may contain duplicates, but no id appears in two batches.
        """
        files = self._source.files()
        n_increments = len(self._folder.numbers())
        new_files = (
            files.join(self._stored("files"), files.columns, "anti")
            if n_increments
            else files
        ).toArrow()
        if len(new_files):
            (self._folder / n_increments).once(
                lambda increment: self._take(increment, new_files, count)
            )
        return [
            batch
            for number in self._folder.numbers()
            for batch in self._batches_of(self._folder / number)
        ]

    def _take(self, increment: Folder, files: pa.Table, count: int) -> None:
        spark = increment.spark
        day = F.unix_date(calendar_date(self._time))
        df = spark.read.schema(self._schema).parquet(*files["path"].to_pylist())
        if self._folder.numbers():
            df = df.join(
                self._stored("rows").filter(bucket_pruning_filter(df, day)),
                self._id,
                "anti",
            )
        quantiles = [(i + 1) / count for i in range(count)]
        staged_df = (increment / "rows").stage(lambda: cluster_for_write(df, day))
        boundaries, max_time = staged_df.agg(
            F.percentile_approx(self._time, quantiles), F.max(self._time)
        ).first()
        (increment / "ends.json").record(
            lambda: (
                []
                if max_time is None
                else [str(end) for end in sorted({*boundaries[:-1], max_time})]
            )
        )
        spark.createDataFrame(files).coalesce(1).write.parquet(
            (increment / "files").path
        )

    def _batches_of(self, increment: Folder) -> list[DataFrame]:
        df = increment.spark.read.schema(self._schema).parquet(
            (increment / "rows").path
        )
        time = F.col(self._time)
        ends = list(map(moment, (increment / "ends.json").read_json()))
        batch_filters = [time <= end for end in ends[:1]] + [
            (time > start) & (time <= end) for start, end in pairwise(ends)
        ]
        return list(map(df.where, batch_filters))

    def _stored(self, subdir: str) -> DataFrame:
        return self._folder.spark.read.parquet(
            *(
                f"{self._folder.path}/{number}/{subdir}"
                for number in self._folder.numbers()
            )
        )
