"""Base class for streaming jobs: query startup and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.sources.folders import Folder
from tastemill.sources.scratch import new_scratch_path, scratch_scope


class StreamJob(ABC):
    """A Structured Streaming query that stores its checkpoint and tables in one directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. A job commits to its
    tables under a version derived from that ID and reads prior state as of the previous version, so the
    retry completes the first attempt without double counting.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the tables from ``version - 1`` to ``version`` with one micro-batch of ``prepare``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(*streams).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Stage the batch so it is computed only once and downstream queries can use adaptive query execution.
        with scratch_scope(self.spark):
            self.apply(new_scratch_path(self.spark).stage(lambda: batch), batch_id + 1)
