"""Expose input tables as streaming sources and run streaming jobs on them."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.sources.arrivals import IncrementalIngest
from tastemill.sources.folders import Folder
from tastemill.sources.tables import read_table, table_path
from tastemill.sources.text_files import read_lines_stream, write_lines
from tastemill.streaming.base import StreamJob


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with optional callbacks that replay archived rows into its source."""

    stream: DataFrame
    deliveries: Sequence[Callable[[], object]] = ()


def table_feed(run: Folder, tables_dir: str, name: str, num_batches: int) -> Feed:
    """Stream a table, splitting its existing rows into approximately ``num_batches`` micro-batches.

    A directory is streamed in place, so files added later are picked up. A single file cannot be split
    across micro-batches, so its new rows are staged to an inbox directory one batch at a time.
    """
    spark = run.spark
    table = read_table(spark, tables_dir, name)
    location = Folder(spark, table_path(tables_dir, name))
    reader = spark.readStream.schema(table.schema)
    if not location.is_file():
        files_per_batch = max(1, math.ceil(len(table.inputFiles()) / num_batches))
        return Feed(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(location.path)
        )

    inbox = (run / "inbox" / name).create()
    input_batches = IncrementalIngest(run / "intake" / name, tables_dir, name).batches(
        num_batches
    )

    def stage_batch(index: int) -> None:
        (inbox / index).stage(lambda: input_batches[index])

    stream = reader.option("recursiveFileLookup", "true").parquet(inbox.path)
    return Feed(
        stream, [partial(stage_batch, index) for index in range(len(input_batches))]
    )


def archived_files_feed(run: Folder, tables_dir: str, num_batches: int) -> Feed:
    """Build a feed that replays the text files archived in ``rating_lines`` in ``num_batches`` groups."""
    archive = read_table(run.spark, tables_dir, "rating_lines")
    inbox = (run / "inbox").create()

    def stage_batch(index: int) -> None:
        lines = archive.filter(
            F.pmod(F.xxhash64("file_name"), F.lit(num_batches)) == index
        )
        (inbox / index).once(lambda folder: write_lines(lines, folder.path))

    return Feed(
        read_lines_stream(run.spark, inbox.path),
        [partial(stage_batch, index) for index in range(num_batches)],
    )


def run_on_feeds(
    job: StreamJob,
    *feeds: Feed,
    every: str | None = None,
    then: Callable[[], object] = lambda: None
) -> DataFrame:
    """Process all available data in the feeds, call ``then``, and return the job's result.

    If ``every`` is set (e.g. ``"5 minutes"``), keep running at that trigger interval until stopped before returning.
    """
    streams = [feed.stream for feed in feeds]
    for batch_callbacks in list(zip_longest(*(feed.deliveries for feed in feeds))) or [
        ()
    ]:
        for stage_batch in filter(None, batch_callbacks):
            stage_batch()
        job.catch_up(*streams)
    then()
    if every is not None:
        job.start(*streams, every=every).awaitTermination()
    return job.result()
