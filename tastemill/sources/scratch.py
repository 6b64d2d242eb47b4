"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor and tells the optimizer its true
size. The application's scratch folder is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.folders import Folder, TemporaryFolder


class _ScratchScope:
    """Tracks the scratch table folder and the broadcast variables created within a scope."""

    def __init__(self, spark: SparkSession):
        self.folder = TemporaryFolder(Folder(spark, _current_root(spark)))
        self.broadcasts: list[Broadcast] = []

    @contextmanager
    def entered(self) -> Iterator[None]:
        token = _current_scope.set(self)
        try:
            yield
        finally:
            _current_scope.reset(token)

    def free(self) -> None:
        self.folder.remove()
        for broadcast_var in self.broadcasts:
            broadcast_var.destroy()


_application_roots: dict[tuple[str, str], str] = {}
_current_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> Folder:
    """Return a unique path in the scratch folder."""
    return Folder(spark, f"{_current_root(spark)}/{uuid.uuid4().hex}")


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    path = new_scratch_path(df.sparkSession).path
    df.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a small value. It lives until the current scratch scope ends, or the application if there is none."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if scope := _current_scope.get():
        scope.broadcasts.append(broadcast_var)
    return broadcast_var


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables and broadcast variables created inside the block when it exits."""
    scope = _ScratchScope(spark)
    try:
        with scope.entered():
            yield
    finally:
        scope.free()


class IterationScratch:
    """Scratch space for a loop in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._recent: list[_ScratchScope] = []

    def next(self) -> AbstractContextManager[None]:
        """Return a context manager for the next iteration. The last two iterations' tables outlive the loop."""
        if len(self._recent) == 2:
            self._recent.pop(0).free()
        self._recent.append(_ScratchScope(self._spark))
        return self._recent[-1].entered()


def _current_root(spark: SparkSession) -> str:
    if scope := _current_scope.get():
        return scope.folder.path
    shared_dir = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_roots:
        root = TemporaryFolder(Folder(spark, shared_dir))
        root.remove_at_exit()
        _application_roots[key] = root.path
    return _application_roots[key]
