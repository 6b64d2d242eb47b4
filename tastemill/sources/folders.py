"""Write-once output on any Hadoop file system.

Output is written to a hidden path and renamed on completion, so readers never see partial
writes. This makes a job resumable without ever overwriting or deleting a caller's files. Like
Spark's streaming checkpoints, it requires a file system with atomic rename.
"""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path in shared storage. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: object) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the non-hidden entries."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self) -> list[int]:
        """Return the numeric entry names as integers, in ascending order."""
        return sorted(int(name) for name in self.names() if name.isdecimal())

    def files(self) -> DataFrame:
        """Recursively list ``path, length, modified`` for the non-hidden files at this path, without opening them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def once(self, write: Callable[["Folder"], object]) -> "Folder":
        """If this path does not exist, call ``write`` on a hidden sibling path and atomically rename it into place."""
        if not self.exists():
            staging = Folder(
                self.spark, f"{self._location.getParent()}/_attempt-{uuid.uuid4().hex}"
            )
            write(staging)
            if not self._files.rename(staging._location, self._location):
                raise OSError(f"could not rename {staging.path} to {self.path}")
        return self

    def stage(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table at this path, building and writing it first if it does not exist."""
        if self.exists():
            return self.spark.read.parquet(self.path)
        df = build()
        self.once(lambda staging: df.write.parquet(staging.path))
        return self.spark.read.schema(df.schema).parquet(self.path)

    def record(self, compute: Callable[[], Any], indent: int | None = 2) -> Any:
        """Read the small JSON value at this path, computing and writing it first if it does not exist."""
        return self.once(
            lambda staging: staging._write_json(compute(), indent)
        ).read_json()

    def read_json(self) -> Any:
        stream = self._files.open(self._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _write_json(self, value: Any, indent: int | None) -> None:
        stream = self._files.create(self._location, False)
        try:
            stream.write(json.dumps(value, indent=indent, sort_keys=True).encode())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, uniquely named folder. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/tastemill-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
