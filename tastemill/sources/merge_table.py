"""A merge-on-read Parquet table that is updated through small increments instead of full rewrites."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tastemill.sources.clustering import (
    BUCKET,
    cluster_for_write,
    bucket_pruning_filter,
)
from tastemill.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]


class MergeTable:
    """A table of versioned, write-once increments whose rows are merged by key on read.

    The cost of an upsert depends on the size of its increment, not of the table. Commits are
    idempotent per version, and an interrupted commit leaves the previous version readable.

    Increments are the level-0 parts. Whenever a level accumulates ``fan_in`` parts, they are
    compacted into one part at the next level, so reads open few folders and each row is rewritten only
    a few times. A part is stored at ``<level>/<last version it covers>``. Superseded parts are retained
    so that old versions stay readable.

    Args:
        folder: The table location.
        schema: The table schema, as a DDL string.
        merge: Reduces rows to one per key. Must be associative: merging in steps must equal merging all at once.
            If omitted, the table is append-only.
        cluster_by: An integer expression derived from the key. Files are sorted by it so that reads with ``near``
            can skip data.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Transform | None = None,
        fan_in: int = 16,
        cluster_by: Column | None = None,
    ):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = (
            schema if cluster_by is None else f"{schema}, {BUCKET} int"
        )
        self._cluster_by = cluster_by
        self._merge = merge
        self._fan_in = fan_in

    def versions(self) -> list[int]:
        return (self._folder / 0).numbers()

    def commit(self, version: int, build: Callable[[], DataFrame]) -> DataFrame:
        """Write an increment unless that version already exists, and return its stored rows."""
        versions = self.versions()
        if version not in versions and version < max(versions, default=0):
            raise ValueError(f"version {version} is older than the table")
        increment = (self._folder / 0 / version).stage(lambda: self._laid_out(build()))
        level = 0
        while len(parts_to_compact := self._parts(version)[level]) >= self._fan_in:
            level += 1
            (self._folder / level / version).stage(
                partial(self._laid_out, self._merged(parts_to_compact))
            )
        return increment.drop(BUCKET)

    def append(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Commit an increment as the next version."""
        return self.commit(max(self.versions(), default=-1) + 1, build)

    def read(
        self,
        version: int | None = None,
        select: Transform | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``near`` prunes most keys whose ``cluster_by`` value does not occur in that DataFrame. ``select`` filters
        by key before the merge, so that other keys are not shuffled. It must keep all or none of a key's rows.
        """
        parts = self._parts(
            max(self.versions(), default=0) if version is None else version
        )
        return self._merged(
            [path for paths in parts.values() for path in paths], select, near
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.to(self._schema)
        return (
            df if self._cluster_by is None else cluster_for_write(df, self._cluster_by)
        )

    def _merged(
        self,
        paths: list[str],
        select: Transform | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        df = self._folder.spark.read.schema(self._stored_schema).parquet(*paths)
        if paths and near is not None:
            df = df.filter(bucket_pruning_filter(near, self._cluster_by))
        df = df.drop(BUCKET)
        selected_df = select(df) if select else df
        return self._merge(selected_df) if self._merge else selected_df

    def _parts(self, version: int) -> dict[int, list[str]]:
        """Return, by level, the paths of the fewest parts that cover each increment up to ``version`` exactly once."""
        parts, last_covered = {}, -1
        for level in reversed(self._folder.numbers()):
            end_versions = [
                end
                for end in (self._folder / level).numbers()
                if last_covered < end <= version
            ]
            parts[level] = [
                f"{self._folder.path}/{level}/{end}" for end in end_versions
            ]
            last_covered = max(end_versions, default=last_covered)
        return parts
