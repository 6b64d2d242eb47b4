"""Key-value stores for publishing recommendation lists: Redis, or a file-backed substitute.

Executors only overwrite or delete whole values, so writes are idempotent. A retried task or a
repeated publication leaves the store with the same content as a single attempt.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from functools import partial
from itertools import batched
from typing import Any, Protocol
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.limits import get_parallelism
from tastemill.sources.folders import Folder
from tastemill.sources.scratch import materialize

BATCH_SIZE = 1000
PUBLICATIONS_PER_SNAPSHOT = 16
PAYLOAD_SCHEMA = "key string, value string"
_ARROW_PAYLOAD_SCHEMA = pa.schema([("key", pa.string()), ("value", pa.string())])


class StoreClient(Protocol):
    """The subset of the Redis client interface required for publishing."""

    def mset(self, values: Mapping[str, str]) -> object: ...

    def delete(self, *keys: str) -> object: ...

    def close(self) -> object: ...


def publish_kv(
    payload: DataFrame,
    client_factory: Callable[[], StoreClient],
    batch_size: int = BATCH_SIZE,
) -> int:
    """Write ``key, value`` rows using one client per task and return the number of keys written.

    A null value deletes its key. Keys must be unique. Executes eagerly.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        with closing(client_factory()) as client:
            for batch in batches:
                for entries in batched(
                    zip(batch["key"].to_pylist(), batch["value"].to_pylist()),
                    batch_size,
                ):
                    if upserts := {
                        key: value for key, value in entries if value is not None
                    }:
                        client.mset(upserts)
                    if keys_to_delete := [
                        key for key, value in entries if value is None
                    ]:
                        client.delete(*keys_to_delete)
                n_written += batch.num_rows
        yield pa.record_batch({"written": [n_written]})

    counts = payload.select("key", "value").mapInArrow(
        write_partition, "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


class KeyValueStore(ABC):
    """A store that jobs can publish to and read back as a DataFrame, uniquely identified by ``address``."""

    address: str

    @abstractmethod
    def publish(self, payload: DataFrame) -> int:
        """Upsert the payload, deleting keys whose value is null, and return the key count."""

    @abstractmethod
    def read(self, prefix: str = "") -> DataFrame:
        """Return ``key, value`` rows for keys starting with ``prefix``, unaffected by later publications."""

    @abstractmethod
    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but look up the distinct ``key`` values without listing the store. Omits missing keys."""


class FileStore(KeyValueStore):
    """A store with one numbered Parquet directory per publication. Reads return the latest value per key.

    The full content is periodically compacted into ``snapshots``, and reads start from the latest snapshot.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.address = folder.path

    def publish(self, payload: DataFrame) -> int:
        latest_version = max(self.folder.numbers(), default=0)
        if len(self._current_parts()) >= PUBLICATIONS_PER_SNAPSHOT:
            (self.folder / "snapshots" / latest_version).stage(self.read)
        return publish_kv(
            payload,
            partial(_FileClient, (self.folder / (latest_version + 1)).create().path),
        )

    def read(self, prefix: str = "") -> DataFrame:
        entries = self.folder.spark.read.schema(PAYLOAD_SCHEMA).parquet(
            *self._current_parts()
        )
        publication = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        ).cast("bigint")
        matching = entries.withColumn("publication", publication).filter(
            F.col("key").startswith(prefix)
        )
        return (
            matching.groupBy("key")
            .agg(F.max_by("value", "publication").alias("value"))
            .dropna(subset="value")
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        return self.read().join(keys, "key", "semi")

    def _current_parts(self) -> list[str]:
        snapshots = (self.folder / "snapshots").numbers()[-1:]
        deltas = [
            version
            for version in self.folder.numbers()
            if version > max(snapshots, default=0)
        ]
        return [f"{self.address}/snapshots/{version}" for version in snapshots] + [
            f"{self.address}/{n}" for n in deltas
        ]


class _FileClient:
    """Writes a task's batches to a single file, which becomes visible to readers when the client is closed."""

    def __init__(self, folder_uri: str):
        self._files, dir_path = FileSystem.from_uri(
            quote(folder_uri.replace("s3a://", "s3://"), safe=":/@")
        )
        file_name = f"{uuid.uuid4().hex}.parquet"
        self._hidden = f"{dir_path}/_{file_name}"
        self._visible = f"{dir_path}/{file_name}"
        self._writer = pq.ParquetWriter(
            self._hidden, _ARROW_PAYLOAD_SCHEMA, filesystem=self._files
        )

    def mset(self, values: Mapping[str, str | None]) -> None:
        self._writer.write_table(
            pa.table(
                [list(values), list(values.values())], schema=_ARROW_PAYLOAD_SCHEMA
            )
        )

    def delete(self, *keys: str) -> None:
        self.mset(dict.fromkeys(keys))

    def close(self) -> None:
        self._writer.close()
        self._files.move(self._hidden, self._visible)


class RedisStore(KeyValueStore):
    """A Redis-backed store. Each task opens its own connection, using ``connect(address)`` if provided."""

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        connect: Callable[[str], Any] | None = None,
    ):
        self.spark = spark
        self.address = address
        self.connect = partial(connect or _connect_redis, address)

    def publish(self, payload: DataFrame) -> int:
        return publish_kv(payload, self.connect)

    def read(self, prefix: str = "") -> DataFrame:
        """Scan for matching keys with a single Redis cursor, then fetch their values in parallel."""
        scan = partial(
            _scan_keys, self.connect, re.sub(r"[\\*?\[\]]", r"\\\g<0>", prefix) + "*"
        )
        return self.read_keys(
            self.spark.range(1, numPartitions=1).mapInArrow(scan, "key string")
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        keys = (
            keys.select("key")
            .repartition(get_parallelism(self.spark), "key")
            .distinct()
        )
        return materialize(
            keys.mapInArrow(
                partial(_fetch_values, self.connect), PAYLOAD_SCHEMA
            ).dropna(subset="value")
        )


def _scan_keys(
    connect: Callable[[], Any], pattern: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as client:
        for keys in batched(
            client.scan_iter(match=pattern, count=BATCH_SIZE), BATCH_SIZE
        ):
            yield pa.record_batch({"key": keys})


def _fetch_values(
    connect: Callable[[], Any], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as client:
        for batch in batches:
            for keys in batched(batch["key"].to_pylist(), BATCH_SIZE):
                yield pa.record_batch(
                    [keys, client.mget(keys)], schema=_ARROW_PAYLOAD_SCHEMA
                )


def _connect_redis(url: str) -> Any:
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "publishing to Redis needs the 'redis' package on the executors"
        ) from error
    return redis.Redis.from_url(url, decode_responses=True)


def open_store(spark: SparkSession, address: KeyValueStore | str) -> KeyValueStore:
    """Open a Redis store for ``redis://`` or ``rediss://`` URLs, else a file store. Return a store instance as is."""
    if isinstance(address, KeyValueStore):
        return address
    if address.startswith(("redis://", "rediss://")):
        return RedisStore(spark, address)
    return FileStore(Folder(spark, address))
