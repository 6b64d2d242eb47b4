"""Spark session settings that let a few hundred rows exercise the code paths meant for billions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TIGHT_LIMITS = {
    "spark.tastemill.broadcast_rows": 5,
    "spark.tastemill.task_values": 400,
    "spark.tastemill.group_rows": 20,
    "spark.tastemill.block_vectors": 16,
    "spark.tastemill.tile_items": 16,
    "spark.tastemill.tile_users": 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 13,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
