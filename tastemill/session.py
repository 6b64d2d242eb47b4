"""Spark session setup and default configuration for the jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_settings(cores: int | None = None, memory: str = "4g") -> dict[str, str]:
    """Return Spark settings for local mode, where the fixed overhead of many short stages dominates run time."""
    return {
        "spark.master": f"local[{cores or '*'}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores or os.cpu_count()),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    name: str = "tastemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Values from ``spark-submit`` or ``settings`` override the defaults."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
