"""Size thresholds for selecting physical execution strategies. They never affect results."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.tastemill."


@dataclass(frozen=True)
class Limits:
    """Size thresholds, each configurable on the session as ``spark.tastemill.<field>``.

    Attributes:
        broadcast_rows: Maximum number of rows in a broadcast table.
        task_values: Maximum number of matrix or list elements that are held by one task or broadcast.
        group_rows: Row count above which a skewed key is split across several tasks.
        block_vectors: Vectors per side in one block of a shuffle-based vector comparison.
        tile_items: Items per side in one tile of an item-item matrix.
        tile_users: User count above which a tile is aggregated across several tasks.
    """

    broadcast_rows: int = 500_000
    task_values: int = 16_000_000
    group_rows: int = 50_000
    block_vectors: int = 50_000
    tile_items: int = 1024
    tile_users: int = 500_000


def get_limits(spark: SparkSession) -> Limits:
    """Read the limits from the session config, falling back to the defaults."""
    return Limits(
        *(
            int(spark.conf.get(SETTING_PREFIX + field.name, str(field.default)))
            for field in fields(Limits)
        )
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages, which AQE would otherwise size by bytes alone.

    This is the number of shuffle partitions, with a minimum of one per core. In local mode, Spark's
    default of 200 is ignored.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = (
        spark.conf.get(conf_key, "1")
        if sc.master.startswith("local")
        else spark.conf.get(conf_key)
    )
    return max(sc.defaultParallelism, int(n_partitions))
