"""Skew detection and skew-aware joins."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType

from tastemill.limits import get_limits, get_parallelism

# Expected number of rows in the skew detection sample for a key that is exactly at the limit.
HEAVY_KEY_SAMPLE_HITS = 200
# Any key outside this many most frequent keys holds under 0.01% of the rows and needs no salting.
MAX_HEAVY_KEYS = 10_000


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed keys with too many rows for one task.

    Attributes:
        matches: Predicate that is true for rows with a skewed key, in any table with the same key columns.
        pieces: Number of salt buckets to spread each skewed key over.
    """

    matches: Column
    pieces: int

    def one_piece(self, *hash_cols: Column | str) -> Column:
        """Return a hash-based salt for rows with a skewed key, and 0 for all other rows."""
        return (
            F.when(self.matches, F.pmod(F.xxhash64(*hash_cols), F.lit(self.pieces)))
            .otherwise(0)
            .cast("int")
        )

    def every_piece(self) -> Column:
        """Replicate rows with a skewed key once per salt value; other rows appear once, with salt 0."""
        return F.explode(
            F.sequence(F.lit(0), F.when(self.matches, self.pieces - 1).otherwise(0))
        )


def heavy_keys(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HeavyKeys | None:
    """Find the keys with more than approximately ``limit`` rows, or return None if there are none.

    Detection uses a sample. Sampling error only affects how rows are routed, never the results.
    """
    limit = limit or get_limits(rows.sparkSession).group_rows
    fraction = min(1.0, HEAVY_KEY_SAMPLE_HITS / limit)
    hash_expr = f"xxhash64({', '.join(keys)})"
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.expr(hash_expr).alias("digest"))
        .count()
    )
    skewed_keys = (
        counts.filter(F.col("count") > limit * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HEAVY_KEYS)
    )
    if not skewed_keys:
        return None
    n_salts = math.ceil(skewed_keys[0]["count"] / fraction / limit)
    is_skewed = F.expr(
        f"{hash_expr} IN ({', '.join(f'{key.digest}L' for key in skewed_keys)})"
    )
    return HeavyKeys(is_skewed, min(n_salts, get_parallelism(rows.sparkSession)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    limit: int | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the skewed keys of ``rows`` and replicates the matching rows of ``lookup``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Skew detection evaluates ``rows`` one extra time,
    unless ``sized_like`` provides a stored table in which each key is roughly as frequent or more so.
    """
    skew = heavy_keys(rows if sized_like is None else sized_like, on, limit)
    if skew is None:
        return rows.join(lookup, list(on), how)
    atomic_names = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    hash_cols = [f"`{name.replace('`', '``')}`" for name in atomic_names]
    salt_col = f"_piece_{uuid.uuid4().hex}"
    # Include the partition id in the hash so that even exact duplicates are spread across tasks.
    salted = rows.withColumn(
        salt_col, skew.one_piece(F.spark_partition_id(), *hash_cols)
    )
    cast_lookup = lookup.withColumns(
        {key: F.col(key).try_cast(rows.schema[key].dataType) for key in on}
    )
    return salted.join(
        cast_lookup.withColumn(salt_col, skew.every_piece()), [*on, salt_col], how
    ).drop(salt_col)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast. Array columns are scanned only if the row count fits."""
    limits = get_limits(table.sparkSession)
    if table.count() > limits.broadcast_rows:
        return False
    array_cols = [
        field.name for field in table.schema if isinstance(field.dataType, ArrayType)
    ]
    element_counts = [F.zeroifnull(F.sum(F.array_size(name))) for name in array_cols]
    return (
        not array_cols or sum(table.agg(*element_counts).first()) <= limits.task_values
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a stored or materialized lookup table, by broadcast if it is small enough, else by ``salted_join``."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, sized_like=sized_like)


def repartition_unless_skewed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that later steps need no shuffle, unless any key is skewed."""
    return (
        rows
        if heavy_keys(rows, keys)
        else rows.repartition(get_parallelism(rows.sparkSession), *keys)
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with fewer files than cores so that expensive per-row work uses every core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if len(rows.inputFiles()) >= cores else rows.repartition(cores)
