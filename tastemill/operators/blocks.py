"""Blockwise comparison of two vector tables, with each pair of blocks compared in a single matrix multiplication.

The cross product is never materialized as rows. A kernel receives a block of queries and a block of targets, both
with ``id`` and ``features``, and returns only the results it needs to keep. A side is broadcast only after a count
confirms that it is small; otherwise both sides are partitioned into blocks of bounded size and shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.limits import get_limits, get_parallelism
from tastemill.operators.skew import lookup_join, ensure_parallelism
from tastemill.sources.scratch import broadcast, materialize

BLOCK_KEY = ["cell", "grid_row", "grid_column"]


@dataclass(frozen=True)
class BlockKernel:
    """A function of a query block and an id-sorted target block, with its output schema and vector dimension."""

    run: Callable[[pa.Table, pa.Table], pa.Table]
    schema: str
    width: int


@dataclass(frozen=True)
class ComparisonResult:
    """Kernel output. ``whole`` is true if each query was compared with all its targets at once, so no merge is needed."""

    rows: DataFrame
    whole: bool


def compare_all(
    queries: DataFrame,
    targets: DataFrame,
    kernel: BlockKernel,
    excluded: DataFrame | None = None,
    n_targets: int | None = None,
) -> ComparisonResult:
    """Compare every query with every target exactly once. Fastest when the targets are small enough to broadcast.

    ``excluded`` holds ``id, match_id`` pairs and may contain duplicates. The queries' ``excluded`` column passes
    the kernel only the exclusions for its target block, so each list is bounded by the block size.
    """
    n_targets = targets.count() if n_targets is None else n_targets
    if excluded is not None:
        excluded = lookup_join(
            excluded, targets.select(F.col("id").alias("match_id")), "match_id", "semi"
        )
    if not _can_broadcast(targets, n_targets, kernel):
        return _compare_all_blockwise(
            materialize(queries), targets, n_targets, kernel, excluded
        )

    if excluded is None:
        queries = ensure_parallelism(queries)
    else:
        queries = with_excluded_ids(
            queries.repartition(get_parallelism(queries.sparkSession), "id"), excluded
        )
    return ComparisonResult(
        _compare_with_broadcast(
            queries, targets.toArrow().sort_by("id"), kernel.run, kernel
        ),
        whole=True,
    )


def compare_broadcast_queries(
    queries: DataFrame, targets: DataFrame, kernel: BlockKernel
) -> ComparisonResult:
    """Like ``compare_all``, but broadcast the queries when they are small enough, to avoid shuffling the targets."""
    if not _can_broadcast(queries, queries.count(), kernel):
        return compare_all(queries, targets, kernel)

    def run_kernel(target_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return kernel.run(query_block, target_block.sort_by("id"))

    return ComparisonResult(
        _compare_with_broadcast(
            ensure_parallelism(targets), queries.toArrow(), run_kernel, kernel
        ),
        whole=False,
    )


def compare_within_cells(
    queries: DataFrame, targets: DataFrame, kernel: BlockKernel
) -> ComparisonResult:
    """Compare each query with the targets in the same ``cell``. Oversized cells are split into a grid of blocks."""
    rows_per_block = block_size(targets, kernel)

    def count_blocks_per_cell(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_block).cast("int").alias(alias)
        )

    grid = materialize(
        count_blocks_per_cell(queries, "grid_rows").join(
            count_blocks_per_cell(targets, "grid_columns"), "cell"
        )
    )
    return _compare_on_grid(
        lookup_join(queries, grid, "cell"), lookup_join(targets, grid, "cell"), kernel
    )


def block_size(df: DataFrame, kernel: BlockKernel) -> int:
    """Return the number of vectors per query or target block."""
    limits = get_limits(df.sparkSession)
    return max(1, min(limits.block_vectors, limits.task_values // kernel.width))


def with_excluded_ids(
    queries: DataFrame, excluded: DataFrame, *extra_keys: str
) -> DataFrame:
    """Add an ``excluded`` array column with each query's excluded ``match_id`` values."""
    excluded_ids = excluded.groupBy("id", *extra_keys).agg(
        F.collect_set("match_id").alias("excluded")
    )
    return queries.join(excluded_ids, ["id", *extra_keys], "left")


def _compare_with_broadcast(
    df: DataFrame, small_table: pa.Table, compare_fn: Callable, kernel: BlockKernel
) -> DataFrame:
    """Apply ``compare_fn`` to each block of ``df`` and a broadcast copy of ``small_table``."""
    broadcast_table = broadcast(df.sparkSession, small_table)
    rows_per_block = block_size(df, kernel)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches, rows_per_block):
            if len(broadcast_table.value):
                yield from compare_fn(block, broadcast_table.value).to_batches()

    return df.mapInArrow(compare_partition, kernel.schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    """Concatenate a task's batches into blocks of about ``rows_per_block`` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows_per_block:
            yield pa.table(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield pa.table(pa.concat_batches(buffer))


def _compare_all_blockwise(
    queries: DataFrame,
    targets: DataFrame,
    n_targets: int,
    kernel: BlockKernel,
    excluded: DataFrame | None,
) -> ComparisonResult:
    """Hash-partition the targets into cells of one block each, and replicate every query to all cells."""
    rows_per_block = block_size(targets, kernel)
    n_cells = F.lit(math.ceil(n_targets / rows_per_block))
    grid = {
        "grid_rows": F.lit(max(1, math.ceil(queries.count() / rows_per_block))),
        "grid_columns": F.lit(1),
    }
    partitioned_targets = targets.withColumn(
        "cell", _hash_partition("id", n_cells, "cell")
    )
    replicated_queries = queries.withColumn("cell", _explode_partitions(n_cells))
    if excluded is not None:
        replicated_queries = with_excluded_ids(
            replicated_queries,
            excluded.withColumn("cell", _hash_partition("match_id", n_cells, "cell")),
            "cell",
        )
    return _compare_on_grid(
        replicated_queries.withColumns(grid),
        partitioned_targets.withColumns(grid),
        kernel,
    )


def _compare_on_grid(
    queries: DataFrame, targets: DataFrame, kernel: BlockKernel
) -> ComparisonResult:
    """Run the kernel on every block of each cell's grid.

    Each query is hashed to one grid row and replicated across the columns. Each target is hashed
    to one grid column and replicated across the rows.
    """

    def group_into_blocks(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> GroupedData:
        partitioned = df.withColumn(
            partition_axis,
            _hash_partition("id", F.col(f"{partition_axis}s"), partition_axis),
        )
        replicated = partitioned.withColumn(
            replication_axis, _explode_partitions(F.col(f"{replication_axis}s"))
        ).drop("grid_rows", "grid_columns")
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return (
            replicated.toDF(*replicated.columns)
            .repartition(get_parallelism(df.sparkSession), *BLOCK_KEY)
            .groupBy(*BLOCK_KEY)
        )

    def run_kernel(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return (
            kernel.run(query_block, target_block.sort_by("id"))
            if len(query_block) and len(target_block)
            else pa.table({})
        )

    cogrouped = group_into_blocks(queries, "grid_row", "grid_column").cogroup(
        group_into_blocks(targets, "grid_column", "grid_row")
    )
    return ComparisonResult(
        cogrouped.applyInArrow(run_kernel, kernel.schema), whole=False
    )


def _can_broadcast(df: DataFrame, n_rows: int, kernel: BlockKernel) -> bool:
    limits = get_limits(df.sparkSession)
    return (
        n_rows <= limits.broadcast_rows and n_rows * kernel.width <= limits.task_values
    )


def _hash_partition(column: str, n_partitions: Column, salt: str) -> Column:
    return F.pmod(
        F.xxhash64(F.col(column).cast("bigint"), F.lit(salt)), n_partitions
    ).cast("int")


def _explode_partitions(n_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_partitions - 1))
