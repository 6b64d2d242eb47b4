"""Per-group ranking and running aggregates that avoid sorting a skewed group in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastemill.limits import get_parallelism
from tastemill.operators.skew import heavy_keys
from tastemill.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(rows: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    return rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(f"rank <= {k}")


def latest(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group when sorted by ``order``."""
    return top_k(rows, by, [F.desc(column) for column in order], 1).drop("rank")


def with_previous_value(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    value: Column,
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows, or null if there is none.

    ``sized_like`` is used for skew detection: a table with groups at least as large that is cheaper to scan than ``rows``.
    """
    return _aggregate_preceding_rows(
        rows, by, order, value, output_col, _LAST, sized_like
    )


def with_exclusive_cumsum(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    value: Column,
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows. An empty ``by`` treats the table as one group."""
    summed = _aggregate_preceding_rows(
        rows, by, order, value, output_col, _SUM, sized_like
    )
    return summed.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_row_index(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 0-based row index within each group."""
    return with_exclusive_cumsum(rows, by, order, F.lit(1), output_col, sized_like)


@dataclass(frozen=True)
class _AssociativeAggregate:
    """Functions to aggregate over a window, aggregate a whole slice, and merge two consecutive partial results."""

    running: Callable[[str], Column]
    whole_slice: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _AssociativeAggregate(
    F.sum, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
)
_LAST = _AssociativeAggregate(
    lambda value: F.last(value, ignorenulls=True),
    lambda value: F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_place"))),
    lambda earlier, later: F.coalesce(later, earlier),
)


def _preceding_rows_window(by: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    value: Column,
    output_col: str,
    aggregate: _AssociativeAggregate,
    sized_like: DataFrame | None,
) -> DataFrame:
    """Aggregate preceding rows with a plain window, except for skewed groups, which are split into slices."""
    with_value = rows.withColumn(output_col, value)
    if not by:
        return _aggregate_in_slices(
            with_value.withColumn("_all", F.lit(0)),
            ["_all"],
            order,
            output_col,
            aggregate,
        ).drop("_all")
    window_expr = aggregate.running(output_col).over(_preceding_rows_window(by, order))
    skewed_keys = heavy_keys(rows if sized_like is None else sized_like, by)
    if skewed_keys is None:
        return with_value.withColumn(output_col, window_expr)
    skewed_result = _aggregate_in_slices(
        with_value.filter(skewed_keys.matches), by, order, output_col, aggregate
    )
    return (
        with_value.filter(~skewed_keys.matches)
        .withColumn(output_col, window_expr)
        .unionByName(skewed_result)
    )


def _aggregate_in_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    output_col: str,
    aggregate: _AssociativeAggregate,
) -> DataFrame:
    """Compute a running aggregate within each range partition (slice), then merge in the totals of preceding slices."""
    partitioned = rows.repartitionByRange(
        get_parallelism(rows.sparkSession), *by, *order
    ).sortWithinPartitions(*by, *order)
    indexed = partitioned.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so both consumers below must read the same materialized copy.
    sliced = materialize(indexed).withColumn("_group", F.struct(*by))
    slice_keys = ["_group", "_slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        aggregate.whole_slice(output_col).alias("_total")
    )
    preceding_total = aggregate.running("_total").over(
        _preceding_rows_window(["_group"], ["_slice"])
    )
    # Small enough to broadcast: one row per slice, plus one for each skewed group that starts mid-slice.
    slice_prefixes = slice_totals.select(
        *slice_keys, preceding_total.alias("_inherited")
    )
    within_slice = aggregate.running(output_col).over(
        _preceding_rows_window(["_slice", *by], ["_place"])
    )
    joined = sliced.repartitionById(get_parallelism(rows.sparkSession), "_slice").join(
        F.broadcast(slice_prefixes), slice_keys
    )
    return joined.withColumn(
        output_col, aggregate.combine(F.col("_inherited"), within_slice)
    ).select(*rows.columns)
