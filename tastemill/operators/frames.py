"""DataFrame reshaping helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("user", "item")
OTHER_SIDE = {"user": "item", "item": "user"}


def explode_by_side(pairs: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each row into two ``side, id`` rows, one for its user and one for its item."""
    return pairs.select(
        F.expr("stack(2, 'user', user_id, 'item', item_id) AS (side, id)"), *columns
    )


def select_side(rows: DataFrame, side: str) -> DataFrame:
    """Filter to one side and prefix every column with the side's name, e.g. ``id`` becomes ``user_id``."""
    side_rows = rows.filter(F.col("side") == side).drop("side")
    return side_rows.toDF(*(f"{side}_{name}" for name in side_rows.columns))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def union_with_label(label_col: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Like ``union_tables``, but prepend a ``label_col`` column that identifies each row's source table."""
    return union_tables(
        table.select(F.lit(name).alias(label_col), "*")
        for name, table in tables.items()
    )


def sum_by(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )
