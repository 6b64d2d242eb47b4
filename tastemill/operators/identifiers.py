"""Id utilities: assigning contiguous ids and removing the rows of closed accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ordered import with_row_index
from tastemill.operators.skew import lookup_join

MAX_INT32_ID = 2**31 - 1


def assign_dense_ids(ids: DataFrame, first: int = 0) -> DataFrame:
    """Return ``id, dense_id``, numbering already distinct ids in ascending order from ``first``."""
    return with_row_index(ids.select("id"), [], ["id"], "dense_id").withColumn(
        "dense_id", F.col("dense_id") + first
    )


def assign_new_dense_ids(ids: DataFrame, index: DataFrame) -> DataFrame:
    """Return the rows to append to ``index`` so that it covers ``ids`` without changing existing mappings."""
    return assign_dense_ids(
        ids.select("id").distinct().join(index, "id", "anti"), first=index.count()
    )


def assign_int32_ids(ids: DataFrame) -> DataFrame:
    """Return ``id, exported_id``, a 32-bit version of ``assign_dense_ids``. The query fails on overflow."""
    overflow_error = F.raise_error(F.lit("there are too many ids to number in 32 bits"))
    int32_id = F.when(
        F.col("dense_id") <= MAX_INT32_ID, F.col("dense_id").cast("int")
    ).otherwise(overflow_error)
    return assign_dense_ids(ids).select("id", int32_id.alias("exported_id"))


def exclude_users(df: DataFrame, user_id_col: Column, users: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id_col`` is in ``users``. All other rows, including null ids, are kept unchanged."""
    excluded_ids = users.select(F.col("user_id").alias("_owner"))
    return lookup_join(
        df.withColumn("_owner", user_id_col), excluded_ids, "_owner", "anti"
    ).drop("_owner")
