"""Table clustering for data skipping, so that looking up a few keys does not need a full scan.

Every file is sorted by a bucket number. A filter on bucket ranges then lets Parquet skip row groups and pages.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_values

BUCKET = "_bucket"
N_BUCKETS = 1 << 16
# Above this limit, ranges are merged across the smallest gaps, which only makes the filter less selective.
MAX_FILTER_RANGES = 64


def cluster_for_write(df: DataFrame, by: Column) -> DataFrame:
    """Add a bucket column and sort each partition by it. ``by`` is a non-null integer, such as a day or a hash."""
    return df.withColumn(BUCKET, _bucket(by)).sortWithinPartitions(BUCKET)


def bucket_pruning_filter(df: DataFrame, by: Column) -> Column:
    """Build a filter for a clustered table that keeps at least the rows whose ``by`` value occurs in ``df``."""
    buckets = np.sort(to_values(df.select(_bucket(by)).distinct().toArrow()[0]))
    gaps = np.diff(buckets)
    widest_gap_indices = np.argsort(-gaps)[: MAX_FILTER_RANGES - 1]
    ranges = np.split(
        buckets, np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1]) + 1
    )
    conditions = (
        f"({BUCKET} >= {bucket_range[0]} AND {BUCKET} <= {bucket_range[-1]})"
        for bucket_range in ranges
        if len(bucket_range)
    )
    return F.expr(" OR ".join(conditions) or "false")


def _bucket(by: Column) -> Column:
    return F.pmod(by, N_BUCKETS).cast("int")
