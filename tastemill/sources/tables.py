"""Input table schemas and readers. Schemas are explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "accounts": "user_id bigint, joined_at timestamp_ntz, closed_at timestamp_ntz",
    "candidates": "user_id bigint, item_id bigint, score double, origin string",
    "impressions": (
        "impression_id bigint, user_id bigint, item_id bigint, slot int, arm string, served_at timestamp_ntz"
    ),
    "item_catalog": "item_id bigint, title string, genres array<string>, available boolean",
    "item_factors": "item_id bigint, features array<float>",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, kind string, rating double, "
        "event_time timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "ratings": "user_id bigint, item_id bigint, rating double",
    "store_entries": "store_key string, store_value string",
    "user_factors": "user_id bigint, features array<float>",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<name>.parquet``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw input table without cleaning or validating its rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
