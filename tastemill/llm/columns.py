"""Column expressions shared by the corpus operators."""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
