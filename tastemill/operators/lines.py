"""Parsing and checking delivered ``user::item::rating`` lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import (
    MAX_RATING,
    MIN_RATING,
    USER_ITEM_KEY,
    has_user_and_item,
)
from tastemill.functions.text import (
    parse_id,
    parse_decimal,
    split_fields,
    trim_whitespace,
)
from tastemill.operators.ratings import deduplicate_ratings
from tastemill.sources.scratch import materialize
from tastemill.sources.text_files import read_lines

REJECTION_REASONS = ("field_count", "bad_id", "bad_rating")


def parse_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Skip blank lines and add ``n_fields, user_id, item_id, rating``; unparsable fields are null."""
    return _with_fields(lines.filter(~_is_blank()), sep)


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Read and parse the text files under ``path``, keeping each line's ``file_name`` and ``raw_line``."""
    return parse_lines(read_lines(spark, path), sep)


def with_rejection_reason(
    parsed: DataFrame, min_rating: float = MIN_RATING, max_rating: float = MAX_RATING
) -> DataFrame:
    """Add ``reason``: the first validation check a parsed line fails, or null if it is valid."""
    return parsed.withColumn(
        "reason",
        F.when(F.col("n_fields") != 3, "field_count")
        .when(~has_user_and_item(), "bad_id")
        .when(
            ~F.col("rating").between(min_rating, max_rating).eqNullSafe(True),
            "bad_rating",
        ),
    )


def classify_lines(
    parsed: DataFrame, min_rating: float = MIN_RATING, max_rating: float = MAX_RATING
) -> DataFrame:
    """Apply ``with_rejection_reason``, keeping the file name and raw text only for rejected lines to save storage."""
    source_columns = [
        F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in ("file_name", "raw_line")
    ]
    return with_rejection_reason(parsed, min_rating, max_rating).select(
        *USER_ITEM_KEY, "rating", *source_columns, "reason"
    )


def split_valid_and_rejected(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid ratings, including duplicates, and the rejected lines as ``file_name, raw_line, reason``."""
    valid = classified.filter(F.isnull("reason")).select(*USER_ITEM_KEY, "rating")
    return valid, classified.filter(F.isnotnull("reason")).select(
        "file_name", "raw_line", "reason"
    )


def validate_ratings(
    parsed: DataFrame, min_rating: float = MIN_RATING, max_rating: float = MAX_RATING
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated valid ratings and the rejected lines, parsing the text only once."""
    valid, rejected = split_valid_and_rejected(
        materialize(classify_lines(parsed, min_rating, max_rating))
    )
    return deduplicate_ratings(valid), rejected


def audit_files(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Count each file's lines by outcome, its distinct valid pairs, and those pairs that also occur in other files."""
    outcome = F.when(_is_blank(), "blank").otherwise(
        F.coalesce("reason", F.lit("valid"))
    )
    key_columns = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in USER_ITEM_KEY
    ]
    classified = with_rejection_reason(_with_fields(lines, sep)).select(
        "file_name", outcome.alias("outcome"), *key_columns
    )
    line_counts = materialize(classified.groupBy(*classified.columns).count())

    def count_outcome(name: str) -> Column:
        return F.sum(
            F.when(F.col("outcome") == name, F.col("count")).otherwise(0)
        ).alias(f"n_{name}")

    is_valid = F.col("outcome") == "valid"
    file_stats = line_counts.groupBy("file_name").agg(
        F.sum("count").alias("n_lines"),
        *map(count_outcome, ("blank", "valid", *REJECTION_REASONS)),
        F.count_if(is_valid).alias("n_pairs"),
    )
    # Counting the pairs unique to one file avoids a join back to the pairs.
    files_per_pair = (
        line_counts.filter(is_valid)
        .groupBy(*USER_ITEM_KEY)
        .agg(F.count("*").alias("n"), F.min("file_name").alias("file_name"))
    )
    exclusive_counts = (
        files_per_pair.filter("n = 1")
        .groupBy("file_name")
        .agg(F.count("*").alias("n_exclusive"))
    )
    n_shared_pairs = F.col("n_pairs") - F.coalesce("n_exclusive", F.lit(0))
    return (
        file_stats.join(exclusive_counts, "file_name", "left")
        .withColumn("n_pairs_elsewhere", n_shared_pairs)
        .drop("n_exclusive")
    )


def _is_blank() -> Column:
    return trim_whitespace("raw_line") == ""


def _with_fields(lines: DataFrame, sep: str) -> DataFrame:
    fields = {
        "n_fields": F.size("_fields"),
        "user_id": parse_id(F.get("_fields", 0)),
        "item_id": parse_id(F.get("_fields", 1)),
        "rating": parse_decimal(F.get("_fields", 2)),
    }
    return (
        lines.withColumn("_fields", split_fields("raw_line", sep))
        .withColumns(fields)
        .drop("_fields")
    )
