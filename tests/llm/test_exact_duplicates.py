"""Tests for exact deduplication, using a DuckDB SQL query as the reference."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tastemill.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tastemill.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.compare import physical_plan
from tests.llm.corpus import create_documents_df, sort_null_safe, make_edge_case_rows

DUPLICATE_GROUP_ROWS = [
    (100 * size + copy, f"text {size}")
    for size in (1, 2, 3, 4, 5, 64)
    for copy in range(size)
]
ROWS = [
    *make_edge_case_rows(),
    *DUPLICATE_GROUP_ROWS,
    (None, "text 2"),
    (9, "Text 2"),
    (10, "text 2 "),
]


def find_duplicates_with_sql(docs_df) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return sort_null_safe(connection.sql(EXACT_COPIES_SQL).fetchall())


@pytest.mark.parametrize("broadcast_words", [1, 1 << 20])
def test_edge_case_rows_match_sql_regardless_of_filter_size(spark, broadcast_words):
    docs_df = create_documents_df(spark, ROWS)
    assert sort_null_safe(
        find_exact_duplicates(docs_df, broadcast_words=broadcast_words).collect()
    ) == find_duplicates_with_sql(docs_df)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_null_safe(deduped_df.select("doc_id").collect()) == sort_null_safe(
        row[:1] for row in find_duplicates_with_sql(docs_df) if row[3]
    )


def test_candidate_filter_has_no_false_negatives_and_few_false_positives(spark):
    value = F.when(F.col("id") < 3000, F.floor(F.sqrt("id") * 20)).otherwise(
        F.col("id")
    )
    digests_df = spark.range(30_000).select(
        F.unhex(F.sha2(value.cast("string"), 256)).alias("digest")
    )
    unique_df, candidates_df = split_duplicate_candidates(digests_df)
    duplicates_df = digests_df.groupBy("digest").count().filter("count > 1")
    assert unique_df.join(duplicates_df, "digest").isEmpty()
    assert candidates_df.join(duplicates_df, "digest", "anti").count() < 0.1 * 30_000


def test_sample_table_matches_sql_without_python_udfs(spark, sample_tables):
    result_df = exact_copies(spark, sample_tables)
    assert sort_null_safe(result_df.collect()) == find_duplicates_with_sql(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
