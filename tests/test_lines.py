"""Tests for text file ingestion."""

import pytest

from tastemill import plans, streaming
from tastemill.sources.text_files import read_lines, write_lines
from tests.awkward_tables import write_tables
from tests.compare import assert_rows, query_cleaned_inputs

# Synthetic lines, most deliberately malformed, mapped to the expected rejection reason (None if not rejected).
LINE_CASES = {
    "101::7::4": None,
    "101::8::2.5\r": None,
    "102::7": "field_count",
    "102::8::3::999": "field_count",
    "104::7::3\r104::8::3": "field_count",
    "abc::7::3": "bad_id",
    "9223372036854775808::7::3": "bad_id",
    "103::7::NaN": "bad_rating",
    "103::8::9": "bad_rating",
    "3000000000::7::3": None,
    "": None,
    "101::7::5": None,
}


def test_ingest_quarantines_malformed_lines_and_deduplicates_ratings(
    spark, tmp_path, folder
):
    (tmp_path / "in").mkdir()
    file_names = ["monday 1+1.txt", "again.txt"]
    for name in file_names:
        (tmp_path / "in" / name).write_bytes("\n".join(LINE_CASES).encode())
    ratings_df = plans.ingest_files(spark, str(tmp_path / "in"), out_dir=folder.path)
    assert_rows(ratings_df, [(101, 7, 5.0), (101, 8, 2.5), (3000000000, 7, 3.0)])
    expected_rejects = [
        (name, line, reason)
        for name in file_names
        for line, reason in LINE_CASES.items()
        if reason
    ]
    assert_rows(spark.read.parquet((folder / "quarantine").path), expected_rejects)


def test_separator_is_treated_as_literal(spark, tmp_path):
    (tmp_path / "piped.txt").write_text("1|2|3.5\n1::2::4\n")
    assert_rows(plans.ingest_files(spark, str(tmp_path), sep="|"), [(1, 2, 3.5)])


@pytest.mark.parametrize(
    "job", [plans.ingest_rating_files, streaming.stream_ingest_rating_files]
)
def test_quarantine_preserves_arbitrary_file_names(spark, tmp_path, folder, job):
    file_names = ["щ" * 200 + ".txt", "🙂" * 255, "a*b~2F+ %20/c=d", "", "_hidden"]
    lines = [(idx, name, "broken") for idx, name in enumerate(file_names)] + [
        (9, file_names[0], "1::2::3")
    ]
    assert (
        job(
            spark,
            write_tables(tmp_path / "in", rating_lines=lines),
            out_dir=folder.path,
        ).count()
        == 1
    )
    assert_rows(
        spark.read.parquet((folder / "quarantine").path).select("file_name"),
        zip(file_names),
    )


def test_write_read_round_trip_preserves_file_names_and_lines(
    spark, awkward_tables, folder
):
    write_lines(
        spark.read.parquet(f"{awkward_tables}/rating_lines.parquet"), folder.path
    )
    expected = query_cleaned_inputs(
        awkward_tables,
        "SELECT file_name, raw_line FROM rating_lines WHERE raw_line <> ''",
    )
    assert_rows(
        read_lines(spark, folder.path).filter("raw_line != ''"), expected.to_numpy()
    )
