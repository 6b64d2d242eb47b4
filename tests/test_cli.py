"""Tests for the command-line interface."""

from tastemill.cli import all_jobs, build_parser, main


def test_options_match_job_signature():
    args = build_parser().parse_args(
        ["tune_factor_model", "tables", "--ranks", "4", "8", "--out-dir", "out"]
    )
    assert (args.source, args.ranks, args.regs, args.out_dir) == (
        "tables",
        [4, 8],
        (0.03, 0.1),
        "out",
    )


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_writes_result(spark, awkward_tables, folder):
    main(["exclude_seen", awkward_tables, "--k", "2", "--result", folder.path])
    assert {row["rank"] for row in spark.read.parquet(folder.path).collect()} == {1, 2}
