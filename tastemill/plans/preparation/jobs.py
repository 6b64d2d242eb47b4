"""Jobs that ingest, validate, update and erase ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.text import extract_first_id
from tastemill.functions.times import moment
from tastemill.operators import events, identifiers, lines, ratings
from tastemill.operators.frames import SIDES, union_with_label
from tastemill.plans.inputs import InputTables
from tastemill.sources.arrivals import IncrementalIngest
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.runs import IncrementalRun, Run
from tastemill.sources.tables import table_path
from tastemill.sources.text_files import write_lines

# Maps each table with personal data to the text column whose first number is the user ID, or None to use user_id.
PERSONAL_DATA_TABLES = {
    "ratings": None,
    "rating_lines": "raw_line",
    "rating_events": None,
    "user_factors": None,
    "candidates": None,
    "impressions": None,
    "store_entries": "store_key",
}


def validate_rating_lines(
    spark: SparkSession, tables_dir: str, *, sep: str = "::"
) -> DataFrame:
    """Parse each non-blank input line into typed fields, with a rejection reason for invalid lines."""
    validated = lines.with_rejection_reason(
        lines.parse_lines(InputTables(spark, tables_dir).table("rating_lines"), sep)
    )
    return validated.select("line_id", "n_fields", *USER_ITEM_KEY, "rating", "reason")


def rating_file_audit(
    spark: SparkSession, tables_dir: str, *, sep: str = "::"
) -> DataFrame:
    """Count the valid, blank and rejected lines per input file to detect corrupt or duplicate files."""
    return lines.audit_files(InputTables(spark, tables_dir).table("rating_lines"), sep)


def ingest_files(
    spark: SparkSession, files_dir: str, *, out_dir: str | None = None, sep: str = "::"
) -> DataFrame:
    """Ingest a directory of rating text files, keeping the highest rating per user-item pair.

    Writes and returns ``ratings``. Invalid lines go to ``quarantine`` with their file, text and rejection reason.
    """
    return stage_ratings(
        Run(spark, out_dir, "ingest_files", files_dir, sep=sep), files_dir, sep
    )


def ingest_rating_files(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None, sep: str = "::"
) -> DataFrame:
    """Restore the files archived in ``rating_lines`` and load them as ``ingest_files`` does."""
    run = Run(spark, out_dir, "ingest_rating_files", tables_dir, sep=sep)
    return stage_ratings(run, restore_archived_files(run, tables_dir), sep)


def restore_archived_files(run: Folder, tables_dir: str) -> str:
    """Rebuild the original text files from the archived lines and return their directory."""
    archive = InputTables(run.spark, tables_dir).table("rating_lines")
    return (
        (run / "deliveries").once(lambda folder: write_lines(archive, folder.path)).path
    )


def stage_ratings(run: Folder, files_dir: str, sep: str) -> DataFrame:
    """Parse text files into the run's ``quarantine`` and ``ratings`` tables, and return the ratings."""

    def load_valid_ratings() -> DataFrame:
        valid, rejected = lines.validate_ratings(
            lines.read_ratings(run.spark, files_dir, sep)
        )
        (run / "quarantine").stage(lambda: rejected)
        return valid

    return (run / "ratings").stage(load_valid_ratings)


def ratings_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive ratings from purchased quantities, for shops without explicit ratings."""
    inputs = InputTables(spark, tables_dir)
    return ratings.ratings_from_orders(inputs.table("orders"), inputs.table("lineitem"))


def split_ratings(
    spark: SparkSession, tables_dir: str, *, train_pct: int = 80, seed: int = 42
) -> DataFrame:
    """Assign each cleaned rating to train or test. The split is deterministic and stable as the data grows."""
    return ratings.split_ratings(
        InputTables(spark, tables_dir).ratings(), train_pct, seed
    )


def merge_rating_changes(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    increments: int = 4,
) -> DataFrame:
    """Incrementally merge the change feed into the ratings snapshot, in arrival order.

    The latest event by event time wins for each user-item pair, however late it arrives. A rerun on the same
    directory completes any unmerged increment and then merges all new events, regardless of their timestamps.
    Invalid events go to ``quarantine``.
    """
    inputs = InputTables(spark, tables_dir)
    run = IncrementalRun(spark, out_dir, "merge_rating_changes", tables_dir)
    table = MergeTable(run / "ratings", events.CHANGE_SCHEMA, events.pair_states)

    def merge_batch(version: int, new_events: DataFrame) -> None:
        (run / "quarantine" / f"increment={version}").stage(
            lambda: events.invalid_events(new_events)
        )
        table.commit(
            version, lambda: events.pair_states(events.to_rating_changes(new_events))
        )

    table.commit(0, lambda: events.snapshot_to_changes(inputs.ratings()))
    last_merged_version = max(table.versions())
    for version, batch in enumerate(
        IncrementalIngest(run / "intake", tables_dir, "rating_events").batches(
            increments
        ),
        1,
    ):
        if version > last_merged_version:
            merge_batch(version, batch)
    return events.states_to_ratings(table.read())


def rating_history(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Convert the change feed into a ``history`` table of validity intervals for point-in-time queries."""
    change_feed = InputTables(spark, tables_dir).table("rating_events")
    return (Run(spark, out_dir, "rating_history", tables_dir) / "history").stage(
        lambda: events.rating_history(change_feed)
    )


def ratings_as_of(
    spark: SparkSession, tables_dir: str, *, when: str = "2025-03-15 00:00:00"
) -> DataFrame:
    """Rebuild the ratings table as of a past timestamp, to reproduce or audit an earlier training run.

    Only events whose event time and arrival time are both at or before ``when`` are applied to the snapshot.
    """
    inputs = InputTables(spark, tables_dir)
    past_events = inputs.table("rating_events").filter(
        F.col("event_time") <= moment(when)
    )
    changes = events.to_rating_changes(
        past_events.filter(F.col("arrived_at") <= moment(when))
    )
    return events.states_to_ratings(
        events.pair_states(
            events.snapshot_to_changes(inputs.ratings()).unionByName(changes)
        )
    )


def dense_id_index(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assign contiguous IDs to users and items: first those in the stored model, then new ones from the ratings.

    The mapping is stored under ``index``. Each run on the same directory only appends new IDs,
    so existing assignments never change.
    """
    inputs = InputTables(spark, tables_dir)
    run = IncrementalRun(spark, out_dir, "dense_id_index", tables_dir)

    def update_index(side: str) -> DataFrame:
        id_col = F.col(f"{side}_id").alias("id")
        model_ids = inputs.table(f"{side}_factors").select(id_col)
        rated_ids = inputs.rated_pairs().select(id_col)
        index = MergeTable(
            run / "index" / side, "id bigint, dense_id bigint, is_new boolean"
        )
        index.commit(
            0,
            lambda: identifiers.assign_dense_ids(model_ids).withColumn(
                "is_new", F.lit(False)
            ),
        )
        index.append(
            lambda: identifiers.assign_new_dense_ids(
                rated_ids, index.read()
            ).withColumn("is_new", F.lit(True))
        )
        return index.read()

    return union_with_label("side", {side: update_index(side) for side in SIDES})


def erase_closed_accounts(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Copy each table with personal data, excluding closed accounts, and report the number of rows removed.

    The inputs are not modified. The copies keep the same table names, so they are drop-in replacements.
    """
    run = Run(spark, out_dir, "erase_closed_accounts", tables_dir)
    closed_accounts = (
        InputTables(spark, tables_dir)
        .table("accounts")
        .filter(F.col("closed_at").isNotNull())
    )

    def erase_from_table(name: str, user_id: Column) -> DataFrame:
        # Read with the file's own schema so that the copy keeps every column.
        source = spark.read.parquet(table_path(tables_dir, name))
        retained = Folder(spark, table_path(run.path, name)).stage(
            lambda: identifiers.exclude_users(source, user_id, closed_accounts)
        )
        return source.agg(F.count("*").alias("n_before")).withColumn(
            "n_after", retained.agg(F.count("*")).scalar()
        )

    user_id_cols = {
        name: extract_first_id(text_col) if text_col else F.col("user_id")
        for name, text_col in PERSONAL_DATA_TABLES.items()
    }
    counts = union_with_label(
        "table_name",
        {
            name: erase_from_table(name, user_id)
            for name, user_id in user_id_cols.items()
        },
    )
    return counts.select(
        "table_name", "n_before", F.expr("n_before - n_after AS n_removed"), "n_after"
    )
