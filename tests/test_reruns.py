"""Tests for job reruns: failure recovery, idempotency and incremental processing."""

from datetime import datetime

import pytest

from tastemill import plans
from tastemill.sources.models import ModelRegistry
from tastemill.sources.stores import FileStore
from tastemill.sources.tables import SCHEMAS
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.compare import assert_matches_sql, assert_rows, get_file_mtimes

MIDPOINT_TIME = datetime(2025, 3, 10)


class PartialWriteStore(FileStore):
    """Store that raises a connection error after writing part of the payload."""

    def publish(self, payload):
        super().publish(payload.limit(3))
        raise ConnectionError("stop")


def test_offline_job_resumes_and_serves_from_saved_model(spark, tmp_path, folder):
    (tmp_path / "in").mkdir()
    lines = [
        f"{user}::{item}::{1 + user * item % 5}"
        for user in range(8)
        for item in range(9)
        if (user + item) % 3
    ]
    (tmp_path / "in" / "ratings.txt").write_text("\n".join(lines))
    options = {"out_dir": (folder / "run").path, "rank": 2, "iterations": 2, "k": 9}
    with pytest.raises(ConnectionError):
        plans.recommend_from_files(
            spark,
            str(tmp_path / "in"),
            store=PartialWriteStore(folder / "store"),
            **options,
        )
    mtimes_before = get_file_mtimes((folder / "run").path)

    served_df = plans.recommend_from_files(
        spark, str(tmp_path / "in"), store=(folder / "store").path, **options
    )
    changed_files = (
        get_file_mtimes((folder / "run").path).items() - mtimes_before.items()
    )
    assert all("published" in file.name for file, _ in changed_files)
    scored_df = plans.recommend_for_users(
        spark, "no tables needed", model_dir=(folder / "run" / "model").path, k=9
    )
    assert_rows(
        served_df.drop("rank"),
        scored_df.filter("(user_id + item_id) % 3 = 0").drop("rank").collect(),
    )


@pytest.mark.parametrize("job", [plans.sync_store_changes, plans.purge_store_lists])
def test_store_update_recovers_from_partial_write_and_is_idempotent(
    spark, awkward_tables, folder, job
):
    store = FileStore(folder / "store")
    store.publish(
        spark.read.parquet(f"{awkward_tables}/store_entries.parquet").toDF(
            "key", "value"
        )
    )
    with pytest.raises(ConnectionError):
        job(
            spark,
            awkward_tables,
            out_dir=(folder / "run").path,
            store=PartialWriteStore(store.folder),
        )
    changes_df = job(spark, awkward_tables, out_dir=(folder / "run").path, store=store)
    assert_matches_sql(changes_df, awkward_tables, job.__name__)
    assert job(spark, awkward_tables, store=store).isEmpty()
    assert ("lock:7", "1:1.000000") in store.read().collect()


def test_merge_processes_new_events_incrementally(spark, tmp_path, folder):
    table_rows = make_edge_case_rows()
    early_events = [
        event for event in table_rows["rating_events"] if event[-1] < MIDPOINT_TIME
    ]
    tables_dir = write_tables(
        tmp_path / "in", ratings=table_rows["ratings"], rating_events=early_events
    )
    plans.merge_rating_changes(spark, tables_dir, out_dir=folder.path, increments=1)
    mtimes_before = get_file_mtimes(folder.path)

    write_tables(tmp_path / "in", **table_rows)
    for _ in range(2):
        result_df = plans.merge_rating_changes(
            spark, tables_dir, out_dir=folder.path, increments=2
        )
        assert_matches_sql(result_df, tables_dir, "merge_rating_changes")
    assert mtimes_before.items() < get_file_mtimes(folder.path).items()
    reasons_df = (
        spark.read.parquet((folder / "quarantine").path).select("reason").distinct()
    )
    assert_rows(reasons_df, [("bad_id",), ("no_time",), ("bad_kind",), ("bad_rating",)])


def test_merge_includes_events_at_or_before_last_merged_timestamp(
    spark, tmp_path, folder
):
    arrival_times = [MIDPOINT_TIME, MIDPOINT_TIME, datetime(2020, 1, 1)]
    events = [
        (idx, idx, 7, "rate", 4.0, MIDPOINT_TIME, arrival_time)
        for idx, arrival_time in enumerate(arrival_times)
    ]
    for batch in (events[:1], events):
        tables_dir = write_tables(tmp_path / "in", rating_events=batch)
        merged_df = plans.merge_rating_changes(spark, tables_dir, out_dir=folder.path)
    assert_rows(merged_df, [(user, 7, 4.0, MIDPOINT_TIME) for user in range(3)])


def test_reusing_output_dir_fails_when_inputs_change(spark, tmp_path, folder):
    tables_dir = write_tables(
        tmp_path / "in", accounts=[(1, None, None)], ratings=[(1, 7, 3.0)]
    )
    plans.erase_closed_accounts(spark, tables_dir, out_dir=folder.path)
    write_tables(
        tmp_path / "in",
        accounts=[(1, None, MIDPOINT_TIME)],
        ratings=[(1, 7, 3.0), (2, 7, 3.0)],
    )
    with pytest.raises(ValueError, match="input files have changed"):
        plans.erase_closed_accounts(spark, tables_dir, out_dir=folder.path)


def test_future_dated_impression_does_not_block_earlier_days(spark, tmp_path, folder):
    impressions = [
        (idx, idx, 1, 1, "control", ts)
        for idx, ts in enumerate([datetime(2030, 1, 1), MIDPOINT_TIME, MIDPOINT_TIME])
    ]
    for batch in (impressions[:2], impressions[1:]):
        batch_df = spark.createDataFrame(batch, SCHEMAS["impressions"])
        batch_df.write.mode("append").parquet(
            str(tmp_path / "in tables" / "impressions.parquet")
        )
        reach_df = plans.approx_item_reach(
            spark, str(tmp_path / "in tables"), out_dir=folder.path
        )
    assert_rows(
        reach_df.selectExpr("year(day)", "n_impressions", "reach"),
        [(2025, 2, 2), (2030, 1, 1)],
    )


def test_account_erasure_is_idempotent_and_leaves_inputs_unchanged(
    spark, awkward_tables, folder
):
    input_mtimes = get_file_mtimes(awkward_tables)
    first_run = plans.erase_closed_accounts(
        spark, awkward_tables, out_dir=folder.path
    ).collect()
    spark.read.parquet(f"{awkward_tables}/accounts.parquet").write.parquet(
        (folder / "accounts.parquet").path
    )
    expected = [(row.table_name, row.n_after, 0, row.n_after) for row in first_run]
    assert_rows(plans.erase_closed_accounts(spark, folder.path), expected)
    assert (
        all(row.n_removed > 0 for row in first_run)
        and get_file_mtimes(awkward_tables) == input_mtimes
    )


def test_new_ids_do_not_change_existing_dense_indices(spark, tmp_path, folder):
    factors = {"user_factors": [(50, None)], "item_factors": [(7, None)]}
    plans.dense_id_index(
        spark,
        write_tables(tmp_path / "in", ratings=[(40, 7, 3.0)], **factors),
        out_dir=folder.path,
    )
    tables_dir = write_tables(
        tmp_path / "in", ratings=[(40, 7, 3.0), (30, 7, 3.0)], **factors
    )
    expected = [
        ("user", 50, 0, False),
        ("user", 40, 1, True),
        ("user", 30, 2, True),
        ("item", 7, 0, False),
    ]
    assert_rows(plans.dense_id_index(spark, tables_dir, out_dir=folder.path), expected)


def test_incremental_reach_does_not_require_historical_impressions(
    spark, tmp_path, folder
):
    def make_impression(user, day):
        return (100 * day + user, user, 1, 1, "control", datetime(2025, 3, day))

    tables_dir = write_tables(
        tmp_path / "in",
        impressions=[
            make_impression(1, 1),
            make_impression(2, 1),
            make_impression(1, 5),
        ],
    )
    plans.approx_item_reach(spark, tables_dir, out_dir=folder.path)
    write_tables(
        tmp_path / "in",
        impressions=[
            make_impression(1, 5),
            make_impression(3, 5),
            make_impression(4, 7),
            make_impression(4, 8),
        ],
    )
    reach_df = plans.approx_item_reach(spark, tables_dir, out_dir=folder.path)
    assert_rows(
        reach_df.selectExpr("day(day)", "n_impressions", "reach"),
        [(1, 2, 2), (5, 2, 3), (7, 1, 4), (8, 1, 3)],
    )


@pytest.mark.parametrize(("stored_prediction", "promoted"), [(1.0, True), (4.0, False)])
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, folder, stored_prediction, promoted
):
    tables_dir = write_tables(
        tmp_path / "in",
        ratings=[
            (user, item, 4.0) for user in range(4) for item in range(4) if user or item
        ],
        rating_events=[(1, 0, 0, "rate", 4.0, MIDPOINT_TIME, MIDPOINT_TIME)],
        user_factors=[(0, [1.0] * 12)],
        item_factors=[(0, [stored_prediction] + [0.0] * 11)],
    )
    assert (
        plans.retrain_and_promote(spark, tables_dir, out_dir=folder.path)
        .first()
        .promoted
        == promoted
    )
    registry = ModelRegistry(folder / "registry")
    assert (
        len(registry.versions()) == 2
        and (registry.version_in_service() != "initial") == promoted
    )
    if promoted:
        registry.roll_back()
        plans.retrain_and_promote(spark, tables_dir, out_dir=folder.path)
    recs_df = plans.recommend_for_users(
        spark, tables_dir, model_dir=(folder / "registry").path
    )
    assert_rows(recs_df, [(0, 1, 0, stored_prediction)])
