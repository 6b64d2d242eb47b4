"""Tests for the nightly job's incremental updates and failure recovery."""

from datetime import timedelta

import pytest

from tastemill import plans
from tastemill.operators.events import states_to_ratings
from tastemill.operators.published import to_kv_payload
from tastemill.operators.states import PairStates
from tastemill.sources.models import ModelRegistry, load_model
from tastemill.sources.stores import PAYLOAD_SCHEMA, FileStore
from tests.awkward_tables import START_TIME, write_tables
from tests.compare import assert_rows, get_file_mtimes
from tests.expectations import EXACT_CHECKS

STORED_VECTOR = [0.25] * 12
SNAPSHOT = {
    "ratings": [(1, 0, 4.0), (2, 0, 5.0), (3, 0, 3.0), (3, 1, 3.0), (4, 0, 2.0)],
    "user_factors": [(user, STORED_VECTOR) for user in range(1, 5)],
    "item_factors": [
        (item, [float(dim <= item) for dim in range(12)]) for item in range(3)
    ],
}


class FailOnSecondPublishStore(FileStore):
    def publish(self, payload):
        if self.folder.numbers():
            raise ConnectionError("stop")
        return super().publish(payload)


def make_event(event_id, user, item, rating, day):
    event_time = START_TIME + timedelta(days=day)
    return (
        event_id,
        user,
        item,
        "delete" if rating is None else "rate",
        rating,
        event_time,
        event_time,
    )


def test_updates_only_users_with_valid_events(spark, tmp_path, folder):
    events = [
        make_event(1, 1, 1, 5.0, 1),
        make_event(2, 2, 0, None, 1),
        make_event(3, 3, 2, 1.0, 1),
        make_event(4, 4, 1, 9.0, 1),
    ]
    tables_dir = write_tables(tmp_path / "in", rating_events=events, **SNAPSHOT)
    store = FileStore(folder / "store")
    store.publish(
        spark.createDataFrame(
            [(f"user:{user}", "2:1.000000") for user in range(1, 5)], PAYLOAD_SCHEMA
        )
    )
    recs_df = plans.nightly_update_job(
        spark, tables_dir, out_dir=(folder / "run").path, store=store, nights=1
    )

    assert {row.user_id for row in recs_df.collect()} == {1}
    assert_rows(
        store.read(), [*to_kv_payload(recs_df).collect(), ("user:4", "2:1.000000")]
    )
    model = load_model(spark, (folder / "run" / "registry").path)
    assert {
        user: vector == STORED_VECTOR for user, vector in model.users.collect()
    } == {1: False, 3: False, 4: True}
    assert sorted(map(tuple, model.items.collect())) == SNAPSHOT["item_factors"]
    merged_df = states_to_ratings(PairStates(folder / "run" / "ratings").read()).drop(
        "updated_at"
    )
    assert_rows(
        merged_df,
        [(1, 0, 4.0), (1, 1, 5.0), (3, 0, 3.0), (3, 1, 3.0), (3, 2, 1.0), (4, 0, 2.0)],
    )
    quarantine_df = spark.read.parquet((folder / "run" / "quarantine").path)
    assert_rows(quarantine_df.select("event_id", "reason"), [(4, "bad_rating")])


def test_resumes_after_failure_and_processes_late_events(spark, tmp_path, folder):
    events = [make_event(1, 5, 1, 5.0, 1), make_event(2, 1, 1, 2.0, 2)]
    run_dir = folder / "run"
    store_dir = folder / "store"
    tables_dir = write_tables(tmp_path / "in", rating_events=events, **SNAPSHOT)
    with pytest.raises(ConnectionError):
        plans.nightly_update_job(
            spark,
            tables_dir,
            out_dir=run_dir.path,
            store=FailOnSecondPublishStore(store_dir),
            nights=2,
        )
    mtimes_before = get_file_mtimes(folder.path)

    delete_event = (
        *make_event(3, 5, 1, None, 3)[:-1],
        START_TIME - timedelta(days=400),
    )
    write_tables(
        tmp_path / "in",
        rating_events=[*events, *events, delete_event, make_event(4, 1, 1, 5.0, -9)],
        **SNAPSHOT,
    )
    recs_df = plans.nightly_update_job(
        spark, tables_dir, out_dir=run_dir.path, store=store_dir.path, nights=1
    )
    EXACT_CHECKS["nightly_update_job"](recs_df.toPandas(), tables_dir)
    assert_rows(
        FileStore(store_dir).read(),
        to_kv_payload(recs_df.where("user_id = 1")).collect(),
    )
    assert mtimes_before.items() < get_file_mtimes(folder.path).items()
    assert (
        store_dir.numbers(),
        ModelRegistry(run_dir / "registry").version_in_service(),
    ) == ([1, 2, 3], "night-3")

    mtimes_before = get_file_mtimes(folder.path)
    assert_rows(
        plans.nightly_update_job(
            spark, tables_dir, out_dir=run_dir.path, store=store_dir.path
        ),
        recs_df.collect(),
    )
    assert get_file_mtimes(folder.path) == mtimes_before
