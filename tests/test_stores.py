"""Tests for publishing to key-value stores."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill import plans
from tastemill.sources import stores
from tastemill.sources.stores import (
    PAYLOAD_SCHEMA,
    FileStore,
    RedisStore,
    open_store,
    publish_kv,
)
from tests.awkward_tables import START_TIME, write_tables
from tests.compare import assert_rows


def make_fake_redis_class():
    """Return a fake Redis client class that stores one file per key, defined locally so it is pickled with tasks."""

    class FakeRedis:
        def __init__(self, address):
            self.keys = Path(address, "keys")
            self.calls = Path(address, "calls")
            self.keys.mkdir(exist_ok=True)
            self.calls.mkdir(exist_ok=True)

        def mset(self, values):
            (self.calls / uuid.uuid4().hex).write_text(json.dumps(len(values)))
            for key, value in values.items():
                (self.keys / key).write_text(value)

        def delete(self, *keys):
            for key in keys:
                (self.keys / key).unlink(missing_ok=True)

        def mget(self, keys):
            return [
                path.read_text() if path.exists() else None
                for path in map(self.keys.joinpath, keys)
            ]

        def scan_iter(self, match, count):
            """Return each matching key twice, since Redis SCAN may return duplicates."""
            return [path.name for path in self.keys.glob(match)] * 2

        def close(self):
            pass

    return FakeRedis


@pytest.fixture(params=["files", "redis"])
def store(request, spark, folder, tmp_path):
    return (
        FileStore(folder)
        if request.param == "files"
        else RedisStore(spark, str(tmp_path), make_fake_redis_class())
    )


def create_payload_df(spark, n_keys, tasks):
    return spark.range(n_keys, numPartitions=tasks).selectExpr(
        "concat('user:', id) AS key", "string(id) AS value"
    )


def test_publish_upserts_values_and_deletes_keys_with_null_values(spark, store):
    assert store.read().isEmpty()
    assert (
        store.publish(
            spark.createDataFrame([("a", "1,2"), ("b", "3"), ("c", "")], PAYLOAD_SCHEMA)
        )
        == 3
    )
    snapshot_df = store.read()
    changes = spark.createDataFrame(
        [("a", "4"), ("b", None), ("never there", None)], PAYLOAD_SCHEMA
    )
    for _ in range(2):
        store.publish(changes)
        assert_rows(store.read(), [("a", "4"), ("c", "")])
    assert_rows(snapshot_df, [("a", "1,2"), ("b", "3"), ("c", "")])


def test_retry_completes_partially_failed_publish(spark, store):
    payload = create_payload_df(spark, 64, tasks=32)
    failing_payload = payload.withColumn(
        "value", F.expr("if(value != '63', value, raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        store.publish(failing_payload)
    assert 0 < store.read().count() < 64
    store.publish(payload)
    assert_rows(store.read(), payload.collect())


def test_reads_by_prefix_and_by_key(spark, store):
    store.publish(
        spark.createDataFrame(
            [("user:1", "a"), ("user:2", "b"), ("lock:1", "c")], PAYLOAD_SCHEMA
        )
    )
    assert_rows(store.read("user:"), [("user:1", "a"), ("user:2", "b")])
    assert_rows(
        store.read_keys(
            spark.createDataFrame([("lock:1",), ("user:3",)], "key string")
        ),
        [("lock:1", "c")],
    )


def test_published_lists_round_trip_with_no_churn(spark, awkward_tables, store):
    n_lists = plans.publish_lists(spark, awkward_tables, store=store).count()
    assert (
        plans.read_store_lists(spark, awkward_tables, store=store)
        .filter("position = 1")
        .count()
        == n_lists
        > 0
    )
    assert (
        plans.list_churn(spark, awkward_tables, store=store)
        .filter("jaccard = 1")
        .count()
        == n_lists
    )


def test_file_store_reads_from_latest_snapshot(spark, folder, monkeypatch):
    monkeypatch.setattr(stores, "PUBLICATIONS_PER_SNAPSHOT", 2)
    store = FileStore(folder)
    for changes in (
        [("a", "1"), ("b", "1"), ("c", "1")],
        [("a", None)],
        [("b", "2")],
        [("c", None)],
    ):
        store.publish(spark.createDataFrame(changes, PAYLOAD_SCHEMA).coalesce(1))
    assert_rows(store.read(), [("b", "2")])
    assert len(store.read().inputFiles()) == 2


def test_publish_kv_limits_batches_to_1000_keys(spark, tmp_path):
    client_cls = make_fake_redis_class()
    address = str(tmp_path)
    assert (
        publish_kv(create_payload_df(spark, 2500, tasks=1), lambda: client_cls(address))
        == 2500
    )
    assert sorted(
        json.loads(call.read_text()) for call in (tmp_path / "calls").iterdir()
    ) == [500, 1000, 1000]


def test_open_store_selects_backend_from_address(spark, folder):
    assert isinstance(open_store(spark, "redis://cache.invalid:6379/0"), RedisStore)
    assert isinstance(open_store(spark, folder.path), FileStore)


def test_audit_reflects_live_store_without_modifying_it(spark, store, tmp_path):
    tables = write_tables(
        tmp_path / "in",
        accounts=[
            (user, None, START_TIME if user == 2 else None) for user in range(1, 8)
        ],
        item_catalog=[(1, None, None, True), (2, None, None, False)],
        store_entries=[("user:1", "1:1.0")],
    )
    # The malformed values are synthetic test data.
    values = {
        2: "1:1.0",
        3: "",
        4: "1:1.0,",
        5: "1:2.0,1:1.0",
        6: "1:1.0,2:1.0,9:1.0",
        7: "1:-1.0",
        "07": "",
    }
    entries = [(f"user:{user}", value) for user, value in values.items()]
    store.publish(spark.createDataFrame(entries, PAYLOAD_SCHEMA))
    issues = [
        (2, "orphan", 1, 1),
        (3, "empty", 0, 0),
        (4, "broken", 1, 1),
        (5, "broken", 1, 1),
        (6, "stale", 3, 1),
    ]

    plans.audit_live_store(spark, tables, out_dir=str(tmp_path / "run"), store=store)
    assert_rows(
        spark.read.parquet(str(tmp_path / "run/audits/1")),
        [(1, "missing", 0, 0), *issues, (7, "ok", 1, 1)],
    )
    assert_rows(store.read(), entries)

    store.publish(
        spark.createDataFrame([("user:1", "1:1.0"), ("user:7", None)], PAYLOAD_SCHEMA)
    )
    second_audit = plans.audit_live_store(
        spark, tables, out_dir=str(tmp_path / "run"), store=store
    )
    assert_rows(second_audit, [(1, "ok", 1, 1), *issues, (7, "missing", 0, 0)])
