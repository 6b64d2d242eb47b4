"""Jobs that publish, read and sync recommendation lists in a key-value store.

Jobs that read or modify an existing store operate on ``store``. If it is not given, they read the dump in
``store_entries``, or do a dry run against a file-backed copy of it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import published
from tastemill.plans.inputs import InputTables
from tastemill.sources.runs import Run, StoreLike
from tastemill.sources.stores import KeyValueStore, open_store


def publish_lists(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    k: int = 10
) -> DataFrame:
    """Publish each user's top-k candidates as one key-value entry, and return the store's user entries."""
    run = Run(spark, out_dir, "publish_lists", tables_dir, k=k)
    target = run.store(store)
    run.publish(
        target, published.to_kv_payload(InputTables(spark, tables_dir).lists(k))
    )
    return target.read(published.USER_KEY_PREFIX)


def read_store_lists(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None
) -> DataFrame:
    """Parse a store's lists into typed rows. Invalid entries go to ``quarantine``."""
    run = Run(spark, out_dir, "read_store_lists", tables_dir)
    read_entries = partial(_read_user_entries, InputTables(spark, tables_dir), store)
    entries = read_entries() if store is None else (run / "content").stage(read_entries)
    (run / "quarantine").stage(lambda: published.invalid_store_entries(entries))
    return published.parse_stored_lists(entries).withColumnRenamed("rank", "position")


def sync_store_changes(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    k: int = 10
) -> DataFrame:
    """Sync a store by upserting only changed lists and deleting stale ones. Returns the changes."""
    inputs = InputTables(spark, tables_dir)
    run = Run(spark, out_dir, "sync_store_changes", tables_dir, k=k)
    return _apply_store_changes(
        run, inputs, store, lambda _: published.to_kv_payload(inputs.lists(k))
    )


def purge_store_lists(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None
) -> DataFrame:
    """Remove unavailable and already rated items from a store's lists between full runs. Returns the changes."""
    inputs = InputTables(spark, tables_dir)
    run = Run(spark, out_dir, "purge_store_lists", tables_dir)
    build_payload = partial(
        published.purged_payload, offered=inputs.offered(), ratings=inputs.ratings()
    )
    return _apply_store_changes(run, inputs, store, build_payload)


def list_churn(
    spark: SparkSession, tables_dir: str, *, store: StoreLike = None, k: int = 10
) -> DataFrame:
    """Before publishing, measure how much each user's new list differs from the one in the store."""
    inputs = InputTables(spark, tables_dir)
    return published.list_churn(inputs.lists(k), _read_user_entries(inputs, store))


def audit_live_store(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None
) -> DataFrame:
    """After publishing, classify each user's list as usable, missing, orphaned, empty, malformed or stale.

    The store is not modified. It may change between runs, so each run writes a new table, ``audits/<number>``.
    """
    inputs = InputTables(spark, tables_dir)
    run = Run(spark, out_dir, "audit_live_store", tables_dir)
    entries = _open_target_store(run, inputs, store).read(published.USER_KEY_PREFIX)
    audits = run / "audits"
    build_audit = partial(
        published.audit_lists, entries, inputs.open_accounts(), inputs.offered()
    )
    return (audits / (max(audits.numbers(), default=0) + 1)).stage(build_audit)


def _open_target_store(
    run: Run, inputs: InputTables, store: StoreLike
) -> KeyValueStore:
    target = run.store(store)
    if store is None:
        run.publish(target, inputs.store_dump(), step="restored")
    return target


def _read_user_entries(inputs: InputTables, store: StoreLike) -> DataFrame:
    return (
        inputs.store_dump()
        if store is None
        else open_store(inputs.spark, store).read(published.USER_KEY_PREFIX)
    )


def _apply_store_changes(
    run: Run,
    inputs: InputTables,
    store: StoreLike,
    build_payload: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Persist the diff against ``build_payload(entries)`` before applying it, so an interruption loses no changes."""
    target = _open_target_store(run, inputs, store)

    def compute_diff() -> DataFrame:
        entries = target.read(published.USER_KEY_PREFIX)
        return published.diff_store(entries, build_payload(entries))

    changes = (run / "changes").stage(compute_diff)
    run.publish(target, changes)
    return changes
