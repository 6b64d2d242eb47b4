"""Tests for write-once folders, scratch storage, merge tables and model persistence."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.sources.folders import Folder
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.models import ModelRegistry, load_model, persist_model
from tastemill.sources.runs import Run
from tastemill.sources.scratch import (
    IterationScratch,
    broadcast,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.compare import assert_rows


def never_called():
    raise AssertionError("a finished step was run again")


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the other seven have written their rows."""
    return spark.range(8, numPartitions=8).selectExpr(
        "id", "if(id < 7, 1, raise_error('stop')) AS n"
    )


def create_tiny_model(spark, value):
    vectors = spark.createDataFrame(
        [(2**40, [value, 0.25]), (0, [1.0, -1.5])], "id bigint, features array<float>"
    )
    return FactorModel(vectors, vectors.filter("id = 0"), 2, {"reg": value})


def test_completed_stage_is_not_recomputed(spark, folder):
    folder.stage(lambda: spark.range(3))
    assert_rows(folder.stage(never_called), [(0,), (1,), (2,)])


def test_failed_stage_exposes_no_partial_output_and_can_be_retried(spark, folder):
    with pytest.raises(Exception, match="stop"):
        (folder / "table").stage(lambda: create_failing_df(spark))
    assert folder.names() == []
    assert_rows((folder / "table").stage(lambda: spark.range(1)), [(0,)])


def test_run_folder_rejects_mismatched_settings(spark, folder):
    Run(spark, folder.path, "job", "tables", ranks=(5, 10))
    Run(spark, folder.path, "job", "tables", ranks=[5, 10])
    with pytest.raises(ValueError, match="choose a new folder"):
        Run(spark, folder.path, "job", "tables", ranks=(5, 20))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_file = Folder(spark, materialize(spark.range(2)).inputFiles()[0])
        assert scoped_file.exists() and scoped_file.path.startswith(
            Folder(spark, get_shared_folder(spark)).path
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 2


def test_iteration_scratch_retains_tables_and_broadcasts_of_last_two_iterations(spark):
    scratch, paths = IterationScratch(spark), []
    for _ in range(3):
        with scratch.next():
            paths += Folder(spark, materialize(spark.range(1)).inputFiles()[0]), Path(
                broadcast(spark, 1)._path
            )
    assert [path.exists() for path in paths] == [False] * 2 + [True] * 4


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def create_counter_table(folder, fan_in=16):
    return MergeTable(
        folder,
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        fan_in,
    )


def test_compaction_counts_each_increment_exactly_once_in_every_version(spark, folder):
    table = create_counter_table(folder, fan_in=2)
    for version in range(7):
        table.commit(
            version,
            lambda n=10**version: spark.range(1, numPartitions=1).withColumn(
                "n", F.lit(n)
            ),
        )
    table.commit(3, never_called)
    assert [table.read(version).first().n for version in range(7)] == [
        int("1" * length) for length in range(1, 8)
    ]
    assert len(table.read().inputFiles()) == 3


def test_failed_commit_leaves_previous_version_readable(spark, folder):
    table = create_counter_table(folder)
    assert table.read().isEmpty()
    table.commit(1, lambda: spark.range(1).withColumn("n", F.lit(5)))
    with pytest.raises(Exception, match="stop"):
        table.commit(2, lambda: create_failing_df(spark))
    assert_rows(table.read(), [(0, 5)])
    with pytest.raises(ValueError, match="older"):
        table.commit(0, never_called)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, folder):
    model = create_tiny_model(spark, 0.1)
    persist_model(model, folder.path)
    with pytest.raises(FileExistsError):
        persist_model(create_tiny_model(spark, 0.2), folder.path)
    loaded = load_model(spark, folder.path)
    assert sorted(loaded.users.collect()) == sorted(model.users.collect())
    assert (loaded.items.collect(), loaded.rank, loaded.params) == (
        model.items.collect(),
        2,
        {"reg": 0.1},
    )


def test_loads_model_saved_by_mllib(spark, folder):
    ratings = spark.range(12).selectExpr(
        "id % 3 AS user", "id % 4 AS item", "id % 5 + 1 AS rating"
    )
    als_model = ALS(rank=2, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings)
    als_model.save(folder.path)
    loaded = load_model(spark, folder.path)
    assert (loaded.rank, sorted(loaded.items.collect())) == (
        2,
        sorted(als_model.itemFactors.collect()),
    )


def test_registry_requires_explicit_promotion_and_supports_rollback(spark, folder):
    registry = ModelRegistry(folder)
    registry.add("old", lambda: create_tiny_model(spark, 1.0))
    registry.promote("old")
    registry.add("new", lambda: create_tiny_model(spark, 2.0))
    assert registry.in_service().params == {"reg": 1.0}
    registry.promote("new")
    registry.promote("new")
    assert registry.in_service().params == {"reg": 2.0}
    registry.roll_back()
    assert (registry.version_in_service(), registry.versions()) == (
        "old",
        ["new", "old"],
    )
    with pytest.raises(LookupError):
        registry.roll_back()
    with pytest.raises(LookupError):
        registry.promote("never saved")
