"""Tests for importing and exporting Spark MLlib ALS models."""

import pytest
from pyspark.ml.recommendation import ALS, ALSModel

from tastemill import plans
from tastemill.sources.folders import Folder
from tastemill.sources.mllib import ID_MAP_SCHEMA, read_id_map, read_mllib_model
from tastemill.sources.models import ModelRegistry, load_model
from tests.awkward_tables import write_tables
from tests.compare import assert_rows

LARGE_ID = 2**53 + 1
ID_MAP = [("user", LARGE_ID, 0), ("user", -7, 1), ("item", 0, 0), ("item", LARGE_ID, 1)]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory) -> tuple[str, dict]:
    """Fit and save a rank-3 MLlib ALS model, and return its path and factor vectors keyed by ``(side, id)``."""
    ratings_df = spark.createDataFrame(
        [(0, 0, 4.0), (0, 1, 2.0), (1, 1, 5.0)], "user int, item int, rating double"
    )
    model = ALS(rank=3, maxIter=1, seed=1, numUserBlocks=1, numItemBlocks=1).fit(
        ratings_df
    )
    path = str(tmp_path_factory.mktemp("mllib") / "model")
    model.save(path)
    factors_by_side = {"user": model.userFactors, "item": model.itemFactors}
    return path, {
        (side, row.id): row.features
        for side, factors_df in factors_by_side.items()
        for row in factors_df.collect()
    }


def test_mllib_loads_and_scores_exported_model(spark, tmp_path, folder):
    users = [
        (LARGE_ID, [0.5] * 12),
        (-7, [0.25] * 12),
        (1, None),
        (2, [1.0]),
        (3, [None] * 12),
    ]
    tables = write_tables(
        tmp_path / "in",
        user_factors=users,
        item_factors=[(LARGE_ID, [1.0] * 12), (0, [0.0] * 12)],
    )
    plans.exchange_factor_model(spark, tables, out_dir=folder.path)

    exported_model = ALSModel.load((folder / "export" / "model").path)
    pairs_df = spark.createDataFrame([(0, 0), (0, 1), (1, 1)], "user int, item int")
    assert_rows(
        exported_model.transform(pairs_df), [(0, 0, 0.0), (0, 1, 3.0), (1, 1, 6.0)]
    )
    recommendations_df = exported_model.recommendForAllUsers(1).selectExpr(
        "user", "inline(recommendations)"
    )
    assert_rows(recommendations_df, [(0, 1, 3.0), (1, 1, 6.0)])
    id_map_df = read_id_map(folder / "export" / "id_map").select(
        "side", "id", "exported_id"
    )
    assert_rows(
        id_map_df,
        [("user", -7, 0), ("user", LARGE_ID, 1), ("item", 0, 0), ("item", LARGE_ID, 1)],
    )
    quarantine_df = spark.read.parquet((folder / "quarantine").path).select(
        "id", "reason"
    )
    assert_rows(quarantine_df, [(1, "no_values"), (2, "bad_length"), (3, "bad_value")])
    assert_rows(
        load_model(spark, (folder / "export" / "model").path).users.select("id"),
        [(LARGE_ID,), (-7,)],
    )


@pytest.mark.parametrize("mapped", [False, True])
def test_imports_mllib_model_as_registry_version(spark, fitted, folder, mapped):
    path, vectors = fitted
    spark.createDataFrame(ID_MAP, ID_MAP_SCHEMA).write.parquet((folder / "ids").path)
    options = {
        "id_map_dir": (folder / "ids").path if mapped else None,
        "registry_dir": (folder / "registry").path,
    }
    imported_df = plans.import_factor_model(spark, path, **options)

    expected = [
        (side, original_id if mapped else mllib_id, mllib_id, vectors[side, mllib_id])
        for side, original_id, mllib_id in ID_MAP
    ]
    assert sorted(map(tuple, imported_df.collect())) == sorted(expected)
    registry = ModelRegistry(folder / "registry")
    (version,) = registry.versions()
    assert (registry.load(version).rank, registry.version_in_service()) == (3, None)


@pytest.mark.parametrize(
    "id_map",
    [ID_MAP[1:], [*ID_MAP, ("user", 8, 0)], [("user", -7, 0), *ID_MAP[1:]]],
    ids=["unmapped", "mapped_twice", "shared_id"],
)
def test_rejects_invalid_id_map(spark, fitted, id_map):
    with pytest.raises(ValueError, match="each user"):
        read_mllib_model(
            Folder(spark, fitted[0]), spark.createDataFrame(id_map, ID_MAP_SCHEMA)
        )
