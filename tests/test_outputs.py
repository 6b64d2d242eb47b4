"""Tests for job side outputs: published recommendations, saved models and auxiliary tables."""

import hashlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tastemill import plans
from tastemill.model import FactorModel
from tastemill.operators.published import parse_stored_lists
from tastemill.plans.inputs import InputTables
from tastemill.sources.models import load_model
from tastemill.sources.stores import PAYLOAD_SCHEMA, FileStore
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.compare import assert_rows, query_cleaned_inputs

SMALL_PARAM_GRID = {"ranks": [2], "regs": [0.1, 0.5], "folds": 2}


def flatten_model(model: FactorModel) -> list[tuple]:
    """Return the model's factors as sorted ``(side, id, dimension, value)`` tuples."""
    rows = (
        (side, row)
        for side, factors_df in model.sides().items()
        for row in factors_df.collect()
    )
    return sorted(
        (side, row.id, *entry)
        for side, row in rows
        for entry in enumerate(row.features)
    )


def load_model_values(model_dir) -> list[tuple]:
    return flatten_model(load_model(model_dir.spark, model_dir.path))


def assert_same_models(left_dir, right_dir) -> None:
    left_values = load_model_values(left_dir)
    right_values = load_model_values(right_dir)
    assert left_values and [row[:3] for row in left_values] == [
        row[:3] for row in right_values
    ]
    np.testing.assert_allclose(
        [row[3] for row in left_values], [row[3] for row in right_values], atol=1e-5
    )


def invert_rating(rating: float | None) -> float | None:
    return None if rating is None else 6 - rating


@pytest.mark.parametrize("job", [plans.serve_all_accounts, plans.refresh_active_users])
def test_published_recommendations_match_job_result(spark, awkward_tables, folder, job):
    recs = job(spark, awkward_tables, store=folder.path).drop("basis").collect()
    assert recs
    assert_rows(parse_stored_lists(FileStore(folder).read()), recs)


def test_deletes_store_entry_for_open_account_without_candidates(
    spark, tmp_path, folder
):
    table_rows = {
        "accounts": [(1, None, None)],
        "ratings": [(1, 7, 4.0)],
        "item_catalog": [(7, None, None, True)],
    }
    store = FileStore(folder)
    store.publish(spark.createDataFrame([("user:1", "7:4.000000")], PAYLOAD_SCHEMA))
    plans.serve_all_accounts(
        spark, write_tables(tmp_path / "in", **table_rows), store=store
    )
    assert store.read().isEmpty()


def test_fold_in_saves_new_and_existing_factors(spark, awkward_tables, folder):
    added = plans.fold_in_new_ids(spark, awkward_tables, out_dir=folder.path).collect()
    existing = flatten_model(InputTables(spark, awkward_tables).model())
    assert load_model_values(folder / "model") == sorted(
        existing + [(*row[:3], np.float32(row.value)) for row in added]
    )


def test_tuning_saves_model_refit_on_all_ratings_with_best_params(
    spark, awkward_tables, folder
):
    best_params = (
        plans.tune_factor_model(
            spark, awkward_tables, out_dir=folder.path, **SMALL_PARAM_GRID
        )
        .where("best")
        .first()
    )
    model = load_model(spark, (folder / "model").path)
    assert (model.rank, model.params["reg"]) == (
        best_params["rank"],
        best_params["reg"],
    )
    assert sum(row.n_ratings for row in model.users.collect()) == len(
        query_cleaned_inputs(awkward_tables, "FROM clean_ratings")
    )


def test_malformed_store_entries_are_quarantined_with_their_key(
    spark, tmp_path, folder
):
    tables_dir = write_tables(
        tmp_path / "in", store_entries=[("user:1", "7:1.0,8:NaN,,9"), ("lock:1", "x")]
    )
    plans.read_store_lists(spark, tables_dir, out_dir=folder.path)
    expected_rejects = [("user:1", 2, "8:NaN"), ("user:1", 3, ""), ("user:1", 4, "9")]
    assert_rows(spark.read.parquet((folder / "quarantine").path), expected_rejects)


def test_saved_centroids_equal_segment_means(spark, awkward_tables, folder):
    members = plans.taste_segments(
        spark, awkward_tables, out_dir=folder.path, n_segments=3
    ).collect()
    user_vectors = dict(InputTables(spark, awkward_tables).model().users.collect())
    centroids = spark.read.parquet((folder / "segments" / "centres").path).collect()
    assert len(centroids) == 3
    for centroid in centroids:
        member_vectors = [
            user_vectors[member.user_id]
            for member in members
            if member.segment == centroid.segment
        ]
        assert (centroid.n_members, centroid.centre) == (
            len(member_vectors),
            pytest.approx(np.mean(member_vectors, axis=0)),
        )


def test_evaluation_has_no_test_leakage_and_metrics_match_saved_outputs(
    spark, awkward_tables, tmp_path, folder
):
    def is_held_out(user, item) -> bool:
        return (
            int(hashlib.md5(f"42:{user}:{item}".encode()).hexdigest()[:8], 16) % 100
            >= 80
        )

    ratings = make_edge_case_rows()["ratings"]
    modified_ratings = [
        (*pair, invert_rating(rating) if is_held_out(*pair) else rating)
        for *pair, rating in ratings
    ]
    for name, tables_dir in (
        ("changed", write_tables(tmp_path / "in", ratings=modified_ratings)),
        ("given", awkward_tables),
    ):
        metrics = plans.evaluate_model_job(
            spark, tables_dir, out_dir=(folder / name).path, **SMALL_PARAM_GRID
        ).first()
    assert_same_models(folder / "given" / "model", folder / "changed" / "model")

    split, recs, predictions = (
        spark.read.parquet((folder / "given" / name).path).toPandas()
        for name in ("split", "lists", "predictions")
    )
    is_train_user = split.user_id.isin(split[split.split == "train"].user_id)
    user_metrics = []
    discounts = 1 / np.log2(np.arange(2, 12))
    for user, relevant in (
        split[is_train_user & (split.split == "test") & (split.rating >= 4)]
        .groupby("user_id")
        .item_id
    ):
        hit_ranks = np.sort(
            recs["rank"][(recs.user_id == user) & recs.item_id.isin(relevant)]
        )
        max_hits = min(len(relevant), 10)
        precisions = np.arange(1, len(hit_ranks) + 1) / hit_ranks
        ndcg = sum(discounts[hit_ranks - 1]) / sum(discounts[:max_hits])
        user_metrics.append(
            [
                len(hit_ranks) / 10,
                len(hit_ranks) / len(relevant),
                sum(precisions) / max_hits,
                ndcg,
            ]
        )
    errors = predictions.prediction - predictions.rating
    reported = [
        metrics[name] for name in ("precision", "recall", "map", "ndcg", "rmse", "mae")
    ]
    assert reported == pytest.approx(
        [*np.mean(user_metrics, axis=0), (errors**2).mean() ** 0.5, errors.abs().mean()]
    )


def test_held_out_ratings_do_not_leak_into_hybrid_or_conversion_model(
    spark, awkward_tables, tmp_path, folder
):
    table_rows = make_edge_case_rows()
    table_rows["rating_events"] = [
        (
            *leading_fields,
            invert_rating(rating) if arrival_time >= datetime(2025, 3, 22) else rating,
            event_time,
            arrival_time,
        )
        for *leading_fields, rating, event_time, arrival_time in table_rows[
            "rating_events"
        ]
    ]
    coefficients = []
    for name, tables_dir in (
        ("changed", write_tables(tmp_path / "in", **table_rows)),
        ("given", awkward_tables),
    ):
        plans.hybrid_rating_predictions(spark, tables_dir, out_dir=(folder / name).path)
        plans.learned_conversion_model(
            spark, tables_dir, out_dir=(folder / f"{name} conversion").path
        )
        pipeline_model = PipelineModel.load(
            (folder / f"{name} conversion" / "conversion_model").path
        )
        coefficients.append(pipeline_model.stages[-1].coefficients)
    assert_same_models(
        folder / "given" / "hybrid_model", folder / "changed" / "hybrid_model"
    )
    np.testing.assert_allclose(*coefficients, atol=1e-6)
