"""Model training jobs. A saved ``model`` folder can be passed to any scoring job as ``model_dir``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.times import moment, span
from tastemill.model import FactorModel
from tastemill.operators import (
    conversion,
    embeddings,
    factorization,
    hybrid,
    impressions,
    metrics,
    scoring,
)
from tastemill.operators.factorization import AlsSettings
from tastemill.operators.frames import union_with_label
from tastemill.operators.ratings import split_ratings, get_train_and_test
from tastemill.operators.skew import salted_join
from tastemill.plans.inputs import InputTables
from tastemill.sources.folders import Folder
from tastemill.sources.models import ModelRegistry, load_or_fit_model, new_version_name
from tastemill.sources.runs import Run
from tastemill.sources.scratch import materialize, scratch_scope


def train_and_save_model(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    rank: int = 10,
    reg: float = 0.1,
    iterations: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Fit user and item vectors on all cleaned ratings, save the model and return the reloaded vectors."""
    inputs = InputTables(spark, tables_dir)
    settings = AlsSettings(rank, reg, iterations, seed)
    run = Run(spark, out_dir, "train_and_save_model", tables_dir, settings=settings)
    model = load_or_fit_model(
        run / "model", lambda: factorization.fit_als(inputs.stored_ratings(), settings)
    )
    return union_with_label("side", model.sides())


def tune_factor_model(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    ranks: Sequence[int] = (5, 10),
    regs: Sequence[float] = (0.03, 0.1),
    folds: int = 3,
) -> DataFrame:
    """Tune ALS hyperparameters by cross-validation, then refit the best model on all ratings and save it."""
    run = Run(
        spark,
        out_dir,
        "tune_factor_model",
        tables_dir,
        ranks=ranks,
        regs=regs,
        folds=folds,
    )
    results, _ = stage_tuned_model(
        run, InputTables(spark, tables_dir).stored_ratings(), ranks, regs, folds
    )
    return results


def stage_tuned_model(
    run: Folder,
    ratings: DataFrame,
    ranks: Sequence[int],
    regs: Sequence[float],
    folds: int,
) -> tuple[DataFrame, FactorModel]:
    """Write and return a run's ``tuning`` results and the ``model`` refitted with the best hyperparameters."""
    with scratch_scope(run.spark):
        results = (run / "tuning").stage(
            lambda: factorization.tune_als(ratings, ranks, regs, folds)
        )
    best = results.filter("best").first()
    return results, load_or_fit_model(
        run / "model",
        lambda: factorization.fit_als(ratings, AlsSettings(best.rank, best.reg)),
    )


def retrain_and_promote(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    registry_dir: str | None = None,
    rank: int = 10,
    reg: float = 0.1,
) -> DataFrame:
    """Retrain on the snapshot and promote the new model only if it beats the active one on newer ratings.

    Both models are evaluated on rate events for user-item pairs that are not in the snapshot and that both can score.
    An empty registry is initialized with the stored factor tables as its active version. Previous versions are
    retained for rollback.
    """
    inputs = InputTables(spark, tables_dir)
    settings = AlsSettings(rank, reg)
    run = Run(
        spark,
        out_dir,
        "retrain_and_promote",
        tables_dir,
        registry_dir=registry_dir,
        settings=settings,
    )
    registry = ModelRegistry(
        run / "registry" if registry_dir is None else Folder(spark, registry_dir)
    )
    if registry.version_in_service() is None:
        registry.add("initial", inputs.model)
        registry.promote("initial")

    ratings = (run / "ratings").stage(inputs.ratings)
    version = (run / "version.json").record(new_version_name)
    challenger = registry.add(version, lambda: factorization.fit_als(ratings, settings))
    comparison = (run / "comparison").stage(
        lambda: metrics.compare_models(
            _events_on_new_pairs(inputs, ratings), registry.in_service(), challenger
        )
    )

    def promote_if_better() -> dict[str, str | None]:
        if comparison.first().promoted:
            registry.promote(version)
        return {"in_service": registry.version_in_service()}

    # Persist the decision so that a rerun does not undo a later rollback.
    (run / "decision.json").record(promote_if_better)
    return comparison


def fold_in_new_ids(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    reg: float = 0.1,
) -> DataFrame:
    """Compute vectors for users and items that have ratings but are missing from the model, without retraining.

    Saves a model with the new vectors plus the existing valid ones, unchanged, and returns the new vectors' values.
    """
    inputs = InputTables(spark, tables_dir)
    run = Run(
        spark, out_dir, "fold_in_new_ids", tables_dir, model_dir=model_dir, reg=reg
    )
    base_model = inputs.model(model_dir)
    new_vectors = (run / "new_vectors").stage(
        lambda: factorization.fold_in(materialize(inputs.ratings()), base_model, reg)
    )
    load_or_fit_model(
        run / "model",
        lambda: replace(
            factorization.extend_model(base_model, new_vectors),
            params={"fold_in_reg": reg},
        ),
    )
    return new_vectors.select(
        "side", "id", F.posexplode("features").alias("dim", "value"), "n_ratings"
    )


def warm_start_refit(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    reg: float = 0.1,
    iterations: int = 3,
) -> DataFrame:
    """Warm-start ALS from the stored item vectors, so the model stays comparable and needs few iterations."""
    inputs = InputTables(spark, tables_dir)
    initial_vectors, rank = inputs.vectors("item", model_dir)
    settings = AlsSettings(rank, reg, iterations)
    run = Run(
        spark,
        out_dir,
        "warm_start_refit",
        tables_dir,
        model_dir=model_dir,
        settings=settings,
    )

    def refit() -> FactorModel:
        return factorization.warm_start_als(
            inputs.stored_ratings(), initial_vectors, settings, run / "progress"
        )

    vectors = union_with_label("side", load_or_fit_model(run / "model", refit).sides())
    return vectors.select("side", "id", F.posexplode("features").alias("dim", "value"))


def bias_baseline(
    spark: SparkSession, tables_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Fit user and item biases, a baseline that also covers cold-start pairs."""
    return hybrid.fit_biases(InputTables(spark, tables_dir).ratings(), iterations)


def implicit_feedback_recommend(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 10,
    rank: int = 10,
    confidence: float = 3.0,
) -> DataFrame:
    """Fit implicit-feedback ALS on user-item interactions, ignoring rating values, and recommend unseen items.

    Only the training split is used, so the recommendations can be evaluated on the test split.
    """
    settings = AlsSettings(rank, confidence=confidence)
    run = Run(
        spark, out_dir, "implicit_feedback_recommend", tables_dir, settings=settings
    )
    train, _ = get_train_and_test(
        split_ratings(InputTables(spark, tables_dir).ratings())
    )
    interactions = (run / "interactions").stage(
        lambda: train.withColumn("rating", F.lit(1.0))
    )
    model = load_or_fit_model(
        run / "model", lambda: factorization.fit_als(interactions, settings)
    )
    return scoring.recommend_for_users(model, k, seen=interactions)


def hybrid_rating_predictions(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train on the snapshot and item genres, then score every newly rated pair, including new users and items."""
    inputs = InputTables(spark, tables_dir)
    run = Run(spark, out_dir, "hybrid_rating_predictions", tables_dir)
    ratings = (run / "ratings").stage(inputs.ratings)
    model = load_or_fit_model(
        run / "hybrid_model",
        lambda: hybrid.fit_hybrid(ratings, inputs.table("item_catalog")),
    )
    return hybrid.predict_hybrid(_events_on_new_pairs(inputs, ratings), model)


def learned_conversion_model(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: str = "2025-03-22",
) -> DataFrame:
    """Train a conversion model on the data available at ``cutoff`` and score the impressions served since.

    Impressions from the last day before the cutoff are excluded from training, as their attribution window was
    still open.
    """
    inputs = InputTables(spark, tables_dir)
    run = Run(
        spark,
        out_dir,
        "learned_conversion_model",
        tables_dir,
        model_dir=model_dir,
        cutoff=cutoff,
    )
    impression_log = inputs.table("impressions")
    events = inputs.table("rating_events")
    examples = (run / "features").stage(
        lambda: conversion.build_conversion_features(
            impression_log, inputs.ratings(), inputs.model(model_dir)
        )
    )

    def fit_and_save(folder: Folder) -> None:
        train = examples.filter(
            F.col("served_at") <= moment(cutoff) - span(impressions.ATTRIBUTION_WINDOW)
        )
        labelled = impressions.with_conversion(
            train, events.filter(F.col("arrived_at") < moment(cutoff))
        )
        conversion.fit_conversion_model(
            materialize(labelled.select("converted", *conversion.FEATURES))
        ).save(folder.path)

    model = PipelineModel.load((run / "conversion_model").once(fit_and_save).path)
    holdout = impressions.with_conversion(
        examples.filter(F.col("served_at") >= moment(cutoff)), events
    )
    return conversion.predict_conversion(holdout, model).select(
        "impression_id", "converted", "probability"
    )


def session_item_embeddings(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 10,
    rank: int = 16,
    window: int = 5,
) -> DataFrame:
    """Train item embeddings on users' rating sequences and return each item's nearest neighbors.

    Needs no historical ratings, so it covers items that are too new for the factor model. Writes ``item_vectors``.
    """
    run = Run(
        spark, out_dir, "session_item_embeddings", tables_dir, rank=rank, window=window
    )
    events = InputTables(spark, tables_dir).table("rating_events")
    vectors = (run / "item_vectors").stage(
        lambda: embeddings.fit_session_embeddings(events, rank, window)
    )
    return scoring.similar_items(vectors, rank, k)


def _events_on_new_pairs(inputs: InputTables, ratings: DataFrame) -> DataFrame:
    """Return the rate events for user-item pairs not in ``ratings``, which a model fitted on it cannot have seen."""
    unseen = salted_join(
        inputs.rate_events(),
        ratings,
        USER_ITEM_KEY,
        "anti",
        sized_like=inputs.table("rating_events"),
    )
    return unseen.select("event_id", *USER_ITEM_KEY, "rating")
