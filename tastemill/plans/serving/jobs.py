"""Jobs that generate predictions and recommendation lists from a factor model.

``model_dir`` is a model or registry saved by a training job. It defaults to the stored factor tables.
``store`` is where lists are published. It defaults to a file-backed store in the run directory.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, has_user_and_item
from tastemill.functions.times import moment, span
from tastemill.operators import approximate, events, lists, published, scoring
from tastemill.operators.factorization import AlsSettings, fit_als
from tastemill.operators.skew import lookup_join
from tastemill.plans.inputs import InputTables
from tastemill.plans.preparation.jobs import (
    ratings_from_orders,
    restore_archived_files,
    stage_ratings,
)
from tastemill.sources.models import load_or_fit_model
from tastemill.sources.runs import Run, StoreLike
from tastemill.sources.scratch import materialize


def recommend_from_files(
    spark: SparkSession,
    files_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    sep: str = "::",
    k: int = 10,
    rank: int = 10,
    reg: float = 0.1,
    iterations: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Run the full offline pipeline, from a directory of rating files to published lists of unseen items.

    Writes ``quarantine``, ``ratings``, ``model`` and ``lists``, then publishes the lists and reads them back.
    """
    settings = AlsSettings(rank, reg, iterations, seed)
    run = Run(
        spark,
        out_dir,
        "recommend_from_files",
        files_dir,
        sep=sep,
        k=k,
        settings=settings,
    )
    return _train_and_publish(
        run, stage_ratings(run, files_dir, sep), settings, k, store
    )


def offline_recommend_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    sep: str = "::",
    k: int = 10,
    rank: int = 10,
    reg: float = 0.1,
    iterations: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Restore the files archived in ``rating_lines`` and run the same pipeline as ``recommend_from_files``."""
    settings = AlsSettings(rank, reg, iterations, seed)
    run = Run(
        spark,
        out_dir,
        "offline_recommend_job",
        tables_dir,
        sep=sep,
        k=k,
        settings=settings,
    )
    return _train_and_publish(
        run,
        stage_ratings(run, restore_archived_files(run, tables_dir), sep),
        settings,
        k,
        store,
    )


def recommend_from_orders(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 10,
    rank: int = 10,
    reg: float = 0.1,
) -> DataFrame:
    """Fit a model on order history and recommend parts that each customer has not bought."""
    settings = AlsSettings(rank, reg)
    run = Run(
        spark, out_dir, "recommend_from_orders", tables_dir, k=k, settings=settings
    )
    return _stage_recommendations(
        run,
        (run / "ratings").stage(lambda: ratings_from_orders(spark, tables_dir)),
        settings,
        k,
    )


def serve_all_accounts(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Publish available, unseen items for every open account, falling back to popular items for cold-start users.

    If an open account has no eligible items, its existing list is deleted.
    """
    inputs = InputTables(spark, tables_dir)
    run = Run(
        spark, out_dir, "serve_all_accounts", tables_dir, model_dir=model_dir, k=k
    )
    accounts = inputs.open_accounts()

    def build_recommendations() -> DataFrame:
        seen = materialize(inputs.rated_pairs().distinct())
        return lists.recommend_with_fallback(
            accounts, inputs.offered(), seen, inputs.model(model_dir), k
        )

    recommendations = (run / "lists").stage(build_recommendations)
    run.publish(
        run.store(store), published.build_user_payload(accounts, recommendations)
    )
    return recommendations


def refresh_active_users(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    model_dir: str | None = None,
    cutoff: str = "2025-03-29 00:00:00",
    hours: int = 24,
    k: int = 10,
) -> DataFrame:
    """Republish lists only for users whose ratings arrived in the ``hours`` before ``cutoff``."""
    inputs = InputTables(spark, tables_dir)
    run = Run(
        spark,
        out_dir,
        "refresh_active_users",
        tables_dir,
        model_dir=model_dir,
        cutoff=cutoff,
        hours=hours,
        k=k,
    )
    model = inputs.model(model_dir)
    rate_events = events.filter_rate_events(inputs.table("rating_events")).filter(
        F.col("arrived_at") < moment(cutoff)
    )
    recent_events = rate_events.filter(
        F.col("arrived_at") >= moment(cutoff) - span(timedelta(hours=hours))
    )
    model_users = model.users.select(F.col("id").alias("user_id"))
    active_users = (run / "users").stage(
        lambda: recent_events.select("user_id")
        .distinct()
        .join(model_users, "user_id", "semi")
    )
    seen = lookup_join(
        inputs.rated_pairs().union(rate_events.select(*USER_ITEM_KEY)),
        active_users,
        "user_id",
        "semi",
    )
    recommendations = (run / "lists").stage(
        lambda: scoring.recommend_for_users(model, k, users=active_users, seen=seen)
    )
    run.publish(
        run.store(store), published.build_user_payload(active_users, recommendations)
    )
    return recommendations


def similar_items_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    store: StoreLike = None,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Publish each item's nearest neighbors by cosine similarity. Writes ``neighbors`` and returns the stored values."""
    run = Run(spark, out_dir, "similar_items_job", tables_dir, model_dir=model_dir, k=k)
    neighbors = (run / "neighbors").stage(
        lambda: similar_items(spark, tables_dir, model_dir=model_dir, k=k)
    )
    target = run.store(store)
    run.publish(
        target,
        published.to_kv_payload(neighbors, "item_id", "neighbor_id", prefix="item"),
    )
    return target.read_keys(
        published.build_store_keys(
            neighbors.filter("rank = 1"), "item_id", prefix="item"
        )
    )


def similar_items(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Rank each item's nearest neighbors by the cosine similarity of their factor vectors."""
    return scoring.similar_items(
        *InputTables(spark, tables_dir).vectors("item", model_dir), k
    )


def item_similarity(
    spark: SparkSession,
    tables_dir: str,
    *,
    model_dir: str | None = None,
    min_score: float = 0.95,
) -> DataFrame:
    """Return all item pairs, in both directions, whose cosine similarity passes the ``min_score`` threshold."""
    return scoring.item_similarity(
        *InputTables(spark, tables_dir).vectors("item", model_dir), min_score
    )


def predict_ratings(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every distinct candidate pair. The prediction is null if the user or item is not in the model."""
    inputs = InputTables(spark, tables_dir)
    pairs = (
        inputs.table("candidates").filter(has_user_and_item()).select(*USER_ITEM_KEY)
    )
    return scoring.predict_ratings(
        pairs.distinct(), inputs.model(model_dir), sized_like=pairs
    )


def recommend_for_users(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top-k items for every user in the model, including already rated items."""
    return scoring.recommend_for_users(
        InputTables(spark, tables_dir).model(model_dir), k
    )


def recommend_for_items(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top-k users for every item in the model, for use as campaign audiences."""
    return scoring.recommend_for_items(
        InputTables(spark, tables_dir).model(model_dir), k
    )


def approx_recommend(
    spark: SparkSession,
    tables_dir: str,
    *,
    model_dir: str | None = None,
    k: int = 10,
    recall: float = 0.99,
) -> DataFrame:
    """Return the approximate top-k items for every user, scoring only a subset of the catalog."""
    return approximate.approximate_recommendations(
        InputTables(spark, tables_dir).model(model_dir), k, recall
    )


def approx_similar_users(
    spark: SparkSession,
    tables_dir: str,
    *,
    model_dir: str | None = None,
    k: int = 10,
    recall: float = 0.97,
) -> DataFrame:
    """Find each user's approximate nearest neighbors by factor vector, without comparing all pairs."""
    neighbors = approximate.approximate_neighbors(
        *InputTables(spark, tables_dir).vectors("user", model_dir), k, recall
    )
    return neighbors.withColumnRenamed("id", "user_id")


def _stage_recommendations(
    run: Run, ratings: DataFrame, settings: AlsSettings, k: int
) -> DataFrame:
    """Fit and save a model, then use the reloaded model to write each user's top-k unseen items."""
    model = load_or_fit_model(run / "model", lambda: fit_als(ratings, settings))
    return (run / "lists").stage(
        lambda: scoring.recommend_for_users(model, k, seen=ratings)
    )


def _train_and_publish(
    run: Run, ratings: DataFrame, settings: AlsSettings, k: int, store: StoreLike
) -> DataFrame:
    target = run.store(store)
    recommendations = _stage_recommendations(run, ratings, settings, k)
    run.publish(target, published.to_kv_payload(recommendations))
    return published.parse_stored_lists(
        target.read_keys(published.build_store_keys(recommendations.filter("rank = 1")))
    )
