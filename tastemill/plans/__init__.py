"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output take ``out_dir`` and resume when rerun with the same directory. Where a job's result can be
expressed in plain SQL, a ``.sql`` file of the same name next to the job is the reference that tests compare it to.
"""

from tastemill.plans.discovery.jobs import (
    also_liked_items,
    item_based_recommend,
    item_rating_neighbors,
    liked_together_rules,
    rated_next_items,
    recommend_unrated_items,
    related_items_by_walk,
    slope_one_predictions,
    top_rated_by_genre,
    trending_items,
)
from tastemill.plans.evaluation.jobs import (
    approx_error_quantiles,
    approx_item_reach,
    error_by_activity,
    evaluate_model_job,
    experiment_readout,
    last_like_position,
    list_coverage,
    ranking_metrics,
    rating_error,
    rolling_backtest,
)
from tastemill.plans.preparation.jobs import (
    dense_id_index,
    erase_closed_accounts,
    ingest_files,
    ingest_rating_files,
    merge_rating_changes,
    rating_file_audit,
    rating_history,
    ratings_as_of,
    ratings_from_orders,
    split_ratings,
    validate_rating_lines,
)
from tastemill.plans.profiling.jobs import (
    cloned_raters,
    model_audit,
    rating_components,
    rating_core,
    rating_drift,
    rating_spectrum,
    rating_stats,
    suspicious_raters,
    taste_segments,
)
from tastemill.plans.publishing.jobs import (
    audit_live_store,
    list_churn,
    publish_lists,
    purge_store_lists,
    read_store_lists,
    sync_store_changes,
)
from tastemill.plans.ranking.jobs import (
    blend_candidates,
    cap_item_exposure,
    diversify_lists,
    exclude_seen,
    explain_recommendations,
    popular_fallback,
)
from tastemill.plans.serving.jobs import (
    approx_recommend,
    approx_similar_users,
    item_similarity,
    offline_recommend_job,
    predict_ratings,
    recommend_for_items,
    recommend_for_users,
    recommend_from_files,
    recommend_from_orders,
    refresh_active_users,
    serve_all_accounts,
    similar_items,
    similar_items_job,
)
from tastemill.plans.serving.nightly import nightly_update_job
from tastemill.plans.training.exchange import exchange_factor_model, import_factor_model
from tastemill.plans.training.jobs import (
    bias_baseline,
    fold_in_new_ids,
    hybrid_rating_predictions,
    implicit_feedback_recommend,
    learned_conversion_model,
    retrain_and_promote,
    session_item_embeddings,
    train_and_save_model,
    tune_factor_model,
    warm_start_refit,
)

__all__ = [
    "also_liked_items",
    "approx_error_quantiles",
    "approx_item_reach",
    "approx_recommend",
    "approx_similar_users",
    "audit_live_store",
    "bias_baseline",
    "blend_candidates",
    "cap_item_exposure",
    "cloned_raters",
    "dense_id_index",
    "diversify_lists",
    "erase_closed_accounts",
    "error_by_activity",
    "evaluate_model_job",
    "exchange_factor_model",
    "exclude_seen",
    "experiment_readout",
    "explain_recommendations",
    "fold_in_new_ids",
    "hybrid_rating_predictions",
    "implicit_feedback_recommend",
    "import_factor_model",
    "ingest_files",
    "ingest_rating_files",
    "item_based_recommend",
    "item_rating_neighbors",
    "item_similarity",
    "last_like_position",
    "learned_conversion_model",
    "liked_together_rules",
    "list_churn",
    "list_coverage",
    "merge_rating_changes",
    "model_audit",
    "nightly_update_job",
    "offline_recommend_job",
    "popular_fallback",
    "predict_ratings",
    "publish_lists",
    "purge_store_lists",
    "ranking_metrics",
    "rated_next_items",
    "rating_components",
    "rating_core",
    "rating_drift",
    "rating_error",
    "rating_file_audit",
    "rating_history",
    "rating_spectrum",
    "rating_stats",
    "ratings_as_of",
    "ratings_from_orders",
    "read_store_lists",
    "recommend_for_items",
    "recommend_for_users",
    "recommend_from_files",
    "recommend_from_orders",
    "recommend_unrated_items",
    "refresh_active_users",
    "related_items_by_walk",
    "retrain_and_promote",
    "rolling_backtest",
    "serve_all_accounts",
    "session_item_embeddings",
    "similar_items",
    "similar_items_job",
    "slope_one_predictions",
    "split_ratings",
    "suspicious_raters",
    "sync_store_changes",
    "taste_segments",
    "top_rated_by_genre",
    "train_and_save_model",
    "trending_items",
    "tune_factor_model",
    "validate_rating_lines",
    "warm_start_refit",
]
