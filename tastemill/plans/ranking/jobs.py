"""Jobs that filter, merge, re-rank and explain the recommendations in ``candidates``."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import lists, reranking
from tastemill.plans.inputs import InputTables


def exclude_seen(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """Rank each user's candidates after removing the items they have already rated."""
    inputs = InputTables(spark, tables_dir)
    return lists.exclude_seen(inputs.candidates(), inputs.ratings(), k)


def popular_fallback(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """Recommend the most-rated items to every account that has no valid candidates."""
    inputs = InputTables(spark, tables_dir)
    valid_candidates = lists.filter_valid_candidates(inputs.table("candidates"))
    return lists.popular_fallback(
        inputs.table("accounts"), valid_candidates, inputs.ratings(), k
    )


def blend_candidates(
    spark: SparkSession, tables_dir: str, *, k: int = 10, rank_offset: int = 60
) -> DataFrame:
    """Merge several recommenders' candidates with reciprocal rank fusion, since their scores are not comparable."""
    return lists.reciprocal_rank_fusion(
        InputTables(spark, tables_dir).table("candidates"), k, rank_offset
    )


def diversify_lists(
    spark: SparkSession,
    tables_dir: str,
    *,
    model_dir: str | None = None,
    k: int = 10,
    penalty: float = 2.0
) -> DataFrame:
    """Re-rank each user's candidates for diversity by penalizing similar items."""
    inputs = InputTables(spark, tables_dir)
    return reranking.diversify(
        inputs.candidates(), *inputs.vectors("item", model_dir), k, penalty
    )


def cap_item_exposure(
    spark: SparkSession, tables_dir: str, *, k: int = 10, max_share: float = 0.02
) -> DataFrame:
    """Fill users' lists in descending score order, capping each item's exposure at ``max_share`` of the users."""
    return reranking.cap_exposure(
        InputTables(spark, tables_dir).candidates(), k, max_share
    )


def explain_recommendations(
    spark: SparkSession, tables_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Attach a "because you liked" item to every listed recommendation."""
    inputs = InputTables(spark, tables_dir)
    return lists.explain_lists(
        inputs.lists(k), inputs.likes(), *inputs.vectors("item", model_dir)
    )
