"""Physical plan tests for predicate pushdown, column pruning and shuffle avoidance with a small catalog."""

import re

from tastemill import plans
from tastemill.model import FactorModel
from tastemill.operators.conversion import build_conversion_features
from tastemill.sources.scratch import materialize
from tests.compare import assert_rows, physical_plan
from tests.settings import session_settings


def test_scan_prunes_columns_and_pushes_down_filters(spark, sample_tables):
    plan = physical_plan(plans.exclude_seen(spark, sample_tables))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,score:double>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(rating,1\.0\), LessThanOrEqual\(rating,5\.0\)",
        plan,
    )


def test_line_parsing_avoids_shuffles_and_python_udfs(spark, sample_tables):
    plan = physical_plan(plans.validate_rating_lines(spark, sample_tables))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_top_k_on_small_catalog_avoids_joins_and_sorts(spark, sample_tables):
    plan = physical_plan(plans.recommend_for_users(spark, sample_tables))
    assert not re.search("Join|Sort|Window|hashpartitioning", plan)


def test_impressions_are_shuffled_once_by_pair_and_once_by_user(spark):
    """Half of the impressions have a null user ID (signed out), and every row is duplicated."""
    columns = (
        "id AS impression_id",
        "if(id < 200, id % 100, NULL) AS user_id",
        "id % 3 AS item_id",
        "1 AS slot",
    )
    impressions_df = materialize(
        spark.range(800)
        .selectExpr("id % 400 AS id")
        .selectExpr(*columns, "'control' AS arm")
    )
    ratings_df = spark.range(90).selectExpr(
        "id AS user_id", "id % 3 AS item_id", "4d AS rating"
    )
    users_df, items_df = (
        materialize(spark.range(n).selectExpr("id", "array(2f) AS features"))
        for n in (80, 3)
    )
    model = FactorModel(users_df, items_df, 1)
    expected = build_conversion_features(impressions_df, ratings_df, model).collect()
    low_limits = {"spark.tastemill.broadcast_rows": 5, "spark.tastemill.group_rows": 50}
    with session_settings(
        spark, low_limits | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        features_df = build_conversion_features(impressions_df, ratings_df, model)
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*impression_id", physical_plan(features_df)
                )
            )
            == 2
        )
        assert len(expected) == 200
        assert_rows(features_df, expected)
