"""Tests that skew handling distributes hot keys across tasks without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastemill import plans
from tastemill.operators import ordered, segments, skew
from tastemill.operators.factorization import AlsSettings
from tastemill.operators.graph import label_components
from tastemill.operators.skew import fits_broadcast, heavy_keys, lookup_join
from tastemill.operators.sweeps import prepare_sweeps
from tastemill.sources.scratch import materialize
from tests.compare import assert_rows, physical_plan
from tests.settings import session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 101 END AS key"
    )
    return materialize(
        spark.range(1200).selectExpr(
            "id", key_expr, "if(id % 190 < 4, id, NULL) AS value"
        )
    )


@pytest.fixture(scope="module")
def names(spark):
    return materialize(
        spark.range(60).selectExpr("int(id) AS key", "string(id) AS name")
    )


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key")
    assert_rows(df.filter(heavy_keys(df, ["key"]).matches).distinct(), [(-1,)])
    assert heavy_keys(df.filter("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_table_is_joined_without_broadcast(
    skewed, names, tight_limits, how
):
    joined_df = lookup_join(skewed, names, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_rows(joined_df, skewed.join(names, "key", how).collect())


@pytest.mark.parametrize(
    "job", [plans.error_by_activity, plans.learned_conversion_model]
)
def test_hot_key_detection_does_not_recompute_joins(
    spark, awkward_tables, tight_limits, monkeypatch, job
):
    sampled_plans = []

    def spy_heavy_keys(df, *args):
        sampled_plans.append(physical_plan(df))
        return heavy_keys(df, *args)

    monkeypatch.setattr(skew, "heavy_keys", spy_heavy_keys)
    job(spark, awkward_tables)
    assert sampled_plans and not any("Exchange" in plan for plan in sampled_plans)


def test_few_rows_with_large_arrays_are_not_broadcast(spark):
    df = spark.range(3).withColumn("values", F.array_repeat("id", 200))
    assert fits_broadcast(df)
    with session_settings(spark, {"spark.tastemill.task_values": 599}):
        assert not fits_broadcast(df)


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, names, tight_limits
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = (
            lookup_join(skewed, names, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == 0))
        )
        assert max(n_rows for _, n_rows in counts_df.collect()) < 300


@pytest.mark.parametrize("by", [["key"], []])
def test_row_index_and_previous_value_match_native_window_functions(
    skewed, tight_limits, by
):
    order_by = [F.desc("id")]
    value_col = F.col("value")
    actual_df = ordered.with_previous_value(
        ordered.with_row_index(skewed, by, order_by, "index"),
        by,
        order_by,
        value_col,
        "previous",
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", F.count("*").over(window), F.last(value_col, ignorenulls=True).over(window)
    )
    assert_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize("links_per_task", [0, 20, 1000])
def test_long_disjoint_paths_form_separate_connected_components(spark, links_per_task):
    nodes_df = spark.range(120).toDF("node")
    edges_df = nodes_df.filter("node % 60 < 59").selectExpr("node", "node + 1 AS other")
    with session_settings(spark, {"spark.tastemill.broadcast_rows": links_per_task}):
        components_df = (
            label_components(nodes_df, edges_df)
            .groupBy("label")
            .agg(F.min("node"), F.max("node"), F.count("*"))
        )
    assert_rows(components_df.drop("label"), [(0, 59, 60), (60, 119, 60)])


@pytest.mark.parametrize("n_different", [1, 3, 4])
def test_no_empty_segments_when_most_vectors_are_identical(spark, n_different):
    vectors_df = spark.range(2000).selectExpr(
        "id", f"array(float(if(id < {n_different}, id, 0) * 1e-30), 1f) AS features"
    )
    members_df, centroids_df = segments.taste_segments(vectors_df, rank=2, n_segments=4)
    assert (
        members_df.select("segment").distinct().count()
        == centroids_df.count()
        == n_different
    )


def test_hot_user_ratings_are_not_packed_into_single_row(spark):
    ratings_df = spark.range(300).selectExpr(
        "if(id < 100, -1, id) AS user_id", "id % 100 AS item_id", "3d AS rating"
    )
    updates = [AlsSettings(rank=2).update()]
    for group_rows, expect_packed in ((1000, True), (50, False)):
        with session_settings(spark, {"spark.tastemill.group_rows": group_rows}):
            sweeper = prepare_sweeps(ratings_df, updates)
            users_df = sweeper.users(
                sweeper.rated_items.withColumn("features", F.lit([1.0, 0.0])), updates
            )
        assert ("entries" in physical_plan(users_df)) == expect_packed
        assert users_df.filter("id = -1").first().features == pytest.approx(
            [3 / 1.1, 0]
        )


def test_sweep_coalesces_partial_item_sums_to_one_partition_per_core(spark):
    ratings_df = spark.range(300).selectExpr(
        "id AS user_id", "id % 7 AS item_id", "3d AS rating"
    )
    updates = [AlsSettings(rank=2).update()]
    n_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3 * n_cores}):
        sweeper = prepare_sweeps(ratings_df, updates)
        updated_df = sweeper.sweep(
            sweeper.rated_items.withColumn("features", F.lit([1.0, 0.0])), updates
        )
        assert re.findall(
            r"\) Coalesce\n.*\nArguments: (\d+)", physical_plan(updated_df)
        ) == [str(n_cores)]


def test_broadcast_check_skips_array_columns_when_row_limit_is_exceeded(spark):
    df = spark.range(10).selectExpr(
        "id", "if(id < 0, sequence(0, id), raise_error('read')) AS features"
    )
    with session_settings(spark, {"spark.tastemill.broadcast_rows": 5}):
        assert not fits_broadcast(df)


def test_single_vector_produces_single_segment(spark):
    members_df, _ = segments.taste_segments(
        spark.range(1).selectExpr("id", "array_repeat(1f, 12) AS features"), rank=12
    )
    assert_rows(members_df, [(0, 0, 0.0)])
