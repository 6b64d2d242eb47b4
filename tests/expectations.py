"""Result checks for jobs that have no SQL definition.

``EXACT_CHECKS`` hold for any input tables. ``QUALITY_CHECKS`` require ratings with learnable structure.
"""

from collections import Counter
from collections.abc import Callable
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import Vectors, as_vectors, rmse
from tests.compare import assert_frames_equal, query_cleaned_inputs

Check = Callable[[pd.DataFrame, str], None]
EXACT_CHECKS: dict[str, Check] = {}
QUALITY_CHECKS: dict[str, Check] = {}

NEW_PAIR_EVENTS_SQL = (
    "FROM rate_events ANTI JOIN clean_ratings USING (user_id, item_id)"
)
FILE_RATINGS_SQL = "SELECT user_id, item_id, max(rating) AS rating FROM parsed_lines WHERE reason IS NULL GROUP BY ALL"
CURRENT_RATINGS_SQL = """
FROM clean_ratings ANTI JOIN pair_states USING (user_id, item_id)
UNION ALL SELECT user_id, item_id, rating FROM pair_states WHERE kind = 'rate'
"""


def register_check(
    registry: dict[str, Check], job_name: str
) -> Callable[[Check], Check]:
    return lambda check: registry.setdefault(job_name, check)


def assert_equal_rows(
    result: pd.DataFrame, expected_rows, tolerance: float = 1e-9
) -> None:
    assert_frames_equal(
        result, pd.DataFrame(list(expected_rows), columns=result.columns), tolerance
    )


def assert_ranked(ranked: pd.DataFrame, group_col: str, id_col: str) -> None:
    """Assert that each group has consecutive ranks from 1, by descending score then ID, and no duplicate IDs."""
    ordered = ranked.sort_values(
        [group_col, "score", id_col], ascending=[True, False, True]
    )
    assert (
        ordered["rank"].tolist() == (ordered.groupby(group_col).cumcount() + 1).tolist()
    )
    assert not ranked.duplicated([group_col, id_col]).any()
    assert np.isfinite(ranked.score).all()


def assert_full_unseen_lists(
    recommendations: pd.DataFrame, ratings: pd.DataFrame
) -> None:
    assert_ranked(recommendations, "user_id", "item_id")
    assert recommendations.merge(ratings, on=["user_id", "item_id"]).empty
    assert recommendations.item_id.isin(ratings.item_id).all()
    expected_sizes = (
        ratings.item_id.nunique() - ratings.groupby("user_id").size()
    ).clip(upper=10)
    assert (
        recommendations.groupby("user_id").size().to_dict()
        == expected_sizes[expected_sizes > 0].to_dict()
    )


def load_stored_vectors(tables: str, view: str) -> Vectors:
    rows = query_cleaned_inputs(tables, f"FROM {view}")
    return as_vectors(rows.iloc[:, 0], rows.iloc[:, 1])


def flatten_vectors(side: str, vectors: Vectors) -> list[tuple]:
    return [
        (side, key, dim, value)
        for key, vector in vectors.items()
        for dim, value in enumerate(vector)
    ]


def check_lists_and_compute_recall(
    ranked: pd.DataFrame, id_col: str, queries: Vectors, targets: Vectors, others: bool
) -> float:
    """Assert that lists are full-length and correctly scored, then return recall against an exact top-k search."""
    assert_ranked(ranked, "user_id", id_col)
    k = min(10, len(targets) - others)
    assert ranked.groupby("user_id").size().to_dict() == (
        dict.fromkeys(queries, k) if k > 0 else {}
    )
    if ranked.empty:
        return 1.0
    ids = np.array(list(targets))
    matrix = np.array(list(targets.values()))
    thresholds = {}
    for key, vector in queries.items():
        scores = matrix @ vector
        thresholds[key] = np.partition(scores[ids != key] if others else scores, -k)[-k]
    true_scores = np.array(
        [
            queries[user] @ targets[target]
            for user, target in zip(ranked.user_id, ranked[id_col])
        ]
    )
    np.testing.assert_allclose(ranked.score, true_scores, atol=1e-6)
    return np.mean(true_scores >= ranked.user_id.map(thresholds) - 1e-5)


@register_check(EXACT_CHECKS, "offline_recommend_job")
def every_rater_in_the_files_gets_unseen_items(result, tables):
    assert_full_unseen_lists(result, query_cleaned_inputs(tables, FILE_RATINGS_SQL))


@register_check(QUALITY_CHECKS, "offline_recommend_job")
def listed_items_are_rated_above_average(result, tables):
    ratings = query_cleaned_inputs(tables, FILE_RATINGS_SQL)
    assert (
        result.item_id.map(ratings.groupby("item_id").rating.mean()).mean()
        >= ratings.rating.mean() + 0.2
    )


@register_check(EXACT_CHECKS, "recommend_from_orders")
def every_customer_gets_parts_not_bought(result, tables):
    purchases_sql = """SELECT DISTINCT o_custkey AS user_id, l_partkey AS item_id FROM orders JOIN lineitem
        ON o_orderkey = l_orderkey WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)"""
    assert_full_unseen_lists(result, query_cleaned_inputs(tables, purchases_sql))


def collect_factor_vectors(result: pd.DataFrame) -> list[Vectors]:
    side_frames = (result[result.side == side] for side in ("user", "item"))
    return [as_vectors(rows.id, rows.features) for rows in side_frames]


@register_check(EXACT_CHECKS, "train_and_save_model")
def neither_side_can_be_much_improved(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM clean_ratings")
    counts = [
        (side, *id_count)
        for side in ("user", "item")
        for id_count in Counter(ratings[f"{side}_id"]).items()
    ]
    assert_equal_rows(result[["side", "id", "n_ratings"]], counts)
    users, items = collect_factor_vectors(result)
    assert all(
        len(vector) == 10 and np.isfinite(vector).all() for vector in result.features
    )
    loss = brute_force.als_loss(ratings, users, items)
    assert (
        brute_force.als_loss(
            ratings, brute_force.solve_ridge_side(ratings, "user", items), items
        )
        >= 0.97 * loss
    )
    assert (
        brute_force.als_loss(
            ratings, users, brute_force.solve_ridge_side(ratings, "item", users)
        )
        >= 0.97 * loss
    )


@register_check(QUALITY_CHECKS, "train_and_save_model")
def the_model_fits_its_ratings(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM clean_ratings")
    assert (
        rmse(
            brute_force.predict_pairs(ratings, *collect_factor_vectors(result))
            - ratings.rating
        )
        < 0.65 * ratings.rating.std()
    )


@register_check(EXACT_CHECKS, "tune_factor_model")
def every_setting_is_scored_on_the_pairs_its_folds_know(result, tables):
    fold_expr = "('0x' || md5(concat_ws(':', 42, user_id, item_id))[1:8])::BIGINT % 3"
    ratings = query_cleaned_inputs(
        tables, f"SELECT *, {fold_expr} AS fold FROM clean_ratings"
    )
    user_known, item_known = (
        ratings.groupby(col).fold.transform("nunique") > 1
        for col in ("user_id", "item_id")
    )
    grid = [
        (rank, reg, (user_known & item_known).sum())
        for rank in (5, 10)
        for reg in (0.03, 0.1)
    ]
    assert_equal_rows(result[["rank", "reg", "n_scored"]], grid)
    assert result.sort_values(["rmse", "rank", "reg"]).best.tolist() == [
        True,
        False,
        False,
        False,
    ]


@register_check(QUALITY_CHECKS, "tune_factor_model")
def the_best_setting_beats_the_mean(result, tables):
    assert (
        result.rmse.min()
        < 0.95 * query_cleaned_inputs(tables, "FROM clean_ratings").rating.std()
    )


@register_check(EXACT_CHECKS, "evaluate_model_job")
def the_evaluation_counts_the_right_pairs(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM labelled_ratings")
    train = ratings[ratings.split == "train"]
    test = ratings[ratings.split == "test"]
    warm_test = test[test.user_id.isin(train.user_id)]
    scored = warm_test[warm_test.item_id.isin(train.item_id)]
    baseline = rmse(scored.rating - train.rating.mean()) if len(scored) else np.nan
    expected = (
        len(train),
        len(test),
        len(scored),
        warm_test[warm_test.rating >= 4].user_id.nunique(),
        baseline,
    )
    assert_equal_rows(
        result[["n_train", "n_test", "n_scored", "n_users", "baseline_rmse"]],
        [expected],
    )


@register_check(QUALITY_CHECKS, "evaluate_model_job")
def the_tuned_model_beats_the_mean_on_held_out_ratings(result, tables):
    assert result.rmse[0] < 0.92 * result.baseline_rmse[0]
    assert all(
        0 < result[metric][0] < 1 for metric in ("precision", "recall", "map", "ndcg")
    )


def get_events_scored_by_both_models(tables: str) -> pd.DataFrame:
    return query_cleaned_inputs(
        tables,
        f"""SELECT rating, list_dot_product(u, v) - rating AS error
        FROM ({NEW_PAIR_EVENTS_SQL}) JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id)
        WHERE user_id IN (SELECT user_id FROM clean_ratings) AND item_id IN (SELECT item_id FROM clean_ratings)""",
    )


@register_check(EXACT_CHECKS, "retrain_and_promote")
def both_models_are_judged_on_the_same_events(result, tables):
    events = get_events_scored_by_both_models(tables)
    expected = (
        len(events),
        rmse(events.error) if len(events) else np.nan,
        result.new_rmse[0] < result.stored_rmse[0],
    )
    assert_equal_rows(result[["n_events", "stored_rmse", "promoted"]], [expected])


@register_check(QUALITY_CHECKS, "retrain_and_promote")
def the_retrained_model_beats_the_mean(result, tables):
    assert result.new_rmse[0] < get_events_scored_by_both_models(tables).rating.std(
        ddof=0
    )


@register_check(EXACT_CHECKS, "rolling_backtest")
def each_week_trains_on_what_was_known(result, tables):
    snapshot = query_cleaned_inputs(tables, "FROM clean_ratings")
    events = query_cleaned_inputs(
        tables, "SELECT *, date_trunc('week', event_time) AS week FROM rate_events"
    )
    expected = []
    for week, test in events.groupby("week"):
        history = events[(events.event_time < week) & (events.arrived_at < week)]
        train = (
            pd.concat([snapshot, history[snapshot.columns]])
            .groupby(["user_id", "item_id"], as_index=False)
            .max()
        )
        scored = test[
            test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)
        ]
        baseline = rmse(scored.rating - train.rating.mean()) if len(scored) else np.nan
        expected.append((week.date(), len(train), len(test), len(scored), baseline))
    assert_equal_rows(result.drop(columns="rmse"), expected)


@register_check(QUALITY_CHECKS, "rolling_backtest")
def weekly_models_beat_the_mean(result, tables):
    large_weeks = result[result.n_scored >= 500]
    assert (large_weeks.rmse < large_weeks.baseline_rmse).all()


@register_check(EXACT_CHECKS, "fold_in_new_ids")
def new_vectors_solve_their_least_squares(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM clean_ratings")
    expected = []
    stored = {
        side: load_stored_vectors(tables, f"{side}_vectors")
        for side in ("user", "item")
    }
    for side, other_side in (("user", "item"), ("item", "user")):
        cold_start = ratings[~ratings[f"{side}_id"].isin(list(stored[side]))]
        usable = cold_start[
            cold_start[f"{other_side}_id"].isin(list(stored[other_side]))
        ]
        counts, factors = Counter(usable[f"{side}_id"]), brute_force.solve_ridge_side(
            usable, side, stored[other_side]
        )
        expected += [(*row, counts[row[1]]) for row in flatten_vectors(side, factors)]
    assert_equal_rows(result, expected)


@register_check(EXACT_CHECKS, "nightly_update_job")
def nightly_lists_equal_one_refit_from_the_final_ratings(result, tables):
    ratings = query_cleaned_inputs(
        tables, f"FROM ({CURRENT_RATINGS_SQL}) SEMI JOIN valid_events USING (user_id)"
    )
    items = load_stored_vectors(tables, "item_vectors")
    assert_equal_rows(
        result,
        brute_force.recommend_unseen(
            brute_force.solve_ridge_side(ratings, "user", items), items, ratings
        ),
    )


@register_check(EXACT_CHECKS, "warm_start_refit")
def the_refit_equals_three_plain_iterations(result, tables):
    items = load_stored_vectors(tables, "item_vectors")
    ratings = query_cleaned_inputs(
        tables, "FROM clean_ratings SEMI JOIN item_vectors USING (item_id)"
    )
    for _ in range(3):
        users = brute_force.solve_ridge_side(ratings, "user", items)
        items = brute_force.solve_ridge_side(ratings, "item", users)
    assert_equal_rows(
        result, flatten_vectors("user", users) + flatten_vectors("item", items)
    )


@register_check(EXACT_CHECKS, "bias_baseline")
def biases_equal_ten_plain_iterations(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM clean_ratings")
    expected = [("all", 0, len(ratings), ratings.rating.mean())] if len(ratings) else []
    for side, biases in zip(("user", "item"), brute_force.fit_baseline_biases(ratings)):
        counts = Counter(ratings[f"{side}_id"])
        expected += [(side, key, counts[key], bias) for key, bias in biases.items()]
    assert_equal_rows(result, expected)


@register_check(EXACT_CHECKS, "implicit_feedback_recommend")
def every_training_user_gets_unseen_items(result, tables):
    assert_full_unseen_lists(
        result,
        query_cleaned_inputs(tables, "FROM labelled_ratings WHERE split = 'train'"),
    )


@register_check(QUALITY_CHECKS, "implicit_feedback_recommend")
def implicit_lists_beat_popularity(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM labelled_ratings")
    train = ratings[ratings.split == "train"]
    test = ratings[ratings.split == "test"]
    items_by_popularity = train.item_id.value_counts().index.tolist()
    relevant_pairs = {
        pair
        for pair in zip(test.user_id, test.item_id)
        if pair[1] != items_by_popularity[0]
    }
    baseline_pairs = {
        (user, item)
        for user, seen in train.groupby("user_id").item_id.agg(set).items()
        for item in islice(
            (item for item in items_by_popularity if item not in seen), 10
        )
    }
    assert len(relevant_pairs & set(zip(result.user_id, result.item_id))) > len(
        relevant_pairs & baseline_pairs
    )


@register_check(EXACT_CHECKS, "hybrid_rating_predictions")
def every_new_pair_gets_one_prediction_on_the_scale(result, tables):
    events = query_cleaned_inputs(
        tables, f"SELECT event_id, user_id, item_id, rating {NEW_PAIR_EVENTS_SQL}"
    )
    assert_frames_equal(result.drop(columns="prediction"), events)
    assert result.prediction.between(1, 5).all()
    assert (result.groupby(["user_id", "item_id"]).prediction.nunique() == 1).all()


@register_check(QUALITY_CHECKS, "hybrid_rating_predictions")
def the_hybrid_beats_the_mean_on_new_pairs(result, tables):
    global_mean = query_cleaned_inputs(tables, "FROM clean_ratings").rating.mean()
    assert rmse(result.prediction - result.rating) < 0.9 * rmse(
        global_mean - result.rating
    )


@register_check(EXACT_CHECKS, "learned_conversion_model")
def every_later_impression_is_labelled_and_scored(result, tables):
    labels_sql = """SELECT DISTINCT impression_id, EXISTS (
            SELECT 1 FROM rate_events e WHERE e.user_id = i.user_id AND e.item_id = i.item_id AND rating >= 4
            AND event_time >= served_at AND event_time < served_at + INTERVAL 24 HOURS) AS converted
        FROM impressions i WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND served_at >= '2025-03-22'"""
    assert_frames_equal(
        result.drop(columns="probability"), query_cleaned_inputs(tables, labels_sql)
    )
    assert result.probability.between(0, 1, inclusive="neither").all()


@register_check(QUALITY_CHECKS, "learned_conversion_model")
def probabilities_separate_and_are_calibrated(result, tables):
    assert brute_force.area_under_curve(result.converted, result.probability) >= 0.6
    assert 1 / 1.5 < result.probability.mean() / result.converted.mean() < 1.5


@register_check(EXACT_CHECKS, "session_item_embeddings")
def items_rated_next_to_others_get_neighbors(result, tables):
    events = query_cleaned_inputs(tables, "FROM rate_events")
    expected_items = set(
        events[events.groupby("user_id").item_id.transform("nunique") > 1].item_id
    )
    assert set(result.item_id) == expected_items
    assert (result.item_id != result.neighbor_id).all()
    assert_ranked(result, "item_id", "neighbor_id")


@register_check(EXACT_CHECKS, "stream_online_training")
def only_the_vectors_of_rated_ids_move(result, tables):
    events = query_cleaned_inputs(tables, "FROM rate_events")
    for side, final in zip(("user", "item"), collect_factor_vectors(result)):
        stored, rated_ids = load_stored_vectors(tables, f"{side}_vectors"), set(
            events[f"{side}_id"]
        )
        assert set(final) == set(stored) | rated_ids
        assert all(
            (final[key] == vector).all()
            for key, vector in stored.items()
            if key not in rated_ids
        )
        assert set(result.id[(result.side == side) & (result.version > 0)]) == rated_ids
    assert all(
        len(vector) == 12 and np.isfinite(vector).all() for vector in result.features
    )


@register_check(EXACT_CHECKS, "rating_core")
def the_core_equals_repeated_peeling(result, tables):
    assert_frames_equal(
        result, brute_force.k_core(query_cleaned_inputs(tables, "FROM clean_ratings"))
    )


@register_check(EXACT_CHECKS, "rating_components")
def components_equal_union_find(result, tables):
    assert_equal_rows(
        result,
        brute_force.connected_components(
            query_cleaned_inputs(tables, "FROM clean_ratings")
        ),
    )


@register_check(EXACT_CHECKS, "cap_item_exposure")
def capped_lists_equal_the_greedy_order(result, tables):
    candidates = query_cleaned_inputs(tables, "FROM valid_candidates")
    assert_equal_rows(
        result,
        brute_force.greedy_capped_lists(
            candidates, -(-candidates.user_id.nunique() // 50)
        ),
    )


@register_check(EXACT_CHECKS, "diversify_lists")
def diverse_lists_equal_picking_one_by_one(result, tables):
    candidates = query_cleaned_inputs(tables, "FROM valid_candidates")
    assert_equal_rows(
        result,
        brute_force.mmr_lists(
            candidates, load_stored_vectors(tables, "item_directions")
        ),
    )


@register_check(EXACT_CHECKS, "taste_segments")
def users_lie_nearest_the_mean_of_their_segment(result, tables):
    users = load_stored_vectors(tables, "user_vectors")
    assert sorted(result.user_id) == sorted(users)
    if result.empty:
        return
    points = np.array([users[user] for user in result.user_id])
    n_distinct = len(np.unique(points + 0.0, axis=0))
    assert result.segment.between(0, 15).all() and result.segment.nunique() == min(
        16, n_distinct
    )
    assert (
        len(np.unique(np.column_stack([points + 0.0, result.segment]), axis=0))
        == n_distinct
    )
    centroids = pd.DataFrame(points).groupby(result.segment).mean()
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(points - centroids.loc[result.segment], axis=1),
        atol=1e-9,
    )
    min_distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert np.mean(result.distance <= min_distances + 1e-9) >= 0.95


@register_check(QUALITY_CHECKS, "taste_segments")
def segments_explain_much_of_the_spread(result, tables):
    points = np.array(list(load_stored_vectors(tables, "user_vectors").values()))
    assert (result.distance**2).sum() < 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@register_check(EXACT_CHECKS, "approx_recommend")
def nearly_all_recommendations_are_among_the_best(result, tables):
    users = load_stored_vectors(tables, "user_vectors")
    items = load_stored_vectors(tables, "item_vectors")
    assert (
        check_lists_and_compute_recall(result, "item_id", users, items, others=False)
        >= 0.95
    )


@register_check(EXACT_CHECKS, "approx_similar_users")
def nearly_all_neighbors_are_among_the_nearest(result, tables):
    unit_vectors = {
        key: v / np.linalg.norm(v)
        for key, v in load_stored_vectors(tables, "user_vectors").items()
        if v.any()
    }
    assert (result.user_id != result.neighbor_id).all()
    assert (
        check_lists_and_compute_recall(
            result, "neighbor_id", unit_vectors, unit_vectors, others=True
        )
        >= 0.9
    )


@register_check(EXACT_CHECKS, "related_items_by_walk")
def walk_scores_are_within_the_tolerance(result, tables):
    end_probs, items = brute_force.walk_end_probabilities(
        query_cleaned_inputs(tables, "FROM likes")
    )
    assert_ranked(result, "item_id", "neighbor_id")
    np.fill_diagonal(end_probs, 0)
    rows = np.searchsorted(items, result.item_id)
    columns = np.searchsorted(items, result.neighbor_id)
    expected = pd.Series(end_probs[rows, columns])
    assert (expected > 0).all()
    np.testing.assert_allclose(result.score, expected, atol=0.001)
    end_probs[rows, columns] = 0
    cutoffs = (
        expected.groupby(rows)
        .min()
        .where(expected.groupby(rows).size() == 10)
        .reindex(range(len(items)))
        .fillna(0)
    )
    assert (end_probs.max(axis=1, initial=0) < cutoffs + 0.002).all()


@register_check(EXACT_CHECKS, "approx_item_reach")
def reach_is_close_to_the_true_count(result, tables):
    expected = query_cleaned_inputs(
        tables,
        """WITH seen AS (SELECT DISTINCT impression_id, user_id, item_id, served_at::DATE AS day FROM impressions
            WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
        SELECT item_id, day, n_impressions, (SELECT count(DISTINCT user_id) FROM seen
            WHERE seen.item_id = d.item_id AND seen.day BETWEEN d.day - 6 AND d.day) AS true_reach
        FROM (SELECT item_id, day, count(*) AS n_impressions FROM seen GROUP BY ALL) d""",
    )
    joined = result.merge(expected)
    assert len(joined) == len(expected) == len(result)
    error = (joined.reach - joined.true_reach).abs()
    assert (error > np.maximum(2, 0.05 * joined.true_reach)).sum() <= 0.01 * len(joined)
    assert (error <= np.maximum(3, 0.15 * joined.true_reach)).all() and (
        joined.reach >= 1
    ).all()


@register_check(EXACT_CHECKS, "approx_error_quantiles")
def quantiles_are_errors_of_nearly_the_right_rank(result, tables):
    errors_sql = """SELECT item_id, list_sort(list(abs(list_dot_product(u, v) - rating))) AS errors
        FROM clean_ratings JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id) GROUP BY item_id"""
    errors = query_cleaned_inputs(tables, errors_sql).set_index("item_id").errors
    assert dict(zip(result.item_id, result.n)) == errors.map(len).to_dict()
    for row in result.itertuples():
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, int((q - 0.005) * row.n))
            max_rank = int(np.ceil((q + 0.005) * row.n))
            assert (
                np.abs(errors[row.item_id][min_rank - 1 : max_rank] - value).min()
                < 1e-6
            )


@register_check(EXACT_CHECKS, "rating_spectrum")
def singular_values_are_within_two_percent(result, tables):
    ratings = query_cleaned_inputs(tables, "FROM clean_ratings")
    matrix, _ = brute_force.dense_matrix(
        ratings, ratings.rating - ratings.groupby("user_id").rating.transform("mean")
    )
    expected = np.sqrt(np.linalg.eigvalsh(matrix.T @ matrix).clip(0))[::-1][
        : min(20, *matrix.shape)
    ]
    actual = result.sort_values("component")
    assert actual.component.tolist() == list(range(1, len(expected) + 1))
    assert actual.singular_value.is_monotonic_decreasing
    np.testing.assert_allclose(
        actual.singular_value, expected, rtol=0.02, atol=1e-6 * expected.max(initial=0)
    )
    assert actual.share.tolist() == pytest.approx(
        (actual.singular_value**2 / (matrix**2).sum()).tolist(), nan_ok=True
    )
