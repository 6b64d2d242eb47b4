"""Validate each job against its SQL definition, or a brute-force reference if it has none."""

import pytest
from pyspark.sql import SparkSession

from tastemill.cli import all_jobs
from tastemill.plans.definitions import load_sql_definitions
from tests.compare import assert_matches_sql, physical_plan
from tests.expectations import EXACT_CHECKS, QUALITY_CHECKS

SQL_JOBS = sorted(load_sql_definitions())
TABLE_JOBS = sorted([*SQL_JOBS, *EXACT_CHECKS])
APPROXIMATE_SEARCHES = ["approx_recommend", "approx_similar_users"]
# Together, these jobs cover every execution strategy normally triggered only by large or skewed data.
STRATEGY_JOBS = [
    "cloned_raters",
    "diversify_lists",
    "item_based_recommend",
    "last_like_position",
    "rating_history",
    "recommend_for_items",
    "related_items_by_walk",
    "serve_all_accounts",
    "slope_one_predictions",
]


def parametrize_jobs(default_jobs: list[str]) -> list:
    """Return all table jobs as pytest parameters. Jobs not in ``default_jobs`` run only with ``-m thorough``."""
    return [
        name if name in default_jobs else pytest.param(name, marks=pytest.mark.thorough)
        for name in TABLE_JOBS
    ]


def run_and_check(spark: SparkSession, job: str, tables_dir: str):
    result_df = all_jobs()[job](spark, tables_dir)
    arrow_table = result_df.toArrow()
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in physical_plan(result_df)
    if job in EXACT_CHECKS:
        EXACT_CHECKS[job](arrow_table.to_pandas(), tables_dir)
    else:
        assert_matches_sql(arrow_table, tables_dir, job)
    return arrow_table.to_pandas()


def test_every_table_job_has_exactly_one_check_type():
    assert TABLE_JOBS == sorted(
        set(all_jobs())
        - {"import_factor_model", "ingest_files", "recommend_from_files"}
    )


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_job_on_edge_case_tables(spark, awkward_tables, job):
    assert len(run_and_check(spark, job, awkward_tables)) > 0


@pytest.mark.parametrize(
    "job", parametrize_jobs([*QUALITY_CHECKS, *APPROXIMATE_SEARCHES])
)
def test_job_on_sample_tables(spark, sample_tables, job):
    result = run_and_check(spark, job, sample_tables)
    if job in QUALITY_CHECKS:
        QUALITY_CHECKS[job](result, sample_tables)


@pytest.mark.parametrize("job", parametrize_jobs(STRATEGY_JOBS))
def test_job_when_data_exceeds_task_limits(spark, awkward_tables, tight_limits, job):
    run_and_check(spark, job, awkward_tables)


@pytest.mark.thorough
@pytest.mark.parametrize("job", TABLE_JOBS)
def test_job_on_minimal_tables(spark, minimal_tables, job):
    run_and_check(spark, job, minimal_tables)
