"""Helpers for comparing job results with reference SQL and independently computed rows."""

from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.plans.definitions import with_cleaned_input_ctes, load_sql_definitions
from tastemill.sources.tables import SCHEMAS


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_cleaned_inputs(tables_dir: str, query: str) -> pd.DataFrame:
    """Run a query that may reference the cleaned input CTEs, such as ``clean_ratings``."""
    return run_sql(tables_dir, with_cleaned_input_ctes(query)).to_pandas()


def assert_matches_sql(
    result: DataFrame | pa.Table, tables_dir: str, job_name: str
) -> None:
    """Assert that the result has the same column names, types and rows as the job's SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(tables_dir, load_sql_definitions()[job_name])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_frames_equal(
        actual.to_pandas(integer_object_nulls=True),
        expected.to_pandas(integer_object_nulls=True),
    )


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    frames = (
        pd.DataFrame(list(map(tuple, rows)), columns=df.columns)
        for rows in (df.collect(), expected)
    )
    assert_frames_equal(*frames, tolerance)


def assert_frames_equal(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    sortable = (
        name
        for name in actual.columns
        if not any(isinstance(value, np.ndarray) for value in actual[name][:1])
    )
    sort_cols = sorted(sortable, key=lambda name: actual[name].dtype.kind == "f")
    sorted_frames = (
        frame.sort_values(sort_cols).reset_index(drop=True)
        for frame in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        *sorted_frames, check_dtype=False, rtol=1e-12, atol=tolerance
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by the plan's first Parquet scan, after statistics-based data skipping."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    return scan.metrics().apply("numOutputRows").value()


def get_file_mtimes(path: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a local directory."""
    root = Path(str(path).removeprefix("file:"))
    return {file: file.stat().st_mtime_ns for file in root.rglob("*") if file.is_file()}
