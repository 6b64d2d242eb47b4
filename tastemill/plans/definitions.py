"""Reference DuckDB SQL definitions of job results, for documentation and tests. No job runs them.

They express each job's output as directly as possible, using brute force where that is clearest.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_CLEANED_INPUTS_PATH = _PACKAGE_DIR / "plans" / "cleaned_inputs.sql"


def with_cleaned_input_ctes(query: str) -> str:
    """Prepend the common table expressions from ``cleaned_inputs.sql`` to a query."""
    return (
        f"{_CLEANED_INPUTS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
    )


def load_sql_definitions() -> dict[str, str]:
    """Load the full SQL statement for each job that has one. The statements read views named after the input tables."""
    sql_paths = (
        path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _CLEANED_INPUTS_PATH
    )
    return {
        path.stem: with_cleaned_input_ctes(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
