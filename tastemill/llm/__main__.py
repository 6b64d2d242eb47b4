"""Run a corpus operator on its input table with ``python -m tastemill.llm JOB TABLES_DIR``."""

from tastemill.cli import main
from tastemill.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
