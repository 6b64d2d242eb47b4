"""Factor model scoring, from rating predictions to end-to-end publishing pipelines."""
