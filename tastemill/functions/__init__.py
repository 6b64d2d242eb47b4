"""Column expressions and array conversions. None of these trigger a Spark job."""
