"""I/O for input tables, raw text files, job output folders, saved models and key-value stores."""
