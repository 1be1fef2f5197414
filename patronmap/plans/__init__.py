"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take `output_dir` and write each table to a named subdirectory of it.
If `output_dir` is omitted, they write to a new directory under the session's shared directory.
"""
