"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns one; `queries` applies them to the tables in a data directory. The rest
of the library does not depend on this package.

Unless documented otherwise, null text is treated as empty, an empty table produces an empty result, and texts are
processed in full regardless of length, so each text must fit in a task's memory. Operators that add columns
overwrite input columns with the same names; filter operators return exactly the input columns.
"""
