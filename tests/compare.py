"""Helpers for comparing Spark query results with their reference SQL."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from patronmap.plans import sql

TABLES = (
    "invoice_lines",
    "invoice_feed",
    "customer_points",
    "saved_models",
    "saved_trees",
)


def run_query(query, spark, data_dir: str) -> pa.Table:
    """Run a Spark query against `data_dir` and return the result as an Arrow table."""
    return query(spark, data_dir).toArrow()


def read_table(name: str, data_dir: str) -> pa.Table:
    """Read a Parquet table from `data_dir`."""
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def to_pandas_by_key(table: pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, sorted by whichever common key columns are present."""
    sort_keys = [
        name
        for name in ("customer_id", "k", "position", "model_name")
        if name in table.column_names
    ]
    return table.to_pandas().sort_values(sort_keys, ignore_index=True)


def run_sql_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement against `data_dir` in DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is stated as {expected_field.type}"
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    pd.testing.assert_frame_equal(
        _sort_rows(actual),
        _sort_rows(expected),
        rtol=1e-9,
        atol=1e-9,
        check_exact=False,
    )


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    # Cast integers to strings so they are compared exactly, without the floating-point tolerance.
    cast_fields = (
        field.with_type(pa.string()) if pa.types.is_integer(field.type) else field
        for field in table.schema
    )
    return sorted_table.cast(pa.schema(cast_fields)).to_pandas()
