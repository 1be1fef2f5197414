"""Schemas and readers for the Parquet tables in a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.functions.numbers import finite_or_null

LINE_COLUMNS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
FEED_COLUMNS = {"line_id": "bigint", "sent_at": "timestamp", **LINE_COLUMNS}
ARCHIVE_COLUMNS = {"file_name": "string", "content": "binary"}
MAP_COLUMNS = {
    "customer_id": "bigint",
    "embedding_x": "double",
    "embedding_y": "double",
}
COORDINATES = ("embedding_x", "embedding_y")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def read_declared_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read and cast the declared columns of a Parquet table. Raise on missing columns instead of filling with nulls."""
    df = spark.read.parquet(path)
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines. Identical rows are separate sales, not duplicates."""
    return read_declared_columns(
        spark, table_path(data_dir, "invoice_lines"), LINE_COLUMNS
    )


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed of invoice lines as delivered, including redeliveries."""
    return read_declared_columns(
        spark, table_path(data_dir, "invoice_feed"), FEED_COLUMNS
    )


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file name, length and binary content of every archived CSV export."""
    archive = read_declared_columns(
        spark, table_path(data_dir, "export_files"), ARCHIVE_COLUMNS
    )
    return archive.selectExpr(
        "file_name", "bigint(length(content)) AS length", "content"
    )


def read_customer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full customer map, replacing non-finite coordinates with null."""
    points = read_declared_columns(
        spark, table_path(data_dir, "customer_points"), MAP_COLUMNS
    )
    return points.withColumns(
        {name: F.expr(finite_or_null(name)) for name in COORDINATES}
    )


def read_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer map, keeping only rows with two finite coordinates."""
    return read_customer_map(spark, data_dir).dropna(subset=COORDINATES)
