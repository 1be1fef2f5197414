"""CSV export ingestion and invoice line cleaning."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators import audits, cleaning
from patronmap.sources import exports, landing, tables
from patronmap.sources.files import write_table, write_tables
from patronmap.workspace import materialise, output_path


def load_exports(
    spark: SparkSession, path: str, output_dir: str, **options
) -> DataFrame:
    """Load a CSV export of any size, or a directory of exports, into `lines` and write rejects to `quarantine`.

    `options` are passed to `LandingFolder`.
    """
    parsed = materialise(landing.LandingFolder(spark, path, **options).parse_all())
    outputs = {
        "lines": exports.get_accepted_lines(parsed),
        "quarantine": exports.get_rejections(parsed),
    }
    return write_tables(outputs, output_dir)[0]


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived exports, load them into the `lines` table and write rejects to `quarantine`."""
    landing_dir = landing.unpack_archive(tables.read_export_archive(spark, data_dir))
    return load_exports(
        spark,
        landing_dir,
        output_path(spark, output_dir, "csv_ingest"),
        is_archive=True,
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, header status and loaded record count of each source file."""
    return exports.build_file_audit(_parse_archive(spark, data_dir))


def csv_rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected records from valid files, with the rejection reason, for correction upstream."""
    rejections = exports.get_rejections(_parse_archive(spark, data_dir))
    return write_table(
        rejections.filter("record_no > 0"),
        output_path(spark, output_dir, "rejected_records"),
    )


def first_line_per_lettered_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an example of each stock code containing a letter: its first exported line with a customer ID."""
    lines = exports.get_accepted_lines(_parse_archive(spark, data_dir)).filter(
        "customer_id IS NOT NULL"
    )
    return audits.first_line_per_code(audits.lettered_code_lines(lines))


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned `lines` partitioned by `is_return`, and write undated sales to `quarantine`."""
    target_dir = output_path(spark, output_dir, "clean_invoice_lines")
    lines = tables.invoice_lines(spark, data_dir)
    write_table(lines.filter(cleaning.IS_UNDATED_SALE), f"{target_dir}/quarantine")
    return write_table(
        cleaning.clean_lines(lines), f"{target_dir}/lines", partition_by=["is_return"]
    )


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each cleaning rule and the lines remaining after it."""
    return cleaning.dropped_row_audit(tables.invoice_lines(spark, data_dir))


def sign_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns with a positive quantity and purchases with a negative quantity in the cleaned lines."""
    return cleaning.sign_anomalies(
        cleaning.clean_lines(tables.invoice_lines(spark, data_dir))
    )


def _parse_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_exports(tables.read_export_archive(spark, data_dir))
