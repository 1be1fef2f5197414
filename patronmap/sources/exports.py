"""Parser for CSV exports of invoice lines, where encoding and column order vary by file.

Spark's CSV reader applies one encoding and one schema to all files and cannot number records, so the
files are parsed with built-in string functions instead. This works for both batch and streaming input.
"""

from pyspark.sql import DataFrame

from patronmap.functions.rows import aggregate, explode_records, alias_expressions
from patronmap.functions.text import (
    parse_decimal_number,
    parse_whole_number,
    snake_case,
)
from patronmap.operators.cleaning import IS_UNDATED_SALE
from patronmap.sources.tables import LINE_COLUMNS

RECORD_KEY = ("file_name", "record_no")
FILE_METADATA_COLUMNS = ("encoding", "status", "unnamed_columns")

# Predicate for data records that passed validation.
IS_ACCEPTED = "(record_no > 0 AND status = 'ok' AND reason IS NULL)"

# Records from files above this size are repartitioned to parallelise parsing.
LARGE_FILE_BYTES = 2**20

# Parsers for the numeric columns, in validation order.
_NUMBER_PARSERS = {
    "quantity": parse_whole_number,
    "unit_price": parse_decimal_number,
    "customer_id": parse_whole_number,
}

# A quote is special only at the start of a field, and a carriage return only before a line feed.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_exports(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse `file_name`, `length` and `content` into one row per file (`record_no` 0) and one per data record.

    Every row includes its file's `encoding`, `status` and `unnamed_columns`. Data records have the eight
    invoice line columns. `reason` is the rejection reason for a file, or for a record in a valid file, and
    `bad_value` is the offending value.
    """
    small_file_records = _split_records(files.filter(f"length <= {large_file_bytes}"))
    large_file_records = _split_records(
        files.filter(f"length > {large_file_bytes}")
    ).repartition(*RECORD_KEY)
    return parse_records(small_file_records.unionByName(large_file_records))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse and validate each numbered `record`. Requires `encoding` and the columns from `with_header_layout`."""
    field_exprs = {
        f"{name}_field": f"get(fields, positions.{name})" for name in LINE_COLUMNS
    }
    text_exprs = {
        f"{name}_text": _unquote_field(f"{name}_field") for name in LINE_COLUMNS
    }
    typed_exprs = {
        name: _NUMBER_PARSERS.get(name, str)(f"{name}_text") for name in LINE_COLUMNS
    }
    return (
        records.selectExpr("*", f"{_split_fields('record')} AS fields")
        .selectExpr("*", *alias_expressions(field_exprs))
        # Emit the text columns from a generator so downstream filters do not re-evaluate them.
        .selectExpr(
            *RECORD_KEY,
            *FILE_METADATA_COLUMNS,
            "width",
            explode_records([{"field_count": "size(fields)", **text_exprs}]),
        )
        # A generator also starts a new codegen method. The JVM does not JIT-compile methods over 8,000 bytes.
        .selectExpr("*", explode_records([typed_exprs]))
        .selectExpr(
            *RECORD_KEY, *FILE_METADATA_COLUMNS, *typed_exprs, *_first_error_exprs()
        )
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted records as raw invoice lines with their file name and record number."""
    return parsed.filter(IS_ACCEPTED).selectExpr(*RECORD_KEY, *LINE_COLUMNS)


def reject_undated(parsed: DataFrame) -> DataFrame:
    """Reject otherwise valid records that have a customer but no parseable date."""
    return parsed.selectExpr(
        "*", f"{IS_ACCEPTED} AND {IS_UNDATED_SALE} AS is_undated"
    ).selectExpr(
        "* EXCEPT (reason, bad_value, is_undated)",
        "if(is_undated, 'unreadable_date', reason) AS reason",
        "if(is_undated, invoice_date, bad_value) AS bad_value",
    )


def get_rejections(parsed: DataFrame) -> DataFrame:
    """Return rejected files (`record_no` 0) and rejected records from valid files, with the reason."""
    return parsed.filter("reason IS NOT NULL").selectExpr(
        *RECORD_KEY, "reason", "bad_value"
    )


def build_file_audit(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its accepted and rejected record counts."""
    by_file = parsed.groupBy("file_name", *FILE_METADATA_COLUMNS)
    counts = aggregate(
        by_file, records="max(record_no)", accepted=f"count_if({IS_ACCEPTED})"
    )
    return counts.selectExpr("*", "records - accepted AS rejected")


def extract_records(text: str) -> str:
    """Build a SQL expression that splits CSV text into records, dropping line endings and blank lines."""
    return f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0)"


def with_header_layout(files: DataFrame, header_expr: str) -> DataFrame:
    """Add `status`, `unnamed_columns`, `width` and `positions` from `header_expr` (null if there is no header)."""
    required_names = ", ".join(f"'{name}'" for name in sorted(LINE_COLUMNS))
    position_exprs = {
        name: f"int(array_position(names, '{name}') - 1)" for name in LINE_COLUMNS
    }
    layout_exprs = {
        "status": f"""CASE WHEN header IS NULL THEN 'empty'
            WHEN sort_array(filter(names, name -> name IN ({required_names}))) = array({required_names}) THEN 'ok'
            ELSE 'bad_header' END""",
        "unnamed_columns": "nvl(array_size(filter(header, name -> name IS NULL OR name LIKE 'Unnamed%')), 0L)",
        "width": "array_size(header)",
        "positions": f"struct({', '.join(alias_expressions(position_exprs))})",
    }
    return (
        files.selectExpr(
            "*",
            f"transform({_split_fields(header_expr)}, field -> {_unquote_field('field')}) AS header",
        )
        .selectExpr("*", f"transform(header, name -> {snake_case('name')}) AS names")
        .selectExpr(*files.columns, *alias_expressions(layout_exprs))
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Decode each file, parse its header once, and explode it into one row per record with the header layout."""
    text_expr = r"""if(
        encoding = 'utf-8', regexp_replace(string(content), r'\A\x{FEFF}', ''), decode(content, 'ISO-8859-1'))"""
    with_encoding = files.selectExpr(
        "*", "if(is_valid_utf8(string(content)), 'utf-8', 'latin1') AS encoding"
    )
    return (
        with_header_layout(
            with_encoding.selectExpr(
                "file_name", "encoding", f"{extract_records(text_expr)} AS records"
            ),
            "get(records, 0)",
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
        )
        .selectExpr("* EXCEPT (place)", "nvl(place, 0L) AS record_no")
    )


def _first_error_exprs() -> list[str]:
    """Build `reason` and `bad_value` expressions for a row's first error, from its text and typed columns."""
    cases = [
        ("status != 'ok' AND record_no = 0", "status", "NULL"),
        ("status != 'ok' OR record_no = 0", "NULL", "NULL"),
        ("field_count > width", "'extra_fields'", "NULL"),
        *(
            (
                f"{name}_text IS NOT NULL AND {name} IS NULL",
                f"'bad_{name}'",
                f"{name}_text",
            )
            for name in _NUMBER_PARSERS
        ),
    ]
    reason_clauses = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, reason, _ in cases
    )
    value_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, _, value in cases
    )
    return [
        f"CASE {reason_clauses} END AS reason",
        f"CASE {value_clauses} END AS bad_value",
    ]


def _split_fields(record: str) -> str:
    quote_aware_split = (
        f"regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})', 1)"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _unquote_field(field: str) -> str:
    """Build a SQL expression that strips enclosing quotes, unescapes doubled quotes and maps empty to null."""
    unquoted = rf"""regexp_replace({field}, r'\A"|"("?)', '$1')"""
    return f"""if({field} IN ('', '"', '""'), NULL, if(startswith({field}, '"'), {unquoted}, {field}))"""
