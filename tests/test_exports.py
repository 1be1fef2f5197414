"""Tests for CSV export ingestion, using Python's CSV reader as the reference."""

import csv
import io
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronmap.operators.cleaning import clean_lines
from patronmap.operators.relational import create_literal_table
from patronmap.plans import ingest, streams
from patronmap.sources import exports, landing, large_exports
from patronmap.workspace import materialise
from tests import brute_force, compare
from tests.builders import SHOP_EXPORT

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Synthetic, deliberately malformed files.
EDGE_CASE_FILES = {
    "empty.csv": b"",
    "blank lines.csv": b"\xef\xbb\xbf\r\n\n",
    "_header+only.csv": HEADER.encode(),
    "../latin.csv": SHOP_EXPORT.encode("latin1"),
    "marked 100%.csv": SHOP_EXPORT.replace("\n", "\r\n").encode("utf-8-sig"),
    "mixed[1].csv": SHOP_EXPORT.encode() + "1,1,É".encode("latin1"),
    "twice.csv": f"{HEADER},country\n1,2\n".encode(),
    "lacking.csv": b"InvoiceNo,,Unnamed: 2,unnamed\n1\n2\n",
    "récords.csv": (
        f'\n{HEADER}\r\n\r\n1, 2 ,"a ""b"",\r\n\nc",12.0,soon,.5,+7,""\n1,2,12" ruler\n""\n,,,,,,,,\n'
        '1,2,x,six,,free\n1,2,x,1,,"1,5",guest\n1,2,x,1,,1,9223372036854775808\n1,2,x, 1\n1,2,"never closed\n3,4'
    ).encode(),
}


def create_files_df(spark, files):
    rows = [(name, len(content), content) for name, content in files.items()]
    return create_literal_table(
        spark, rows, "file_name string, length bigint, content binary"
    )


def expected_rows(files):
    """Return the expected audit rows, accepted lines and rejected records."""
    audits, records = [], []
    for name, content in sorted(files.items()):
        audit, parsed_rows = brute_force.parse_export(content)
        audits.append({"file_name": name, **audit})
        records += [
            {"file_name": name, "record_no": record_no, **row}
            for record_no, row in enumerate(parsed_rows, start=1)
        ]
    return (
        audits,
        [row for row in records if "reason" not in row],
        [row for row in records if "reason" in row],
    )


def sort_by_file_and_record(table):
    return sorted(
        table.to_pylist(), key=lambda row: (row["file_name"], row.get("record_no"))
    )


def assert_parsed(parsed_df, files):
    rejected_df = exports.get_rejections(parsed_df).filter("record_no > 0")
    actual_dfs = (
        exports.build_file_audit(parsed_df),
        exports.get_accepted_lines(parsed_df),
        rejected_df,
    )
    assert tuple(
        sort_by_file_and_record(df.toArrow()) for df in actual_dfs
    ) == expected_rows(files)


@pytest.fixture(scope="module")
def archive(data_dir):
    export_files = compare.read_table("export_files", data_dir)
    return expected_rows(
        dict(
            zip(
                export_files["file_name"].to_pylist(),
                export_files["content"].to_pylist(),
            )
        )
    )


def test_landing_folder_preserves_edge_case_file_names_and_content(spark):
    landing_folder = landing.LandingFolder(
        spark,
        landing.unpack_archive(create_files_df(spark, EDGE_CASE_FILES)),
        is_archive=True,
    )
    assert_parsed(materialise(landing_folder.parse_all()), EDGE_CASE_FILES)


def test_large_file_records_parse_correctly_when_repartitioned(spark):
    assert_parsed(
        exports.parse_exports(
            create_files_df(spark, EDGE_CASE_FILES), large_file_bytes=200
        ),
        EDGE_CASE_FILES,
    )


def test_handles_input_splits_inside_quotes_and_multibyte_characters(spark):
    rng, buffer = random.Random(0), io.StringIO()
    descriptions = (
        "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "\U0001f642", "a"], k=12))
        for _ in range(25)
    )
    csv.writer(buffer).writerows(
        [HEADER.split(","), *([1, 2, description, 3] for description in descriptions)]
    )
    files = {
        **EDGE_CASE_FILES,
        "notes.csv": buffer.getvalue().encode(),
        "late latin.csv": (SHOP_EXPORT + "\n" * 99).encode() + b'1,2,"\xe9\r',
        "marked latin.csv": SHOP_EXPORT.encode("utf-8-sig")[:150] + b"\xe9",
        "long header.csv": ("\n" * 40 + f'"{"a\n" * 40}",{HEADER}\n,1,2').encode(),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "13")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    folder = landing.unpack_archive(create_files_df(spark, files))
    assert_parsed(
        materialise(
            landing.LandingFolder(session, folder, True, whole_file_bytes=0).parse_all()
        ),
        files,
    )


def test_line_based_record_splitting_matches_regex_extraction(spark):
    # Synthetic inputs: every short string over the CSV-relevant characters, plus some longer random ones.
    rng, alphabet = random.Random(0), 'a,"\r\n'
    texts = [text for length in range(7) for text in product(alphabet, repeat=length)]
    texts += [rng.choices(alphabet + "é", k=60) for _ in range(1000)]
    df = create_literal_table(spark, [["".join(text)] for text in texts], "text string")
    for text, records in df.selectExpr(
        "text", exports.extract_records("text")
    ).collect():
        assert [
            record.decode()
            for record in large_exports.split_text_into_records(
                text.encode()
            ).to_pylist()
        ] == records


def test_parser_codegen_stays_below_jit_method_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parsed_df = exports.parse_exports(create_files_df(session, EDGE_CASE_FILES))
    for df in (parsed_df, exports.get_accepted_lines(parsed_df)):
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < 8000
        )


def test_hidden_file_skipped_by_spark_is_reported(spark, tmp_path):
    (tmp_path / "_b.csv").write_text(SHOP_EXPORT, encoding="utf-8")
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "no bytes+é.csv").touch()
    assert sorted(
        exports.get_rejections(
            landing.LandingFolder(spark, str(tmp_path)).parse_all()
        ).collect()
    ) == [
        ("_b.csv", 0, "hidden_name", None),
        ("no bytes+é.csv", 0, "empty", None),
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab1.,"\n\r é', max_size=4), min_size=1, max_size=9),
        min_size=60,
        max_size=60,
    )
)
def test_arbitrary_fields_round_trip_through_csv_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([HEADER.split(","), *records])
    files = {"any.csv": buffer.getvalue().encode()}
    assert_parsed(exports.parse_exports(create_files_df(spark, files)), files)


def test_long_field_is_not_truncated(spark):
    description = 'a "quoted",\nline ' * 50_000
    content = (
        f'{HEADER}\n1,2,"{description.replace(chr(34), 2 * chr(34))}",3\n'.encode()
    )
    (row,) = exports.get_accepted_lines(
        exports.parse_exports(create_files_df(spark, {"long.csv": content}))
    ).collect()
    assert (row.description, row.quantity) == (description, 3)


def test_missing_folder_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input folder"):
        landing.LandingFolder(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    "part, query",
    [
        (0, ingest.csv_file_audit),
        (1, ingest.csv_ingest),
        (2, ingest.csv_rejected_records),
    ],
)
def test_sample_archive(spark, data_dir, archive, part, query):
    assert (
        sort_by_file_and_record(compare.run_query(query, spark, data_dir))
        == archive[part]
    )


def test_sample_first_line_per_lettered_stock_code(spark, data_dir, archive):
    actual = compare.run_query(ingest.first_line_per_lettered_code, spark, data_dir)
    first_line_by_code = {}
    for row in archive[1]:
        if row["customer_id"] is not None and re.search(
            "[A-Za-z]", row["stock_code"] or ""
        ):
            first_line_by_code.setdefault(
                row["stock_code"], {name: row[name] for name in actual.column_names}
            )
    assert sort_by_file_and_record(actual) == list(first_line_by_code.values())


def test_sample_streaming_ingest_matches_batch(spark, data_dir):
    batch_df = spark.createDataFrame(
        compare.run_query(ingest.csv_ingest, spark, data_dir)
    )
    streamed = compare.run_query(streams.stream_csv_ingest, spark, data_dir)
    compare.assert_same_rows(streamed, clean_lines(batch_df).toArrow())


def test_sample_rejects_are_quarantined_with_their_reason(
    spark, data_dir, archive, tmp_path
):
    ingest.csv_ingest(spark, data_dir, str(tmp_path))
    rejected_files = [
        (audit["file_name"], 0, audit["status"], None)
        for audit in archive[0]
        if audit["status"] != "ok"
    ]
    rejected_records = [
        (row["file_name"], row["record_no"], row["reason"], row["bad_value"])
        for row in archive[2]
    ]
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/csv_ingest/quarantine").collect())
        == sorted(rejected_files + rejected_records)
        != []
    )


def test_sample_sales_without_a_valid_date_are_quarantined(
    spark, data_dir, stated, tmp_path
):
    ingest.clean_invoice_lines(spark, data_dir, str(tmp_path))
    quarantined = spark.read.parquet(
        f"{tmp_path}/clean_invoice_lines/quarantine"
    ).toArrow()
    lines = compare.run_sql_statement("year_lines", data_dir)
    invalid_date_lines = lines.filter(
        lines["unreadable_date"].to_numpy() & ~lines["no_customer"].to_numpy()
    )
    assert invalid_date_lines.num_rows
    compare.assert_same_rows(
        quarantined, invalid_date_lines.select(quarantined.column_names)
    )
    returns_df = spark.read.parquet(
        f"{tmp_path}/clean_invoice_lines/lines/is_return=true"
    )
    assert returns_df.count() == stated("clean_invoice_lines").is_return.sum()
