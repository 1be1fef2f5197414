"""Streams and incremental merges end where a batch over all lines ends, whatever stops and replays."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from patronmap.plans import streams
from patronmap.sources import landing
from patronmap.sources.keyed import KeyedTable
from patronmap.streaming.lines import ingest_exports
from tests import compare
from tests.builders import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    SHOP_EXPORT,
    make_feed_line,
    line,
    write_rows,
)

HISTORY = [
    line(1, "1", quantity=10),
    line(2, "2", quantity=4),
    line(3, "3"),
    line(4, "4"),
]

# Customers 2 and 4 return everything; an invoice of customer 1 will go on in the second delivery.
FIRST_BATCH = [
    make_feed_line(1, "2024-05-01 23:30", 1, "10", invoice_date="1-May-24"),
    make_feed_line(2, "2024-05-01 23:30", 1, "10", invoice_date="1-May-24"),
    make_feed_line(3, "2024-05-02", 2, "C11", quantity=-4, invoice_date="2-May-24"),
    make_feed_line(4, "2024-05-02", 4, "C12", quantity=-1, invoice_date="2-May-24"),
    make_feed_line(5, "2024-05-02", 5, "13", invoice_date="31-Apr-24"),
    make_feed_line(6, "2024-05-02", None, "14", stock_code="POST", unit_price=0.0),
]

# Many redeliveries of one line, a line that is months late, and a purchase that brings customer 2 back.
SECOND_BATCH = [
    *[FIRST_BATCH[0]] * 50,
    make_feed_line(7, "2024-01-01", 1, "10", invoice_date="1-Jan-24", stock_code="200"),
    make_feed_line(8, "2024-05-02", 2, "15", quantity=3, invoice_date="20-Apr-24"),
    make_feed_line(9, "2024-05-03", 6, "16", invoice_date="3-May-24"),
]


@pytest.fixture
def shop(tmp_path, data_dir):
    """A data folder with the history and the first delivery of the feed."""
    write_rows(tmp_path / "shop/invoice_lines.parquet", HISTORY, LINE_SCHEMA)
    write_rows(
        tmp_path / "shop/invoice_feed.parquet/first.parquet", FIRST_BATCH, FEED_SCHEMA
    )
    shutil.copyfile(
        Path(data_dir, "saved_models.parquet"), tmp_path / "shop/saved_models.parquet"
    )
    return tmp_path / "shop"


def inject_failure_after_write(patch, table_name):
    """Make a job fail right after its next write to a table, before it has recorded its progress."""
    upsert = KeyedTable.upsert

    def write_then_stop(table, *arguments, **options):
        upsert(table, *arguments, **options)
        if table.path.endswith(table_name):
            raise InterruptedError("stopped for the test")

    patch.setattr(KeyedTable, "upsert", write_then_stop)


@pytest.mark.parametrize(
    "job, stop_at",
    [
        (streams.stream_clean_lines, "lines"),
        (streams.stream_rfm_features, "totals"),
        (streams.stream_segment_scoring, "totals"),
        (streams.stream_quality_monitor, "quality"),
    ],
)
def test_a_stream_resumes_without_losing_or_doubling_lines(
    spark, shop, tmp_path, monkeypatch, job, stop_at
):
    def catch_up():
        found = job(spark, str(shop), str(tmp_path / "output")).toArrow()
        compare.assert_same_rows(
            found, compare.run_sql_statement(job.__name__, str(shop))
        )

    catch_up()
    write_rows(shop / "invoice_feed.parquet/second.parquet", SECOND_BATCH, FEED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_after_write(patch, stop_at)
        catch_up()
    catch_up()


def test_the_clean_stream_quarantines_an_undated_sale_once(spark, shop, tmp_path):
    write_rows(shop / "invoice_feed.parquet/again.parquet", FIRST_BATCH, FEED_SCHEMA)
    streams.stream_clean_lines(spark, str(shop), str(tmp_path))
    quarantine = KeyedTable(
        spark, f"{tmp_path}/stream_clean_lines/quarantine", ["line_id"]
    ).read()
    assert quarantine.select("line_id", "invoice_date").collect() == [(5, "31-Apr-24")]


def test_each_landed_file_is_loaded_once_and_its_flaws_are_quarantined(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The first file is just large enough to be read by byte range.
    landed = landing.LandingFolder(
        spark, str(inbox), whole_file_bytes=len(SHOP_EXPORT.encode())
    )

    def catch_up():
        kept = ingest_exports(landed, str(tmp_path / "output"))
        return dict(kept.groupBy("file_name").count().collect())

    (inbox / "a.csv").write_text(
        SHOP_EXPORT + "1,100,MUG,1,someday,5.0,1\n", encoding="utf-8"
    )
    assert catch_up() == {"a.csv": 13}
    (inbox / "b.csv").write_text(SHOP_EXPORT, encoding="utf-8")
    os.utime(inbox / "b.csv", (1e9, 1e9))
    (inbox / "c.csv").write_text("Total\n12\n", encoding="utf-8")
    (inbox / "_hidden.csv").write_text(SHOP_EXPORT, encoding="utf-8")
    assert catch_up() == {"a.csv": 13, "b.csv": 13}
    (inbox / "d.csv").touch()
    assert catch_up() == {"a.csv": 13, "b.csv": 13}
    quarantined = spark.read.parquet(str(tmp_path / "output/lines")).filter(
        "outcome = 'quarantined'"
    )
    assert sorted(quarantined.select("file_name", "reason", "bad_value").collect()) == [
        ("_hidden.csv", "hidden_name", None),
        ("a.csv", "unreadable_date", "someday"),
        ("c.csv", "bad_header", None),
        ("d.csv", "empty", None),
    ]
