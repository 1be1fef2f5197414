"""Tests for document tokenization and the ORC token store."""

import zlib
from itertools import accumulate, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from patronmap.llm import queries
from patronmap.llm.shards import runs
from patronmap.llm.token_store import read_tokens, write_tokens
from patronmap.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_sample_table

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "'s",
    "'",
    "Σ",
    "İ",
    "ß",
    "12",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return queries.load_document_encoder(end_id=1)


def split(ids, offsets):
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def count_scanned_rows(df):
    """Run a simple filter query and return the output row count of its scan node."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert split(*encoder.encode(pa.array(texts))) == expected


@pytest.mark.parametrize("limit", ["REMEMBERED_WORDS", "WORD_SLOTS"])
def test_cache_eviction_and_hash_collisions_do_not_change_ids(monkeypatch, limit):
    monkeypatch.setattr(f"patronmap.llm.tokens.{limit}", 10)
    rows = [(seed, prose(seed % 2, 30)) for seed in range(4)]
    encoder = queries.load_document_encoder(end_id=1)
    assert [
        (doc_id, encoder.encode(pa.array([text]))[0].tolist()) for doc_id, text in rows
    ] == plain.token_ids(rows, 1)


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    rows = [(1, " ".join(f"Word{number}," for number in range(2000)))]
    encoder = queries.load_document_encoder(end_id=1)
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    assert [
        (doc_id, encoder.encode(pa.array([text]))[0].tolist()) for doc_id, text in rows
    ] == plain.token_ids(rows, 1)
    assert (
        sum(
            len(call.args[0])
            for call in encoder.tokenizer.encode_batch_fast.call_args_list
        )
        < 20
    )


def test_words_containing_the_separator_encode_correctly():
    # The control characters in these texts are synthetic test data.
    rows = [
        (1, "one \x01 two\x01 \x01three \x01\x01 " + " ".join(map(str, range(300)))),
        (2, "\x01"),
    ]
    actual = split(
        *queries.load_document_encoder(end_id=1).encode(
            pa.array([text for _, text in rows])
        )
    )
    assert actual == [ids for _, ids in plain.token_ids(rows, 1)]


def test_word_is_encoded_once_regardless_of_trailing_punctuation():
    rows = list(enumerate(["heron heron, heron", ". heron. heron.", "", ","]))
    encoder = queries.load_document_encoder(1)
    encoder.tokenizer = spy = Mock(wraps=encoder.tokenizer)
    texts = pa.array(["left out.", *(text for _, text in rows)])[1:]
    assert split(*encoder.encode(texts)) == [ids for _, ids in plain.token_ids(rows, 1)]
    assert (
        sum(
            text.count("heron")
            for call in spy.encode_batch_fast.call_args_list
            for text in call.args[0]
        )
        == 1
    )


def test_token_containing_punctuation_is_not_split(tmp_path):
    tokenizer = queries.load_document_encoder(1).tokenizer
    path = str(tmp_path / "tokenizer.json")
    text = "Use node.js, now."
    tokenizer.add_tokens(["node.js"])
    tokenizer.save(path)
    actual = split(*DocumentEncoder(path, 1, by_word=True).encode(pa.array([text])))
    assert actual == [[*tokenizer.encode(text, add_special_tokens=False).ids, 1]]


def test_whitespace_preserving_tokenizer_only_supports_full_text_encoding():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, "two  words\n"), (2, "")]
    with pytest.raises(ValueError, match="white space"):
        DocumentEncoder(path, 7, by_word=True)
    actual = split(
        *DocumentEncoder(path, 7).encode(pa.array([text for _, text in rows]))
    )
    assert actual == [ids for _, ids in plain.token_ids(rows, 7, "byte_bpe_50k.json")]


def test_run_sizes_are_independent_of_batch_size():
    table = pa.table({"text": [prose(seed, seed % 17) for seed in range(100)]})
    sizes = [
        [run.num_rows for run in runs(table.to_batches(batch_size), run_bytes=500)]
        for batch_size in (1, 7, 100)
    ]
    assert (
        sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 100 and len(sizes[0]) > 10
    )


def test_edge_case_rows_round_trip_in_order(spark, encoder, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((i * 37 % 101 + 20, prose(i, i)) for i in range(101)),
    ]
    write_tokens(documents(spark, rows), encoder, str(tmp_path), shard_bytes=6000)
    expected = plain.token_ids(rows, 1)
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    stored_rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert stored_rows == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    files = sorted(tmp_path.glob("documents/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file, ["doc_id"])["doc_id"].to_pylist()
    ]
    assert len(files) > 4 and stored_doc_ids == [doc_id for doc_id, _ in expected]


def test_stripes_row_indexes_and_bloom_filters_prune_reads(spark, encoder, tmp_path):
    docs_df = spark.range(0, 24_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id % 999), 512) AS text"
    )
    write_tokens(docs_df, encoder, str(tmp_path), stripe_bytes=2**16)
    (file,) = tmp_path.glob("documents/*.orc")
    orc_file = orc.ORCFile(file)
    assert (
        orc_file.nstripes > 1
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    stored_df = spark.read.orc(str(file))
    assert 0 < count_scanned_rows(stored_df.filter("doc_id = 9000")) <= 1024
    # An odd ID falls within its row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(stored_df.filter("doc_id = 9001")) == 0
    filtered_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 9000")
    assert "EqualTo(doc_id,9000)" in filtered_df._jdf.queryExecution().toString()


def test_empty_store_can_be_read_but_not_overwritten(spark, encoder, tmp_path):
    write_tokens(documents(spark, []), encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), encoder, str(tmp_path))


def test_sample_stored_tokens_match_tokenizer_output(spark, data_dir):
    expected = plain.token_ids(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_table(data_dir, "documents")
        ],
        1,
    )
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    expected_report = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    assert sorted(queries.stored_tokens(spark, data_dir).collect()) == expected_report
