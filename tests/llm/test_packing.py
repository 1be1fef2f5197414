"""Tests for packing documents into token sequences."""

import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from patronmap.llm import queries
from patronmap.llm.packing import (
    PackingSettings,
    find_candidate_splits,
    find_optimal_splits,
    pack_documents,
)
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_sample_table


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_minimise_cost(segments):
    positions = list(accumulate((length for length, _ in segments), initial=0))
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(splits):
        padding = [8 - (stop - start) for start, stop in pairwise(splits)]
        return (
            sum(padding) + sum(penalties[positions.index(split)] for split in splits)
            if min(padding) >= 0
            else np.inf
        )

    interior_splits = (
        subset
        for count in range(len(positions))
        for subset in combinations(positions[1:-1], count)
    )
    splits = find_optimal_splits(positions, penalties, 8)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in interior_splits
    )


def test_split_penalty_is_zero_between_documents_and_highest_within_sentences():
    settings = PackingSettings(
        sentence_penalty=1, truncation_penalty=9, long_sentence=4
    )
    positions, penalties = find_candidate_splits(
        np.array([0, 5, 6, 18]), np.array([2, 4, 8]), settings
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        2: 1,
        5: 0,
        6: 0,
        8: 1,
        12: 9,
        16: 9,
        18: 0,
    }


def test_packs_edge_cases_losslessly_and_in_order_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        *((i * 37 % 101 + 20, prose(i, i)) for i in range(101)),
    ]
    df = documents(spark, rows)
    encoder = queries.load_document_encoder(2)
    settings = PackingSettings(256, pad_id=9)
    packed, repacked = (
        sorted(
            pack_documents(
                df.repartition(n_partitions), encoder, settings, shard_bytes=9000
            ).collect()
        )
        for n_partitions in (1, 5)
    )
    assert packed == repacked
    unpacked = []
    for sequence in packed:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert (
            ids[n_tokens:]
            == ([] if n_tokens.bit_count() == 1 else [9] * (256 - n_tokens))
            and n_tokens <= 256
        )
        boundaries = list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert boundaries == [*(piece.offset for piece in sequence.pieces), n_tokens]
        for piece in sequence.pieces:
            if not piece.start:
                unpacked.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(ids[piece.offset : piece.offset + piece.length])
    assert unpacked == plain.token_ids(rows, 2)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), queries.load_document_encoder(2)
    ).isEmpty()


def test_sample_pieces_cover_each_token_once_with_low_padding_overhead(spark, data_dir):
    expected = dict(
        plain.token_ids(
            [
                (row["doc_id"], row["text"])
                for row in read_sample_table(data_dir, "documents")
            ],
            2,
        )
    )
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.offset) == (
            tokens_per_doc[piece.doc_id],
            tokens_per_sequence[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        assert piece.doc_tokens == len(ids)
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        max(tokens_per_sequence.values()) <= 4096
        and len(tokens_per_sequence) <= 1 + 1.02 * tokens_per_sequence.total() / 4096
    )
