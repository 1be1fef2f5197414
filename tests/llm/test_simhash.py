"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate grouping."""

import random
from collections import Counter

import numpy as np
import pytest

from patronmap.llm import queries
from patronmap.llm.gray_index import GrayIndex
from patronmap.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicates,
)
from patronmap.operators.relational import create_literal_table
from tests.llm import plain
from tests.llm.corpus import (
    counted,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_table,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + copy, f"{prose(0, 600)} edition {copy // 2}") for copy in range(30)),
]


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints around a few centres, with pairs on both sides of the distance threshold."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = (
        rng.sample([*range(0, 64, 3), 62], rng.randint(0, 7)) for _ in range(count)
    )
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


def gray_rank(value):
    return value and value ^ gray_rank(value >> 1)


def find_hamming_components(fingerprints, max_distance):
    return plain.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 7])
def test_index_components_match_brute_force(distance, monkeypatch):
    monkeypatch.setattr("patronmap.llm.gray_index.NODE_PAIRS_PER_STEP", 64)
    groups = [
        sorted(generate_clustered_fingerprints(seed, size), key=gray_rank)
        for seed, size in enumerate((400, 1, 150))
    ]
    offsets = np.cumsum([0, *map(len, groups)])[:-1]
    index = GrayIndex(
        np.array(
            [gray_rank(fingerprint) for group in groups for fingerprint in group],
            np.uint64,
        ),
        offsets,
    )
    expected = [
        offset + min(map(group.index, component))
        for offset, group in zip(offsets, groups)
        for component in find_hamming_components(group, distance).values()
    ]
    assert index.components(distance).tolist() == expected


@pytest.mark.parametrize("fingerprints, tables", [(10, 5), (10**8, 15), (10**11, 35)])
def test_near_duplicates_match_under_some_mask_at_any_corpus_size(fingerprints, tables):
    masks = build_block_masks(4, fingerprints)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert len(masks) == tables and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


def test_splitting_skewed_groups_into_cells_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(1, 500)
    fingerprints_df = create_literal_table(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints * 2],
        "fingerprint bigint",
    )
    edges = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in find_fingerprint_edges(fingerprints_df, 3, cell_size=8).collect()
    }
    assert plain.components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == find_hamming_components(fingerprints, 3)


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    expected = plain.near_duplicates(ROWS)
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    assert sum(component_id == 100 for *_, component_id in expected) > 20


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, plain.near_duplicates(ROWS))
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs_df.columns and counted(
        deduplicated_df, "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, data_dir):
    expected = plain.near_duplicates(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_table(data_dir, "documents")
        ]
    )
    actual = counted(queries.near_duplicate_groups(spark, data_dir), "*")
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
