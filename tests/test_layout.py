"""Tests for the embedding layout when a block has too many edges for a single task."""

from unittest.mock import Mock

from patronmap.operators.blocks import by_block
from patronmap.operators.embedding import layout
from patronmap.operators.embedding.metrics import Euclidean
from patronmap.operators.embedding.neighbours import find_nearest_neighbours
from tests.builders import XY, make_blobs, points_frame


def test_edges_are_split_into_small_groups_without_changing_embedding(
    spark, monkeypatch
):
    neighbours = find_nearest_neighbours(
        points_frame(spark, make_blobs(400)), Euclidean(XY), 10
    )
    settings = layout.LayoutSettings(steps=1, epochs_per_step=5)
    expected = sorted(layout.compute_layout(neighbours, settings).collect())
    monkeypatch.setattr(layout, "LINKS_PER_PART", 500)
    monkeypatch.setattr(layout, "by_block", by_block_spy := Mock(wraps=by_block))
    assert sorted(layout.compute_layout(neighbours, settings).collect()) == expected
    edges_df, _, group_key = next(
        call.args
        for call in by_block_spy.call_args_list
        if "tail" in call.args[0].columns
    )
    assert (
        max(size for _, size in edges_df.groupBy(group_key).count().collect())
        <= 2 * 500
    )
