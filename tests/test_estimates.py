"""Tests that sketches and bootstrap confidence intervals stay within their error bounds."""

import math

import numpy as np
import pytest

from patronmap.operators.bootstrap import bootstrap_mean_intervals
from patronmap.plans import loyalty, profiles, segments
from tests import compare
from tests.builders import points_frame


def assert_approx_quantiles(row, values, quantiles, rank_error):
    values, count = np.sort(values), len(values)
    for q in quantiles:
        min_rank = math.floor((q - rank_error) * count)
        max_rank = math.ceil((q + rank_error) * count) + 1
        assert (
            values[max(min_rank, 1) - 1]
            <= getattr(row, f"p{100 * q:.0f}")
            <= values[min(max_rank, count) - 1]
        )


def assert_bootstrap_interval(row, values):
    rng = np.random.default_rng(0)
    means = [rng.choice(values, len(values)).mean() for _ in range(4000)]
    assert (row.customers, row.mean) == (len(values), pytest.approx(values.mean()))
    assert row.low <= row.high
    if len(values) >= 10:
        bounds = np.percentile(means, [0.5, 6, 94, 99.5]) + [-1e-9, 1e-9, -1e-9, 1e-9]
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]


def test_bootstrap_intervals_across_multiple_blocks(spark):
    spend = np.random.default_rng(1).lognormal(size=3000)
    group_labels = np.arange(3000) < 12
    df = points_frame(
        spark,
        np.column_stack([group_labels, spend, np.full(3000, 0.1)]),
        ["side", "spend", "constant"],
    )
    actual = sorted(
        bootstrap_mean_intervals(df, "side", ["spend", "constant"]).collect()
    )
    assert [(row.low, row.mean, row.high) for row in actual[::2]] == [
        (0.1, 0.1, 0.1)
    ] * 2
    for row in actual[1::2]:
        assert_bootstrap_interval(row, spend[group_labels == row.side])


def test_sample_intervals(result, stated):
    customers = stated("segmented_customers")
    actual = result(loyalty.group_mean_interval)
    assert len(actual) == 12
    for row in actual.itertuples():
        assert_bootstrap_interval(
            row,
            customers[customers.is_champion == row.is_champion][row.feature].to_numpy(),
        )


def test_sample_line_profile(result, data_dir):
    lines = compare.read_table("invoice_lines", data_dir)
    actual = result(profiles.approx_line_profile)
    assert actual.column_name.tolist() == lines.column_names
    for row in actual.itertuples():
        values = lines[row.column_name].drop_null()
        assert row.non_null == len(values)
        assert row.distinct_values == pytest.approx(
            len(values.unique()), rel=0.03, abs=2
        )
        if values.type == "string":
            assert np.isnan([row.p25, row.p50, row.p75]).all()
        else:
            assert_approx_quantiles(row, values.to_numpy(), [0.25, 0.5, 0.75], 0.001)


def test_sample_cluster_quantiles(result, stated):
    groups = stated("labelled_customers").groupby("cluster")
    actual = result(segments.approx_cluster_quantiles)
    assert len(actual) == 17 * len(groups)
    for row in actual.itertuples():
        values = groups.get_group(row.cluster)[row.feature]
        assert row.customers == len(values)
        assert_approx_quantiles(row, values, [0.25, 0.5, 0.75, 0.85], 0.005)
