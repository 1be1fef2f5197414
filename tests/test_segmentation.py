"""End-to-end tests for the segmentation jobs: cluster quality, shared ranking rules and written outputs."""

import numpy as np
import pytest

from patronmap.operators import features, segments
from patronmap.operators.relational import create_literal_table
from patronmap.plans import segmentation
from patronmap.plans.similarity import revenue_forest_fit
from patronmap.sources.database import get_sql_table
from patronmap.sources.tables import invoice_lines
from tests import brute_force
from tests.builders import LINE_SCHEMA, to_pandas_by_customer, line, write_rows
from tests.laws import assert_kmeans_quality


def expected_cluster_scores(customers, weights):
    """Score clusters by weighted min-max scaled means, inverting recency and return rate and penalising size."""
    clusters = customers.groupby("cluster")
    profile = clusters[list(weights)].mean().round(2).assign(size=clusters.size())
    scaled = (profile - profile.min()) / (profile.max() - profile.min())
    inverted = {
        name: 1 - scaled[name]
        for name in ("recency_days", "return_rate")
        if name in weights
    }
    return scaled.assign(**inverted).fillna(0) @ np.array([*weights.values(), -0.2])


@pytest.mark.parametrize(
    "job, space, k, weights",
    [
        (segmentation.rfm_segmentation, "rfm_features", 5, None),
        (
            segmentation.rfm_ticket_segmentation,
            "rfm_ticket_features",
            6,
            [0.5, 0.25, 0.25],
        ),
        (
            segmentation.rfm_returns_segmentation,
            "minmax_scale",
            6,
            [0.45, 0.25, 0.2, 0.1],
        ),
    ],
)
def test_baseline_jobs_on_sample_data(result, stated, job, space, k, weights):
    actual = result(job)
    points = stated(space).drop(columns="customer_id").to_numpy(float)
    assert_kmeans_quality(points, actual.cluster.to_numpy(), k, spread_out=False)
    assert actual.wss.to_numpy() == pytest.approx(
        brute_force.wss(points, actual.cluster.to_numpy())
    )
    scores = actual.groupby("cluster").gross_revenue.sum()
    if weights:
        scores = expected_cluster_scores(
            actual,
            dict(
                zip(
                    ["gross_revenue", "frequency", "recency_days", "return_rate"],
                    weights,
                )
            ),
        )
        assert actual.score.to_numpy() == pytest.approx(
            scores[actual.cluster].to_numpy()
        )
    assert (
        actual.position.to_numpy()
        == scores.rank(method="first", ascending=False)[actual.cluster] - 1
    ).all()


@pytest.mark.parametrize(
    "job", [segmentation.rfm_segmentation, segmentation.rfm_returns_segmentation]
)
@pytest.mark.parametrize("quantities", [[], [4, 9, 9]])
def test_returns_one_row_per_customer_with_fewer_customers_than_clusters(
    spark, tmp_path, job, quantities
):
    lines = [
        line(customer_id, str(customer_id), quantity=quantity)
        for customer_id, quantity in enumerate(quantities)
    ]
    write_rows(tmp_path / "invoice_lines.parquet", lines, LINE_SCHEMA)
    actual = to_pandas_by_customer(job(spark, str(tmp_path)))
    assert (
        len(actual) == len(quantities)
        and actual.cluster.nunique() == len(set(quantities))
        and not actual.wss.any()
    )


@pytest.mark.parametrize("is_exact", [True, False])
def test_baseline_job_reports_dropped_lines_and_silhouette(
    spark, data_dir, stated, tmp_path, is_exact
):
    if is_exact:
        actual = to_pandas_by_customer(
            segmentation.rfm_segmentation(spark, data_dir, str(tmp_path))
        )
    else:
        config = segmentation.BaselineConfig(
            features.rfm_features,
            5,
            lambda labelled_df: labelled_df.select("cluster").distinct(),
        )
        lines_df = invoice_lines(spark, data_dir)
        output_dir = f"{tmp_path}/rfm_segmentation"
        actual = to_pandas_by_customer(
            segmentation.segment(lines_df, config, output_dir, exact_silhouette=False)
        )
    report = spark.read.parquet(f"{tmp_path}/rfm_segmentation/report").first()
    distances = brute_force.distances(actual[list(features.RFM_FEATURES)].to_numpy())
    assert report.share_of_lines_dropped == pytest.approx(
        1 - stated("year_lines").is_usable.mean()
    )
    assert report.silhouette == pytest.approx(
        brute_force.silhouettes(distances, actual.cluster.to_numpy()).mean(), abs=0.005
    )
    assert report.silhouette_is_exact == is_exact
    assert spark.read.parquet(f"{tmp_path}/rfm_segmentation/profile").count() == 5


def test_embedding_segmentation_names_five_segments_and_writes_all_outputs(
    spark, data_dir, stated, tmp_path
):
    actual = to_pandas_by_customer(
        segmentation.embedding_segmentation(
            spark, data_dir, str(tmp_path), table="test_analysis"
        )
    )
    num_customers = len(stated("customer_features_strict"))
    output_dir = tmp_path / "embedding_segmentation"
    assert len(actual) == num_customers and not actual.isna().any().any()
    assert_kmeans_quality(
        actual[["embedding_x", "embedding_y"]].to_numpy(),
        actual.cluster.to_numpy(),
        5,
        rival=min,
    )
    ranked = actual.drop_duplicates(["cluster", "segment"]).sort_values(
        "score", ascending=False
    )
    assert tuple(ranked.segment) == segments.SEGMENT_NAMES
    assert (actual.is_champion == (actual.segment == "Champions")).all()
    expected_counts = {
        "dropped_lines": 6,
        "removed_customers": 1,
        "segments": 5,
        "key_figures": 1,
        "hypotheses": 7,
    }
    expected_counts |= {
        "members": num_customers,
        "champions_vs_others": 7,
        "membership_thresholds": 6,
    }
    assert {
        name: spark.read.parquet(str(output_dir / name)).count()
        for name in expected_counts
    } == expected_counts
    assert (
        spark.read.csv(str(output_dir / "embedding_csv"), header=True)
        .select("customer_id")
        .count()
        == num_customers
    )
    assert (
        spark.read.jdbc(
            get_sql_table(spark, "test_analysis").url, "test_analysis"
        ).count()
        == num_customers
    )
    revenue_forest_fit(spark, data_dir, str(tmp_path))
    leaves = np.stack(
        to_pandas_by_customer(
            spark.read.parquet(f"{tmp_path}/revenue_forest_leaves")
        ).leaves
    )
    embedding = actual[["embedding_x", "embedding_y"]].to_numpy()
    assert leaves.shape == (num_customers, 500)
    assert (
        brute_force.trustworthiness(
            brute_force.count_leaf_mismatches(leaves), embedding, 15
        )
        >= 0.9
    )


def test_score_clusters_ignores_constant_metrics_and_breaks_ties_by_lowest_id(spark):
    schema = (
        f"cluster int, {', '.join(f'{metric} double' for metric in segments.RFM_SCORE)}"
    )
    profile_df = create_literal_table(
        spark,
        [(3, 9, 1, 5, 2), (1, 9, 1, 5, 2), (2, 1, 1, 5, 2), (0, 1, 1, 5, 4)],
        schema,
    )
    scored_df = segments.score_clusters(profile_df, segments.RFM_SCORE).orderBy(
        "position"
    )
    assert scored_df.select("cluster", "score", "candidate").collect() == [
        (1, 0.5, "top"),
        (3, 0.5, "strong"),
        (2, 0.0, "possible"),
        (0, -0.2, None),
    ]


@pytest.mark.parametrize("count", [1, 7])
def test_segments_are_named_by_rank_for_any_cluster_count(spark, count):
    schema = f"cluster int, {', '.join(f'{metric} double' for metric in segments.VALUE_METRICS)}"
    profile_df = create_literal_table(
        spark, [(cluster, 10 - cluster, 1, 1, 1) for cluster in range(count)], schema
    )
    ranked = segments.rank_segments(profile_df).orderBy("cluster").collect()
    assert [row.segment for row in ranked] == [*segments.SEGMENT_NAMES, "Lost", "Lost"][
        :count
    ]
    assert [row.score for row in ranked] == pytest.approx(
        np.arange(count, 0, -1) / count if count > 1 else [0]
    )
