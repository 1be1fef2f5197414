"""End-to-end jobs that fit and rank customer segments from raw invoice lines."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.operators import features, programme, segments
from patronmap.operators.activity import removed_customer_audit
from patronmap.operators.cleaning import (
    IS_USABLE,
    STRICT_RULES,
    dropped_row_audit,
    clean_lines_strict,
    filter_usable_lines,
)
from patronmap.operators.clustering.kmeans import (
    KMeansFit,
    KMeansSettings,
    fit_kmeans_up_to_k,
)
from patronmap.operators.clustering.silhouette import (
    estimate_silhouettes,
    mean_silhouettes,
)
from patronmap.operators.relational import join_lookup, create_literal_table
from patronmap.operators.scaling import Scaler, fit_min_max_scaler
from patronmap.operators.scoring import SegmentModel
from patronmap.plans.clusters import fit_map_clusters
from patronmap.plans.customers import MIN_MAX_FEATURES
from patronmap.plans.loyalty import publish_segments
from patronmap.plans.segments import RETURNS_PROFILE_FEATURES
from patronmap.plans.similarity import fit_revenue_forest, compute_leaf_embedding
from patronmap.sources.files import write_csv, write_table, write_tables
from patronmap.sources.tables import COORDINATES, invoice_lines
from patronmap.workspace import run_concurrently, materialise, output_path

BASELINE_KMEANS_SETTINGS = KMeansSettings(
    start="random", restarts=10, max_iterations=300, seed=42
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BaselineConfig:
    """Baseline job configuration: feature builder, cluster count, ranking function and features to scale."""

    build_features: Callable[[DataFrame], DataFrame]
    clusters: int
    rank: Callable[[DataFrame], DataFrame]
    scaled: Sequence[str] = ()


def rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five clusters on recency, frequency and revenue, and rank them by total revenue."""

    def rank_clusters(labelled: DataFrame) -> DataFrame:
        return segments.rank_by_revenue(
            segments.build_rounded_profile(labelled, features.RFM_FEATURES)
        )

    config = BaselineConfig(features.rfm_features, clusters=5, rank=rank_clusters)
    return segment(
        invoice_lines(spark, data_dir),
        config,
        output_path(spark, output_dir, "rfm_segmentation"),
    )


def rfm_ticket_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit six clusters on RFM features and mean line amount, and score them to find loyalty programme candidates."""

    def rank_clusters(labelled: DataFrame) -> DataFrame:
        return segments.score_clusters(
            segments.build_rounded_profile(labelled, features.RFM_FEATURES),
            segments.RFM_SCORE,
        )

    config = BaselineConfig(
        features.rfm_ticket_features, clusters=6, rank=rank_clusters
    )
    return segment(
        invoice_lines(spark, data_dir),
        config,
        output_path(spark, output_dir, "rfm_ticket_segmentation"),
    )


def rfm_returns_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit six clusters on scaled purchase and return features and score them, favouring low return rates."""

    def rank_clusters(labelled: DataFrame) -> DataFrame:
        return segments.score_clusters(
            segments.build_rounded_profile(labelled, RETURNS_PROFILE_FEATURES),
            segments.RETURNS_SCORE,
        )

    config = BaselineConfig(
        features.rfm_return_features,
        clusters=6,
        rank=rank_clusters,
        scaled=MIN_MAX_FEATURES,
    )
    return segment(
        invoice_lines(spark, data_dir),
        config,
        output_path(spark, output_dir, "rfm_returns_segmentation"),
    )


def segment(
    lines: DataFrame,
    config: BaselineConfig,
    output_dir: str,
    exact_silhouette: bool = True,
) -> DataFrame:
    """Fit a baseline segmentation and write its ranked `profile` and a `report` of input and fit metrics.

    Returns the customers with their cluster, its ranking columns and the fit's `wss`. If there are fewer distinct
    customers than clusters, each gets its own cluster. The exact silhouette score needs all pairwise distances;
    with `exact_silhouette=False` the report uses a linear-time estimate and flags it as approximate.
    """
    customers = config.build_features(filter_usable_lines(lines))
    feature_columns = [name for name in customers.columns if name != "customer_id"]
    scaler = (
        fit_min_max_scaler(customers, config.scaled).widened(feature_columns)
        if config.scaled
        else Scaler.identity(feature_columns)
    )
    fit = fit_kmeans_up_to_k(
        scaler.transform(customers),
        feature_columns,
        config.clusters,
        BASELINE_KMEANS_SETTINGS,
    )
    labelled = SegmentModel(scaler, fit.centroids.tolist()).transform(customers)
    points = scaler.transform(labelled).withColumn("labels", F.array("cluster"))
    profile, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(config.rank(labelled), f"{output_dir}/profile"),
        lambda: write_table(
            _build_fit_report(lines, points, feature_columns, fit, exact_silhouette),
            f"{output_dir}/report",
        ),
    )
    ranking_columns = [
        name for name in ("score", "position") if name in profile.columns
    ]
    ranked = join_lookup(
        labelled, profile.select("cluster", *ranking_columns), ["cluster"]
    )
    return ranked.select(
        *labelled.columns, *ranking_columns, F.lit(fit.recentred().wss).alias("wss")
    )


def embedding_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "map_segments",
) -> DataFrame:
    """Run the full pipeline: features, revenue forest, leaf embedding, five named segments and publishing.

    Writes the audits of removed lines and customers, the embedding as CSV, the ranked `segments`, the
    programme's tables and `key_figures`, and replaces the SQL table. Each output is fully overwritten
    and every step is idempotent, so an interrupted job can be recovered by rerunning it.
    """
    target_dir = output_path(spark, output_dir, "embedding_segmentation")
    lines = invoice_lines(spark, data_dir)
    buyers = features.compute_buyer_features(clean_lines_strict(lines))
    customers = features.exclude_heavy_returners(buyers)
    points = materialise(
        compute_leaf_embedding(customers, fit_revenue_forest(customers).forest)
    )
    labelled = materialise(customers.join(fit_map_clusters(points), "customer_id"))
    ranking = materialise(
        segments.rank_segments(segments.build_value_profile(labelled))
    )
    segmented = segments.with_segments(labelled, ranking)

    write_csv(points, f"{target_dir}/embedding_csv")
    outputs = {
        "dropped_lines": dropped_row_audit(lines, STRICT_RULES),
        "removed_customers": removed_customer_audit(buyers),
        "segments": ranking,
        **programme.build_report_tables(segmented),
    }
    write_tables(outputs, target_dir)
    log.info(
        "Published %d customers to %s",
        publish_segments(segmented, table).count(),
        table,
    )
    return segmented.select(
        "customer_id",
        "gross_revenue",
        *COORDINATES,
        "cluster",
        "score",
        "segment",
        "is_champion",
    )


def _build_fit_report(
    lines: DataFrame,
    points: DataFrame,
    feature_columns: list[str],
    fit: KMeansFit,
    is_exact: bool,
) -> DataFrame:
    """Return one row with the fraction of lines dropped and the mean silhouette (null for fewer than two clusters)."""
    dropped_fraction = lines.selectExpr(f"avg(int(NOT {IS_USABLE}))").first()[0]
    customer_count = int(fit.sizes.sum())
    scores = (
        mean_silhouettes(points, feature_columns)
        if is_exact
        else estimate_silhouettes(points, feature_columns, runs=1)
    )
    silhouette = next((row.silhouette for row in scores.collect()), None)
    log.info(
        "Share of lines dropped: %s; mean silhouette: %s", dropped_fraction, silhouette
    )
    schema = "share_of_lines_dropped double, customers bigint, silhouette double, silhouette_is_exact boolean"
    return create_literal_table(
        lines.sparkSession,
        [(dropped_fraction, customer_count, silhouette, is_exact)],
        schema,
    )
