"""Model selection: parameter sweeps over cluster counts and clustering algorithms."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators.clustering import selection
from patronmap.operators.clustering.kmeans import KMeansSettings
from patronmap.operators.features import (
    RFM_FEATURES,
    RFM_RETURN_FEATURES,
    RFM_TICKET_FEATURES,
)
from patronmap.plans.clusters import MIXTURE_SETTINGS
from patronmap.plans.customers import minmax_scale, rfm_features, rfm_ticket_features
from patronmap.sources.files import write_table
from patronmap.sources.tables import COORDINATES, read_map_points
from patronmap.workspace import run_concurrently, materialise, output_path

FEATURE_CLUSTER_COUNTS = range(2, 12)
FEATURE_SWEEP_SETTINGS = KMeansSettings(restarts=1, max_iterations=300, seed=42)
PANEL_SWEEP_SETTINGS = KMeansSettings(
    start="random", restarts=10, max_iterations=100, seed=42
)

MAP_CLUSTER_COUNTS = range(2, 21)
MAP_SWEEP_SETTINGS = KMeansSettings(restarts=50, max_iterations=500, seed=42)

# DBSCAN parameter grid: radii (eps) from 2 to 29, each with four min_samples values.
GRID_RADII = [2 + 1.5 * step for step in range(19)]
GRID_MIN_SAMPLES = (5, 10, 15, 20)


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means error curve and its elbow for k=2..11 on the baseline RFM features."""
    return selection.elbow_curve(
        rfm_features(spark, data_dir),
        RFM_FEATURES,
        FEATURE_CLUSTER_COUNTS,
        FEATURE_SWEEP_SETTINGS,
    )


def rfm_ticket_elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means error curve and its elbow on the RFM and line ticket features."""
    customers = rfm_ticket_features(spark, data_dir)
    return selection.elbow_curve(
        customers, RFM_TICKET_FEATURES, FEATURE_CLUSTER_COUNTS, FEATURE_SWEEP_SETTINGS
    )


def rfm_returns_elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means error curve and its elbow on the scaled purchase and return features."""
    customers = minmax_scale(spark, data_dir)
    return selection.elbow_curve(
        customers, RFM_RETURN_FEATURES, FEATURE_CLUSTER_COUNTS, FEATURE_SWEEP_SETTINGS
    )


def rfm_silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means silhouette scores for k=2..11 on the scaled purchase and return features."""
    customers = minmax_scale(spark, data_dir)
    return selection.kmeans_scores(
        customers, RFM_RETURN_FEATURES, FEATURE_CLUSTER_COUNTS, FEATURE_SWEEP_SETTINGS
    )


def rfm_ticket_silhouette_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means silhouette plot data on the ticket features, with one panel for each k=2..11."""
    customers = rfm_ticket_features(spark, data_dir)
    return selection.kmeans_panels(
        customers, RFM_TICKET_FEATURES, FEATURE_CLUSTER_COUNTS, PANEL_SWEEP_SETTINGS
    )


def kmeans_silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means silhouette scores for k=2..20 on the embedding, using the best of 50 restarts per k."""
    return selection.kmeans_scores(
        read_map_points(spark, data_dir),
        COORDINATES,
        MAP_CLUSTER_COUNTS,
        MAP_SWEEP_SETTINGS,
    )


def gmm_silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for Gaussian mixtures with 2 to 20 components on the embedding."""
    return selection.mixture_scores(
        read_map_points(spark, data_dir),
        COORDINATES,
        MAP_CLUSTER_COUNTS,
        MIXTURE_SETTINGS,
    )


def ward_silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the embedding's Ward dendrogram, cut at 2 to 20 clusters."""
    return selection.ward_scores(
        read_map_points(spark, data_dir), COORDINATES, MAP_CLUSTER_COUNTS
    )


def dbscan_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 76 DBSCAN parameter combinations on the embedding, flagging the best per cluster count and overall."""
    points = read_map_points(spark, data_dir)
    return selection.dbscan_scores(
        points, COORDINATES, MAP_CLUSTER_COUNTS, GRID_RADII, GRID_MIN_SAMPLES
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare four clustering methods on the embedding by silhouette score and write a method-by-k matrix."""
    kmeans, gmm, ward, dbscan = run_concurrently(
        spark,
        lambda: materialise(kmeans_silhouette_sweep(spark, data_dir)),
        lambda: materialise(gmm_silhouette_sweep(spark, data_dir)),
        lambda: materialise(ward_silhouette_sweep(spark, data_dir)),
        lambda: materialise(dbscan_grid_search(spark, data_dir).filter("best_for_k")),
    )
    comparison = selection.compare_methods(
        {"KMeans": kmeans, "GMM": gmm, "H-Clustering": ward, "DBSCAN": dbscan}
    )
    matrix = selection.comparison_matrix(comparison, MAP_CLUSTER_COUNTS)
    write_table(matrix, output_path(spark, output_dir, "model_comparison"))
    return comparison
