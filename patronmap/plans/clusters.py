"""Clustering jobs for the stored 2D customer embedding, and evaluation of the stored models."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.operators import features
from patronmap.operators.cleaning import clean_lines
from patronmap.operators.clustering import silhouette
from patronmap.operators.clustering.dbscan import dbscan
from patronmap.operators.clustering.kmeans import (
    KMeansSettings,
    fit_kmeans,
    refine_kmeans,
)
from patronmap.operators.clustering.mixture import (
    MixtureSettings,
    fit_mixture,
    predict_soft_labels,
)
from patronmap.operators.clustering.selection import (
    cluster_spread,
    is_best,
    silhouette_panels,
)
from patronmap.operators.clustering.ward import approximate_cuts, build_ward_tree
from patronmap.operators.relational import create_literal_table
from patronmap.operators.scoring import SegmentModel, assign_clusters_per_model
from patronmap.plans.customers import rfm_return_features
from patronmap.sources.models import (
    load_model,
    load_models_for_features,
    load_named_model,
    save_model,
)
from patronmap.sources.tables import COORDINATES, invoice_lines, read_map_points
from patronmap.workspace import output_path

MAP_CLUSTER_COUNT = 5
MAP_KMEANS_SETTINGS = KMeansSettings(restarts=300, max_iterations=500, seed=42)
MIXTURE_SETTINGS = MixtureSettings(
    restarts=10, max_iterations=300, added_variance=1e-6, seed=42
)

# Number of leaf clusters in the truncated dendrogram.
DENDROGRAM_CLUSTERS = 20

DENSITY_RADIUS = 2.0
DENSITY_MIN_SAMPLES = 5

FEATURE_MODEL = "rfm_returns"

# The eight-dimensional feature space needs more summary cells than the 2D embedding.
FEATURE_CELLS = 2048


def fit_map_clusters(points: DataFrame) -> DataFrame:
    """Fit k-means and add each point's `cluster` and cluster mean (`centroid_x`, `centroid_y`)."""
    fit = fit_kmeans(points, COORDINATES, MAP_CLUSTER_COUNT, MAP_KMEANS_SETTINGS)
    centroid_columns = {
        f"centroid_{axis}": F.lit(values)[F.col("cluster")]
        for axis, values in zip("xy", fit.means.T.tolist())
    }
    return (
        SegmentModel.unscaled(COORDINATES, fit.centroids)
        .transform(points)
        .withColumns(centroid_columns)
    )


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embedding with k-means (k=5), keeping the best of 300 restarts."""
    return fit_map_clusters(read_map_points(spark, data_dir)).drop(*COORDINATES)


def kmeans_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the production model, warm-starting from its centroids to keep cluster IDs stable.

    Saves the new centroids with the existing scaler. The returned centroids are read back from the saved model.
    """
    production_model = load_named_model(spark, data_dir, "production")
    model_dir = output_path(spark, output_dir, "refreshed_model")
    scaler = production_model.scaler
    customers = scaler.transform(
        features.customer_features(clean_lines(invoice_lines(spark, data_dir)))
    )
    fit = refine_kmeans(
        customers, scaler.features, np.array(production_model.centroids)
    )
    save_model(spark, SegmentModel(scaler, fit.centroids.tolist()), model_dir)
    rows = [
        (cluster, int(fit.sizes[cluster]), *centroid, float(fit.errors[cluster]))
        for cluster, centroid in enumerate(load_model(spark, model_dir).centroids)
    ]
    centroid_schema = ", ".join(f"z_{name} double" for name in scaler.features)
    return create_literal_table(
        spark,
        rows,
        f"cluster int, customer_count bigint, {centroid_schema}, wss double",
    )


def gmm_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-component Gaussian mixture to the embedding and return soft cluster assignments."""
    points = read_map_points(spark, data_dir)
    return predict_soft_labels(
        points,
        COORDINATES,
        fit_mixture(points, COORDINATES, MAP_CLUSTER_COUNT, MIXTURE_SETTINGS).mixture,
    )


def ward_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embedding with exact Ward linkage (k=5) and return each customer's cluster and its size."""
    tree = build_ward_tree(
        read_map_points(spark, data_dir), COORDINATES, MAP_CLUSTER_COUNT
    )
    labelled = tree.cut([MAP_CLUSTER_COUNT]).selectExpr(
        "customer_id", "labels[0] AS cluster"
    )
    return labelled.withColumn(
        "cluster_size", F.lit(tree.sizes()).cast("array<bigint>")[F.col("cluster")]
    )


def ward_merge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linkage table for the last 20 clusters of the embedding's exact Ward tree."""
    tree = build_ward_tree(
        read_map_points(spark, data_dir), COORDINATES, DENDROGRAM_CLUSTERS
    )
    rows = [
        (clusters_left, *merge)
        for clusters_left, merge in enumerate(tree.last_merges, start=1)
    ]
    schema = "clusters_left int, left_id bigint, right_id bigint, left_size bigint, right_size bigint, height double"
    return create_literal_table(spark, rows, schema)


def approx_ward_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate nested Ward clusters (k=5 and k=20) from a summary of the embedding, in two passes over the points."""
    labelled = approximate_cuts(read_map_points(spark, data_dir), COORDINATES, [5, 20])
    return labelled.selectExpr(
        "customer_id", "labels[0] AS cluster_5", "labels[1] AS cluster_20"
    )


def dbscan_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embedding with DBSCAN. Noise points are labelled -1."""
    labelled = dbscan(
        read_map_points(spark, data_dir),
        COORDINATES,
        [DENSITY_RADIUS],
        [DENSITY_MIN_SAMPLES],
    )
    return labelled.selectExpr(
        "customer_id", "labels[0] AS cluster", "is_core[0] AS is_core"
    )


def assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest cluster and distance to its centroid for each stored embedding model."""
    return _compute_assignments(spark, data_dir).select(
        "model_name", "customer_id", "cluster", "distance"
    )


def cluster_wss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares (WSS) around each cluster mean for each stored embedding model."""
    return cluster_spread(
        _compute_assignments(spark, data_dir), COORDINATES, by=["model_name", "cluster"]
    ).selectExpr(
        "model_name",
        "cluster",
        "point_count",
        "mean[0] AS mean_x",
        "mean[1] AS mean_y",
        "wss",
        "sum(wss) OVER (PARTITION BY model_name) AS model_wss",
    )


def silhouette_samples(
    spark: SparkSession, data_dir: str, model_name: str = "map_05"
) -> DataFrame:
    """Compute each point's exact silhouette coefficient for the named embedding model."""
    labelled = load_named_model(spark, data_dir, model_name).transform(
        read_map_points(spark, data_dir)
    )
    return silhouette.silhouette_samples(
        labelled.withColumn("labels", F.array("cluster")), COORDINATES
    ).drop("run")


def silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouette plot data for the stored eight-feature model, with coefficients sorted within each cluster."""
    return silhouette_panels(
        silhouette.silhouette_samples(*_load_scaled_customers(spark, data_dir))
    ).drop("run")


def feature_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored eight-feature model's mean silhouette score in linear time and return it as one row."""
    scores = silhouette.estimate_silhouettes(
        *_load_scaled_customers(spark, data_dir), runs=1, cells=FEATURE_CELLS
    )
    return scores.selectExpr(
        f"'{FEATURE_MODEL}' AS model_name",
        "nvl(max(point_count), 0) AS customer_count",
        "nvl(max(clusters_used), 0) AS clusters_used",
        "max(silhouette) AS silhouette",
    )


def silhouette_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score of each stored embedding model and flag the best model."""
    models = load_models_for_features(spark, data_dir, COORDINATES)
    labelled = assign_clusters_per_model(
        read_map_points(spark, data_dir), list(models.values())
    )
    scores = _join_model_scores(
        models, silhouette.mean_silhouettes(labelled, COORDINATES)
    )
    is_best_model = is_best(ties=["k", "model_name"])
    return scores.select(
        "model_name", "k", "clusters_used", "silhouette", is_best_model.alias("is_best")
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score of each stored embedding model in time linear in the number of points."""
    models = load_models_for_features(spark, data_dir, COORDINATES)
    labelled = assign_clusters_per_model(
        read_map_points(spark, data_dir), list(models.values())
    )
    scores = _join_model_scores(
        models, silhouette.estimate_silhouettes(labelled, COORDINATES, len(models))
    )
    return scores.select("model_name", "point_count", "clusters_used", "silhouette")


def _load_scaled_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the customers scaled and labelled by the stored eight-feature model, and the feature names."""
    model = load_named_model(spark, data_dir, FEATURE_MODEL)
    labelled = model.transform(rfm_return_features(spark, data_dir)).withColumn(
        "labels", F.array("cluster")
    )
    return model.scaler.transform(labelled), list(model.scaler.features)


def _compute_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    models = load_models_for_features(spark, data_dir, COORDINATES)
    return (
        assign_clusters_per_model(
            read_map_points(spark, data_dir), list(models.values())
        )
        .select("*", F.posexplode("labels").alias("run", "cluster"))
        .withColumn(
            "model_name", F.lit(list(models)).cast("array<string>")[F.col("run")]
        )
        .withColumn("distance", F.expr("distances[run]"))
    )


def _join_model_scores(models: dict[str, SegmentModel], scores: DataFrame) -> DataFrame:
    rows = [
        (run, name, len(model.centroids))
        for run, (name, model) in enumerate(models.items())
    ]
    runs = create_literal_table(
        scores.sparkSession, rows, "run int, model_name string, k int"
    )
    return runs.join(scores, "run", "left").fillna(
        {"point_count": 0, "clusters_used": 0}
    )
