"""Clustering model selection: hyperparameter sweeps evaluated by silhouette score or the elbow method."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.numbers import round_score
from patronmap.operators.clustering.dbscan import NOISE, dbscan
from patronmap.operators.clustering.kmeans import KMeansSettings, sweep_kmeans
from patronmap.operators.clustering.mixture import (
    MixtureSettings,
    label_with_mixtures,
    sweep_mixtures,
)
from patronmap.operators.clustering.silhouette import (
    mean_silhouettes,
    silhouette_samples,
)
from patronmap.operators.clustering.ward import build_ward_tree
from patronmap.operators.relational import (
    join_lookup,
    create_literal_table,
    with_position,
)
from patronmap.operators.scoring import SegmentModel, assign_clusters_per_model
from patronmap.workspace import materialise


def is_best(ties: Sequence[str], within: Sequence[str] = ()) -> Column:
    """Flag the row with the highest `silhouette` per `within` group, using `ties` as ascending tie-breakers."""
    ranking_window = Window.partitionBy(*within).orderBy(
        F.expr(round_score("silhouette")).desc(), *ties
    )
    return F.isnotnull("silhouette") & (F.row_number().over(ranking_window) == 1)


def find_knee(k_values: Sequence[int], errors: Sequence[float]) -> int | None:
    """Return the k at the knee of a decreasing error curve, or None (Kneedle; Satopaa et al., 2011).

    With both axes scaled to [0, 1], compute the curve's distance below the diagonal. The knee is the first local
    maximum of this difference curve that is followed, before the next one, by a drop of more than one step of k.
    """
    if len(k_values) < 2 or not np.ptp(errors):
        return None
    differences = (
        1
        - (np.array(errors) - min(errors)) / np.ptp(errors)
        - (np.array(k_values) - min(k_values)) / np.ptp(k_values)
    )
    peak_index = None
    for index, difference in enumerate(differences):
        if difference >= differences[max(index - 1, 0) : index + 2].max():
            peak_index = index
        elif peak_index is not None and difference < differences[peak_index] - 1 / (
            len(k_values) - 1
        ):
            return k_values[peak_index]
    return None


def elbow_curve(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> DataFrame:
    """Return the k-means `centroids`, `wss` and `is_knee` flag for each `k`."""
    fits = sweep_kmeans(points, columns, k_values, settings)
    knee = find_knee([len(fit.centroids) for fit in fits], [fit.wss for fit in fits])
    rows = [
        (
            len(fit.centroids),
            fit.centroids.tolist(),
            fit.wss,
            len(fit.centroids) == knee,
        )
        for fit in fits
    ]
    return create_literal_table(
        points.sparkSession,
        rows,
        "k int, centroids array<array<double>>, wss double, is_knee boolean",
    )


def kmeans_scores(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> DataFrame:
    """Return the k-means `centroids`, `wss`, `silhouette` and `is_best` flag for each `k`."""
    fits = sweep_kmeans(points, columns, k_values, settings)
    rows = [
        (run, len(fit.centroids), fit.centroids.tolist(), fit.wss)
        for run, fit in enumerate(fits)
    ]
    runs = create_literal_table(
        points.sparkSession,
        rows,
        "run int, k int, centroids array<array<double>>, wss double",
    )
    labelled = assign_clusters_per_model(
        points, [SegmentModel.unscaled(columns, fit.centroids) for fit in fits]
    )
    return _with_silhouette(runs, labelled, columns).withColumn(
        "is_best", is_best(["k"])
    )


def kmeans_panels(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> DataFrame:
    """Return the `silhouette_panels` of the k-means clusters for each `k`."""
    fits = sweep_kmeans(points, columns, k_values, settings)
    labelled = assign_clusters_per_model(
        points, [SegmentModel.unscaled(columns, fit.centroids) for fit in fits]
    )
    k_values_sql = ", ".join(str(len(fit.centroids)) for fit in fits)
    panels = silhouette_panels(silhouette_samples(labelled, columns))
    return panels.selectExpr(f"int(array({k_values_sql})[run]) AS k", "* EXCEPT (run)")


def mixture_scores(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    settings: MixtureSettings,
) -> DataFrame:
    """Return the mixture's `components`, `log_likelihood`, `silhouette` and `is_best` flag for each `k`.

    Each component is an array of its weight, its mean and the upper triangle of its covariance matrix.
    """
    fits = sweep_mixtures(points, columns, k_values, settings)
    upper_mask = np.triu(np.ones((len(columns), len(columns)), dtype=bool))
    rows = [
        (
            run,
            len(weights),
            np.column_stack([weights, means, covariances[:, upper_mask]]).tolist(),
            log_likelihood,
        )
        for run, ((weights, means, covariances), log_likelihood) in enumerate(fits)
    ]
    schema = "run int, k int, components array<array<double>>, log_likelihood double"
    runs = create_literal_table(points.sparkSession, rows, schema)
    labelled = label_with_mixtures(points, columns, [fit.mixture for fit in fits])
    return _with_silhouette(runs, labelled, columns).withColumn(
        "is_best", is_best(["k"])
    )


def ward_scores(
    points: DataFrame, columns: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Cut one Ward tree at each `k` up to the point count, and return the min and max cluster sizes and `silhouette`."""
    scores = mean_silhouettes(
        build_ward_tree(points, columns, max(k_values)).cut(k_values), columns
    )
    return (
        scores.withColumn("k", F.get(F.lit(list(k_values)), F.col("run")))
        .filter("k = clusters_used")
        .select(
            "k",
            "smallest_cluster",
            "largest_cluster",
            "silhouette",
            is_best(["k"]).alias("is_best"),
        )
    )


def dbscan_scores(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    radii: Sequence[float],
    min_samples: Sequence[int],
) -> DataFrame:
    """Return the cluster count `k`, `noise_points` and `silhouette` for each parameter combination.

    The silhouette excludes noise points and is only computed when `k` is in `k_values`.
    """
    param_grid = list(product(sorted(map(float, radii)), min_samples))
    labelled = materialise(
        dbscan(points, columns, radii, min_samples)
        .groupBy("customer_id", *columns)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(eps, labels))).labels) AS labels"
            )
        )
    )
    counts = labelled.selectExpr("posexplode(labels) AS (run, cluster)").groupBy("run")
    counts = counts.agg(
        F.expr("max(cluster) + 1"), F.expr(f"count_if(cluster = {NOISE})")
    )
    counts_by_run = {run: (k, noise_count) for run, k, noise_count in counts.collect()}
    rows = [
        (run, threshold, eps, *counts_by_run.get(run, (0, 0)))
        for run, (eps, threshold) in enumerate(param_grid)
    ]
    runs = create_literal_table(
        points.sparkSession,
        rows,
        "run int, min_samples int, eps double, k int, noise_points bigint",
    )
    labels_sql = ", ".join(
        f"labels[{run}]" if k in k_values else str(NOISE) for run, _, _, k, _ in rows
    )
    scored = _with_silhouette(
        runs, labelled.withColumn("labels", F.expr(f"array({labels_sql})")), columns
    )
    tie_breakers = ["min_samples", "eps"]
    return scored.withColumns(
        {
            "best_for_k": is_best(tie_breakers, within=["k"]),
            "best_overall": is_best(tie_breakers),
        }
    )


def compare_methods(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `silhouette` per `k` of all algorithms, labelled by name, and flag each algorithm's best."""
    algorithm_scores = (
        df.select(F.lit(name).alias("algorithm"), "k", "silhouette")
        for name, df in scores.items()
    )
    combined = reduce(DataFrame.unionByName, algorithm_scores).filter(
        "silhouette IS NOT NULL"
    )
    return combined.withColumn("is_best", is_best(["k"], within=["algorithm"]))


def comparison_matrix(comparison: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Pivot the silhouettes from `compare_methods` to one row per algorithm and one column per k."""
    return comparison.groupBy("algorithm").pivot("k", list(k_values)).max("silhouette")


def cluster_spread(
    points: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the `point_count`, `mean` array and `wss` about that mean for each `by` group."""
    return points.groupBy(*by).agg(
        F.count("*").alias("point_count"),
        F.array(*map(F.avg, columns)).alias("mean"),
        (F.count("*") * sum(map(F.var_pop, columns))).alias("wss"),
    )


def silhouette_panels(samples: DataFrame) -> DataFrame:
    """Rank `silhouette_samples` within each run and cluster, and add the cluster size, cluster mean and overall mean."""
    samples = materialise(samples.select("run", "customer_id", "cluster", "silhouette"))
    cluster_stats = (
        samples.groupBy("run", "cluster")
        .agg(
            F.expr("count(*) AS cluster_size"),
            F.expr("avg(silhouette) AS cluster_mean"),
        )
        .selectExpr(
            "*",
            """sum(cluster_mean * cluster_size) OVER (PARTITION BY run)
               / sum(cluster_size) OVER (PARTITION BY run) AS overall_mean""",
        )
    )
    ranked = with_position(
        samples,
        [F.expr(round_score("silhouette")), "customer_id"],
        within=["run", "cluster"],
    )
    return join_lookup(ranked, materialise(cluster_stats), ["run", "cluster"]).select(
        "run",
        "customer_id",
        "cluster",
        "position",
        "silhouette",
        "cluster_size",
        "cluster_mean",
        "overall_mean",
    )


def _with_silhouette(
    runs: DataFrame, labelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return runs.join(
        mean_silhouettes(labelled, columns).select("run", "silhouette"), "run", "left"
    ).drop("run")
