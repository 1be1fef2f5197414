"""Brute-force, single-node reference implementations of the distributed algorithms. Points are ordered by id."""

import csv
import io
import re

import numpy as np

from patronmap.sources.tables import LINE_COLUMNS


def distances(left, right=None):
    right = left if right is None else right
    return np.sqrt(
        sum(
            np.subtract.outer(a, b) ** 2
            for a, b in zip(np.transpose(left), np.transpose(right))
        )
    )


def cluster_means(points, labels):
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )


def wss(points, labels):
    return ((points - cluster_means(points, labels)[labels]) ** 2).sum()


def assign_nearest_centroid(points, centroids):
    return distances(points, centroids).argmin(axis=1)


def run_lloyd(points, centroids):
    """Run Lloyd's algorithm until convergence (at most 300 iterations) and return the labels and centroids."""
    labels = None
    for _ in range(300):
        previous, labels = labels, assign_nearest_centroid(points, centroids)
        centroids = [
            points[labels == k].mean(axis=0) if k in labels else old
            for k, old in enumerate(centroids)
        ]
        if np.array_equal(labels, previous):
            break
    return labels, np.array(centroids)


def single_kmeans(points, k, seed, use_kmeans_pp=True):
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        min_distances = distances(points, centroids).min(axis=1)
        weights = min_distances**2 if use_kmeans_pp else 1.0 * (min_distances > 0)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    return np.unique(run_lloyd(points, centroids)[0], return_inverse=True)[1]


def mixture_posterior(points, weights, means, covariances):
    """Return each point's component probabilities and log density under a Gaussian mixture."""
    log_probs = np.column_stack(
        [
            np.log(weight / np.sqrt(np.linalg.det(2 * np.pi * covariance)))
            - ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(
                axis=1
            )
            / 2
            for weight, mean, covariance in zip(weights, means, covariances)
        ]
    )
    log_density = np.logaddexp.reduce(log_probs, axis=1)
    return np.exp(log_probs - log_density[:, None]), log_density


def reestimated_posterior(points, probabilities):
    """Run one iteration of expectation-maximisation."""
    means = [np.average(points, axis=0, weights=weights) for weights in probabilities.T]
    covariances = [
        np.cov(points.T, aweights=weights, ddof=0) + 1e-6 * np.eye(2)
        for weights in probabilities.T
    ]
    return mixture_posterior(points, probabilities.mean(axis=0), means, covariances)


def silhouettes(distance_matrix, labels):
    """Compute each point's silhouette coefficient from the pairwise distance matrix."""
    membership = labels[:, None] == np.unique(labels)
    sums = distance_matrix @ membership.astype(float)
    sizes = membership.sum(axis=0)
    n_peers = membership @ sizes - 1
    intra_dist = sums[membership] / np.maximum(n_peers, 1)
    inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        n_peers > 0,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0.0,
    )


def ward_merges(points):
    """Return the Ward linkage merges in order, as (left id, right id, left size, right size, height)."""
    sums = np.array(points, dtype=float)
    sizes = np.ones(len(points))
    costs = sum(np.subtract.outer(axis, axis) ** 2 for axis in sums.T) / 2
    np.fill_diagonal(costs, np.inf)
    merges, min_costs = [], costs.min(axis=1)
    for _ in range(len(points) - 1):
        left = min_costs.argmin()
        right = costs[left].argmin()
        merges.append(
            (left, right, sizes[left], sizes[right], np.sqrt(2 * costs[left, right]))
        )
        affected = np.flatnonzero(
            np.isfinite(min_costs)
            & (np.minimum(costs[left], costs[right]) == min_costs)
        )
        sums[left] += sums[right]
        sizes[left] += sizes[right]
        costs[right] = costs[:, right] = np.inf
        squared_distances = (
            (sums / sizes[:, None] - sums[left] / sizes[left]) ** 2
        ).sum(axis=1)
        updated_costs = squared_distances * (
            sizes * sizes[left] / (sizes + sizes[left])
        )
        costs[left] = costs[:, left] = np.where(
            np.isinf(costs[left]), np.inf, updated_costs
        )
        min_costs = np.minimum(min_costs, costs[left])
        min_costs[affected] = costs[affected].min(axis=1)
    return merges


def ward_labels(merges, k):
    cluster_ids = np.arange(len(merges) + 1)
    for left, right, *_ in merges[: max(len(merges) + 1 - k, 0)]:
        cluster_ids[cluster_ids == right] = left
    return np.unique(cluster_ids, return_inverse=True)[1]


def dbscan(distance_matrix, eps, min_samples):
    """Return the DBSCAN labels and core-point mask for a pairwise distance matrix."""
    is_neighbour = distance_matrix <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(distance_matrix), -1)
    for seed_point in np.flatnonzero(is_core):
        if labels[seed_point] < 0:
            cluster, frontier = labels.max() + 1, [seed_point]
            while len(frontier):
                reached = is_neighbour[frontier].any(axis=0) & (labels < 0)
                labels[reached] = cluster
                frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def neighbour_order(distance_matrix):
    """For each point, return the indices of all other points by ascending distance, breaking ties by lower index."""
    return np.argsort(
        np.where(np.eye(len(distance_matrix), dtype=bool), np.inf, distance_matrix),
        axis=1,
        kind="stable",
    )[:, :-1]


def count_leaf_mismatches(leaves):
    """For each pair of customers, count the trees that assign them to different leaves."""
    counts = np.zeros((len(leaves), len(leaves)), dtype=np.int16)
    for tree in np.ascontiguousarray(np.transpose(leaves), dtype=np.int16):
        counts += tree[:, None] != tree
    return counts


def fuzzy_weights(neighbour_distances, target_sum):
    excess = neighbour_distances - neighbour_distances.min()
    if not (excess == 0).sum() < target_sum < len(neighbour_distances):
        return 1.0 * (excess == 0)
    low, high = 1e-30, 1e30
    for _ in range(70):
        sigma = np.sqrt(low * high)
        low, high = (
            (low, sigma)
            if np.exp(-excess / sigma).sum() > target_sum
            else (sigma, high)
        )
    return np.exp(-excess / sigma)


def trustworthiness(distance_matrix, embedding, k):
    """Return 1 if the embedding preserves every point's k nearest neighbours, penalising false neighbours by rank."""
    n_points = len(distance_matrix)
    ranks = np.zeros((n_points, n_points), dtype=np.int32)
    np.put_along_axis(
        ranks, neighbour_order(distance_matrix), np.arange(1, n_points), axis=1
    )
    neighbour_ranks = np.take_along_axis(
        ranks, neighbour_order(distances(embedding))[:, :k], axis=1
    )
    return 1 - 2 * np.maximum(neighbour_ranks - k, 0).sum() / (
        n_points * k * (2 * n_points - 3 * k - 1)
    )


def parse_export(content: bytes):
    """Parse a CSV export into audit metrics and, per record, the parsed row or its rejection reason and bad value."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin1", content.decode("latin1")
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    column_names = [re.sub("([a-z])([A-Z])", r"\1_\2", name).lower() for name in header]
    has_valid_header = all(column_names.count(name) == 1 for name in LINE_COLUMNS)
    outcomes = (
        [_validate_record(column_names, record) for record in records]
        if has_valid_header
        else []
    )
    accepted = sum("reason" not in outcome for outcome in outcomes)
    audit = {
        "encoding": encoding,
        "status": "ok" if has_valid_header else "bad_header" if header else "empty",
        "unnamed_columns": sum(
            not name or name.startswith("Unnamed") for name in header
        ),
        "records": len(records),
        "accepted": accepted,
        "rejected": len(records) - accepted,
    }
    return audit, outcomes


def _validate_record(column_names, record):
    if len(record) > len(column_names):
        return {"reason": "extra_fields", "bad_value": None}
    fields = dict(zip(column_names, record))
    row = {name: fields.get(name) or None for name in LINE_COLUMNS}
    for name in ("quantity", "unit_price", "customer_id"):
        text = row[name]
        if text is None:
            continue
        if name == "unit_price" and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text
        ):
            row[name] = float(text)
        elif (
            re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text)
            and -(2**63) <= int(text.split(".")[0]) < 2**63
        ):
            row[name] = int(text.split(".")[0])
        else:
            return {"reason": f"bad_{name}", "bad_value": text}
    return row
