"""Per-group k-means clustering that handles skewed group sizes.

Each group is reduced to a coreset of a few hundred weighted points, in chunks so that the data per task stays
bounded (Guha et al., "Clustering data streams", 2003). Initial centroids are fitted to the coreset, then refined
to convergence by Lloyd iterations over all points, implemented as joins and aggregations.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.operators.joins import prepare_lookup, prepare_lookup_with_metrics
from tripkit.session import session_settings
from tripkit.workspace import checkpoint

# Approximate number of points per chunk, and the size of the coreset each chunk is reduced to.
CHUNK_POINTS = 50_000
SUMMARY_POINTS = 250

# Refinement converges when at most this fraction of the weight would be reassigned, and fails after MAX_PASSES.
SETTLED_SHARE = 0.01
MAX_PASSES = 100

# Sentinel coordinate used to pad the centroids of groups with fewer than k clusters.
FAR_AWAY = 1e150

# The JVM does not JIT-compile methods above this size, so Spark should generate several smaller ones instead.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def cluster_groups(
    rows: DataFrame, keys: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Add a zero-based ``cluster_no`` and the ``distance`` to the mean of that cluster's rows.

    Rows are grouped by ``keys``, which must be non-null. Each group is clustered on ``axes`` into ``k`` non-empty
    clusters, or one per distinct position if it has fewer. Identical positions share a cluster. Raises
    ``RuntimeError`` if the clustering does not converge.
    """
    if not 1 <= k <= SUMMARY_POINTS:
        raise ValueError(
            f"the number of clusters must lie between 1 and {SUMMARY_POINTS}"
        )
    keys, axes = list(keys), list(axes)
    points = checkpoint(
        rows.groupBy(*keys, *axes).agg(F.count("*").cast("double").alias("weight"))
    )
    seeds = _reduce_to_centroids(
        _build_coreset(points, keys, axes), keys, axes, k, refine=True
    )
    seeds = seeds.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.array(*axes))).alias("starts")
    )
    packed = (
        f"{_pack_positions('starts', axes, k)} AS {name}"
        for name in ("centres", "means")
    )
    model = prepare_lookup(seeds.selectExpr(*keys, "size(starts) AS clusters", *packed))

    # A model's `centres` determine the assignments, and its `means` are the means of the resulting clusters.
    # Accept it once the next iteration shows that almost no points are closer to another cluster's mean.
    model, metrics = _run_lloyd_iteration(points, model, keys, axes, k)
    for _ in range(MAX_PASSES):
        no_empty_clusters = not metrics["empty"]
        next_model, metrics = _run_lloyd_iteration(points, model, keys, axes, k)
        if no_empty_clusters and metrics["moved"] <= SETTLED_SHARE * metrics["weight"]:
            break
        model = next_model
    else:
        raise RuntimeError(f"the clusters were still moving after {MAX_PASSES} passes")

    assigned = _assign_clusters(
        rows.join(model.select(*keys, "centres", "means"), keys), axes, k
    )
    return assigned.selectExpr(
        *rows.columns, "by_centres AS cluster_no", "sqrt(squared) AS distance"
    )


def _assign_clusters(points: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Add each point's cluster index (``by_centres``) and squared distance to that cluster's mean (``squared``)."""
    assigned = points.withColumn("by_centres", _nearest("centres", axes, k))
    return assigned.withColumn(
        "squared", F.expr(_squared_distance("means", "by_centres", axes))
    )


def _nearest(positions: str, axes: list[str], k: int) -> Column:
    """Return the index of the nearest of the ``k`` packed ``positions``, breaking ties by lowest index."""
    candidates = (
        f"({_squared_distance(positions, index, axes)} AS squared, {index} AS number)"
        for index in range(k)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")


def _squared_distance(positions: str, index: int | str, axes: list[str]) -> str:
    offsets = (
        f"get({positions}, {index} * {len(axes)} + {dim}) - {axis}"
        for dim, axis in enumerate(axes)
    )
    return " + ".join(f"pow({offset}, 2)" for offset in offsets)


def _pack_positions(positions: str, axes: list[str], k: int) -> str:
    """Return SQL that flattens an array of positions and pads it to ``k`` positions with ``FAR_AWAY``."""
    return f"concat(flatten({positions}), array_repeat({FAR_AWAY}D, ({k} - size({positions})) * {len(axes)}))"


def _run_lloyd_iteration(
    points: DataFrame, model: DataFrame, keys: list[str], axes: list[str], k: int
) -> tuple[DataFrame, dict]:
    """Reassign points to the nearest mean. Return the next model and the ``weight``, ``moved`` and ``empty`` totals."""
    assigned = _assign_clusters(
        points.join(model.select(*keys, "centres", "means"), keys), axes, k
    )
    assigned = assigned.withColumn("by_means", _nearest("means", axes, k))
    farthest = [f"max_by({axis}, squared)" for axis in axes]
    # Use the exact point as a singleton cluster's mean, or rounding could make a very close neighbour seem nearer.
    mean = [
        f"if(count(*) = 1, {coord}, sum({axis} * weight) / sum(weight))"
        for axis, coord in zip(axes, farthest)
    ]
    clusters = assigned.groupBy(*keys, "by_means").agg(
        F.sum("weight").alias("weight"),
        F.expr("sum(if(by_centres = by_means, 0D, weight))").alias("moved"),
        F.array(*map(F.expr, mean)).alias("mean"),
        F.max("squared").alias("squared"),
        F.array(*map(F.expr, farthest)).alias("outlier"),
    )
    groups = clusters.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        F.sum("moved").alias("moved"),
        F.map_from_entries(F.collect_list(F.struct("by_means", "mean"))).alias("found"),
        F.max_by("outlier", "squared").alias("outlier"),
    )
    # Reseed an empty cluster at the point in its group that is farthest from its assigned mean.
    next_model = groups.join(model.select(*keys, "clusters", "means"), keys).selectExpr(
        *keys,
        "means AS centres",
        "clusters",
        _pack_positions(
            "transform(sequence(0, clusters - 1), n -> coalesce(found[n], outlier))",
            axes,
            k,
        )
        + " AS means",
        "clusters - size(found) AS empty",
        "weight",
        "moved",
    )
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in ("empty", "weight", "moved")
    }
    with session_settings(points.sparkSession, SHORT_METHODS):
        return prepare_lookup_with_metrics(next_model, **totals)


def _build_coreset(points: DataFrame, keys: list[str], axes: list[str]) -> DataFrame:
    """Repeatedly reduce each chunk to weighted centroids until every group's coreset comes from a single chunk."""
    while True:
        chunk_counts = points.groupBy(*keys).agg(
            F.ceil(F.count("*") / CHUNK_POINTS).alias("chunks")
        )
        chunk_counts, metrics = prepare_lookup_with_metrics(
            chunk_counts, most=F.coalesce(F.max("chunks"), F.lit(1))
        )
        chunked = points.join(chunk_counts, keys).withColumn(
            "chunk", F.pmod(F.xxhash64(*axes), "chunks")
        )
        points = _reduce_to_centroids(
            chunked, [*keys, "chunk"], axes, SUMMARY_POINTS, refine=False
        ).drop("chunk")
        if metrics["most"] == 1:
            return points
        points = checkpoint(points)


def _reduce_to_centroids(
    points: DataFrame, keys: list[str], axes: list[str], count: int, refine: bool
) -> DataFrame:
    """Reduce each group to at most ``count`` weighted centroids. Group sizes must be bounded."""

    def reduce_group(group: pa.Table) -> pa.Table:
        if len(group) <= count:
            return group
        group = group.sort_by([(axis, "ascending") for axis in axes])
        positions = np.column_stack([group[axis].to_numpy() for axis in axes])
        weights = group["weight"].to_numpy()
        labels = split_by_variance(positions, weights, count)
        means, totals = _weighted_means(
            positions,
            weights,
            run_local_kmeans(positions, weights, labels) if refine else labels,
        )
        key_columns = {key: pa.repeat(group[key][0], len(totals)) for key in keys}
        return pa.table({**key_columns, **dict(zip(axes, means.T)), "weight": totals})

    # Each group is far more expensive to process than its size suggests, so the partitions must not be coalesced.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.select(*keys, *axes, "weight").repartition(num_partitions, *keys)
    return points.groupBy(*keys).applyInArrow(reduce_group, points.schema)


def split_by_variance(
    positions: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Label up to ``count`` cells by repeatedly bisecting the one with the most squared error on its principal axis."""

    def make_cell(
        label: int, members: np.ndarray
    ) -> tuple[float, int, np.ndarray, np.ndarray]:
        points = positions[members]
        point_weights = weights[members]
        offsets = points - points[0]
        offsets -= point_weights @ offsets / point_weights.sum()
        eigenvalues, eigenvectors = np.linalg.eigh(
            (offsets.T * point_weights) @ offsets
        )
        return -eigenvalues.sum(), label, members, offsets @ eigenvectors[:, -1] > 0

    labels = np.zeros(len(positions), dtype=np.intp)
    cells = [make_cell(0, np.arange(len(positions)))]
    while len(cells) < count and cells[0][0] < 0:
        _, label, members, upper_mask = heapq.heappop(cells)
        heapq.heappush(cells, make_cell(label, members[~upper_mask]))
        labels[members[upper_mask]] = len(cells)
        heapq.heappush(cells, make_cell(len(cells), members[upper_mask]))
    return labels


def run_local_kmeans(
    positions: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm within one task, reseeding each empty cluster with the point farthest from its mean."""
    centred = positions - positions.mean(axis=0)
    for _ in range(MAX_PASSES):
        means, _ = _weighted_means(centred, weights, labels)
        nearest = (np.square(means).sum(axis=1) - 2 * centred @ means.T).argmin(axis=1)
        empty_clusters = np.flatnonzero(np.bincount(nearest, minlength=len(means)) == 0)
        for label in empty_clusters:
            can_reassign = np.bincount(nearest)[nearest] > 1
            nearest[
                np.where(
                    can_reassign, np.square(centred - means[nearest]).sum(axis=1), -1
                ).argmax()
            ] = label
        reassigned_weight = weights[nearest != labels].sum()
        labels = nearest
        if (
            not empty_clusters.size
            and reassigned_weight <= SETTLED_SHARE / 4 * weights.sum()
        ):
            break
    return labels


def _weighted_means(
    positions: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.bincount(labels, weights)
    normalised_weights = weights / totals[labels]
    return (
        np.column_stack(
            [np.bincount(labels, normalised_weights * axis) for axis in positions.T]
        ),
        totals,
    )
