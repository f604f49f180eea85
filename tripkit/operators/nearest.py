"""Exact nearest-neighbour search over places.

Points and places are converted to earth-centred coordinates, so the poles and the antimeridian need no special
handling. Spark co-locates each point with a candidate set guaranteed to contain its nearest place, and a task
then selects that place with :func:`find_nearest_positions`.

* :class:`BroadcastSearch` is used when the places' measured size fits in a broadcast. Points are never shuffled.
* :class:`PartitionedSearch` scales to any number of places by joining their spatial partitions with the points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point, Position
from tripkit.operators.batches import group_batches
from tripkit.operators.joins import (
    prepare_lookup,
    fits_broadcast,
    join_lookup,
    prepare_lookup_with_metrics,
    estimate_row_bytes,
)
from tripkit.schemas import DOUBLE, LONG, schema
from tripkit.workspace import checkpoint, checkpoint_with_metrics

Embedding = Callable[[Point], Position]

AXES = ("x", "y", "z")

# Tolerance that prevents floating-point error from pruning a place that lies exactly on a bound.
SLACK_KM = 1e-6

# Approximate rows per search batch. Larger batches amortise the cost of pruning candidates.
ROWS_PER_SEARCH = 100_000

# Approximate cap on points labelled per batch, since searching and labelling takes a few hundred bytes per point.
POINTS_PER_ANSWER = 40_000

# Use brute-force search when it needs at most this many distance computations.
DIRECT_COMPARISONS = 25_000

# Partitioned search: approximate places per spatial partition, and the number of landmarks used to route points.
PLACES_PER_PART = 50_000
LANDMARKS = 50_000


def build_place_search(
    places: DataFrame, labels: Sequence[str], embed: Embedding = Point.on_ellipsoid
) -> BroadcastSearch | PartitionedSearch:
    """Build a search over ``places``, which must have ``latitude``, ``longitude`` and the ``labels`` columns.

    Ties are broken by the smallest labels. Places without finite coordinates are ignored.
    """
    position = (value.alias(axis) for axis, value in zip(AXES, embed(Point.of())))
    embedded = places.filter(Point.of().is_finite()).select(
        F.struct(*labels).alias("place"), *position
    )
    size = embedded.agg(F.sum(estimate_row_bytes(embedded.schema))).first()[0] or 0
    search_cls = (
        BroadcastSearch
        if fits_broadcast(places.sparkSession, size)
        else PartitionedSearch
    )
    return search_cls(embedded, embed)


class BroadcastSearch:
    """Map-side search over places that are broadcast to every executor."""

    def __init__(self, places: DataFrame, embed: Embedding):
        self._candidates = places.sparkSession.sparkContext.broadcast(
            _sort_and_deduplicate_places(places.toArrow())
        )
        self._answer = schema(places.schema["place"].dataType, distance_km=DOUBLE)
        self._embed = embed

    def attach(self, rows: DataFrame, points: Mapping[str, Point]) -> DataFrame:
        """Add one struct column per entry of ``points``, with the nearest place's labels and ``distance_km``."""
        candidates, names = self._candidates, list(points)
        batch_size = min(ROWS_PER_SEARCH, POINTS_PER_ANSWER // len(names))

        @F.arrow_udf(schema(**dict.fromkeys(names, self._answer)))
        def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            positions, labels = candidates.value
            for batch in map(
                pa.concat_arrays, group_batches(batches, max(batch_size, len(labels)))
            ):
                columns = [
                    column.to_numpy(zero_copy_only=False) for column in batch.flatten()
                ]
                queries = np.stack(
                    [np.concatenate(columns[axis::3]) for axis in range(3)]
                )
                matches = _find_nearest_places(queries, positions, labels)
                fields = [
                    matches.slice(index * len(batch), len(batch))
                    for index in range(len(names))
                ]
                yield pa.StructArray.from_arrays(fields, names)

        query_coords = F.struct(
            *(value for point in points.values() for value in self._embed(point))
        )
        return (
            rows.withColumn("_nearest", find_nearest(query_coords))
            .select("*", "_nearest.*")
            .drop("_nearest")
        )


class PartitionedSearch:
    """Join-based search that requires neither the points nor the places to fit in memory.

    A fixed number of places are sampled by hash as landmarks. A subset of these act as centres of spatial
    partitions, which are therefore smaller where places are dense. The distance to a point's nearest landmark
    bounds its search radius, so the point is routed only to partitions whose bounding box is within that radius.
    """

    def __init__(self, places: DataFrame, embed: Embedding):
        unique_places = places.groupBy(*AXES).agg(F.min("place").alias("place"))
        unique_places, metrics = checkpoint_with_metrics(
            unique_places, count=F.count("*")
        )
        hashed = unique_places.select(
            *AXES,
            F.pmod(F.xxhash64(*AXES), F.lit(max(metrics["count"], 1))).alias("lot"),
        )
        landmarks = _positions(
            hashed.filter(F.col("lot") < LANDMARKS)
            .orderBy("lot")
            .limit(LANDMARKS)
            .toArrow()
        )
        centres = landmarks[:, : math.ceil(metrics["count"] / PLACES_PER_PART)]

        @F.arrow_udf(LONG)
        def assign_partition(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
            return pa.array(find_nearest_positions(np.stack([x, y, z]), centres)[0])

        self._parts = checkpoint(
            unique_places.withColumn("part", assign_partition(*AXES))
        )
        bounds = [
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(axis) for axis in AXES),
        ]
        boxes = self._parts.groupBy("part").agg(*bounds).toArrow()
        # Safe to broadcast: the landmarks and the bounding boxes (one per centre) are each capped at LANDMARKS.
        self._guide = places.sparkSession.sparkContext.broadcast((landmarks, boxes))
        self._answer = schema(places.schema["place"].dataType, distance_km=DOUBLE)
        self._embed = embed

    def attach(self, rows: DataFrame, points: Mapping[str, Point]) -> DataFrame:
        """Add one struct column per entry of ``points``, with the nearest place's labels and ``distance_km``."""
        # Checkpoint because the rows are read twice: to extract distinct points, and to join the matches back.
        rows = checkpoint(rows)
        queries = rows.select(
            F.inline(
                F.array(*(F.struct(*point.named("_at")) for point in points.values()))
            )
        )
        routed = self._visits(queries.filter(Point.of("_at").is_finite()).distinct())
        matches, metrics = prepare_lookup_with_metrics(
            self._best_answers(routed, queries.columns)
        )
        for name, point in points.items():
            rows = join_lookup(
                rows.select("*", *point.named("_at")),
                matches,
                queries.columns,
                "left",
                metrics["bytes"],
            )
            rows = rows.withColumnRenamed("_answer", name).drop(*queries.columns)
        return rows

    def _visits(self, points: DataFrame) -> DataFrame:
        """Return each point with its position, once per partition (``part``) that could contain its nearest place."""
        routing_index = self._guide

        def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            landmarks, boxes = routing_index.value
            for batch in map(
                pa.Table.from_batches, group_batches(batches, ROWS_PER_SEARCH)
            ):
                queries = _positions(batch)
                radius_km = find_nearest_positions(queries, landmarks)[1] + SLACK_KM
                for partition_id, low, high in zip(
                    boxes["part"], _positions(boxes, "low_").T, _positions(boxes).T
                ):
                    offsets = queries - queries.clip(low[:, None], high[:, None])
                    in_range = batch.filter(
                        np.square(offsets).sum(axis=0) <= np.square(radius_km)
                    )
                    yield from in_range.append_column(
                        "part", pa.repeat(partition_id, len(in_range))
                    ).to_batches()

        embedded = points.withColumns(dict(zip(AXES, self._embed(Point.of("_at")))))
        return checkpoint(
            embedded.mapInArrow(route_points, schema(embedded.schema, part=LONG))
        )

    def _best_answers(self, routed: DataFrame, key: list[str]) -> DataFrame:
        """Search each partition for the points routed to it, and return each point's nearest match as ``_answer``."""

        def search_partition(queries: pa.Table, places: pa.Table) -> pa.Table:
            matches = _find_nearest_places(
                _positions(queries), *_sort_and_deduplicate_places(places)
            )
            return queries.select(key).append_column("_answer", matches)

        # Replicate hot partitions so that each task gets about ROWS_PER_SEARCH query points.
        replica_counts = prepare_lookup(
            routed.groupBy("part").agg(
                F.ceil(F.count("*") / ROWS_PER_SEARCH).alias("copies")
            )
        )
        queries = routed.join(replica_counts, "part").withColumn(
            "copy", F.pmod(F.xxhash64(*key), "copies")
        )
        places = self._parts.join(replica_counts.toDF("part", "needed"), "part")
        places = places.withColumn("copy", F.expr("explode(sequence(0, needed - 1))"))
        cogrouped = queries.groupBy("part", "copy").cogroup(
            places.groupBy("part", "copy")
        )
        matches = cogrouped.applyInArrow(
            search_partition, schema(routed.select(*key).schema, _answer=self._answer)
        )
        return matches.groupBy(*key).agg(
            F.expr("min(struct(_answer.distance_km, _answer))._answer AS _answer")
        )


def _positions(rows: pa.Table, prefix: str = "") -> np.ndarray:
    return np.stack([rows[prefix + axis].to_numpy() for axis in AXES])


def _sort_and_deduplicate_places(places: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return positions and labels in label order, keeping only the smallest labels for each position."""
    places = places.flatten()
    labels = [name for name in places.column_names if name.startswith("place.")]
    places = places.sort_by([(name, "ascending") for name in labels])
    first_rows = (
        places.append_column("row", pa.array(np.arange(len(places))))
        .group_by(AXES)
        .aggregate([("row", "min")])
    )
    places = places.take(np.sort(first_rows["row_min"].to_numpy()))
    return _positions(places), places.select(labels).rename_columns(
        [name.removeprefix("place.") for name in labels]
    )


def _find_nearest_places(
    points: np.ndarray, places: np.ndarray, labels: pa.Table
) -> pa.StructArray:
    """Return each point's nearest place. Duplicate points, such as stops and cell centres, are searched once."""
    packed = pa.Array.from_buffers(
        pa.binary(24), points.shape[1], [None, pa.py_buffer(points.T.tobytes())]
    )
    encoded = packed.dictionary_encode()
    unique_points = np.empty((len(AXES), len(encoded.dictionary)))
    codes = encoded.indices.to_numpy()
    unique_points[:, codes] = points
    nearest, distances = (
        values[codes] for values in find_nearest_positions(unique_points, places)
    )
    fields = [
        column.combine_chunks()
        for column in labels.take(pa.array(nearest, mask=nearest < 0)).columns
    ]
    return pa.StructArray.from_arrays(
        [*fields, pa.array(distances, mask=nearest < 0)],
        [*labels.column_names, "distance_km"],
    )


def find_nearest_positions(
    points: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to the nearest column of ``places`` for each column of ``points``.

    Ties are broken by lowest index, and the index is -1 if there is no match.

    For a group of points within ``r`` of a centre whose nearest place is ``d`` away, any place farther than
    ``d + 2r`` from that centre can be pruned. Repeatedly bisecting the groups therefore shrinks the candidate set.
    """
    nearest = np.full(points.shape[1], -1)
    distances = np.zeros(points.shape[1])
    rows = np.flatnonzero(np.isfinite(points).all(axis=0))
    if not rows.size or not places.size:
        return nearest, distances
    stack = [(rows, points.take(rows, axis=1), np.arange(places.shape[1]), places)]
    while stack:
        rows, group, place_indices, candidates = stack.pop()
        low, high = group.min(axis=1), group.max(axis=1)
        centre, extent = (low + high) / 2, high - low
        centre_distances = np.sqrt(np.square(candidates - centre[:, None]).sum(axis=0))
        in_range = np.flatnonzero(
            centre_distances
            <= centre_distances.min() + np.sqrt(extent @ extent) + SLACK_KM
        )
        place_indices = place_indices[in_range]
        candidates = candidates.take(in_range, axis=1)
        axis = extent.argmax()
        if extent[axis] == 0:
            group = group[:, :1]
        if (
            min(group.shape[1], in_range.size) == 1
            or rows.size * in_range.size <= DIRECT_COMPARISONS
        ):
            squared = np.square(group[:, None, :] - candidates[:, :, None]).sum(axis=0)
            nearest[rows], distances[rows] = place_indices[
                squared.argmin(axis=0)
            ], np.sqrt(squared.min(axis=0))
            continue
        lower_mask = (group[axis] < centre[axis]) | (group[axis] == low[axis])
        for half in (np.flatnonzero(lower_mask), np.flatnonzero(~lower_mask)):
            stack.append(
                (rows[half], group.take(half, axis=1), place_indices, candidates)
            )
    return nearest, distances
