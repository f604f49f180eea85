"""Compute exact point counts for many bounding boxes at once."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point, is_finite
from tripkit.operators.joins import prepare_lookup_with_metrics
from tripkit.schemas import BOX

# Cell size in degrees at grid level 0. Each subsequent level multiplies it by four.
FINEST_CELL = 1 / 1024

# Coordinates beyond this are clamped to the outermost cells; the exact bounds check still distinguishes them.
GRID_EDGE = 512.0

# Maximum number of boxes for which all box edges are sent to every task.
MAX_SHARED_BOXES = 100_000


def is_valid_box() -> Column:
    """Check that all four bounds are finite and neither minimum exceeds its maximum."""
    lat_min, lat_max, lon_min, lon_max = map(F.col, BOX.names)
    all_finite = (
        is_finite(lat_min)
        & is_finite(lat_max)
        & is_finite(lon_min)
        & is_finite(lon_max)
    )
    return all_finite & (lat_min <= lat_max) & (lon_min <= lon_max)


class BoxIndex:
    """A spatial index of a DataFrame's distinct valid boxes, keyed by the grid cells they intersect.

    Each box is assigned to the grid level where it spans at most five cells per axis. A point then needs one
    equi-join lookup per level in use, regardless of box size.
    """

    def __init__(self, boxes: DataFrame):
        boxes = boxes.filter(is_valid_box()).select(*BOX.names).distinct()
        lat_min, lat_max, lon_min, lon_max = (
            _clamp_to_grid(F.col(name)) for name in BOX.names
        )
        extent = F.greatest(
            lat_max - lat_min, lon_max - lon_min, F.lit(4 * FINEST_CELL)
        )
        level = F.ceil(F.log(4.0, extent / FINEST_CELL)) - 1
        cells = (
            boxes.withColumn("cell_size", F.pow(4.0, level) * FINEST_CELL)
            .withColumn(
                "lat_cell", F.explode(F.sequence(_cell("lat_min"), _cell("lat_max")))
            )
            .withColumn(
                "lon_cell", F.explode(F.sequence(_cell("lon_min"), _cell("lon_max")))
            )
        )
        is_corner = (F.col("lat_cell") == _cell("lat_min")) & (
            F.col("lon_cell") == _cell("lon_min")
        )
        self._cells, metrics = prepare_lookup_with_metrics(
            cells, boxes=F.count_if(is_corner), sizes=F.collect_set("cell_size")
        )
        self._cell_sizes = sorted(metrics["sizes"]) or [FINEST_CELL]
        self._slots = None
        if 0 < metrics["boxes"] <= MAX_SHARED_BOXES:
            edges = (
                self._cells.filter(is_corner).select(*BOX.names).toArrow().to_pydict()
            )
            self._slots = Bucketizer(
                splitsArray=[
                    _slot_boundaries(edges[f"{axis}_min"], edges[f"{axis}_max"])
                    for axis in ("lat", "lon")
                ],
                inputCols=["latitude", "longitude"],
                outputCols=["lat_slot", "lon_slot"],
            )

    def count(self, points: DataFrame, by: str) -> DataFrame:
        """Sum the ``weight`` of ``points`` as ``total``, grouped by box and ``by``. Box bounds are inclusive."""
        probes = self._condensed(points, by).withColumn(
            "cell_size", F.explode(F.lit(self._cell_sizes))
        )
        probes = probes.withColumns(
            {"lat_cell": _cell("latitude"), "lon_cell": _cell("longitude")}
        )
        return (
            probes.join(self._cells, ["cell_size", "lat_cell", "lon_cell"])
            .filter(
                "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
            )
            .groupBy(*BOX.names, by)
            .agg(F.sum("weight").alias("total"))
        )

    def _condensed(self, points: DataFrame, by: str) -> DataFrame:
        """Pre-aggregate points that no box edge separates into one representative, as they fall in the same boxes.

        This runs before the shuffle and the join, so the join cost no longer grows with the number of points.
        """
        # Adding 0.0 normalizes -0.0, which could otherwise land in a different bucket from 0.0.
        normalized = Point(*(degrees + 0.0 for degrees in Point.of()))
        points = points.filter(Point.of().is_finite()).select(
            *normalized.named(), by, "weight"
        )
        total_weight = F.sum("weight").alias("weight")
        if self._slots is None:
            return points.groupBy("latitude", "longitude", by).agg(total_weight)
        grouped = self._slots.transform(points).groupBy("lat_slot", "lon_slot", by)
        return grouped.agg(
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
            total_weight,
        )


def _clamp_to_grid(degrees: Column) -> Column:
    return F.least(F.greatest(degrees, F.lit(-GRID_EDGE)), F.lit(GRID_EDGE))


def _cell(name: str) -> Column:
    return F.floor(_clamp_to_grid(F.col(name)) / F.col("cell_size"))


def _slot_boundaries(minimums: list[float], maximums: list[float]) -> list[float]:
    """Return splits for half-open buckets, placed at each box minimum and just above each box maximum."""
    splits = {
        *minimums,
        *(math.nextafter(value, math.inf) for value in maximums),
        -math.inf,
        math.inf,
    }
    return sorted(value + 0.0 for value in splits)
