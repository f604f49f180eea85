"""Grid bucketing that turns a proximity join into an equi-join.

Space is divided into grid cells along any number of axes. Rows on one side of the join are keyed by their own
cell, and rows on the other side probe every cell within their tolerance, so each nearby pair is matched exactly
once. Cells several times wider than the tolerance keep the number of probes low.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.operators.joins import find_hot_keys

# Tolerance that prevents floating-point error from excluding a neighbour that lies exactly at the radius.
SLACK_KM = 1e-6

# The neighbour prefilter compares each row with at most this many preceding and following rows.
NEIGHBOURS = 64


class Axis(NamedTuple):
    """A grid dimension: a numeric column, its cell width, and the match tolerance below and above the value."""

    value: Column
    width: float
    below: float
    above: float

    def only_where(self, condition: Column) -> Axis:
        """Restrict this axis to rows that meet ``condition``. All other rows share one cell and probe only that cell."""
        midpoint = (self.width + self.below - self.above) / 2
        return self._replace(value=F.when(condition, self.value).otherwise(midpoint))


def axes_around(point: Point, radius_km: float, width_km: float) -> list[Axis]:
    """Return the earth-centred axes of ``point``. A chord is never longer than its arc, so no match is missed."""
    tolerance = radius_km + SLACK_KM
    return [Axis(value, width_km, tolerance, tolerance) for value in point.on_sphere()]


def cell_columns(axes: Sequence[Axis]) -> list[str]:
    """Return the names of the columns added by :func:`in_own_cell` and :func:`in_reachable_cells`."""
    return [f"cell_{index}" for index in range(len(axes))]


def in_own_cell(rows: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Add the coordinates of the grid cell that contains each row."""
    return rows.withColumns(
        {
            name: F.floor(axis.value / axis.width)
            for name, axis in zip(cell_columns(axes), axes)
        }
    )


def in_reachable_cells(rows: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Explode each row into one row per grid cell that could contain a match."""
    names = cell_columns(axes)
    cell_ranges = (
        F.sequence(
            F.floor((axis.value - axis.below) / axis.width),
            F.floor((axis.value + axis.above) / axis.width),
        )
        for axis in axes
    )
    rows = rows.withColumns(dict(zip(names, cell_ranges)))
    for name in names:
        rows = rows.withColumn(name, F.explode_outer(name))
    return rows


def filter_neighbour_candidates(
    rows: DataFrame, axes: Sequence[Axis], kind: str
) -> DataFrame:
    """Return the distinct rows that may have a neighbour of a different ``kind``, with their count as ``copies``.

    Rows with such a neighbour are never dropped, and their ``copies`` is exact. False positives remain in dense
    areas and at batch boundaries. This prefilter costs one shuffle and keeps all other rows out of a later join.
    """
    tolerances = np.array([max(axis.below, axis.above) for axis in axes])
    # Two rows within tolerance of each other are both within half the tolerance of the cell at their midpoint.
    half_axes = [
        axis._replace(below=half, above=half)
        for axis, half in zip(axes, (tolerances / 2).tolist())
    ]
    names = [*rows.columns, "_cell"]
    axis_columns = {f"_axis_{index}": axis.value for index, axis in enumerate(axes)}

    def assign_cells(df: DataFrame) -> DataFrame:
        return (
            in_reachable_cells(df, half_axes)
            .withColumn("_cell", F.xxhash64(*cell_columns(axes)))
            .select(*names)
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            kinds = (
                batch[kind].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            positions = np.stack([batch[name].to_numpy() for name in axis_names])
            yield batch.select(names).filter(
                _may_have_neighbour(
                    batch["_cell"].to_numpy(), kinds, positions, tolerances
                )
            )

    bucketed = assign_cells(rows)
    axis_names = list(axis_columns)
    is_hot = F.col("_cell").isin(
        find_hot_keys(rows, lambda df: assign_cells(df).select("_cell"))
    )
    ordered = (
        bucketed.filter(~is_hot)
        .repartition("_cell")
        .sortWithinPartitions("_cell", axes[0].value)
    )
    candidates = (
        ordered.withColumns(axis_columns)
        .mapInArrow(filter_batches, bucketed.schema)
        .union(bucketed.filter(is_hot))
    )
    return (
        candidates.groupBy(*names)
        .count()
        .groupBy(*rows.columns)
        .agg(F.max("count").alias("copies"))
    )


def _may_have_neighbour(
    cells: np.ndarray, kinds: np.ndarray, positions: np.ndarray, tolerances: np.ndarray
) -> np.ndarray:
    """Return a mask of rows that may have a neighbour. The batch must be sorted by cell, then by the first axis."""

    def is_in_window(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
        return (cells[a] == cells[b]) & (
            np.abs(positions[0, a] - positions[0, b]) <= tolerances[0]
        )

    rows = np.arange(len(cells))
    is_candidate = is_in_window(rows, 0) | is_in_window(rows, -1)
    for offset in range(1, NEIGHBOURS + 2):
        rows = rows[rows + offset < len(cells)]
        matches = rows = rows[is_in_window(rows, rows + offset)]
        if not rows.size:
            break
        if offset <= NEIGHBOURS:
            matches = matches[kinds[matches] != kinds[matches + offset]]
            for coords, tolerance in zip(positions[1:], tolerances[1:]):
                matches = matches[
                    np.abs(coords[matches] - coords[matches + offset]) <= tolerance
                ]
        is_candidate[matches] = is_candidate[matches + offset] = True
    return is_candidate
