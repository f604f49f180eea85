"""Average trips per day by week, for a single request or a request log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.functions.times import daily_average, week_start_timestamp
from tripkit.operators.boxes import BoxIndex
from tripkit.operators.joins import join_lookup
from tripkit.plans.marts import weekly_counts
from tripkit.schemas import BOX

# The filter column for each mode that selects trips by name.
MODE_TO_COLUMN = {
    "region": "region",
    "city": "origin_city",
    "country": "origin_country",
}

# Aggregating by cell snaps each origin to its cell centre, shifting each coordinate by at most 0.005 degrees.
SUMMARY_CELLS_PER_DEGREE = 100


def weekly_average(
    trips: DataFrame,
    mode: str,
    *,
    region: str | None = None,
    city: str | None = None,
    country: str | None = None,
    lat_min: float | None = None,
    lat_max: float | None = None,
    lon_min: float | None = None,
    lon_max: float | None = None,
) -> DataFrame:
    """Return ``avg_trips_per_day``, sorted by ``week``, for a region or an origin city, country or bounding box.

    Names must match exactly. Bounding boxes are inclusive and do not wrap around the antimeridian. Raises
    ``ValueError`` before reading any data if a parameter required by ``mode`` is missing.
    """
    if mode == "bbox":
        group_cols = []
        predicate = _origin_in_bounds(lat_min, lat_max, lon_min, lon_max)
    elif mode in MODE_TO_COLUMN:
        name = {"region": region, "city": city, "country": country}[mode]
        if not name:
            raise ValueError(f"mode {mode!r} needs a {mode}")
        group_cols = [MODE_TO_COLUMN[mode]]
        predicate = F.col(MODE_TO_COLUMN[mode]) == F.lit(name)
    else:
        raise ValueError(
            f"unknown mode {mode!r}: use bbox or one of {', '.join(MODE_TO_COLUMN)}"
        )
    return (
        weekly_counts(trips.filter(predicate), group_cols)
        .drop("trip_count")
        .orderBy(F.asc_nulls_last("week"))
    )


def _origin_in_bounds(*bounds: float | None) -> Column:
    if any(bound is None for bound in bounds):
        raise ValueError(f"mode 'bbox' needs all of {', '.join(BOX.names)}")
    # Spark sorts NaN above all numbers, so a NaN upper bound would behave as unbounded.
    if any(math.isnan(bound) for bound in bounds):
        return F.lit(False)
    lat_min, lat_max, lon_min, lon_max = map(float, bounds)
    origin = Point.of("origin")
    return origin.latitude.between(lat_min, lat_max) & origin.longitude.between(
        lon_min, lon_max
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate logged requests, returning ``is_valid`` and ``error``. The log supports only region and bbox modes."""
    mode = F.col("mode")
    has_null_bound = F.expr(" OR ".join(f"{name} IS NULL" for name in BOX.names))
    error = (
        F.when(
            mode == "region",
            F.when(F.expr("region IS NULL OR region = ''"), "region_required"),
        )
        .when(mode == "bbox", F.when(has_null_bound, "bbox_required"))
        .otherwise("invalid_mode")
    )
    return requests.select(
        "request_id", error.isNull().alias("is_valid"), error.alias("error")
    )


def build_request_box_index(requests: DataFrame) -> BoxIndex:
    """Index the distinct bounding boxes of the bbox requests, excluding any that cannot contain a point."""
    return BoxIndex(requests.filter("mode = 'bbox'"))


def weekly_box_counts(origins: DataFrame, box_index: BoxIndex) -> DataFrame:
    """Compute ``trip_count`` and ``avg_trips_per_day`` per bounding box and week.

    ``origins`` is the output of :func:`select_weighted_origins` or :func:`aggregate_origins_by_cell`.
    """
    counts = box_index.count(origins, by="week").withColumnRenamed(
        "total", "trip_count"
    )
    return counts.select("*", daily_average("trip_count"))


def select_weighted_origins(trips: DataFrame) -> DataFrame:
    """Select each trip's origin coordinates and ``week``, with a ``weight`` of 1."""
    return trips.select(
        *Point.of("origin").named(), week_start_timestamp(), F.lit(1).alias("weight")
    )


def aggregate_origins_by_cell(trips: DataFrame) -> DataFrame:
    """Aggregate usable origins into one weighted point per grid cell and week. Size scales with area, not volume."""
    origin = Point.of("origin")
    cells = trips.filter(origin.is_usable()).groupBy(
        *origin.cell_centre(SUMMARY_CELLS_PER_DEGREE).named(), week_start_timestamp()
    )
    return cells.agg(F.count("*").alias("weight"))


def compute_request_averages(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return weekly averages for every region and bbox request, computing each distinct region or box once."""
    by_region = join_lookup(
        requests.filter("mode = 'region' AND region != ''"),
        weekly_counts(trips),
        ["region"],
    )
    box_counts = weekly_box_counts(
        select_weighted_origins(trips), build_request_box_index(requests)
    )
    by_box = join_lookup(requests.filter("mode = 'bbox'"), box_counts, BOX.names)
    columns = ["request_id", "week", "avg_trips_per_day"]
    return by_region.select(*columns).unionByName(by_box.select(*columns))
