"""Spatial analysis of trip endpoints: catchment areas, hotspots and location outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.operators import proximity
from tripkit.operators.components import connected_components
from tripkit.operators.joins import join_lookup
from tripkit.plans.cleaning import explode_endpoints
from tripkit.workspace import checkpoint_with_metrics

CENTRE_CELLS_PER_DEGREE = 10
HOTSPOT_CELLS_PER_DEGREE = 100

# A cell is dense if its trip count is at least this multiple of the mean over non-empty cells.
DENSITY_FACTOR = 2

# Cell IDs are row-major. The stride is padded so that neighbour offsets never wrap around a row's edge.
GRID_ROW_STRIDE = 1000 * HOTSPOT_CELLS_PER_DEGREE

# ID offsets of a cell's eastern and three northern neighbours. The other four are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    GRID_ROW_STRIDE - 1,
    GRID_ROW_STRIDE,
    GRID_ROW_STRIDE + 1,
]


def count_catchment_trips(
    trips: DataFrame, gazetteer: DataFrame, radius_km: float = 2.0
) -> DataFrame:
    """Count the ``departures`` and ``arrivals`` within ``radius_km`` of each place."""
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    endpoint, location = Point.of(), Point.of("spot")
    # Deduplicate places by coordinates, then replicate them (rather than the trips) to neighbouring cells.
    locations = (
        gazetteer.filter(Point.of().is_usable())
        .select(*Point.of().named("spot"))
        .distinct()
    )
    locations = proximity.in_reachable_cells(
        locations, proximity.axes_around(location, radius_km, 2 * radius_km)
    )
    axes = proximity.axes_around(endpoint, radius_km, 2 * radius_km)
    endpoints = trips.select(explode_endpoints("latitude", "longitude")).filter(
        endpoint.is_usable()
    )
    counts = (
        join_lookup(
            proximity.in_own_cell(endpoints, axes),
            locations,
            proximity.cell_columns(axes),
        )
        .filter(endpoint.km_to(location) <= radius_km)
        .groupBy(*location.named())
        .agg(
            F.expr("count_if(side = 'origin') AS departures"),
            F.expr("count_if(side = 'destination') AS arrivals"),
        )
    )
    return gazetteer.join(counts, ["latitude", "longitude"], "left").selectExpr(
        "place_id",
        "city",
        "country",
        "coalesce(departures, 0) AS departures",
        "coalesce(arrivals, 0) AS arrivals",
    )


def find_misplaced_trips(trips: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Return trips that start more than ``max_km`` from the centre of their region's busiest cell.

    ``looks_swapped`` is true if swapping latitude and longitude would put the origin within ``max_km``.
    """
    origin = Point.of("origin")
    centre = Point.of("centre")
    valid_trips = trips.filter(F.col("region").isNotNull() & origin.is_usable())
    cell_counts = valid_trips.groupBy(
        "region", *origin.cell_centre(CENTRE_CELLS_PER_DEGREE).named("centre")
    ).count()
    busiest_cells = cell_counts.groupBy("region").agg(
        F.expr("min(struct(-count, centre_latitude, centre_longitude)) AS cell")
    )
    centres = busiest_cells.select(
        "region", "cell.centre_latitude", "cell.centre_longitude"
    )
    looks_swapped = origin.swapped().is_usable() & (
        origin.swapped().km_to(centre) <= max_km
    )
    distances = join_lookup(valid_trips, centres, ["region"]).select(
        "trip_id",
        "region",
        origin.km_to(centre).alias("distance_km"),
        looks_swapped.alias("looks_swapped"),
    )
    return distances.filter(F.col("distance_km") > max_km)


def find_hotspots(trips: DataFrame) -> DataFrame:
    """Cluster adjacent dense origin cells into hotspots with bounding boxes, each keyed by its lowest-ID cell."""
    origin = Point.of("origin")
    cells = (
        trips.filter(origin.is_usable())
        .groupBy(*origin.cell(HOTSPOT_CELLS_PER_DEGREE))
        .agg(
            F.count("*").alias("trips"),
            F.min(origin.latitude).alias("lat_min"),
            F.max(origin.latitude).alias("lat_max"),
            F.min(origin.longitude).alias("lon_min"),
            F.max(origin.longitude).alias("lon_max"),
        )
    )
    cells, metrics = checkpoint_with_metrics(
        cells, cells=F.count("*"), trips=F.sum("trips")
    )
    threshold = (
        -(-DENSITY_FACTOR * metrics["trips"] // metrics["cells"])
        if metrics["cells"]
        else 0
    )
    dense_cells = cells.filter(F.col("trips") >= threshold).selectExpr(
        "*", f"lat_cell * {GRID_ROW_STRIDE}L + lon_cell AS node"
    )

    neighbours = dense_cells.select(
        F.col("node").alias("a"),
        F.explode(F.lit(FORWARD_NEIGHBOUR_OFFSETS)).alias("step"),
    )
    edges = neighbours.selectExpr("a", "a + step AS b").join(
        dense_cells.selectExpr("node AS b"), "b", "left_semi"
    )
    hotspots = (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("area"))
        .agg(
            F.min("lat_cell").alias("lat_cell"),
            F.min_by("lon_cell", "node").alias("lon_cell"),
            F.count("*").alias("cell_count"),
            F.sum("trips").alias("trip_count"),
            F.min("lat_min").alias("lat_min"),
            F.max("lat_max").alias("lat_max"),
            F.min("lon_min").alias("lon_min"),
            F.max("lon_max").alias("lon_max"),
        )
    )
    return hotspots.drop("area")
