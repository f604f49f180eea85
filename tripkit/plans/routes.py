"""Route analysis: city-to-city routes, trip clustering and distance statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point, has_valid_endpoints, trip_distance_km
from tripkit.functions.times import time_of_day
from tripkit.operators.joins import join_null_safe
from tripkit.operators.kmeans import cluster_groups
from tripkit.operators.percentiles import exact_summary
from tripkit.plans.cleaning import explode_endpoints
from tripkit.schemas import ENDPOINTS
from tripkit.workspace import checkpoint, checkpoint_with_metrics

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def group_trips_by_grid(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count trips and distinct datasources by origin cell, destination cell and time of day."""
    cells = [
        cell
        for endpoint in ENDPOINTS
        for cell in Point.of(endpoint).cell(cells_per_degree, endpoint)
    ]
    grouped = trips.filter(has_valid_endpoints()).groupBy(*cells, time_of_day())
    return grouped.agg(
        F.count("*").alias("trip_count"),
        F.count_distinct("datasource").alias("datasource_count"),
    )


def cluster_trips(
    trips: DataFrame, num_clusters: int = 8, max_km: float = 200.0
) -> DataFrame:
    """Cluster trips by origin and destination position, running k-means per region and time of day."""
    feature_names = [f"{endpoint}_{axis}" for endpoint in ENDPOINTS for axis in "xyz"]
    coords = (
        coord for endpoint in ENDPOINTS for coord in Point.of(endpoint).on_sphere()
    )
    valid_trips = trips.dropna(subset=["region", "departure_time"]).filter(
        has_valid_endpoints() & (trip_distance_km() <= max_km)
    )
    features = valid_trips.select(
        "trip_id",
        "region",
        time_of_day(),
        *(coord.alias(name) for coord, name in zip(coords, feature_names)),
    )
    clustered = cluster_groups(
        features, ["region", "time_of_day"], feature_names, num_clusters
    )
    return clustered.selectExpr(
        "trip_id", "region", "time_of_day", "cluster_no", "distance AS distance_km"
    )


def get_top_routes_per_region(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` busiest routes per region and time of day, with their share of the group's trips."""
    group_keys = ["region", "time_of_day"]
    valid_trips = trips.dropna(
        subset=["origin_city", "destination_city", "departure_time"]
    )
    routes = valid_trips.groupBy(
        "region", time_of_day(), "origin_city", "destination_city"
    )
    routes = checkpoint(routes.agg(F.count("*").alias("trip_count")))
    # Filtering directly on the rank lets Spark drop all but k routes per group before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("trip_count"), "origin_city", "destination_city"
    )
    top_routes = routes.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )
    totals = routes.groupBy(*group_keys).agg(F.sum("trip_count").alias("total"))
    return join_null_safe(top_routes, totals, group_keys).selectExpr(
        *group_keys,
        "place",
        "origin_city",
        "destination_city",
        "trip_count",
        "trip_count / total AS share",
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the trips where both cities are non-null.

    Map-side partial aggregation makes exact counts as cheap as a sketch.
    """
    routes = trips.dropna(subset=["origin_city", "destination_city"]).groupBy(
        "origin_city", "destination_city"
    )
    route_counts = routes.agg(F.count("*").alias("estimated_trips"))
    route_counts, metrics = checkpoint_with_metrics(
        route_counts, total=F.sum("estimated_trips")
    )
    return route_counts.filter(
        F.col("estimated_trips") / F.lit(metrics["total"]) >= min_share
    )


def flow_balance(trips: DataFrame) -> DataFrame:
    """Compute ``departures``, ``arrivals`` and ``net_inflow`` by city and departure time of day."""
    endpoints = trips.select(
        time_of_day(), explode_endpoints("country", "city")
    ).filter("city IS NOT NULL")
    flows = endpoints.groupBy("country", "city", "time_of_day").agg(
        F.expr("count_if(side = 'origin')").alias("departures"),
        F.expr("count_if(side = 'destination')").alias("arrivals"),
    )
    return flows.selectExpr("*", "arrivals - departures AS net_inflow")


def length_statistics(trips: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 95th percentile and maximum trip distance per region."""
    distances = trips.filter(has_valid_endpoints()).select(
        "region", trip_distance_km().alias("km")
    )
    return exact_summary(distances, "region", "km", [50, 95]).selectExpr(
        "region",
        "count AS trip_count",
        "mean AS mean_km",
        "p50 AS median_km",
        "p95 AS p95_km",
        "max AS max_km",
    )


def length_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate trip distance percentiles per datasource in one pass, using a mergeable sketch."""
    estimates = F.percentile_approx(
        trip_distance_km(),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    datasource_stats = (
        trips.filter(has_valid_endpoints())
        .groupBy("datasource")
        .agg(
            F.count("*").alias("trip_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    exploded = datasource_stats.select(
        "datasource",
        "trip_count",
        F.explode("estimates").alias("percentile", "distance_km"),
    )
    return exploded.select("datasource", "percentile", "trip_count", "distance_km")
