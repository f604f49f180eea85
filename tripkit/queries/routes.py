"""Queries for routes, groups of similar trips and trip distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans import routes
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table


def similar_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips by time of day and the 0.01-degree grid cells of their origin and destination."""
    return routes.group_trips_by_grid(read_table(spark, data_dir, "trips"))


SIMILAR_TRIP_GROUPS_SQL = f"""
SELECT floor(origin_latitude * 100)::INTEGER AS origin_lat_cell,
       floor(origin_longitude * 100)::INTEGER AS origin_lon_cell,
       floor(destination_latitude * 100)::INTEGER AS destination_lat_cell,
       floor(destination_longitude * 100)::INTEGER AS destination_lon_cell,
       {sql.TIME_OF_DAY} AS time_of_day, count(*) AS trip_count, count(DISTINCT datasource) AS datasource_count
FROM trips WHERE {sql.BOTH_ENDPOINTS_VALID} GROUP BY ALL
"""


def similar_trip_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster trips by their endpoints within each region and time of day, without a fixed grid."""
    return routes.cluster_trips(
        ensure_parallelism(read_table(spark, data_dir, "trips")), clusters
    )


def top_routes_per_region(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` city-to-city routes by trip count for each region and time of day."""
    return routes.get_top_routes_per_region(read_table(spark, data_dir, "trips"), k)


TOP_ROUTES_PER_REGION_SQL = f"""
WITH routes AS (
    SELECT region, {sql.TIME_OF_DAY} AS time_of_day, origin_city, destination_city, count(*) AS trip_count FROM trips
    WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL)
SELECT region, time_of_day,
       (row_number() OVER (peers ORDER BY trip_count DESC, origin_city, destination_city))::INTEGER AS place,
       origin_city, destination_city, trip_count, trip_count / sum(trip_count) OVER peers AS share
FROM routes WINDOW peers AS (PARTITION BY region, time_of_day) QUALIFY place <= 3
"""


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the city-to-city routes that account for at least ``min_share`` of all trips."""
    return routes.find_frequent_routes(read_table(spark, data_dir, "trips"), min_share)


APPROX_HEAVY_ROUTES_SQL = """
SELECT origin_city, destination_city, count(*) AS estimated_trips
FROM trips WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
GROUP BY origin_city, destination_city QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""


def city_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and net inflow per city and time of day."""
    return routes.flow_balance(read_table(spark, data_dir, "trips"))


CITY_FLOW_BALANCE_SQL = f"""
SELECT country, city, {sql.TIME_OF_DAY} AS time_of_day, count(*) FILTER (side = 'origin') AS departures,
       count(*) FILTER (side = 'destination') AS arrivals, arrivals - departures AS net_inflow
FROM {sql.TRIP_ENDPOINTS} WHERE city IS NOT NULL GROUP BY country, city, time_of_day
"""


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, 95th percentile and maximum trip distance per region."""
    return routes.length_statistics(read_table(spark, data_dir, "trips"))


TRIP_DISTANCE_STATS_SQL = f"""
SELECT region, count(*) AS trip_count, avg(km) AS mean_km,
       list(km ORDER BY km)[(50 * count(*) + 99) // 100] AS median_km,
       list(km ORDER BY km)[(95 * count(*) + 99) // 100] AS p95_km, max(km) AS max_km
FROM (SELECT region, {sql.TRIP_KM} AS km FROM trips WHERE {sql.BOTH_ENDPOINTS_VALID}) GROUP BY region
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of trip distance per datasource."""
    return routes.length_quantiles(read_table(spark, data_dir, "trips"))
