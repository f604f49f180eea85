"""Spatial queries on trip origins and destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans import areas
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table


def place_catchment(
    spark: SparkSession, data_dir: str, radius_km: float = 2.0
) -> DataFrame:
    """Count the departures and arrivals within ``radius_km`` of each gazetteer place."""
    trips = ensure_parallelism(read_table(spark, data_dir, "trips"))
    return areas.count_catchment_trips(
        trips, read_table(spark, data_dir, "gazetteer"), radius_km
    )


PLACE_CATCHMENT_SQL = f"""
WITH ends AS MATERIALIZED (SELECT * FROM {sql.TRIP_ENDPOINTS} WHERE {sql.valid_coordinates_sql("latitude", "longitude")}),
places AS MATERIALIZED (SELECT * FROM gazetteer WHERE {sql.valid_coordinates_sql("latitude", "longitude")}),
reached AS (
    SELECT place_id, side FROM places p JOIN ends e ON e.latitude BETWEEN p.latitude - 0.02 AND p.latitude + 0.02
    WHERE {sql.km("e.latitude", "e.longitude", "p.latitude", "p.longitude")} <= 2)
SELECT place_id, city, country, count(*) FILTER (side = 'origin') AS departures,
       count(*) FILTER (side = 'destination') AS arrivals
FROM gazetteer LEFT JOIN reached USING (place_id) GROUP BY ALL
"""


def misplaced_trips(
    spark: SparkSession, data_dir: str, max_km: float = 100.0
) -> DataFrame:
    """Find trips that start far from their region and flag those whose latitude and longitude look swapped."""
    return areas.find_misplaced_trips(read_table(spark, data_dir, "trips"), max_km)


MISPLACED_TRIPS_SQL = f"""
WITH located AS MATERIALIZED (SELECT * FROM trips WHERE region IS NOT NULL AND {sql.ORIGIN_VALID}),
centres AS (
    SELECT region, (floor(origin_latitude * 10) + 0.5) / 10 AS lat, (floor(origin_longitude * 10) + 0.5) / 10 AS lon
    FROM located GROUP BY region, lat, lon
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, lat, lon) = 1)
SELECT trip_id, region, {sql.km("origin_latitude", "origin_longitude", "lat", "lon")} AS distance_km,
       {sql.valid_coordinates_sql("origin_longitude", "origin_latitude")}
           AND {sql.km("origin_longitude", "origin_latitude", "lat", "lon")} <= 100 AS looks_swapped
FROM located JOIN centres USING (region) WHERE distance_km > 100
"""


def origin_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of origins, with bounding boxes for use in weekly average queries."""
    return areas.find_hotspots(read_table(spark, data_dir, "trips"))


ORIGIN_HOTSPOTS_SQL = f"""
WITH RECURSIVE origins AS MATERIALIZED (
    SELECT floor(origin_latitude * 100)::INTEGER AS y, floor(origin_longitude * 100)::INTEGER AS x, *
    FROM trips WHERE {sql.ORIGIN_VALID}),
dense AS MATERIALIZED (SELECT y, x FROM origins GROUP BY y, x QUALIFY count(*) >= 2 * avg(count(*)) OVER ()),
touching AS MATERIALIZED (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
    FROM dense a, dense b WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
reach AS (
    SELECT y, x, [y, x] AS start FROM dense
    UNION SELECT next_y, next_x, start FROM reach JOIN touching USING (y, x))
SELECT area[1] AS lat_cell, area[2] AS lon_cell, count(DISTINCT (y, x)) AS cell_count, count(*) AS trip_count,
       min(origin_latitude) AS lat_min, max(origin_latitude) AS lat_max,
       min(origin_longitude) AS lon_min, max(origin_longitude) AS lon_max
FROM origins JOIN (SELECT y, x, min(start) AS area FROM reach GROUP BY y, x) USING (y, x) GROUP BY area
"""
