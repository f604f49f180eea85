"""Queries for reverse geocoding trip origins and destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.jobs.place_cache import PlaceCache
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans import audits
from tripkit.plans.enrichment import (
    Geocoder,
    geocode_origins_by_cell,
    extract_parsed_points,
)
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table
from tripkit.workspace import new_folder


def geocode_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest gazetteer place and its distance for each distinct point in the raw trips."""
    points = extract_parsed_points(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    ).distinct()
    return Geocoder(read_table(spark, data_dir, "gazetteer")).locate(points)


GEOCODE_NEAREST_SQL = f"SELECT * FROM {sql.nearest_place_sql(sql.extract_points_sql(sql.parse_trips_sql()))}"


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw trip with the coordinates, city and country of its origin and destination."""
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    return geocoder.enrich(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips")), keep=["row_id"]
    )


ENRICH_TRIPS_SQL = f"SELECT row_id, {sql.TRIP_COLUMNS} FROM {sql.enriched()}"


def geocode_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a place cache from the stored trips, then look up the raw trip points and cache any misses."""
    cache = PlaceCache(spark, new_folder(spark, "place-cache"))
    cache.learn(read_table(spark, data_dir, "trips"))
    points = extract_parsed_points(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    )
    return cache.look_up(points, Geocoder(read_table(spark, data_dir, "gazetteer")))


GEOCODE_CACHE_MERGE_SQL = f"""
WITH cache AS (
    SELECT latitude, longitude, city, country FROM {sql.TRIP_ENDPOINTS} WHERE city IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY trip_id DESC, side = 'origin' DESC) = 1),
asked AS MATERIALIZED (SELECT latitude, longitude, count(*) AS lookups FROM {sql.extract_points_sql(sql.parse_trips_sql())} GROUP BY ALL)
SELECT latitude, longitude, coalesce(cache.city, fresh.city) AS city, coalesce(cache.country, fresh.country) AS country,
       cache.city IS NOT NULL AS was_cached, lookups
FROM asked JOIN {sql.nearest_place_sql("asked")} fresh USING (latitude, longitude) LEFT JOIN cache USING (latitude, longitude)
"""


def approx_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each raw trip origin to a place at most 0.5 km farther away than the nearest one."""
    raw_trips = ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    return geocode_origins_by_cell(
        raw_trips, read_table(spark, data_dir, "gazetteer"), keep=["row_id"]
    )


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct point counts to size the geocoding workload and cache."""
    return audits.estimate_distinct_points(read_table(spark, data_dir, "trips"))
