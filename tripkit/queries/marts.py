"""Queries for building the staging view and marts and refreshing them after a load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.jobs import marts
from tripkit.jobs.load import trip_table
from tripkit.jobs.named_tables import NamedTables
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans.cleaning import clean
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.marts import ROUTE_KEY, to_staging_schema
from tripkit.queries import shared_sql as sql
from tripkit.schemas import TRIP
from tripkit.sources.dataset import read_table
from tripkit.sources.uploads import land_uploads
from tripkit.workspace import new_folder


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``stg_trips`` view of the stored trips, which enforces the types and order of the 13 columns."""
    return marts.create_staging_view(read_table(spark, data_dir, "trips"))


STG_TRIPS_SQL = f"""
SELECT {sql.SOURCE_COLUMNS}, origin_city, origin_country, destination_city, destination_country,
       origin_latitude, origin_longitude, destination_latitude, destination_longitude
FROM trips
"""


def mart_city_weekly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weekly mart: trip count and daily average by week and region (not city, despite the name)."""
    mart = marts.WeeklyMart(spark, new_folder(spark, "marts"))
    mart.rebuild(to_staging_schema(read_table(spark, data_dir, "trips")))
    return mart.read()


MART_CITY_WEEKLY_AVG_SQL = f"""
SELECT region, {sql.WEEK} AS week, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day FROM trips GROUP BY ALL
"""


def mart_trip_by_city_and_tod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the route mart: trip counts grouped and sorted by origin city, destination city and time of day."""
    mart = marts.RouteMart(spark, new_folder(spark, "marts"))
    mart.rebuild(to_staging_schema(read_table(spark, data_dir, "trips")))
    return mart.read().orderBy(*map(F.asc_nulls_last, ROUTE_KEY))


MART_TRIP_BY_CITY_AND_TOD_SQL = f"""
SELECT origin_city, destination_city, {sql.TIME_OF_DAY} AS time_of_day, count(*) AS trip_count
FROM trips GROUP BY ALL ORDER BY ALL
"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and both marts twice in one folder, returning row and trip counts to show idempotency."""
    trips = read_table(spark, data_dir, "trips")
    folder = new_folder(spark, "marts")
    marts.build_marts(trips, folder)
    marts.build_marts(trips, folder)
    return marts.describe_models(spark, folder)


BUILD_MARTS_SQL = f"""
SELECT 'stg_trips' AS model, 'view' AS materialized, count(*) AS row_count, count(*) AS trip_total FROM trips
UNION ALL
SELECT 'mart_city_weekly_avg', 'table', count(*), coalesce(sum(trip_count), 0)::BIGINT FROM ({MART_CITY_WEEKLY_AVG_SQL})
UNION ALL
SELECT 'mart_trip_by_city_and_tod', 'table', count(*), coalesce(sum(trip_count), 0)::BIGINT
FROM ({MART_TRIP_BY_CITY_AND_TOD_SQL})
"""


def files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to a copy of the stored trips, update both marts, and return the route mart."""
    folder = new_folder(spark, "warehouse")
    trip_table(spark, f"{folder}/trips").append(
        ensure_parallelism(read_table(spark, data_dir, "trips"))
    )
    land_uploads(read_table(spark, data_dir, "trip_files"), f"{folder}/inbox")
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    marts.load_and_update_marts(
        spark, f"{folder}/inbox", f"{folder}/trips", f"{folder}/marts", geocoder
    )
    return marts.RouteMart(spark, f"{folder}/marts").read()


FILES_TO_MARTS_SQL = f"""
SELECT origin_city, destination_city, {sql.TIME_OF_DAY} AS time_of_day, count(*) AS trip_count
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM {sql.enriched(sql.UPLOAD_RECORDS)}) GROUP BY ALL
"""


def mart_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly mart from the stored trips, then refresh only the weeks present in the raw trips."""
    mart = marts.WeeklyMart(spark, new_folder(spark, "marts"))
    mart.rebuild(to_staging_schema(read_table(spark, data_dir, "trips")))
    mart.merge_loads(read_table(spark, data_dir, "raw_trips"), clean)
    return mart.read("refreshed")


MART_REFRESH_INCREMENTAL_SQL = f"""
SELECT region, week, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day,
       bool_or(bool_or(is_new)) OVER (PARTITION BY week) AS refreshed
FROM (SELECT region, {sql.WEEK} AS week, false AS is_new FROM trips
      UNION ALL SELECT region, {sql.WEEK}, true FROM {sql.clean_trips_sql()})
GROUP BY region, week
"""


def mart_tod_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart from the stored trips, then merge in the raw trips without a full recompute."""
    mart = marts.RouteMart(spark, new_folder(spark, "marts"))
    mart.rebuild(to_staging_schema(read_table(spark, data_dir, "trips")))
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    mart.merge_loads(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips")), geocoder.enrich
    )
    return mart.read("added_count")


MART_TOD_MERGE_SQL = f"""
SELECT origin_city, destination_city, {sql.TIME_OF_DAY} AS time_of_day, count(*) AS trip_count,
       count(row_id) AS added_count
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM {sql.enriched()}) GROUP BY ALL
"""


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips, view and marts in a new namespace, load the uploads, rebuild, and return per-stage stats."""
    folder = new_folder(spark, "named")
    tables = NamedTables(
        spark, f"tripkit_{uuid.uuid4().hex}", "trips", location=f"{folder}/tables"
    )

    def describe_stage(stage: str) -> DataFrame:
        return tables.describe().select(F.lit(stage).alias("stage"), "*")

    tables.append(ensure_parallelism(read_table(spark, data_dir, "trips")))
    tables.rebuild()
    published_stats = describe_stage("published")
    land_uploads(read_table(spark, data_dir, "trip_files"), f"{folder}/inbox")
    tables.load_files(
        f"{folder}/inbox", Geocoder(read_table(spark, data_dir, "gazetteer"))
    )
    loaded_stats = describe_stage("loaded")
    tables.rebuild()
    return published_stats.union(loaded_stats).union(describe_stage("rebuilt"))


PUBLISH_NAMED_TABLES_SQL = f"""
WITH stored AS MATERIALIZED (
    SELECT trip_id IS NOT NULL AS is_old, (region, {sql.WEEK}) AS week_key,
           (origin_city, destination_city, {sql.TIME_OF_DAY}) AS route_key
    FROM (FROM trips UNION ALL BY NAME FROM {sql.enriched(sql.UPLOAD_RECORDS)})),
objects(object_name, kind, column_names) AS (VALUES
    ('trips', 'table', {sorted(TRIP.names)}),
    ('stg_trips', 'view', {sorted(TRIP.names)}),
    ('mart_city_weekly_avg', 'table', ['avg_trips_per_day', 'region', 'trip_count', 'week']),
    ('mart_trip_by_city_and_tod', 'table', ['destination_city', 'origin_city', 'time_of_day', 'trip_count']))
SELECT stage, object_name, kind, column_names,
       CASE object_name WHEN 'mart_city_weekly_avg' THEN count(DISTINCT week_key)
            WHEN 'mart_trip_by_city_and_tod' THEN count(DISTINCT route_key) ELSE count(is_old) END AS row_count,
       count(is_old) AS trip_total
FROM unnest(['published', 'loaded', 'rebuilt']) stages(stage) CROSS JOIN objects
LEFT JOIN stored ON is_old OR stage = 'rebuilt' OR stage = 'loaded' AND object_name NOT LIKE 'mart%'
GROUP BY stage, object_name, kind, column_names
"""
