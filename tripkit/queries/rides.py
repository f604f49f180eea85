"""Queries for deduplicating rides reported by multiple datasources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import rides
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of records from different datasources that are within 60 seconds and 100 m at both endpoints."""
    return rides.find_matching_pairs(read_table(spark, data_dir, "trips"))


CROSS_SOURCE_MATCHES_SQL = f"""
WITH records AS MATERIALIZED (SELECT *, epoch_us(departure_time) AS micros FROM trips WHERE {sql.BOTH_ENDPOINTS_VALID})
SELECT a.trip_id AS trip_id_a, b.trip_id AS trip_id_b, abs(a.micros - b.micros) / 1e6 AS seconds_apart
FROM records a JOIN records b ON b.micros BETWEEN a.micros - 60000000 AND a.micros + 60000000
WHERE sign(b.trip_id - a.trip_id) = 1 AND a.datasource <> b.datasource
  AND {sql.km("a.origin_latitude", "a.origin_longitude", "b.origin_latitude", "b.origin_longitude")} <= 0.1
  AND {sql.km(*(f"{side}.destination_{axis}" for side in "ab" for axis in ("latitude", "longitude")))} <= 0.1
"""


def trip_match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's ride ID and ride size, where a ride is a connected component of matching records."""
    return rides.assign_rides(read_table(spark, data_dir, "trips")).select(
        "trip_id", "ride_id", "ride_size"
    )


TRIP_MATCH_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([trip_id_a, trip_id_b]) AS trip_id, unnest([trip_id_b, trip_id_a]) AS other
    FROM ({CROSS_SOURCE_MATCHES_SQL})),
reach AS (SELECT trip_id, trip_id AS start FROM trips UNION SELECT other, start FROM reach JOIN links USING (trip_id))
SELECT trip_id, min(start) AS ride_id, count(*) AS ride_size FROM reach GROUP BY trip_id
"""


def weekly_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ride counts and daily averages per region, deduplicated across datasources."""
    return rides.weekly_rides(read_table(spark, data_dir, "trips"))


WEEKLY_RIDE_COUNTS_SQL = f"""
SELECT region, {sql.WEEK} AS week, count(*) AS trip_count, count(ride_id) AS ride_count,
       count(ride_id) / 7 AS avg_rides_per_day
FROM trips LEFT JOIN (SELECT DISTINCT ride_id FROM ({TRIP_MATCH_CLUSTERS_SQL})) ON ride_id = trip_id GROUP BY ALL
"""
