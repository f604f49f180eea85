"""Average trips per day in each week, by region, bounding box, city or country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.jobs.answers import OriginSummary, write_answers
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans import averages
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table
from tripkit.workspace import new_folder


def weekly_average_region(
    spark: SparkSession, data_dir: str, region: str = "Velmora"
) -> DataFrame:
    """Return the weekly averages for one region, ordered by week."""
    return averages.weekly_average(
        read_table(spark, data_dir, "trips"), "region", region=region
    )


WEEKLY_AVERAGE_REGION_SQL = f"""
SELECT region, {sql.WEEK} AS week, count(*) / 7 AS avg_trips_per_day
FROM trips WHERE region = 'Velmora' GROUP BY ALL ORDER BY ALL
"""


def weekly_average_bbox(
    spark: SparkSession,
    data_dir: str,
    lat_min: float = -24.0,
    lat_max: float = -23.0,
    lon_min: float = -47.0,
    lon_max: float = -46.0,
) -> DataFrame:
    """Return the weekly averages for trips that start inside a bounding box, ordered by week."""
    trips = read_table(spark, data_dir, "trips")
    return averages.weekly_average(
        trips,
        "bbox",
        lat_min=lat_min,
        lat_max=lat_max,
        lon_min=lon_min,
        lon_max=lon_max,
    )


WEEKLY_AVERAGE_BBOX_SQL = f"""
SELECT {sql.WEEK} AS week, count(*) / 7 AS avg_trips_per_day
FROM trips, (VALUES (-24, -23, -47, -46)) box(lat_min, lat_max, lon_min, lon_max)
WHERE {sql.ORIGIN_IN_BOX} GROUP BY ALL ORDER BY ALL
"""


def weekly_average_city(
    spark: SparkSession, data_dir: str, city: str = "Velmora"
) -> DataFrame:
    """Return the weekly averages for trips that start in one city, ordered by week."""
    return averages.weekly_average(
        read_table(spark, data_dir, "trips"), "city", city=city
    )


WEEKLY_AVERAGE_CITY_SQL = f"""
SELECT origin_city, {sql.WEEK} AS week, count(*) / 7 AS avg_trips_per_day
FROM trips WHERE origin_city = 'Velmora' GROUP BY ALL ORDER BY ALL
"""


def weekly_average_country(
    spark: SparkSession, data_dir: str, country: str = "XA"
) -> DataFrame:
    """Return the weekly averages for trips that start in one country, ordered by week."""
    return averages.weekly_average(
        read_table(spark, data_dir, "trips"), "country", country=country
    )


WEEKLY_AVERAGE_COUNTRY_SQL = f"""
SELECT origin_country, {sql.WEEK} AS week, count(*) / 7 AS avg_trips_per_day
FROM trips WHERE origin_country = 'XA' GROUP BY ALL ORDER BY ALL
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged request has a supported mode and the parameters that mode requires."""
    return averages.check_requests(read_table(spark, data_dir, "average_requests"))


VALIDATE_REQUESTS_SQL = """
SELECT request_id, error IS NULL AS is_valid, error FROM (
    SELECT request_id,
           CASE WHEN mode IS NULL OR mode NOT IN ('region', 'bbox') THEN 'invalid_mode'
                WHEN mode = 'region' AND coalesce(region, '') = '' THEN 'region_required'
                WHEN mode = 'bbox' AND list_count([lat_min, lat_max, lon_min, lon_max]) < 4 THEN 'bbox_required'
           END AS error
    FROM average_requests)
"""


def weekly_average_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged requests in one batch, write the results as JSON records, and return them."""
    requests, trips = (
        read_table(spark, data_dir, name) for name in ("average_requests", "trips")
    )
    return write_answers(
        ensure_parallelism(requests), trips, new_folder(spark, "answers")
    )


WEEKLY_AVERAGE_REQUESTS_SQL = f"""
SELECT request_id, {sql.WEEK} AS week, count(*) / 7 AS avg_trips_per_day
FROM (SELECT request_id, departure_time FROM average_requests JOIN trips USING (region)
      WHERE mode = 'region' AND region <> ''
      UNION ALL
      SELECT request_id, departure_time FROM average_requests JOIN trips ON {sql.ORIGIN_IN_BOX}
      WHERE mode = 'bbox' AND {sql.FINITE_BOX})
GROUP BY ALL
"""


def approx_weekly_average_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a grid summary of the origins and answer each bounding box request from it, accurate to 0.005 degrees."""
    summary = OriginSummary(spark, new_folder(spark, "origin-summary"))
    summary.rebuild(read_table(spark, data_dir, "trips"))
    return summary.answer(
        averages.build_request_box_index(
            read_table(spark, data_dir, "average_requests")
        )
    )
