"""Weekly, daily and hourly demand patterns, and demand forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import demand
from tripkit.plans.forecast import forecast_daily_trips
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's week-over-week change and four-week rolling average of trips per day."""
    return demand.weekly_trend(read_table(spark, data_dir, "trips"))


WEEKLY_TREND_SQL = f"""
WITH weeks AS (
    SELECT region, {sql.WEEK} AS week, count(*) AS trips FROM trips WHERE departure_time IS NOT NULL GROUP BY ALL)
SELECT this.region, this.week, this.trips AS trip_count,
       coalesce(max(other.trips) FILTER (other.week = this.week - INTERVAL 7 DAY), 0) AS previous_count,
       (trip_count - previous_count) / nullif(previous_count, 0) AS change_ratio,
       sum(other.trips) / 28 AS avg_per_day_4w
FROM weeks this JOIN weeks other ON other.region IS NOT DISTINCT FROM this.region
     AND other.week BETWEEN this.week - INTERVAL 21 DAY AND this.week
GROUP BY this.region, this.week, this.trips
"""


def weekly_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly averages by origin city, by origin country and across all trips."""
    return demand.place_rollup(read_table(spark, data_dir, "trips"))


WEEKLY_PLACE_ROLLUP_SQL = f"""
SELECT level, {sql.WEEK} AS week, origin_country, origin_city, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day
FROM (SELECT 'city' AS level, departure_time, origin_country, origin_city FROM trips
      UNION ALL SELECT 'country', departure_time, origin_country, NULL FROM trips
      UNION ALL SELECT 'all', departure_time, NULL, NULL FROM trips)
GROUP BY ALL
"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's departures by weekday and hour, and flag its peak hour."""
    return demand.hour_of_week_profile(read_table(spark, data_dir, "trips"))


HOUR_OF_WEEK_PROFILE_SQL = """
WITH slots AS (
    SELECT region, weekday::INTEGER AS weekday, hour_of_day::INTEGER AS hour_of_day,
           count(*) FILTER (isodow(departure_time) = weekday AND hour(departure_time) = hour_of_day) AS trip_count
    FROM trips, range(1, 8) days(weekday), range(24) hours(hour_of_day)
    WHERE departure_time IS NOT NULL GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY region) AS share,
       row_number() OVER (PARTITION BY region ORDER BY trip_count DESC, weekday, hour_of_day) = 1 AS is_peak
FROM slots
"""


def demand_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 11, 13),
    last: date = date(2025, 3, 12),
) -> DataFrame:
    """Detect days in a date range when a region's trip count is far above or below its median for that weekday."""
    return demand.detect_anomalies(read_table(spark, data_dir, "trips"), first, last)


DEMAND_ANOMALIES_SQL = """
WITH days AS (
    SELECT region, day::DATE AS trip_date, count(*) FILTER (departure_time::DATE = day::DATE) AS trip_count
    FROM trips, generate_series(DATE '2024-11-13', DATE '2025-03-12', INTERVAL 1 DAY) calendar(day)
    WHERE region IS NOT NULL GROUP BY ALL),
usual AS (SELECT *, median(trip_count) OVER (PARTITION BY region, isodow(trip_date)) AS usual_trips FROM days),
scored AS (SELECT *, (trip_count - usual_trips) / sqrt(usual_trips + 1) AS score FROM usual)
SELECT region, trip_date, if(score > 0, 'spike', 'drop') AS kind, trip_count, usual_trips, score
FROM scored WHERE score >= 3 AND trip_count >= 2 * usual_trips OR score <= -3 AND trip_count <= usual_trips / 2
"""


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 2, 24), days: int = 14
) -> DataFrame:
    """Forecast each region's daily trips from ``start`` and return the forecast alongside the actuals."""
    return forecast_daily_trips(read_table(spark, data_dir, "trips"), start, days)
