"""Queries on top regions and on datasource coverage, outages and ingestion delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import datasources
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table


def top_regions(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the ``k`` regions with the most trips."""
    return datasources.get_top_regions(read_table(spark, data_dir, "trips"), k)


TOP_REGIONS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST))::INTEGER AS place, region, count(*) AS trip_count
FROM trips GROUP BY region QUALIFY place <= 2
"""


def latest_datasource_top_regions(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Return the datasource of the latest trip in each of the top ``k`` regions by trip count."""
    return datasources.get_latest_in_top_regions(
        read_table(spark, data_dir, "trips"), k
    )


LATEST_DATASOURCE_TOP_REGIONS_SQL = f"""
SELECT region, first(datasource ORDER BY departure_time DESC NULLS LAST, datasource NULLS LAST) AS datasource,
       max(departure_time) AS departure_time
FROM trips JOIN ({TOP_REGIONS_SQL}) USING (region) GROUP BY region
"""


def regions_for_datasource(
    spark: SparkSession, data_dir: str, datasource: str = "cheap_mobile"
) -> DataFrame:
    """Return the distinct regions with trips from ``datasource``."""
    return datasources.get_datasource_regions(
        read_table(spark, data_dir, "trips"), datasource
    )


REGIONS_FOR_DATASOURCE_SQL = "SELECT region FROM trips GROUP BY region HAVING bool_or(datasource = 'cheap_mobile')"


def datasource_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each datasource's trip count, share of trips and active period per region."""
    return datasources.compute_coverage(read_table(spark, data_dir, "trips"))


DATASOURCE_COVERAGE_SQL = """
SELECT datasource, region, count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
       min(departure_time) AS first_departure, max(departure_time) AS last_departure,
       count(DISTINCT departure_time::DATE) AS active_days
FROM trips GROUP BY datasource, region
"""


def datasource_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in each datasource's trips, which distort weekly averages."""
    return datasources.find_outages(read_table(spark, data_dir, "trips"))


DATASOURCE_OUTAGES_SQL = """
SELECT *, (epoch_us(first_after) - epoch_us(last_before)) / 3600e6 AS gap_hours
FROM (SELECT datasource, lag(departure_time) OVER (PARTITION BY datasource ORDER BY departure_time) AS last_before,
             departure_time AS first_after
      FROM trips WHERE datasource IS NOT NULL AND departure_time IS NOT NULL)
WHERE gap_hours > 24
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each datasource's distribution of days from departure to receipt, to show how long to wait for late data."""
    return datasources.arrival_delays(read_table(spark, data_dir, "raw_trips"))


ARRIVAL_DELAYS_SQL = f"""
SELECT DISTINCT datasource, days_late, count(*) OVER (PARTITION BY datasource, days_late) AS row_count,
       if(days_late IS NULL, NULL,
          cume_dist() OVER (PARTITION BY datasource, days_late IS NULL ORDER BY days_late)) AS share_so_far
FROM (SELECT datasource, nullif(greatest(received_at::DATE - departure_time::DATE, -1), -1)::INTEGER AS days_late
      FROM {sql.clean_trips_sql()} WHERE departure_time IS NOT NULL)
"""
