"""Queries for cleaning, parsing and validating raw trips and computing ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.jobs.quarantine import Gate
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans import audits, cleaning, validation
from tripkit.queries import shared_sql as sql
from tripkit.schemas import ENDPOINTS
from tripkit.sources.dataset import read_table
from tripkit.workspace import new_folder


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw trips to the 13-column trip schema, parsing timestamps and normalizing nulls, without enrichment."""
    return cleaning.conform_to_schema(
        read_table(spark, data_dir, "raw_trips"), keep=["row_id"]
    )


CONFORM_TRIPS_SQL = f"""
SELECT row_id, {sql.SOURCE_COLUMNS},
       NULL::VARCHAR AS origin_city, NULL::VARCHAR AS origin_country,
       NULL::DOUBLE AS origin_latitude, NULL::DOUBLE AS origin_longitude,
       NULL::VARCHAR AS destination_city, NULL::VARCHAR AS destination_country,
       NULL::DOUBLE AS destination_latitude, NULL::DOUBLE AS destination_longitude
FROM {sql.clean_trips_sql()}
"""


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed coordinates, or the parse failure reason, for both endpoints of each raw trip."""
    parsed = cleaning.with_point_parse_results(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    )
    return parsed.select(
        "row_id",
        *(
            f"{endpoint}_{field}"
            for endpoint in ENDPOINTS
            for field in ("latitude", "longitude", "reason")
        ),
    )


PARSE_POINTS_SQL = f"""
SELECT row_id, origin_latitude, origin_longitude, origin_reason,
       destination_latitude, destination_longitude, destination_reason
FROM {sql.parse_trips_sql()}
"""


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw trips to the clean and quarantine tables, then read back each row's validation errors."""
    folder = new_folder(spark, "validation")
    router = Gate(spark, f"{folder}/clean", f"{folder}/quarantine")
    router.route(ensure_parallelism(read_table(spark, data_dir, "raw_trips")))
    return router.read().select("row_id", "errors", "n_errors", "is_valid")


VALIDATE_TRIPS_SQL = f"""
SELECT row_id, errors, len(errors)::INTEGER AS n_errors, len(errors) = 0 AS is_valid FROM {sql.with_errors_sql()}
"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of rows with each validation error, per datasource."""
    return validation.error_shares(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    )


VALIDATION_SUMMARY_SQL = f"""
WITH sent AS (SELECT datasource, errors, count(*) OVER (PARTITION BY datasource) AS total FROM {sql.with_errors_sql()})
SELECT datasource, reason, count(*) AS row_count, count(*) / max(total) AS share
FROM (SELECT datasource, total, unnest(if(len(errors) = 0, ['valid'], errors)) AS reason FROM sent)
GROUP BY ALL
"""


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-load counts of rows, parse failures and new points that need geocoding."""
    return audits.compute_load_metrics(
        ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    )


INGEST_METRICS_SQL = f"""
WITH landed AS MATERIALIZED {sql.parse_trips_sql()},
points AS (
    SELECT load_id, origin_latitude AS latitude, origin_longitude AS longitude FROM landed
    UNION SELECT load_id, destination_latitude, destination_longitude FROM landed),
seen AS (
    SELECT load_id, load_id = min(load_id) OVER (PARTITION BY latitude, longitude) AS is_new
    FROM points WHERE latitude IS NOT NULL)
SELECT load_id, count(*) AS row_count, count(origin_reason) AS bad_origin,
       count(destination_reason) AS bad_destination, count(*) - count(departure_time) AS bad_time,
       (SELECT count(*) FROM seen WHERE seen.load_id = landed.load_id) AS distinct_points,
       (SELECT count(*) FROM seen WHERE seen.load_id = landed.load_id AND is_new) AS new_points
FROM landed GROUP BY load_id
"""
