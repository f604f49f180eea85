"""Maintenance queries for the trip history table. Each query works on a copy of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.jobs import maintenance, upkeep
from tripkit.jobs.load import ResumableLoad
from tripkit.jobs.marts import RouteMart, update_marts
from tripkit.operators.joins import join_null_safe
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans import audits
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.marts import ROUTE_KEY
from tripkit.queries import shared_sql as sql
from tripkit.queries.rides import TRIP_MATCH_CLUSTERS_SQL
from tripkit.schemas import ENDPOINTS, RAW_TRIP
from tripkit.sources.dataset import read_table
from tripkit.sources.tables import BatchTable
from tripkit.sources.trip_files import read_trip_files
from tripkit.sources.uploads import land_uploads
from tripkit.workspace import checkpoint, new_folder


def _copy_history(spark: SparkSession, data_dir: str) -> BatchTable:
    history = upkeep.history_table(spark, new_folder(spark, "history"))
    history.append(ensure_parallelism(read_table(spark, data_dir, "trips")))
    return history


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw trips that are not yet in the history table, and return the merge action for each row."""
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    return upkeep.merge_new_trips(
        read_table(spark, data_dir, "raw_trips"),
        _copy_history(spark, data_dir),
        geocoder,
    )


MERGE_NEW_TRIPS_SQL = f"""
WITH stored AS (SELECT ({sql.SOURCE_COLUMNS}) AS trip, min(trip_id) AS stored_trip_id FROM trips GROUP BY ALL),
landed AS (SELECT row_id, ({sql.SOURCE_COLUMNS}) AS trip FROM {sql.clean_trips_sql()})
SELECT row_id,
       CASE WHEN stored_trip_id IS NOT NULL THEN 'already_stored'
            WHEN row_id = min(row_id) OVER (PARTITION BY landed.trip) THEN 'inserted' ELSE 'repeat' END AS action,
       stored_trip_id
FROM landed LEFT JOIN stored ON landed.trip IS NOT DISTINCT FROM stored.trip
"""


def regeocode_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing enrichment, re-geocode the history with the current gazetteer and return the changed trips."""
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    return upkeep.repair_enrichment(_copy_history(spark, data_dir), geocoder)


_READ_FROM_TEXT = ", ".join(
    sql.point_columns_sql(f"{endpoint}_coord", f"read_{endpoint}_")
    for endpoint in ENDPOINTS
)
_STORED_ELSE_READ = ", ".join(
    f"if(isfinite({endpoint}_latitude) AND isfinite({endpoint}_longitude), {endpoint}_{axis}, read_{endpoint}_{axis}) AS {endpoint}_{axis}"
    for endpoint in ENDPOINTS
    for axis in ("latitude", "longitude")
)
_RELOCATED = f"(SELECT trip_id, {_STORED_ELSE_READ} FROM (SELECT *, {_READ_FROM_TEXT} FROM trips))"

REGEOCODE_BACKFILL_SQL = f"""
SELECT trip_id, {sql.ENRICHMENT} FROM {sql.geocode_trips_sql(_RELOCATED)} EXCEPT SELECT trip_id, {sql.ENRICHMENT} FROM trips
"""


def stored_trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored origin and destination enrichment against the raw coordinate strings, and count each finding."""
    return audits.audit_enrichment(
        ensure_parallelism(read_table(spark, data_dir, "trips"))
    )


STORED_TRIPS_AUDIT_SQL = f"""
WITH ends AS (
    SELECT *, {sql.point_columns_sql("coord", "read_")},
           list_count([city, country, latitude::VARCHAR, longitude::VARCHAR]) AS filled
    FROM {sql.TRIP_ENDPOINTS}),
judged AS (
    SELECT trip_id, side,
           CASE WHEN read_reason IS NOT NULL THEN if(filled = 0, 'no_point', 'orphan_enrichment')
                WHEN filled = 0 THEN 'not_enriched'
                WHEN filled = 4 AND abs(latitude - read_latitude) <= 1e-9 AND abs(longitude - read_longitude) <= 1e-9
                THEN 'ok' ELSE 'mismatch' END AS finding
    FROM ends)
SELECT side, finding, count(trip_id) AS row_count, min(trip_id) AS first_trip_id
FROM unnest(['origin', 'destination']) sides(side)
CROSS JOIN unnest(['no_point', 'orphan_enrichment', 'not_enriched', 'ok', 'mismatch']) findings(finding)
LEFT JOIN judged USING (side, finding) GROUP BY ALL
"""


def compact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by week, removing duplicates from repeated loads, and count the kept and removed rows."""
    return upkeep.compact(
        read_table(spark, data_dir, "trips"), new_folder(spark, "compacted")
    )


COMPACT_TRIPS_SQL = f"""
SELECT {sql.WEEK} AS week, count(*) AS kept_rows, sum(copies - 1)::BIGINT AS removed_rows, max(kept) AS last_trip_id
FROM (SELECT * EXCLUDE (trip_id), min(trip_id) AS kept, count(*) AS copies FROM trips GROUP BY ALL) GROUP BY ALL
"""


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored trips as CSV files in the upload format, and return the exported records."""
    export_dir = new_folder(spark, "export")
    upkeep.export_trips(
        ensure_parallelism(read_table(spark, data_dir, "trips")), export_dir
    )
    return read_trip_files(spark, export_dir).select(*RAW_TRIP.names)


EXPORT_TRIPS_CSV_SQL = """
SELECT nullif(region, '') AS region, nullif(origin_coord, '') AS origin_coord,
       nullif(destination_coord, '') AS destination_coord,
       strftime(departure_time, '%Y-%m-%d %H:%M:%S') AS datetime, nullif(datasource, '') AS datasource
FROM trips
"""


def maintain_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads, repair and compact the table, load raw trips, rebuild the marts and return a per-week report."""
    work_dir = new_folder(spark, "upkeep")
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    land_uploads(read_table(spark, data_dir, "trip_files"), f"{work_dir}/inbox")
    raw_trips = ensure_parallelism(read_table(spark, data_dir, "raw_trips"))
    table_path = _copy_history(spark, data_dir).path
    return maintenance.maintain(
        f"{work_dir}/inbox",
        raw_trips,
        table_path,
        f"{work_dir}/compacted",
        f"{work_dir}/marts",
        geocoder,
    )


MAINTAIN_TRIP_TABLE_SQL = f"""
WITH loaded AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY trip_id) AS trip_id, {sql.TRIP_COLUMNS}
    FROM (FROM trips UNION ALL BY NAME FROM {sql.enriched(sql.UPLOAD_RECORDS)})),
changes AS MATERIALIZED (WITH trips AS (FROM loaded) {REGEOCODE_BACKFILL_SQL}),
compacted AS (
    SELECT min(trip_id) AS trip_id, count(is_repaired) AS repaired, count(*) - 1 AS removed, {sql.TRIP_COLUMNS}
    FROM (SELECT * FROM loaded ANTI JOIN changes USING (trip_id) UNION ALL BY NAME
          SELECT {sql.SOURCE_COLUMNS}, changes.*, true AS is_repaired FROM loaded JOIN changes USING (trip_id))
    GROUP BY {sql.TRIP_COLUMNS}),
final AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY trip_id, row_id) AS trip_id), {sql.WEEK} AS week
    FROM (FROM compacted UNION ALL BY NAME FROM {sql.enriched()})),
rides AS (WITH trips AS (FROM final) FROM ({TRIP_MATCH_CLUSTERS_SQL}))
SELECT week, coalesce(sum(repaired), 0)::BIGINT AS repaired_rows, coalesce(sum(removed), 0)::BIGINT AS removed_rows,
       count(*) AS trip_count, count(*) AS distinct_ids, count(DISTINCT (origin_city, destination_city)) AS route_count,
       count(*) FILTER (trip_id = ride_id) AS ride_count
FROM final JOIN rides USING (trip_id) GROUP BY week
"""


def undo_load(
    spark: SparkSession, data_dir: str, load_id: int | None = None
) -> DataFrame:
    """Roll back one load (the largest by default) from the table and marts, and count the trips removed per route."""
    table = _copy_history(spark, data_dir)
    marts_dir = new_folder(spark, "marts")
    raw_trips = read_table(spark, data_dir, "raw_trips")
    ResumableLoad(
        spark, table.path, Geocoder(read_table(spark, data_dir, "gazetteer"))
    ).run(ensure_parallelism(raw_trips))
    update_marts(table, marts_dir)
    counts_before = checkpoint(
        RouteMart(spark, marts_dir).read().withColumnRenamed("trip_count", "earlier")
    )

    if load_id is None:
        load_id = (
            raw_trips.groupBy("load_id")
            .count()
            .agg(F.expr("min_by(load_id, struct(-count, load_id))"))
            .first()[0]
        )
    if load_id is not None:
        maintenance.undo_load(spark, table.path, load_id, marts_dir)
    joined = join_null_safe(
        counts_before, RouteMart(spark, marts_dir).read(), ROUTE_KEY, "left"
    )
    return joined.selectExpr(
        *ROUTE_KEY, "trip_count", "earlier - coalesce(trip_count, 0) AS removed_count"
    )


UNDO_LOAD_SQL = f"""
SELECT origin_city, destination_city, {sql.TIME_OF_DAY} AS time_of_day,
       nullif(count(*) - count(undone), 0) AS trip_count, count(undone) AS removed_count
FROM (FROM trips UNION ALL BY NAME FROM {sql.enriched()})
LEFT JOIN (SELECT load_id AS undone FROM raw_trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) ON load_id = undone
GROUP BY ALL
"""
