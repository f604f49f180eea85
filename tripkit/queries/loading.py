"""Queries for reading, auditing and loading uploaded trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.jobs import load
from tripkit.jobs.quarantine import LayeredLoad
from tripkit.jobs.run_log import chunk_progress, run_log_table
from tripkit.plans import audits
from tripkit.plans.enrichment import Geocoder
from tripkit.queries import shared_sql as sql
from tripkit.schemas import RAW_TRIP
from tripkit.sources.dataset import read_table
from tripkit.sources.trip_files import read_trip_files
from tripkit.sources.uploads import land_uploads, landed_upload_id
from tripkit.workspace import new_folder


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads as CSV files and read back the five raw fields using each file's own header."""
    folder = new_folder(spark, "inbox")
    land_uploads(read_table(spark, data_dir, "trip_files"), folder)
    return read_trip_files(spark, folder).select(landed_upload_id(), *RAW_TRIP.names)


RAW_SCAN_SQL = f"SELECT * EXCLUDE (surplus, record_no) FROM {sql.UPLOAD_RECORDS}"


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main load: write the uploads as CSV files, load them into a new trip table, and return that table."""
    folder = new_folder(spark, "load")
    land_uploads(read_table(spark, data_dir, "trip_files"), f"{folder}/inbox")
    load.load_files(
        spark,
        f"{folder}/inbox",
        f"{folder}/trips",
        Geocoder(read_table(spark, data_dir, "gazetteer")),
    )
    return load.trip_table(spark, f"{folder}/trips").read()


INGEST_TRIP_FILES_SQL = (
    f"SELECT {sql.TRIP_COLUMNS} FROM {sql.enriched(sql.UPLOAD_RECORDS)}"
)


def ingest_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads as CSV files with run logging enabled, and return per-chunk progress from the log."""
    folder = new_folder(spark, "logged-load")
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    land_uploads(read_table(spark, data_dir, "trip_files"), f"{folder}/inbox")
    load.load_files(
        spark, f"{folder}/inbox", f"{folder}/trips", geocoder, run_log=f"{folder}/log"
    )
    chunks = chunk_progress(
        run_log_table(spark, f"{folder}/log").read()
    ).withColumnRenamed("file_chunk_no", "chunk_no")
    return chunks.select(landed_upload_id(), "*").drop("run_id", "source_file")


def ingest_uploads_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload on an all-or-nothing basis, and return its status and any error."""
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    return load.load_uploads_strictly(
        read_table(spark, data_dir, "trip_files"), new_folder(spark, "trips"), geocoder
    )


INGEST_UPLOADS_STRICT_SQL = f"""
WITH faults AS (
    SELECT upload_id, count(*) AS records, bool_or(surplus > 0) AS surplus,
           bool_or(origin_reason = 'malformed' OR destination_reason = 'malformed') AS bad_point,
           bool_or({sql.normalize_nulls_sql("datetime")} IS NOT NULL AND departure_time IS NULL) AS bad_time
    FROM {sql.parse_trips_sql(sql.UPLOAD_RECORDS)} GROUP BY upload_id),
verdicts AS (
    SELECT upload_id, file_name, records,
           CASE WHEN names IS NULL THEN 'empty_file'
                WHEN NOT list_has_all(names, ['origin_coord', 'destination_coord']) THEN 'missing_column'
                WHEN surplus THEN 'surplus_fields' WHEN bad_point THEN 'malformed_point'
                WHEN bad_time THEN 'bad_time' END AS error
    FROM trip_files LEFT JOIN {sql.UPLOAD_HEADERS} USING (upload_id) LEFT JOIN faults USING (upload_id))
SELECT upload_id, file_name, if(error IS NULL, 'success', 'error') AS status, error,
       if(error IS NULL, coalesce(records, 0), 0) AS rows_loaded
FROM verdicts
"""


def ingest_skip_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads, deduplicating by file content, and report whether each was loaded or skipped."""
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    return load.load_new_uploads(
        read_table(spark, data_dir, "trip_files"), new_folder(spark, "trips"), geocoder
    )


INGEST_SKIP_REPEATED_FILES_SQL = f"""
WITH sizes AS (SELECT upload_id, count(*) AS records FROM {sql.UPLOAD_RECORDS} GROUP BY ALL),
firsts AS (
    SELECT upload_id, first(upload_id) OVER (PARTITION BY csv_text ORDER BY received_at, upload_id) AS loaded_upload_id
    FROM trip_files)
SELECT upload_id, if(upload_id = loaded_upload_id, 'loaded', 'skipped') AS status, loaded_upload_id,
       if(upload_id = loaded_upload_id, coalesce(records, 0), 0) AS rows_loaded
FROM firsts LEFT JOIN sizes USING (upload_id)
"""


def ingest_raw_and_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into raw, enriched and quarantine tables, and return per-upload row counts for each."""
    uploads = read_table(spark, data_dir, "trip_files")
    folder = new_folder(spark, "layers")
    job = LayeredLoad(
        spark, f"{folder}/raw", f"{folder}/enriched", f"{folder}/quarantine"
    )
    job.run(uploads, Geocoder(read_table(spark, data_dir, "gazetteer")))
    return job.summary(uploads)


INGEST_RAW_AND_ENRICHED_SQL = f"""
SELECT upload_id, file_name, count(errors) AS raw_rows,
       count(*) FILTER (len(errors) = 0) AS enriched_rows, count(*) FILTER (len(errors) > 0) AS quarantined_rows,
       count(DISTINCT (origin_city, origin_country)) FILTER (len(errors) = 0) AS origin_places
FROM trip_files LEFT JOIN {sql.geocode_trips_sql(sql.with_errors_sql(sql.UPLOAD_RECORDS))} USING (upload_id)
GROUP BY ALL
"""


def upload_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each upload for missing (null-filled) columns, extra (dropped) columns and field count mismatches."""
    return audits.audit_upload_headers(read_table(spark, data_dir, "trip_files"))


UPLOAD_HEADER_AUDIT_SQL = f"""
WITH headers AS (
    SELECT upload_id, coalesce(names, []) AS names,
           ['datasource', 'datetime', 'destination_coord', 'origin_coord', 'region'] AS expected
    FROM trip_files LEFT JOIN {sql.UPLOAD_HEADERS} USING (upload_id))
SELECT upload_id,
       list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
       list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(expected, name)))) AS extra_columns,
       count(surplus) AS record_count,
       count(*) FILTER (surplus < 0) AS short_records, count(*) FILTER (surplus > 0) AS long_records
FROM headers LEFT JOIN {sql.UPLOAD_RECORDS} USING (upload_id)
GROUP BY upload_id, names, expected
"""
