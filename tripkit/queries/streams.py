"""Streaming queries. Each processes all available input and returns the stored result once the stream has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.jobs.marts import RouteMart
from tripkit.jobs.quarantine import Gate
from tripkit.plans.averages import build_request_box_index
from tripkit.plans.enrichment import Geocoder
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table, stream_table
from tripkit.streaming import ingest, monitoring, summaries
from tripkit.streaming.runner import Schedule, await_all
from tripkit.workspace import new_folder


def _new_schedule(spark: SparkSession) -> Schedule:
    return Schedule(new_folder(spark, "progress"))


def stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute weekly trip counts and daily averages per region."""
    counts = summaries.WeeklyCounts(spark, new_folder(spark, "weekly-counts"))
    await_all(
        counts.start(stream_table(spark, data_dir, "raw_trips"), _new_schedule(spark))
    )
    return counts.read()


STREAM_WEEKLY_COUNTS_SQL = f"""
SELECT region, {sql.WEEK} AS week, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day
FROM {sql.clean_trips_sql()} GROUP BY ALL
"""


def stream_weekly_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize weekly counts one day after each week ends, storing and counting late-arriving rows separately."""
    counts = summaries.ClosingWeeklyCounts(
        spark, new_folder(spark, "closed-weeks"), new_folder(spark, "late-rows")
    )
    await_all(
        *counts.start(stream_table(spark, data_dir, "raw_trips"), _new_schedule(spark))
    )
    return counts.read()


STREAM_WEEKLY_CLOSED_SQL = f"""
SELECT region, week, count(*) FILTER (received_at < week + INTERVAL 8 DAY) AS on_time_count,
       count(*) - on_time_count AS late_count, on_time_count / 7 AS avg_trips_per_day
FROM (SELECT *, {sql.WEEK} AS week FROM {sql.clean_trips_sql()}) WHERE week IS NOT NULL GROUP BY region, week
"""


def stream_tod_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode incoming trips and incrementally update the route mart."""
    mart = RouteMart(spark, new_folder(spark, "marts"))
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    raw_trips = stream_table(spark, data_dir, "raw_trips")
    await_all(
        summaries.start_route_mart_stream(
            raw_trips, mart, geocoder, _new_schedule(spark)
        )
    )
    return mart.read()


STREAM_TOD_MART_SQL = f"""
SELECT origin_city, destination_city, {sql.TIME_OF_DAY} AS time_of_day, count(*) AS trip_count
FROM {sql.enriched()} GROUP BY ALL
"""


def stream_bbox_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute weekly averages for every requested bounding box."""
    averages = summaries.BoxAverages(spark, new_folder(spark, "box-averages"))
    box_index = build_request_box_index(read_table(spark, data_dir, "average_requests"))
    await_all(
        averages.start(
            stream_table(spark, data_dir, "raw_trips"), box_index, _new_schedule(spark)
        )
    )
    return averages.read()


STREAM_BBOX_AVERAGES_SQL = f"""
SELECT lat_min, lat_max, lon_min, lon_max, {sql.WEEK} AS week, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day
FROM (SELECT DISTINCT lat_min, lat_max, lon_min, lon_max FROM average_requests WHERE mode = 'bbox' AND {sql.FINITE_BOX})
JOIN {sql.parse_trips_sql()} ON {sql.ORIGIN_IN_BOX} GROUP BY ALL
"""


def stream_latest_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's trip count and latest datasource, handling out-of-order rows."""
    latest = summaries.LatestDatasources(spark, new_folder(spark, "latest-datasources"))
    await_all(
        latest.start(stream_table(spark, data_dir, "raw_trips"), _new_schedule(spark))
    )
    return latest.read()


STREAM_LATEST_DATASOURCE_SQL = f"""
SELECT region, count(*) AS trip_count,
       first(datasource ORDER BY departure_time DESC NULLS LAST, datasource NULLS LAST) AS datasource,
       max(departure_time) AS departure_time
FROM {sql.clean_trips_sql()} WHERE region IS NOT NULL GROUP BY region
"""


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trips, regardless of how often or how late duplicates arrive."""
    target_path = new_folder(spark, "distinct-trips")
    await_all(
        ingest.start_deduplication_stream(
            stream_table(spark, data_dir, "raw_trips"),
            target_path,
            _new_schedule(spark),
        )
    )
    return ingest.distinct_trip_table(spark, target_path).read()


STREAM_DEDUP_TRIPS_SQL = (
    f"SELECT DISTINCT {sql.SOURCE_COLUMNS} FROM {sql.clean_trips_sql()}"
)


def stream_validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows to the clean or quarantine table, and return row and error counts per load."""
    router = Gate(spark, new_folder(spark, "clean"), new_folder(spark, "quarantine"))
    await_all(
        ingest.start_validation_stream(
            stream_table(spark, data_dir, "raw_trips"), router, _new_schedule(spark)
        )
    )
    return router.progress_by_load()


STREAM_VALIDATE_TRIPS_SQL = f"""
SELECT load_id, count(*) FILTER (len(errors) = 0) AS accepted_rows,
       count(*) FILTER (len(errors) > 0) AS quarantined_rows, sum(len(errors))::BIGINT AS error_count
FROM {sql.with_errors_sql()} GROUP BY load_id
"""


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the status and progress of every loader run from its event log, without polling."""
    status = monitoring.RunStatus(spark, new_folder(spark, "run-status"))
    await_all(
        status.start(stream_table(spark, data_dir, "load_events"), _new_schedule(spark))
    )
    return status.read()


STREAM_LOAD_STATUS_SQL = """
SELECT run_id, min(file_name) AS file_name,
       CASE WHEN bool_or(event_type = 'failed') THEN 'failed'
            WHEN bool_or(event_type = 'completed')
            THEN if(bool_or(event_type = 'chunk_failed'), 'completed_with_errors', 'completed')
            ELSE 'running' END AS status,
       coalesce(sum(chunk_rows) FILTER (event_type = 'chunk_read'), 0)::BIGINT AS rows_read,
       coalesce(sum(chunk_rows) FILTER (event_type = 'chunk_inserted'), 0)::BIGINT AS rows_inserted,
       count(*) FILTER (event_type = 'chunk_failed') AS failed_chunks,
       min(logged_at) AS first_event_at, max(logged_at) AS last_event_at
FROM (SELECT DISTINCT * FROM load_events) GROUP BY run_id
"""


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for failed loader runs, failed chunks and stalled runs."""
    alerts = monitoring.Alerts(spark, new_folder(spark, "alerts"))
    await_all(
        alerts.start(stream_table(spark, data_dir, "load_events"), _new_schedule(spark))
    )
    return alerts.read()


STREAM_LOAD_ALERTS_SQL = """
WITH lines AS (
    SELECT *, coalesce(lead(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at, event_id),
                       max(logged_at) OVER ()) AS next_at
    FROM (SELECT DISTINCT * FROM load_events))
SELECT event_id, if(event_type = 'failed', 'run_failed', event_type) AS alert, run_id, logged_at
FROM lines WHERE event_type IN ('failed', 'chunk_failed')
UNION ALL
SELECT event_id, 'stalled', run_id, logged_at
FROM lines WHERE event_type NOT IN ('completed', 'failed') AND next_at > logged_at + INTERVAL 15 MINUTE
"""


def stream_chunk_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each chunk's read, enrichment and write events to show where loads spend their time."""
    timings = monitoring.ChunkTimings(spark, new_folder(spark, "chunk-timings"))
    await_all(
        timings.start(
            stream_table(spark, data_dir, "load_events"), _new_schedule(spark)
        )
    )
    return timings.read()


STREAM_CHUNK_TIMINGS_SQL = """
WITH firsts AS (
    SELECT *, if(event_type IN ('chunk_inserted', 'chunk_failed'), 'chunk_inserted', event_type) AS step
    FROM load_events WHERE chunk_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, chunk_no, step ORDER BY logged_at, event_id) = 1)
SELECT run_id, chunk_no, began.chunk_rows, enriched.enrich_seconds,
       coalesce(replace(closed.event_type, 'chunk_', ''), 'open') AS outcome,
       (epoch_us(closed.logged_at) - epoch_us(began.logged_at)) / 1e6 AS total_seconds
FROM (FROM firsts WHERE step = 'chunk_read') began
LEFT JOIN (FROM firsts WHERE step = 'chunk_enriched') enriched USING (run_id, chunk_no)
LEFT JOIN (FROM firsts WHERE step = 'chunk_inserted') closed USING (run_id, chunk_no)
"""
