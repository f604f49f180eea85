"""The progress log written by load jobs and consumed by :mod:`tripkit.streaming.monitoring`."""

from __future__ import annotations

import secrets
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.schemas import DOUBLE, INT, LOAD_EVENT, LONG, STRING, schema
from tripkit.sources.tables import BatchTable

# ``chunk_no`` numbers chunks across the whole run; ``file_chunk_no`` numbers them within each source file.
LOG_LINE = schema(
    LOAD_EVENT,
    source_file=STRING,
    file_chunk_no=INT,
    unrecognized_points=LONG,
    total_seconds=DOUBLE,
)

# Interval between heartbeat events, which keep a long-running step from being reported as a stall.
HEARTBEAT_SECONDS = 300.0


def run_log_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, LOG_LINE)


class RunLog:
    """Writes the log events of one run. IDs are random, so concurrent loads can share a log."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = run_log_table(spark, path)
        self._run_id = secrets.randbits(63)

    def note(
        self, event_type: str, df: DataFrame | None = None, **details: object
    ) -> None:
        """Log a single event, or one per row of ``df``. ``details`` are column values shared by all the events."""
        events = self._table.spark.range(1, numPartitions=1) if df is None else df
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        shared_values = {
            "run_id": self._run_id,
            "logged_at": now,
            "event_type": event_type,
            **details,
        }
        missing_fields = [
            field for field in LOG_LINE if field.name not in events.columns
        ]
        columns = {
            field.name: F.lit(shared_values.get(field.name)).cast(field.dataType)
            for field in missing_fields
        }
        event_id = F.xxhash64(F.lit(secrets.randbits(63)), *events.columns)
        self._table.append(events.withColumns(columns | {"event_id": event_id}))


@contextmanager
def logged_run(spark: SparkSession, path: str, file_name: str) -> Iterator[RunLog]:
    """Log the ``with`` block as one run: its start, periodic heartbeats, and its completion or failure."""
    run_log = RunLog(spark, path)
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        while not stop_event.wait(HEARTBEAT_SECONDS):
            run_log.note("working")

    run_log.note("started", file_name=file_name)
    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        try:
            yield run_log
        finally:
            stop_event.set()
            heartbeat_thread.join()
    except Exception as error:
        run_log.note("failed", error_text=str(error))
        raise
    run_log.note("completed")


def chunk_progress(events: DataFrame) -> DataFrame:
    """Return one row per chunk with the row counts and timings logged so far."""

    def row_count_for(event_type: str) -> Column:
        return F.max(F.when(F.col("event_type") == event_type, F.col("chunk_rows")))

    return (
        events.filter("file_chunk_no IS NOT NULL")
        .groupBy("run_id", "source_file", "file_chunk_no")
        .agg(
            row_count_for("chunk_read").alias("rows_read"),
            F.max("unrecognized_points").alias("unrecognized_points"),
            row_count_for("chunk_inserted").alias("rows_inserted"),
            F.max("enrich_seconds").alias("enrich_seconds"),
            F.max("total_seconds").alias("total_seconds"),
        )
    )
