"""Run status, chunk timings and alerts derived from the loader's progress log.

Each function is a single aggregation that is independent of event order. It therefore works on both batch and
streaming input, and the events of a very long run are partially aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.times import epoch_micros, seconds_between

# A run is stalled if it has not ended and logs nothing for longer than this.
STALL_TIMEOUT = timedelta(minutes=15)


def _is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def run_status(distinct_events: DataFrame) -> DataFrame:
    """Return the status and progress of each run. Events must already be deduplicated."""
    failed_chunks = F.count_if(_is_event_type("chunk_failed"))
    status = (
        F.when(F.max(_is_event_type("failed")), "failed")
        .when(~F.max(_is_event_type("completed")), "running")
        .when(failed_chunks > 0, "completed_with_errors")
        .otherwise("completed")
    )
    rows_read, rows_inserted = (
        F.coalesce(
            F.sum(F.when(_is_event_type(event_type), F.col("chunk_rows"))), F.lit(0)
        )
        for event_type in ("chunk_read", "chunk_inserted")
    )
    return distinct_events.groupBy("run_id").agg(
        F.min("file_name").alias("file_name"),
        status.alias("status"),
        rows_read.alias("rows_read"),
        rows_inserted.alias("rows_inserted"),
        failed_chunks.alias("failed_chunks"),
        F.min("logged_at").alias("first_event_at"),
        F.max("logged_at").alias("last_event_at"),
    )


def chunk_timings(events: DataFrame) -> DataFrame:
    """Return the row count, enrichment seconds, outcome and total seconds of each chunk that was read."""

    def get_first_event(value_col: str, *event_types: str) -> Column:
        return F.min(
            F.when(
                _is_event_type(*event_types),
                F.struct("logged_at", "event_id", value_col),
            )
        )

    chunks = (
        events.filter("chunk_no IS NOT NULL")
        .groupBy("run_id", "chunk_no")
        .agg(
            get_first_event("chunk_rows", "chunk_read").alias("read"),
            get_first_event("enrich_seconds", "chunk_enriched").alias("enriched"),
            get_first_event("event_type", "chunk_inserted", "chunk_failed").alias(
                "closed"
            ),
        )
    )
    outcome = F.when(F.isnull("closed"), "open").when(
        F.col("closed.event_type") == "chunk_failed", "failed"
    )
    return chunks.filter("read IS NOT NULL").select(
        "run_id",
        "chunk_no",
        "read.chunk_rows",
        "enriched.enrich_seconds",
        outcome.otherwise("inserted").alias("outcome"),
        seconds_between(F.col("read.logged_at"), F.col("closed.logged_at")).alias(
            "total_seconds"
        ),
    )


def alert_candidates(events: DataFrame) -> DataFrame:
    """Return the events that may trigger an ``alert``, keyed by ``run_id``, ``alert`` and ``slot``.

    For failures, the slot is the event ID. For stalls, it is a tumbling window of length :data:`STALL_TIMEOUT`.
    Only a window's last event can precede a gap longer than the timeout, and only the next window's first event
    is needed to rule that out (``is_disproved``). Assigning each event to its own window and the previous one
    therefore avoids sorting the run. A stall that is not disproved becomes an alert once the log's event time
    passes its ``due_at``.
    """
    event_micros = epoch_micros(F.col("logged_at"))
    timeout_micros = STALL_TIMEOUT // timedelta(microseconds=1)
    slot_start = event_micros - F.pmod(event_micros, timeout_micros)
    failure_type = F.when(_is_event_type("failed"), "run_failed").when(
        _is_event_type("chunk_failed"), "chunk_failed"
    )
    stack_expr = (
        f"stack(3, 'stalled', own_slot, true, 'stalled', own_slot - {timeout_micros}, false, failure, event_id, true)"
        " AS (alert, slot, is_own)"
    )
    keyed_events = (
        events.withColumns({"own_slot": slot_start, "failure": failure_type})
        .selectExpr("*", stack_expr)
        .filter("alert IS NOT NULL")
    )
    slots = keyed_events.groupBy("run_id", "alert", "slot").agg(
        F.max(
            F.when(F.col("is_own"), F.struct("logged_at", "event_id", "event_type"))
        ).alias("last"),
        F.min(F.when(~F.col("is_own"), F.col("logged_at"))).alias("next_at"),
    )
    is_stall = F.col("alert") == "stalled"
    due_at = F.col("logged_at") + F.lit(STALL_TIMEOUT)
    has_event_within_timeout = F.coalesce(F.col("next_at") <= due_at, F.lit(False))
    return (
        slots.filter("last IS NOT NULL")
        .select("*", "last.*")
        .select(
            "event_id",
            "alert",
            "run_id",
            "logged_at",
            "slot",
            F.when(is_stall, due_at).alias("due_at"),
            (
                is_stall
                & (_is_event_type("completed", "failed") | has_event_within_timeout)
            ).alias("is_disproved"),
        )
    )
