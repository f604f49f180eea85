"""Live status, timings and alerts for loader runs, streamed from their progress log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripkit.plans import load_log
from tripkit.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from tripkit.sources.tables import BatchTable, KeyedTable
from tripkit.streaming.runner import Batch, Schedule, deduplicate_stream
from tripkit.workspace import checkpoint


class RunStatus(KeyedTable):
    """The status and progress of every loader run."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            run_id=LONG,
            file_name=STRING,
            status=STRING,
            rows_read=LONG,
            rows_inserted=LONG,
            failed_chunks=LONG,
            first_event_at=TIMESTAMP_NTZ,
            last_event_at=TIMESTAMP_NTZ,
        )
        super().__init__(spark, path, table_schema, key=["run_id"])

    def start(
        self,
        events: DataFrame,
        config: Schedule,
        subscribers: Sequence[Callable[[DataFrame], object]] = (),
    ) -> StreamingQuery:
        """Start a stream that upserts the run statuses changed by each batch and publishes them to subscribers."""

        def publish_status(batch: Batch) -> None:
            # Without a checkpoint, every action on the batch would rerun its stateful operators.
            updates = checkpoint(batch.rows) if subscribers else batch.rows
            self.upsert(updates, batch.number)
            for subscriber in subscribers:
                subscriber(updates)

        projected = events.select(
            "event_id", "run_id", "logged_at", "event_type", "file_name", "chunk_rows"
        )
        return config.start(
            load_log.run_status(deduplicate_stream(projected, ["event_id"])),
            publish_status,
            mode="update",
        )


class ChunkTimings(KeyedTable):
    """Enrichment and total durations for each chunk of each run."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            run_id=LONG,
            chunk_no=INT,
            chunk_rows=LONG,
            enrich_seconds=DOUBLE,
            outcome=STRING,
            total_seconds=DOUBLE,
        )
        super().__init__(spark, path, table_schema, key=["run_id", "chunk_no"])

    def start(self, events: DataFrame, config: Schedule) -> StreamingQuery:
        return config.keep_current(load_log.chunk_timings(events), self)


class Alerts:
    """Alerts for failed runs, failed chunks and stalled runs.

    Stalls are detected in event time, using the latest log timestamp across all runs. A stall alert is pending
    until event time passes its due time, and is then raised. It is retracted if a late event disproves the stall.
    """

    COLUMNS = schema(event_id=LONG, alert=STRING, run_id=LONG, logged_at=TIMESTAMP_NTZ)
    KEY = ("run_id", "alert", "slot")

    def __init__(self, spark: SparkSession, path: str):
        candidate_schema = schema(
            self.COLUMNS, slot=LONG, due_at=TIMESTAMP_NTZ, is_disproved=BOOLEAN
        )
        self._alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            schema(self.COLUMNS, slot=LONG, is_raised=BOOLEAN),
            self.KEY,
        )
        # Pending candidates per batch. They include the latest event, so they also track the current event time.
        self._waiting = BatchTable(spark, f"{path}/waiting", candidate_schema)

    def read(self) -> DataFrame:
        """Read the active alerts, each with the event that triggered it."""
        return self._alerts.read().filter("is_raised").select(*self.COLUMNS.names)

    def start(self, events: DataFrame, config: Schedule) -> StreamingQuery:
        return config.start(
            load_log.alert_candidates(events), self._update, mode="update"
        )

    def _update(self, batch: Batch) -> None:
        join_keys = list(self.KEY)
        updates = checkpoint(batch.rows)
        previous_batch, current_batch = (
            f"before-{batch_no:012d}" for batch_no in (batch.number, batch.number + 1)
        )
        pending = self._waiting.read_batches(
            [previous_batch] if batch.number else []
        ).drop("batch")
        candidates = updates.unionByName(pending.join(updates, join_keys, "left_anti"))
        max_event_time = candidates.agg(F.max("logged_at").cast("string")).first()[0]
        is_due = F.isnull("due_at") | (
            F.col("due_at") < F.lit(max_event_time).cast(TIMESTAMP_NTZ)
        )
        evaluated = candidates.withColumn("is_raised", is_due & ~F.col("is_disproved"))

        active_alerts = self._alerts.read(before=batch.number).filter("is_raised")
        retracted_alerts = evaluated.filter("NOT is_raised").join(
            active_alerts, join_keys, "left_semi"
        )
        self._alerts.upsert(
            evaluated.filter("is_raised").unionByName(retracted_alerts), batch.number
        )
        self._waiting.put(candidates.filter(~is_due), current_batch)
        self._waiting.discard_before(previous_batch)
