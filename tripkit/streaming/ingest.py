"""Streaming trip ingestion: file loading, validation of landed rows, and deduplication."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripkit import schemas
from tripkit.jobs.load import trip_table
from tripkit.jobs.quarantine import Gate
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans.cleaning import clean
from tripkit.plans.enrichment import Geocoder
from tripkit.sources import folders
from tripkit.sources.dataset import rate_limited_reader
from tripkit.sources.tables import BatchTable, KeyedTable
from tripkit.sources.trip_files import read_lines, parse_lines
from tripkit.streaming.runner import Batch, Schedule, deduplicate_stream
from tripkit.workspace import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchProgress:
    """Row counts for one micro-batch."""

    batch_no: int
    accepted_rows: int
    quarantined_rows: int = 0


Subscriber = Callable[[BatchProgress], object]


class ProgressLog:
    """A per-stream log of the :class:`BatchProgress` of every micro-batch written to the ``target`` table."""

    COLUMNS = schemas.schema(
        batch_no=schemas.LONG, accepted_rows=schemas.LONG, quarantined_rows=schemas.LONG
    )

    def __init__(
        self, spark: SparkSession, target: str, subscribers: Sequence[Subscriber] = ()
    ):
        self._spark = spark
        self._path = f"{target}/_ledgers/progress"
        self._subscribers = subscribers
        self._tables: dict[str, KeyedTable] = {}

    def read(self) -> DataFrame:
        stream_logs = (
            self._table(stream_id).read()
            for stream_id in folders.list_entries(self._spark, self._path)
        )
        return reduce(
            DataFrame.union,
            stream_logs,
            create_literal_df(self._spark, [], self.COLUMNS),
        )

    def publish(self, progress: BatchProgress, batch: Batch) -> None:
        """Store the progress and notify subscribers. They are notified again if the batch is replayed."""
        self._table(batch.stream_id).upsert(
            create_literal_df(self._spark, [astuple(progress)], self.COLUMNS),
            batch.number,
        )
        log.info("%s: %s", self._path, progress)
        for subscriber in self._subscribers:
            subscriber(progress)

    def _table(self, stream_id: str) -> KeyedTable:
        table = KeyedTable(
            self._spark, f"{self._path}/{stream_id}", self.COLUMNS, ["batch_no"]
        )
        return self._tables.setdefault(stream_id, table)


def streamed_trip_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the trip table with an additional ``source_file`` column for streamed rows."""
    return trip_table(spark, path, source_file=schemas.STRING)


def watch_folder(
    spark: SparkSession,
    source_dir: str,
    target: str,
    geocoder: Geocoder,
    config: Schedule,
    subscribers: Sequence[Subscriber] = (),
) -> StreamingQuery:
    """Load each CSV file arriving in ``source_dir`` into the ``target`` trip table, exactly once.

    Files must appear atomically: write them under a name starting with a dot or an underscore, then rename them.
    """
    table = streamed_trip_table(spark, target)
    progress_log = ProgressLog(spark, target, subscribers)

    def load_batch(batch: Batch) -> None:
        trips = geocoder.enrich(parse_lines(batch.rows), keep=["source_file"])
        row_count = table.put(
            trips.sortWithinPartitions(*schemas.TRIP_SORT_COLUMNS), batch.name
        )
        progress_log.publish(BatchProgress(batch.number, row_count), batch)

    return config.start(read_lines(rate_limited_reader(spark), source_dir), load_batch)


def start_validation_stream(
    raw_trips: DataFrame,
    router: Gate,
    config: Schedule,
    subscribers: Sequence[Subscriber] = (),
) -> StreamingQuery:
    """Route each row to the clean or quarantine table. Replay recovers from a failure between the two writes."""
    progress_log = ProgressLog(raw_trips.sparkSession, router.clean.path, subscribers)

    def route_batch(batch: Batch) -> None:
        counts = router.route(ensure_parallelism(batch.rows), batch.name)
        progress_log.publish(BatchProgress(batch.number, *astuple(counts)), batch)

    return config.start(raw_trips, route_batch)


def distinct_trip_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of :func:`start_deduplication_stream`."""
    return BatchTable(spark, path, schemas.CLEAN_TRIP)


def start_deduplication_stream(
    raw_trips: DataFrame, target: str, config: Schedule
) -> StreamingQuery:
    """Append the first occurrence of each trip to ``target``. Deduplication state persists across restarts."""
    return config.append_to(
        deduplicate_stream(clean(raw_trips)),
        distinct_trip_table(raw_trips.sparkSession, target),
    )
