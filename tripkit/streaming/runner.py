"""Run streaming queries with exactly-once output across restarts.

Spark replays the last micro-batch after a crash. Every sink here names its output after the batch, so the
replay overwrites the first attempt. No stream sets a watermark, because late rows must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripkit.session import session_settings
from tripkit.sources.tables import BatchTable, KeyedTable

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a stream."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def name(self) -> str:
        """A batch name that is stable across replays and unique across streams."""
        return f"stream-{self.stream_id}-{self.number:012d}"


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location (``progress``) and trigger settings.

    With an ``interval`` such as ``"30 seconds"``, the stream runs until stopped. Without one, it processes all
    available data and terminates; the next run with the same ``progress`` resumes from the checkpoint.
    """

    progress: str
    interval: str | None = None

    def part(self, name: str) -> Schedule:
        """Return a config with its own checkpoint subdirectory, for one stream of a multi-stream job."""
        return replace(self, progress=f"{self.progress}/{name}")

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[Batch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start ``stream`` and call ``batch_handler`` for every micro-batch."""

        def process_batch(rows: DataFrame, batch_no: int) -> None:
            stream_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(Batch(rows, batch_no, stream_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with session_settings(
            stream.sparkSession, _get_missing_defaults(stream.sparkSession)
        ):
            return writer.option("checkpointLocation", self.progress).start()

    def append_to(self, stream: DataFrame, table: BatchTable) -> StreamingQuery:
        """Append every micro-batch to ``table``, exactly once."""
        return self.start(stream, lambda batch: table.put(batch.rows, batch.name))

    def keep_current(self, aggregate: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the rows of ``aggregate`` updated by each micro-batch into ``table``."""
        return self.start(
            aggregate,
            lambda batch: table.upsert(batch.rows, batch.number),
            mode="update",
        )


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    # The number of state partitions is fixed on the first run; they are never coalesced or split later.
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate ``stream`` on ``key_columns`` (default: all columns), however late the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every row, which would send all copies of a hot key to a single task.
    To limit this skew, identical rows are first deduplicated map-side. The state store holds a fixed-size
    SHA-256 digest of each key, regardless of its length.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    key_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in key_columns or stream.columns))
    )
    hashed = stream.mapInArrow(deduplicate_within_batches, stream.schema).withColumn(
        "_digest", F.unhex(F.sha2(key_json, 256))
    )
    return hashed.dropDuplicates(["_digest"]).drop("_digest")
