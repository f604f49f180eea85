"""Parquet tables with idempotent write operations.

Every table is a plain Parquet directory written by Spark's own committer, so a failed write adds no rows.
Tables assume a single writer, except that :meth:`BatchTable.append` calls may run concurrently.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit import schemas
from tripkit.operators.joins import join_null_safe
from tripkit.session import session_settings
from tripkit.sources import folders
from tripkit.workspace import create_literal_df, stage_as_parquet

_LEDGER_BATCH = re.compile(r"ledger-(?P<ledger>\w+)-\d+")

# Compaction interval, in entries for ledgers and in versions for keyed tables.
FOLD_EVERY = 32


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    scope: str = "static",
    mode: str = "overwrite",
) -> int:
    """Write ``rows`` and return the row count. ``scope="dynamic"`` overwrites only the partitions in ``rows``."""
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write.option(
        "partitionOverwriteMode", scope
    )
    writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return observation.get["rows"]


def _delete_run_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory written by this run."""
    file_system, hadoop_path = folders.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


class Table:
    """A table that is overwritten in full or by partition. A missing table reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._incoming = f"{path}/_ledgers/incoming"

    def read(self) -> DataFrame:
        if folders.exists(self.spark, self.path):
            return self.spark.read.schema(self.schema).parquet(self.path)
        return create_literal_df(self.spark, [], self.schema)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        data_pattern = (
            f"{self.partition_by[0]}=*" if self.partition_by else "part-*.parquet"
        )
        folders.check_replaceable(self.spark, self.path, data_pattern)
        return _write(rows.selectExpr(*self.schema.names), self.path, self.partition_by)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which may be derived from this table.

        Spark deletes a partition before moving its replacement in, so the new rows are fully staged first. If the
        job fails in between, no data is lost: :meth:`finish_replacing` commits the staged rows.
        """
        _write(rows.selectExpr(*self.schema.names), self._incoming)
        self._take_incoming()

    def revise_partitions(
        self, rows: DataFrame, report_columns: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`replace_partitions`, but overwrite only partitions with a row flagged as ``changed``.

        Returns the ``report_columns`` of the changed rows. ``rows`` is evaluated only once.
        """
        flagged = rows.selectExpr(*self.schema.names, "changed AS _changed")
        _write(flagged, self._incoming)
        staged = self.spark.read.schema(flagged.schema).parquet(self._incoming)
        changes = stage_as_parquet(
            staged.filter("_changed").select(*report_columns), "changes"
        )
        self._take_incoming()
        return changes

    def finish_replacing(self) -> None:
        """Complete an interrupted :meth:`replace_partitions`. Call this before deriving new rows from the table."""
        entries = folders.list_entries(self.spark, self._incoming)
        if "_SUCCESS" in entries and "_in_place" not in entries:
            rows = self.spark.read.parquet(self._incoming)
            if "_changed" in rows.columns:
                changed_partitions = F.broadcast(
                    rows.filter("_changed").select(*self.partition_by).distinct()
                )
                rows = join_null_safe(
                    rows.drop("_changed"),
                    changed_partitions,
                    self.partition_by,
                    "left_semi",
                )
            # Each task writes to few partitions, so a few concurrent writers are enough to avoid a sort.
            with session_settings(
                self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
            ):
                _write(rows, self.path, self.partition_by, "dynamic")
            folders.ensure_folder(self.spark, f"{self._incoming}/_in_place")

    def _take_incoming(self) -> None:
        """Commit the staged rows and delete the staging directory."""
        self.finish_replacing()
        # Delete the success marker first so that partially deleted staging data is never committed.
        _delete_run_folder(self.spark, f"{self._incoming}/_SUCCESS")
        _delete_run_folder(self.spark, self._incoming)


class BatchTable:
    """A table of named batches, each stored in a ``batch=<name>`` partition.

    Writing an existing batch overwrites it, which makes micro-batch replays and resumed loads idempotent.
    Unpartitioned Parquet files written by another tool are moved into the ``adopted`` batch on the first write.

    If the ``row_id`` column is null or missing, it is derived on read from the file name and row index.
    Derived ids are above 2 ** 62, are stable across reads, and are preserved when batches are rewritten.
    """

    ADOPTED = "adopted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        row_id: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._row_id = row_id
        self._is_laid_out = False
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        return self.read_with_batch().drop("batch")

    def read_with_batch(self) -> DataFrame:
        """Read all rows, including the ``batch`` column."""
        return self._read(
            [self.path] if folders.exists(self.spark, self.path) else [], self.schema
        )

    def read_batches(self, batch_names: Sequence[str]) -> DataFrame:
        """Read the given batches, including the ``batch`` column, without listing other partitions."""
        return self._read([self._folder(name) for name in batch_names], self.schema)

    def read_all_columns(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (default: all), including ``batch`` and any stored columns not in the schema."""
        rows = (
            self.read_with_batch()
            if batch_names is None
            else self.read_batches(batch_names)
        )
        if rows.isEmpty():
            return rows
        paths = (
            [self.path]
            if batch_names is None
            else [self._folder(name) for name in batch_names]
        )
        stored = self.spark.read.options(mergeSchema=True, basePath=self.path).parquet(
            *paths
        )
        return self._read(
            paths, schemas.schema(self.schema, stored.drop(*rows.columns).schema)
        )

    def names(self) -> list[str]:
        """Return the sorted names of all batches, including incomplete ones."""
        entries = folders.list_entries(self.spark, self.path)
        return [
            name.removeprefix("batch=") for name in entries if name.startswith("batch=")
        ]

    def is_finished(self, name: str) -> bool:
        """Return whether the batch is complete: it has a success marker, or has files and no write in progress."""
        entries = folders.list_entries(self.spark, self._folder(name))
        return "_SUCCESS" in entries or (
            bool(entries) and not any(entry.startswith("_") for entry in entries)
        )

    def is_final(self, name: str) -> bool:
        """Return whether no rerun will change the batch: it is complete and recorded in its ledger, if it has one."""
        ledger_match = _LEDGER_BATCH.fullmatch(name)
        if (
            ledger_match
            and IngestLedger(
                self.spark, self.path, ledger_match["ledger"], StructType()
            ).open_batch()
            == name
        ):
            return False
        return self.is_finished(name)

    def put(self, rows: DataFrame, batch: str) -> int:
        """Create or overwrite ``batch`` with ``rows`` and return the row count."""
        self._lay_out()
        self._written.add(batch)
        return _write(rows.selectExpr(*self.schema.names), self._folder(batch))

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as a new batch and return the row count."""
        return self.put(rows, new_batch_name())

    @contextmanager
    def appending(self) -> Iterator[Callable[[DataFrame], int]]:
        """Yield a function that appends rows to a new batch, which is committed atomically if the block succeeds."""
        self._lay_out()
        name = new_batch_name()
        staging_path = f"{self.path}/_ledgers/{name}"
        folders.ensure_folder(self.spark, staging_path)
        try:
            yield lambda rows: _write(
                rows.selectExpr(*self.schema.names), staging_path, mode="append"
            )
            folders.move(self.spark, staging_path, self._folder(name))
        finally:
            _delete_run_folder(self.spark, staging_path)

    def prepare_rewrite(self) -> None:
        """Move unpartitioned files into a batch and recover any interrupted rewrite. Call before selecting batches."""
        self._lay_out()
        Table(self.spark, self.path, self.schema, ["batch"]).finish_replacing()

    def rewrite_batches(
        self, batch_names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite batches with ``transform``, which receives all stored columns and must not leave a batch empty."""
        rows = self.read_all_columns(batch_names)
        Table(self.spark, self.path, rows.schema, ["batch"]).replace_partitions(
            transform(rows)
        )

    def revise(
        self, transform: Callable[[DataFrame], DataFrame], report_columns: Sequence[str]
    ) -> DataFrame:
        """Apply ``transform`` to all rows and rewrite the batches in which it flags a row as ``changed``.

        Returns the ``report_columns`` of the changed rows.
        """
        self.prepare_rewrite()
        rows = self.read_all_columns()
        if not self.names():
            return transform(rows).select(*report_columns)
        return Table(self.spark, self.path, rows.schema, ["batch"]).revise_partitions(
            transform(rows), report_columns
        )

    def remove_rows(self, batch_names: Sequence[str], condition: Column) -> None:
        """Delete the rows matching ``condition`` from the given batches."""
        is_retained = ~condition.eqNullSafe(True)
        non_empty = {
            row.batch
            for row in self.read_batches(batch_names)
            .filter(is_retained)
            .select("batch")
            .distinct()
            .collect()
        }
        if non_empty:
            self.rewrite_batches(
                sorted(non_empty), lambda rows: rows.filter(is_retained)
            )
        for name in set(batch_names) - non_empty:
            self.put(create_literal_df(self.spark, [], self.schema), name)

    def discard_before(self, name: str) -> None:
        """Delete batches written by this instance that sort before ``name``. Batches from other runs are kept."""
        for expired_batch in [batch for batch in self._written if batch < name]:
            _delete_run_folder(self.spark, self._folder(expired_batch))
            self._written.remove(expired_batch)

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        schema = schemas.schema(schema, batch=schemas.STRING)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        options = {} if paths == [self.path] else {"basePath": self.path}
        rows = self.spark.read.schema(schema).options(**options).parquet(*paths)
        if self._row_id is None:
            return rows
        row_id_expr = f"{1 << 62} + shiftrightunsigned(xxhash64(_metadata.file_name), 3) + _metadata.row_index"
        return rows.withColumn(
            self._row_id, F.coalesce(self._row_id, F.expr(row_id_expr))
        )

    def _lay_out(self) -> None:
        """Validate the directory layout and move unpartitioned files into a batch, once per instance."""
        if self._is_laid_out:
            return
        unbatched = [
            name
            for name in folders.list_entries(self.spark, self.path)
            if not name.startswith(("batch=", "_", "."))
        ]
        for name in unbatched:
            if not (name.endswith(".parquet") and name.startswith("part-")):
                raise FileExistsError(
                    f"{self.path} is not a table of batches: it holds {name!r}"
                )
        for name in unbatched:
            folders.ensure_folder(self.spark, self._folder(self.ADOPTED))
            folders.move(
                self.spark,
                f"{self.path}/{name}",
                f"{self._folder(self.ADOPTED)}/{name}",
            )
        self._is_laid_out = True

    def _folder(self, name: str) -> str:
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a batch name may hold only letters, digits, underscores and hyphens, not {name!r}"
            )
        return f"{self.path}/batch={name}"


def new_batch_name() -> str:
    """Generate a unique batch name that sorts chronologically."""
    return f"load-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class IngestLedger:
    """A persistent log of the inputs, such as loads or files, ingested into a table.

    A job writes its rows to the batch named by :meth:`open_batch`, then calls :meth:`record`. If it fails in
    between, the next run gets the same batch name and overwrites the uncommitted rows. The ledger is stored in
    the table's directory, hidden from readers of the table, so the two are copied and dropped together.

    Every :data:`FOLD_EVERY`-th entry compacts all earlier entries, which are then no longer read.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, name: str, schema: StructType
    ):
        self.name = name
        self.schema = schema
        self._entries = BatchTable(spark, f"{table_path}/_ledgers/{name}", schema)

    def read(self) -> DataFrame:
        """Read the inputs from all committed entries."""
        count = self.entry_count()
        last_compaction = max(count - 1, 0) // FOLD_EVERY * FOLD_EVERY
        return self._entries.read_batches(
            [self._entry(entry_no) for entry_no in range(last_compaction, count)]
        ).drop("batch")

    def entry_count(self) -> int:
        """Return the number of entries committed by :meth:`record`."""
        names = self._entries.names()
        return (
            int(names[-1].rpartition("-")[2]) + self._entries.is_finished(names[-1])
            if names
            else 0
        )

    def open_batch(self) -> str:
        """Return the name of the next batch to be recorded."""
        return self._entry(self.entry_count())

    def record(self, inputs: DataFrame) -> None:
        """Record ``inputs`` as ingested, committing the open batch."""
        entry_no = self.entry_count()
        inputs = inputs.select(*self.schema.names)
        self._entries.put(
            inputs if entry_no % FOLD_EVERY else inputs.union(self.read()),
            self._entry(entry_no),
        )
        self._entries.discard_before(self._entry(max(entry_no - 2 * FOLD_EVERY, 0)))

    def _entry(self, entry_no: int) -> str:
        return f"ledger-{self.name}-{entry_no:08d}"


class KeyedTable:
    """A merge-on-read table with one current row per key. Upsert cost scales with the changes, not the table.

    Each numbered version stores only a delta, and reads return the latest row for each key. After
    ``fold_every`` versions, the current rows are compacted into a snapshot. Older versions are no longer read,
    and are deleted at the next compaction, when no reader can still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = FOLD_EVERY,
    ):
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.fold_every = fold_every
        self._versions = BatchTable(spark, path, schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of just before version ``before``."""
        return self._current(self._live_versions(before))

    def upsert(self, changes: DataFrame, version: int, label: str = "") -> None:
        """Upsert ``changes`` by key. Versions must increase, but the latest one may be replayed."""
        if any(name > f"v{version + 1:012d}" for name in self._versions.names()):
            raise ValueError(f"{self.path} is already past version {version}")
        self._versions.put(changes, f"v{version:012d}-changes{label}")
        prior_versions = self._live_versions(version)
        if len(prior_versions) > self.fold_every:
            self._versions.put(self._current(prior_versions), f"v{version:012d}-before")
            self._versions.discard_before(prior_versions[-1])

    def upsert_named(self, changes: DataFrame, name: str) -> None:
        """Upsert ``changes`` as the next version, or overwrite the latest version if it has the same ``name``."""
        latest = max(self._versions.names(), default="v0-")
        is_replay = latest.endswith(f"-changes-{name}")
        self.upsert(
            changes,
            int(latest[1 : latest.index("-")]) + (not is_replay),
            label=f"-{name}",
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a single snapshot of ``rows``, discarding its version history."""
        storage_schema = schemas.schema(self.schema, batch=schemas.STRING)
        snapshot = rows.withColumn(
            "batch", F.lit(f"v{0:012d}-before")
        ).sortWithinPartitions("batch", *self.key)
        Table(rows.sparkSession, self.path, storage_schema, ["batch"]).replace(snapshot)

    def combine(self, versioned_rows: DataFrame) -> DataFrame:
        """Return the latest row for each key. The ``batch`` names must sort from oldest to newest."""
        latest_row = F.max_by(F.struct(*self.schema.names), "batch")
        return (
            versioned_rows.groupBy(*self.key)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )

    def _current(self, versions: Sequence[str]) -> DataFrame:
        rows = self._versions.read_batches(versions)
        return self.combine(rows) if len(versions) > 1 else rows.drop("batch")

    def _live_versions(self, before: int | None) -> list[str]:
        versions = []
        for name in reversed(self._versions.names()):
            if (
                before is None or name < f"v{before:012d}-changes"
            ) and self._versions.is_finished(name):
                versions.append(name)
                if name.partition("-")[2] == "before":
                    break
        return versions
