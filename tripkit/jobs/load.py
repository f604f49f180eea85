"""Load trips into the trip table from files, uploads or landed rows."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripkit import schemas
from tripkit.functions import csv_text
from tripkit.jobs.chunked_load import load_in_chunks
from tripkit.jobs.load_ledger import LoadLedger
from tripkit.jobs.run_log import logged_run
from tripkit.operators.joins import join_lookup, prepare_lookup_with_metrics
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.validation import with_field_errors
from tripkit.sources.tables import BatchTable, IngestLedger, new_batch_name
from tripkit.sources.trip_files import read_trip_files, with_header
from tripkit.sources.uploads import read_uploads
from tripkit.workspace import cached, checkpoint, estimated_bytes

log = logging.getLogger(__name__)

# Approximate number of rows a resumable load writes between ledger commits.
ROWS_PER_COMMIT = 2_000_000_000

LOADED_FILE_SCHEMA = schemas.schema(
    digest=schemas.STRING, upload_id=schemas.LONG, rows_loaded=schemas.LONG
)


@dataclass(frozen=True)
class LoadReport:
    """Row counts and elapsed time for a load."""

    rows_read: int
    rows_written: int
    seconds: float


def trip_table(spark: SparkSession, path: str, **provenance: DataType) -> BatchTable:
    """Return the 13-column trip table at ``path``. The table is created on first load.

    A load may also store ``provenance`` columns such as ``upload_id``. If requested on read, they are null for
    loads that did not write them; otherwise all loads share the same schema. A plain Parquet reader also sees the
    ``batch`` partition column written by each load.
    """
    return BatchTable(
        spark, path, schemas.schema(schemas.schema(**provenance), schemas.TRIP)
    )


def load_files(
    spark: SparkSession,
    path: str,
    target: str,
    geocoder: Geocoder,
    *,
    strict: bool = False,
    run_log: str | None = None,
) -> LoadReport:
    """Read the CSV files under ``path``, enrich the records and append them to the trip table at ``target``.

    By default, unparseable values become nulls. In ``strict`` mode, extra fields or a malformed point or
    timestamp raise ``ValueError`` before anything is written. A failed write raises and adds no rows.
    If ``run_log`` is set, per-chunk progress is written to that table during the load.
    """
    load_start = time.perf_counter()
    table = trip_table(spark, target)

    def read_and_validate() -> DataFrame:
        records = read_trip_files(spark, path)
        if strict and (
            invalid_file := _get_file_errors(records, "source_file")
            .filter("fault IS NOT NULL")
            .first()
        ):
            raise ValueError(f"{invalid_file.fault} in {invalid_file.source_file}")
        return records

    if run_log:
        with logged_run(spark, run_log, path) as run:
            input_bytes = estimated_bytes(
                spark.read.text(path, recursiveFileLookup=True)
            )
            rows_read, rows_written = load_in_chunks(
                read_and_validate(), input_bytes, table, geocoder, run
            )
    else:
        observation = Observation()
        trips = geocoder.enrich(
            read_and_validate().observe(observation, F.count("*").alias("rows"))
        )
        rows_written = table.append(
            trips.sortWithinPartitions(*schemas.TRIP_SORT_COLUMNS)
        )
        rows_read = observation.get["rows"]
    report = LoadReport(rows_read, rows_written, time.perf_counter() - load_start)
    log.info("loaded %s into %s: %s", path, target, report)
    return report


def load_uploads_strictly(
    uploads: DataFrame, target: str, geocoder: Geocoder
) -> DataFrame:
    """Load or reject each upload as a whole, and return its ``status``, ``error`` and ``rows_loaded``.

    The error is the first that applies of ``empty_file``, ``missing_column`` (either coordinate column),
    ``surplus_fields``, ``malformed_point`` and ``bad_time``. Records with too few fields and missing or
    unrecognized points are accepted.
    """
    table = trip_table(uploads.sparkSession, target, upload_id=schemas.LONG)
    batch = new_batch_name()
    with cached(read_uploads(uploads)) as records:
        validation_results = checkpoint(_validate_uploads(uploads, records))
        accepted = join_lookup(
            records,
            validation_results.filter("error IS NULL").select("upload_id"),
            ["upload_id"],
        )
        table.put(geocoder.enrich(accepted, keep=["upload_id"]), batch)
    statuses = validation_results.selectExpr(
        "upload_id",
        "file_name",
        "if(error IS NULL, 'success', 'error') AS status",
        "error",
    )
    return _with_rows_loaded(statuses, table, batch)


def _get_file_errors(records: DataFrame, file_col: str) -> DataFrame:
    """Return the highest-priority strict validation error for each ``file_col`` value as ``fault``, or null if none."""
    error = (
        F.when(F.expr("any(surplus_fields > 0)"), "surplus_fields")
        .when(
            F.expr("any('malformed' IN (origin_fault, destination_fault))"),
            "malformed_point",
        )
        .when(F.expr("any(time_fault = 'malformed')"), "bad_time")
    )
    return with_field_errors(records).groupBy(file_col).agg(error.alias("fault"))


def _validate_uploads(uploads: DataFrame, records: DataFrame) -> DataFrame:
    missing_cols = F.array_except(
        F.lit(["origin_coord", "destination_coord"]),
        csv_text.parse_header_names(F.col("header")),
    )
    header_error = F.when(F.isnull("header"), "empty_file").when(
        F.size(missing_cols) > 0, "missing_column"
    )
    joined = with_header(uploads).join(
        _get_file_errors(records, "upload_id"), "upload_id", "left"
    )
    return joined.select(
        "upload_id", "file_name", header_error.otherwise(F.col("fault")).alias("error")
    )


def _with_rows_loaded(uploads: DataFrame, table: BatchTable, batch: str) -> DataFrame:
    """Add each upload's row count in the written ``batch`` as ``rows_loaded``, without scanning other batches."""
    counts = (
        table.read_batches([batch])
        .groupBy("upload_id")
        .agg(F.count("*").alias("rows_loaded"))
    )
    return uploads.join(counts, "upload_id", "left").fillna({"rows_loaded": 0})


def load_new_uploads(uploads: DataFrame, target: str, geocoder: Geocoder) -> DataFrame:
    """Load uploads not yet ingested into ``target``, deduplicating by content hash regardless of file name.

    Among uploads with identical content, only the earliest is loaded. Return each upload's ``status``, the
    ``loaded_upload_id`` under which its content was ingested, and its own ``rows_loaded``.
    """
    spark = uploads.sparkSession
    table = trip_table(spark, target, upload_id=schemas.LONG)
    ledger = IngestLedger(spark, target, "files", LOADED_FILE_SCHEMA)

    # Deduplicate on digests to avoid shuffling the file contents.
    digests = checkpoint(
        uploads.select(
            "upload_id", "received_at", F.sha2("csv_text", 256).alias("digest")
        )
    )
    earliest_upload_id = F.min_by(
        "upload_id", F.struct("received_at", "upload_id")
    ).alias("upload_id")
    new_uploads = (
        digests.groupBy("digest")
        .agg(earliest_upload_id)
        .join(ledger.read(), "digest", "left_anti")
    )
    new_uploads, metrics = prepare_lookup_with_metrics(new_uploads, count=F.count("*"))
    if metrics["count"]:
        batch = ledger.open_batch()
        records = read_uploads(uploads.join(new_uploads, "upload_id", "left_semi"))
        table.put(geocoder.enrich(records, keep=["upload_id"]), batch)
        ledger.record(_with_rows_loaded(new_uploads, table, batch))

    loaded_uploads = ledger.read().withColumnRenamed("upload_id", "loaded_upload_id")
    return join_lookup(digests, loaded_uploads, ["digest"]).selectExpr(
        "upload_id",
        "if(upload_id = loaded_upload_id, 'loaded', 'skipped') AS status",
        "loaded_upload_id",
        "if(upload_id = loaded_upload_id, rows_loaded, 0) AS rows_loaded",
    )


class ResumableLoad:
    """Loads landed rows into the target exactly once, even across repeated interruptions.

    A load is the set of rows sharing a ``load_id``. Loads are written in groups, and each completed group is
    committed to a ledger. A restart skips committed rows and overwrites the interrupted group's partial output.
    Rows added to a load later are picked up by the next run.
    """

    def __init__(self, spark: SparkSession, target: str, geocoder: Geocoder):
        self.table = trip_table(
            spark, target, row_id=schemas.LONG, load_id=schemas.LONG
        )
        self.ledger = LoadLedger(spark, target)
        self._geocoder = geocoder

    def run(self, landed: DataFrame, rows_per_commit: int = ROWS_PER_COMMIT) -> int:
        """Write the rows of ``landed`` not yet committed to the ledger, and return the number written."""
        pending = self.ledger.pending(landed)
        if not pending.row_count:
            return 0
        rows_written = 0
        for range_filter in _build_load_range_filters(
            pending.rows, math.ceil(pending.row_count / rows_per_commit)
        ):
            rows_written += self.write(pending.rows.filter(range_filter))
            self.ledger.record(pending.parts.filter(range_filter))
            log.info(
                "%d of %d rows loaded into %s",
                rows_written,
                pending.row_count,
                self.table.path,
            )
        return rows_written

    def write(self, df: DataFrame) -> int:
        """Enrich and write one group's rows. They remain uncommitted until the ledger records their loads."""
        return self.table.put(
            self._geocoder.enrich(df, keep=["row_id", "load_id"]),
            self.ledger.open_batch(),
        )

    def summary(self) -> DataFrame:
        """Return per-load counts of all rows, distinct rows, rows with both cities resolved, and same-city rows."""
        trips = self.table.read().filter("load_id IS NOT NULL")
        is_same_city = F.expr(
            "origin_city = destination_city AND origin_country = destination_country"
        )
        return trips.groupBy("load_id").agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("row_id").alias("distinct_rows"),
            F.expr("count(origin_city, destination_city) AS located_rows"),
            F.count_if(is_same_city).alias("same_city_rows"),
        )


def _build_load_range_filters(df: DataFrame, num_groups: int) -> Iterator[Column]:
    """Yield ``load_id`` range predicates that split ``df`` into roughly equal groups and allow data skipping."""
    quantiles = [i / num_groups for i in range(1, num_groups)]
    upper_bounds = (
        df.agg(F.percentile_approx("load_id", quantiles)).first()[0]
        if quantiles
        else []
    )
    above_lower_bound = F.lit(True)
    for upper_bound in sorted(set(upper_bounds)):
        yield above_lower_bound & (F.col("load_id") <= upper_bound)
        above_lower_bound = F.col("load_id") > upper_bound
    yield above_lower_bound
