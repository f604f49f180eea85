"""Load trips in stages, logging the read, enrichment and insert of each chunk as they happen.

Chunks are processed in size-bounded groups called waves, and all chunks in a wave report the same timings. Separating
the stages requires two temporary copies of the data, so a load without a run log runs as a single job instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.jobs.run_log import RunLog
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.validation import with_field_errors
from tripkit.schemas import RAW_TRIP, TRIP_SORT_COLUMNS
from tripkit.sources.tables import BatchTable
from tripkit.workspace import checkpoint_with_metrics, scratch_folder

CHUNK_RECORDS = 50_000

# Approximate input bytes per core in each wave.
WAVE_BYTES_PER_CORE = 256 << 20

_CHUNK = ["source_file", "file_chunk_no"]


def load_in_chunks(
    records: DataFrame,
    input_bytes: int,
    table: BatchTable,
    geocoder: Geocoder,
    run_log: RunLog,
) -> tuple[int, int]:
    """Enrich ``records`` and append them to ``table`` atomically. Return the number of rows read and written."""
    spark = records.sparkSession
    load_start = time.perf_counter()
    num_waves = (
        input_bytes // (WAVE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism) + 1
    )
    chunk_no = F.expr(f"int((record_no - 1) DIV {CHUNK_RECORDS} + 1) AS file_chunk_no")
    records = records.select("source_file", chunk_no, *RAW_TRIP.names)
    records = records.withColumn("wave", F.pmod(F.hash(*_CHUNK), F.lit(num_waves)))

    with scratch_folder(spark, "chunks") as chunks_dir, table.appending() as append:
        records.write.parquet(f"{chunks_dir}/read", partitionBy="wave")
        records = spark.read.schema(records.schema).parquet(f"{chunks_dir}/read")
        # There is only one row per chunk of each file, so a single-partition window is fine.
        chunks = _count_rows_per_chunk(records, "wave").withColumn(
            "chunk_no", F.row_number().over(Window.orderBy("wave", *_CHUNK))
        )
        chunks, read_metrics = checkpoint_with_metrics(chunks, rows=F.sum("chunk_rows"))
        run_log.note("chunk_read", chunks)

        chunk_numbers, rows_written = chunks.select(*_CHUNK, "chunk_no"), 0
        for wave in range(num_waves):
            with scratch_folder(spark, "wave") as wave_dir:
                wave_records, wave_start = (
                    records.filter(F.col("wave") == wave),
                    time.perf_counter(),
                )
                geocoder.enrich(wave_records, keep=_CHUNK).write.parquet(
                    f"{wave_dir}/enriched"
                )
                elapsed = time.perf_counter() - wave_start
                run_log.note(
                    "chunk_enriched",
                    _count_unrecognized_points(wave_records).join(
                        chunk_numbers, _CHUNK
                    ),
                    enrich_seconds=elapsed,
                )

                trips = spark.read.parquet(f"{wave_dir}/enriched")
                rows_written += append(trips.sortWithinPartitions(*TRIP_SORT_COLUMNS))
                elapsed = time.perf_counter() - load_start
                run_log.note(
                    "chunk_inserted",
                    _count_rows_per_chunk(trips).join(chunk_numbers, _CHUNK),
                    total_seconds=elapsed,
                )
    return read_metrics["rows"] or 0, rows_written


def _count_rows_per_chunk(rows: DataFrame, *extra_group_cols: str) -> DataFrame:
    return rows.groupBy(*_CHUNK, *extra_group_cols).agg(
        F.count("*").alias("chunk_rows")
    )


def _count_unrecognized_points(records: DataFrame) -> DataFrame:
    count_expr = "count_if(origin_fault = 'unrecognized') + count_if(destination_fault = 'unrecognized')"
    return (
        with_field_errors(records)
        .groupBy(*_CHUNK)
        .agg(F.expr(count_expr).alias("unrecognized_points"))
    )
