"""Read and land uploads: trip files stored as table rows, each with an ``upload_id`` and its full ``csv_text``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.session import session_settings
from tripkit.sources import folders
from tripkit.sources.trip_files import extract_raw_fields, explode_csv_records

# Uploads are repartitioned in chunks of this many consecutive records.
RECORDS_PER_CHUNK = 1000

# Approximate chunk and Arrow batch size when writing uploads, regardless of their size or number.
PIECE_BYTES = 1 << 20


def read_uploads(uploads: DataFrame, keep: Sequence[str] = ("upload_id",)) -> DataFrame:
    """Parse uploads into one row per record, with the ``keep`` columns, five raw fields and ``surplus_fields``.

    Records are repartitioned before any expensive processing, so a large upload is spread across many tasks.
    """
    records = explode_csv_records(uploads.select(*keep, "csv_text"))
    return extract_raw_fields(
        records.repartition(
            *keep, F.floor(F.col("record_no") / RECORDS_PER_CHUNK)
        ).drop("record_no")
    )


def land_uploads(uploads: DataFrame, landing_dir: str) -> int:
    """Write each upload, byte for byte, to ``upload-<id>.csv`` in ``landing_dir`` and return the upload count.

    Each file is written under a hidden temporary name and then renamed, so a stream watching the directory
    never sees a partial file and task retries are idempotent.
    """
    # PyArrow expects the s3 scheme rather than Hadoop's s3a or s3n.
    landing_uri = re.sub(
        r"^s3[an]:", "s3:", folders.ensure_folder(uploads.sparkSession, landing_dir)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(landing_uri)
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        file_count = 0
        for chunk in chunks:
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                file.write(chunk["bytes"])
                while chunk["goes_on"]:
                    chunk = next(chunks)
                    file.write(chunk["bytes"])
            file_system.move(temp_path, f"{root}/upload-{chunk['upload_id']}.csv")
            file_count += 1
        yield pa.record_batch({"saved": [file_count]})

    payloads = uploads.selectExpr("upload_id", "binary(csv_text) AS bytes")
    chunked = payloads.selectExpr(
        "*", f"explode(sequence(1, greatest(length(bytes), 1), {PIECE_BYTES})) AS start"
    ).selectExpr(
        "upload_id",
        f"substring(bytes, start, {PIECE_BYTES}) AS bytes",
        f"length(bytes) - start >= {PIECE_BYTES} AS goes_on",
    )
    with session_settings(
        uploads.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(PIECE_BYTES)},
    ):
        return (
            chunked.mapInArrow(write_partition, "saved long")
            .agg(F.sum("saved"))
            .first()[0]
            or 0
        )


def landed_upload_id() -> Column:
    """Extract the ``upload_id`` from a ``source_file`` path written by :func:`land_uploads`."""
    return (
        F.regexp_extract("source_file", r"/upload-(-?\d+)\.csv\z", 1)
        .try_cast("long")
        .alias("upload_id")
    )
