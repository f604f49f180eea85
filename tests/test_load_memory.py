"""Tests that Arrow batches in Python workers stay small during a load, regardless of file size or count."""

from __future__ import annotations

from functools import wraps
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_dataframe,
    make_landed_row,
    record,
    make_trip_csv,
    make_upload,
    write_files,
)
from tripkit.schemas import LANDED_TRIP, UPLOAD
from tripkit.sources.trip_files import read_trip_files
from tripkit.sources.uploads import land_uploads

MEGABYTE = 1 << 20


@pytest.fixture(autouse=True)
def small_batches_only(spark, monkeypatch):
    """Fail any task whose Arrow function receives or yields a batch larger than three megabytes."""

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 * MEGABYTE:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def with_size_check(func):
        @wraps(func)
        def wrapper(batches):
            return check_batch_sizes(func(check_batch_sizes(batches)))

        return wrapper

    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda self, func, schema: map_in_arrow(self, with_size_check(func), schema),
    )
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(with_size_check(func), return_type),
    )


def test_land_uploads_writes_in_chunks_and_preserves_bytes(spark, tmp_path):
    contents = [
        "",
        "x" * MEGABYTE,
        "x" * (MEGABYTE + 1),
        "€" * 2 * MEGABYTE,
        *["y" * 100_000] * 50,
    ]
    uploads_df = make_dataframe(
        spark,
        UPLOAD,
        [make_upload(upload_id, text) for upload_id, text in enumerate(contents)],
    )
    assert land_uploads(uploads_df.coalesce(1), str(tmp_path)) == len(contents)
    for upload_id, text in enumerate(contents):
        assert Path(tmp_path, f"upload-{upload_id}.csv").read_bytes() == text.encode()
    assert land_uploads(uploads_df.limit(0), str(tmp_path)) == 0


def test_large_file_is_read_in_small_batches(spark, tmp_path):
    source_dir = write_files(tmp_path, large=make_trip_csv(*[record()] * 100_000))
    assert read_trip_files(spark, source_dir).count() == 100_000


def test_large_partition_is_geocoded_in_small_batches(spark, geocoder):
    landed_df = make_dataframe(spark, LANDED_TRIP, [make_landed_row(1)]).withColumn(
        "row_id", F.expr("explode(sequence(1, 100000))")
    )
    assert geocoder.enrich(landed_df).filter("origin_city = 'Aston'").count() == 100_000
