"""Load throughput benchmarks on resampled trip files of increasing size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripkit import schemas
from tripkit.jobs.load import load_files
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.resampling import Resampler
from tripkit.sources.trip_files import write_trip_files
from tripkit.workspace import create_literal_df, scratch_folder

MEASUREMENT_SCHEMA = schemas.schema(
    records=schemas.LONG,
    rows_written=schemas.LONG,
    seconds=schemas.DOUBLE,
    rows_per_second=schemas.DOUBLE,
)

# Size of an unreported warm-up load, which keeps worker startup and compilation out of the measurements.
WARM_UP_RECORDS = 20_000


def measure_loads(
    source: DataFrame, geocoder: Geocoder, sizes: Sequence[int], seed: int = 0
) -> DataFrame:
    """For each size, resample ``source`` into CSV files and time their load into a new trip table.

    The files and table for each size are deleted before the next size is measured.
    """
    spark = source.sparkSession
    resampler = Resampler(source)
    measurements = []
    for num_records in (WARM_UP_RECORDS, *sizes):
        with scratch_folder(spark, "load-test") as folder:
            write_trip_files(resampler.draw(num_records, seed), f"{folder}/files")
            report = load_files(spark, f"{folder}/files", f"{folder}/trips", geocoder)
        measurements.append(
            (
                num_records,
                report.rows_written,
                report.seconds,
                report.rows_written / report.seconds,
            )
        )
    return create_literal_df(spark, measurements[1:], MEASUREMENT_SCHEMA)
