"""Queries for generating synthetic trip files of any size from observed values and benchmarking their ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripkit.jobs.throughput import measure_loads
from tripkit.plans import resampling
from tripkit.plans.enrichment import Geocoder
from tripkit.queries import shared_sql as sql
from tripkit.sources.dataset import read_table
from tripkit.sources.trip_files import write_csv_files, write_trip_files
from tripkit.workspace import new_folder

MILLION = 1_000_000

# These sizes span a 10x range and run in a few minutes on one machine. A cluster can take 100 million rows or more.
LOAD_TEST_SIZES = (MILLION, 3 * MILLION, 10 * MILLION)


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw regions, datasources and coordinate strings that resampling draws from."""
    counts = resampling.value_counts(
        read_table(spark, data_dir, "raw_trips"), resampling.UNIFORM_FIELDS
    )
    return counts.selectExpr("field AS column_name", "value")


COLUMN_DOMAINS_SQL = " UNION ".join(
    f"SELECT '{name}' AS column_name, {name} AS value FROM raw_trips WHERE {sql.normalize_nulls_sql(name)} IS NOT NULL"
    for name in ("region", "datasource", "origin_coord", "destination_coord")
)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest valid departure times in the raw trips."""
    return resampling.departure_range(read_table(spark, data_dir, "raw_trips"))


TIME_RANGE_SQL = f"""
SELECT min(departure_time) AS min_time, max(departure_time) AS max_time, count(departure_time) AS timed_rows
FROM {sql.clean_trips_sql()}
"""


def resample_domains(
    spark: SparkSession, data_dir: str, rows: int = MILLION, seed: int = 42
) -> DataFrame:
    """Sample ``rows`` records field by field from the raw trips, write them as trip files, and return them."""
    samples = resampling.Resampler(read_table(spark, data_dir, "raw_trips")).draw(
        rows, seed
    )
    write_trip_files(samples, new_folder(spark, "resampled"))
    return samples


def resample_all_columns(
    spark: SparkSession, data_dir: str, rows: int = MILLION, seed: int = 42
) -> DataFrame:
    """Sample ``rows`` records with all 13 columns of the stored trips, write them as CSV files, and return them."""
    samples = resampling.resample_columns(
        read_table(spark, data_dir, "trips").drop("trip_id"), rows, seed
    )
    write_csv_files(samples.drop("sample_no"), new_folder(spark, "resampled"))
    return samples


def ingest_scale_proof(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = LOAD_TEST_SIZES
) -> DataFrame:
    """Benchmark ingestion at each record count in ``sizes``, using files resampled from the raw trips."""
    geocoder = Geocoder(read_table(spark, data_dir, "gazetteer"))
    return measure_loads(read_table(spark, data_dir, "raw_trips"), geocoder, sizes)
