"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripkit import schemas

INPUT_TABLES = {
    "trips": schemas.STORED_TRIP,
    "raw_trips": schemas.LANDED_TRIP,
    "trip_files": schemas.UPLOAD,
    "gazetteer": schemas.PLACE,
    "average_requests": schemas.AVERAGE_REQUEST,
    "load_events": schemas.LOAD_EVENT,
}

# Per-core input limit for each micro-batch, so that a restart during a backlog loses little work.
BATCH_BYTES_PER_CORE = 512 << 20

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`INPUT_TABLES` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a rate-limited file stream reader that picks up new files regardless of their modification time."""
    num_cores = spark.sparkContext.defaultParallelism
    # With the default value, every micro-batch launches one task per file just for file listing.
    # The setting is read from the session while the stream runs, so it must remain set.
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, 4 * num_cores)
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * num_cores, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`INPUT_TABLES` as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory as a stream, including both existing and newly added files."""
    # A file stream source rejects a single file path, but accepts a glob pattern that matches one.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        rate_limited_reader(spark)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)
    )
