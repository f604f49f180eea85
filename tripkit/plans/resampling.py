"""Synthetic trip data of any size for load tests, with each field sampled independently from observed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.text import is_missing, quoted
from tripkit.functions.times import format_time
from tripkit.operators.draws import WeightedSampler, random_below
from tripkit.plans.cleaning import conform_to_schema
from tripkit.schemas import RAW_TRIP

# These fields are sampled uniformly from their distinct values, regardless of frequency.
UNIFORM_FIELDS = ("region", "datasource", "origin_coord", "destination_coord")

SECONDS_PER_DAY = 86_400
SAMPLES_PER_TASK = 2_000_000


def value_counts(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct non-missing ``value`` per ``field``, in a single scan."""
    unpivoted = raw_df.unpivot([], list(fields), "field", "value")
    return unpivoted.filter(~is_missing("value")).groupBy("field", "value").count()


def departure_range(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the minimum, maximum and count of valid departure times."""
    time_col = F.col("departure_time")
    departures = conform_to_schema(raw_df, columns=["departure_time"])
    return departures.agg(
        F.min(time_col).alias("min_time"),
        F.max(time_col).alias("max_time"),
        F.count(time_col).alias("timed_rows"),
    )


class Resampler:
    """Samples any number of raw trips from the values of a source DataFrame, which is read once.

    ``datetime`` strings are sampled in proportion to their frequency. If the source has ``departure_time``, times
    are generated instead: the earliest departure plus random offsets in whole days (within its range) and seconds.
    Fields that are absent from the source or have only missing values are null.
    """

    def __init__(self, source: DataFrame):
        self._spark = source.sparkSession
        self._span = (
            _DepartureSpan(source) if "departure_time" in source.columns else None
        )
        fields = UNIFORM_FIELDS if self._span else (*UNIFORM_FIELDS, "datetime")
        missing_columns = {
            name: F.lit(None).cast("string")
            for name in fields
            if name not in source.columns
        }
        counts = value_counts(source.withColumns(missing_columns), fields)
        weights = counts.selectExpr(
            "field", "value", "if(field = 'datetime', count, 1) AS weight"
        )
        self._domains = WeightedSampler(weights, fields)

    def draw(self, num_rows: int, seed: int = 0) -> DataFrame:
        """Sample ``num_rows`` trips, numbered by ``sample_no`` from 1. Deterministic for the same seed and source rows."""
        samples = self._domains.draw(
            _sample_numbers(self._spark, num_rows), "sample_no", seed
        )
        if self._span:
            samples = samples.withColumn(
                "datetime", format_time(self._span.fresh_time(seed))
            )
        return samples.select("sample_no", *RAW_TRIP.names)


def resample_columns(source: DataFrame, num_rows: int, seed: int = 0) -> DataFrame:
    """Sample each column of ``source`` independently to generate ``num_rows`` rows, numbered by ``sample_no`` from 1.

    :data:`UNIFORM_FIELDS` and ``city`` are sampled uniformly from their distinct values, ``departure_time`` is generated
    over its range, and other columns are weighted by frequency. Only nulls are excluded; all-null columns stay null.
    """
    # Cast to string to process all column types in one pass, using positional aliases to avoid name collisions.
    fields_by_alias = {
        f"field_{index}": field
        for index, field in enumerate(source.schema)
        if field.name != "departure_time"
    }
    samples = _sample_numbers(source.sparkSession, num_rows)
    if fields_by_alias:
        string_df = source.select(
            *(
                F.col(quoted(field.name)).cast("string").alias(alias)
                for alias, field in fields_by_alias.items()
            )
        )
        counts = (
            string_df.unpivot([], list(fields_by_alias), "field", "value")
            .dropna()
            .groupBy("field", "value")
            .count()
        )
        is_uniform = F.col("field").isin(
            [
                alias
                for alias, field in fields_by_alias.items()
                if field.name in (*UNIFORM_FIELDS, "city")
            ]
        )
        weights = counts.select(
            "field",
            "value",
            F.when(is_uniform, 1).otherwise(F.col("count")).alias("weight"),
        )
        samples = WeightedSampler(weights, list(fields_by_alias)).draw(
            samples, "sample_no", seed
        )

    output_columns = {
        field.name: F.col(alias).cast(field.dataType)
        for alias, field in fields_by_alias.items()
    }
    if "departure_time" in source.columns:
        output_columns["departure_time"] = _DepartureSpan(
            source.select("departure_time")
        ).fresh_time(seed)
    return samples.select(
        "sample_no", *(output_columns[name].alias(name) for name in source.columns)
    )


def _sample_numbers(spark: SparkSession, num_rows: int) -> DataFrame:
    if num_rows < 0:
        raise ValueError("the number of rows cannot be negative")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // SAMPLES_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF("sample_no")


class _DepartureSpan:
    """A source's earliest departure, truncated to seconds, and the number of whole days until its latest departure."""

    def __init__(self, source: DataFrame):
        bounds = [
            "substring_index(string(min_time), '.', 1)",
            "coalesce(extract(DAY FROM max_time - min_time), 0)",
        ]
        self._earliest, self._whole_days = (
            departure_range(source).selectExpr(*bounds).first()
        )

    def fresh_time(self, seed: int) -> Column:
        days = random_below(self._whole_days + 1, seed, "day", "sample_no").cast("int")
        seconds = random_below(SECONDS_PER_DAY, seed, "second", "sample_no")
        return F.lit(self._earliest).cast("timestamp_ntz") + F.make_dt_interval(
            days=days, secs=seconds
        )
