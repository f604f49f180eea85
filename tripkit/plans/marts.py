"""The staging view and the two marts built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.times import daily_average, time_of_day, week_start_timestamp
from tripkit.schemas import ENDPOINTS, TRIP, TRIP_KEY_COLUMNS

STAGED_COLUMNS = [
    *TRIP_KEY_COLUMNS,
    *(f"{side}_{part}" for side in ENDPOINTS for part in ("city", "country")),
    *(f"{side}_{part}" for side in ENDPOINTS for part in ("latitude", "longitude")),
]
STAGED_CASTS = [
    f"CAST({name} AS {TRIP[name].dataType.simpleString()}) AS {name}"
    for name in STAGED_COLUMNS
]

ROUTE_KEY = ["origin_city", "destination_city", "time_of_day"]


def to_staging_schema(trips: DataFrame) -> DataFrame:
    """Cast the 13 trip columns to their schema types, place names before coordinates, without filtering or cleaning."""
    return trips.selectExpr(*STAGED_CASTS)


def weekly_counts(trips: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Compute ``trip_count`` and ``avg_trips_per_day``, grouped on ``by`` and ``week``, including null keys."""
    counts = trips.groupBy(*by, week_start_timestamp()).agg(
        F.count("*").alias("trip_count")
    )
    return counts.select("*", daily_average("trip_count"))


def route_counts(trips: DataFrame) -> DataFrame:
    """Compute ``trip_count`` per origin city, destination city and time of day, including null keys."""
    return trips.groupBy("origin_city", "destination_city", time_of_day()).agg(
        F.count("*").alias("trip_count")
    )
