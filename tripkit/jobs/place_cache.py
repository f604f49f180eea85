"""A persistent reverse geocoding cache that keeps each point's city and country consistent across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.joins import prepare_lookup
from tripkit.plans.enrichment import Geocoder, get_latest_geocodes
from tripkit.schemas import DOUBLE, STRING, schema
from tripkit.sources.tables import BatchTable, new_batch_name

POINT_COLUMNS = ["latitude", "longitude"]


class PlaceCache:
    """An append-only table with one row per point. Existing entries are never updated."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark,
            path,
            schema(latitude=DOUBLE, longitude=DOUBLE, city=STRING, country=STRING),
        )

    def learn(self, trips: DataFrame) -> int:
        """Populate the cache with new geocoded points from stored trips, and return the number added."""
        return self.table.append(
            get_latest_geocodes(trips).join(
                self.table.read(), POINT_COLUMNS, "left_anti"
            )
        )

    def look_up(self, points: DataFrame, geocoder: Geocoder) -> DataFrame:
        """Return each distinct point's geocode, ``was_cached`` flag and ``lookups`` count, caching any misses."""
        requested_points = prepare_lookup(
            points.groupBy(*POINT_COLUMNS).agg(F.count("*").alias("lookups"))
        )
        # Scan the cache once. The join avoids shuffling it as long as the requested points can be broadcast.
        cache_hits = prepare_lookup(
            self.table.read().join(requested_points, POINT_COLUMNS)
        )
        batch = new_batch_name()
        self.table.put(
            geocoder.locate(
                requested_points.join(cache_hits, POINT_COLUMNS, "left_anti")
            ),
            batch,
        )
        new_entries = self.table.read_batches([batch]).join(
            requested_points, POINT_COLUMNS
        )

        def with_cache_status(df: DataFrame, was_cached: bool) -> DataFrame:
            return df.select(
                *self.table.schema.names,
                F.lit(was_cached).alias("was_cached"),
                "lookups",
            )

        return with_cache_status(cache_hits, True).union(
            with_cache_status(new_entries, False)
        )
