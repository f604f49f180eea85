"""Streaming trip aggregates that handle late and out-of-order rows.

Each class represents a result table: ``start`` updates it from a stream and ``read`` returns its current rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripkit.functions.times import daily_average, week_start_timestamp
from tripkit.jobs.marts import RouteMart, WeeklyMart
from tripkit.operators.boxes import BoxIndex
from tripkit.operators.joins import join_null_safe
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans.averages import select_weighted_origins, weekly_box_counts
from tripkit.plans.cleaning import clean, with_coordinates
from tripkit.plans.datasources import get_latest_per_region
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.marts import weekly_counts
from tripkit.schemas import BOX, CLEAN_TRIP, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from tripkit.sources.tables import BatchTable, KeyedTable
from tripkit.streaming.runner import Batch, Schedule

# Measured from the start of the week: seven days plus a one-day grace period.
WEEK_CLOSES_AFTER = timedelta(days=8)


class WeeklyCounts(KeyedTable):
    """Trip count and daily average per region and week."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, WeeklyMart.COLUMNS, key=["region", "week"])

    def start(self, raw_trips: DataFrame, config: Schedule) -> StreamingQuery:
        return config.keep_current(weekly_counts(clean(raw_trips)), self)


class ClosingWeeklyCounts(KeyedTable):
    """Weekly counts with a lateness cutoff. Late rows are counted separately and written to ``late_rows``.

    Lateness depends on each row's ``received_at``, not a watermark, so reprocessing a backlog gives the same counts.
    """

    def __init__(self, spark: SparkSession, path: str, late_path: str):
        table_schema = schema(
            region=STRING,
            week=TIMESTAMP_NTZ,
            on_time_count=LONG,
            late_count=LONG,
            avg_trips_per_day=DOUBLE,
        )
        super().__init__(spark, path, table_schema, key=["region", "week"])
        self.late_rows = BatchTable(
            spark,
            late_path,
            schema(CLEAN_TRIP, row_id=LONG, load_id=LONG, received_at=TIMESTAMP_NTZ),
        )

    def start(
        self, raw_trips: DataFrame, config: Schedule
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start one stream for the counts and one for the late rows."""
        trips = clean(raw_trips, keep=["row_id", "load_id", "received_at"]).filter(
            "departure_time IS NOT NULL"
        )
        trips = trips.select("*", week_start_timestamp())
        is_late = F.col("received_at") >= F.col("week") + F.lit(WEEK_CLOSES_AFTER)
        counts = trips.groupBy("region", "week").agg(
            F.count_if(~is_late).alias("on_time_count"),
            F.count_if(is_late).alias("late_count"),
        )
        return (
            config.part("counts").keep_current(
                counts.select("*", daily_average("on_time_count")), self
            ),
            config.part("late").append_to(trips.filter(is_late), self.late_rows),
        )


class LatestDatasources(KeyedTable):
    """Each region's trip count, and the datasource and time of its latest departure."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            region=STRING,
            trip_count=LONG,
            datasource=STRING,
            departure_time=TIMESTAMP_NTZ,
        )
        super().__init__(spark, path, table_schema, key=["region"])

    def start(self, raw_trips: DataFrame, config: Schedule) -> StreamingQuery:
        return config.keep_current(get_latest_per_region(clean(raw_trips)), self)


class BoxAverages(KeyedTable):
    """Trip count and daily average per week, for each of a fixed set of bounding boxes."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            BOX, week=TIMESTAMP_NTZ, trip_count=LONG, avg_trips_per_day=DOUBLE
        )
        super().__init__(spark, path, table_schema, key=[*BOX.names, "week"])

    def start(
        self, raw_trips: DataFrame, box_index: BoxIndex, config: Schedule
    ) -> StreamingQuery:
        """Start a stream that adds each batch's counts to the previous version's totals, so replays are idempotent."""

        def update_totals(batch: Batch) -> None:
            previous_totals = self.read(before=batch.number).selectExpr(
                *self.key, "trip_count AS earlier"
            )
            counts = join_null_safe(
                weekly_box_counts(batch.rows, box_index),
                previous_totals,
                self.key,
                "left",
            )
            totals = counts.selectExpr(
                *self.key, "trip_count + coalesce(earlier, 0) AS trip_count"
            )
            self.upsert(totals.select("*", daily_average("trip_count")), batch.number)

        return config.start(
            select_weighted_origins(with_coordinates(clean(raw_trips), ["origin"])),
            update_totals,
        )


def start_route_mart_stream(
    raw_trips: DataFrame, mart: RouteMart, geocoder: Geocoder, config: Schedule
) -> StreamingQuery:
    """Enrich incoming trips with their origin and destination cities and merge them into the route mart."""
    return config.start(
        raw_trips,
        lambda batch: mart.merge(
            geocoder.enrich(ensure_parallelism(batch.rows)), batch.name
        ),
    )
