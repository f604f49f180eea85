"""Build the marts and update them incrementally, without reprocessing the full history.

The weekly mart is small and new trips affect few weeks, so a merge overwrites those partitions. The route mart is
large and new trips affect keys throughout it, so a merge writes only count deltas. In both cases the previous state
is retained until the new one is fully written.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.functions.times import daily_average
from tripkit.jobs.load import LoadReport, load_files, trip_table
from tripkit.jobs.load_ledger import LoadLedger
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.marts import (
    ROUTE_KEY,
    route_counts,
    to_staging_schema,
    weekly_counts,
)
from tripkit.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from tripkit.sources.tables import (
    BatchTable,
    KeyedTable,
    IngestLedger,
    Table,
    new_batch_name,
)
from tripkit.workspace import checkpoint_with_metrics, create_literal_df

STAGING_VIEW = "stg_trips"


def create_staging_view(trips: DataFrame) -> DataFrame:
    """Register ``trips`` as the temporary view ``stg_trips`` and return the view. No data is copied."""
    to_staging_schema(trips).createOrReplaceTempView(STAGING_VIEW)
    return trips.sparkSession.table(STAGING_VIEW)


class CountMart(ABC):
    """Base class for marts that store a ``trip_count`` per key, with full rebuilds and incremental merges."""

    NAME: str
    COLUMNS: StructType

    def __init__(self, spark: SparkSession, marts: str):
        self.path = f"{marts}/{self.NAME}"
        self._loads = LoadLedger(spark, self.path)
        self._batches = IngestLedger(
            spark, self.path, "batches", schema(trip_batch=STRING)
        )

    @abstractmethod
    def read(self, *extra_cols: str) -> DataFrame:
        """Read the mart's ``COLUMNS`` plus any metadata columns named in ``extra_cols``."""

    @abstractmethod
    def rebuild(self, trips: DataFrame) -> None:
        """Rebuild the mart from ``trips`` and reset its merge history."""

    @abstractmethod
    def merge(self, trips: DataFrame, merge_id: str, sign: int = 1) -> None:
        """Add ``trips`` to the counts, or subtract them if ``sign`` is -1.

        Retrying the latest merge with the same ``merge_id`` replaces it, so nothing is double-counted regardless
        of where the first attempt stopped.
        """

    def merge_loads(
        self, landed: DataFrame, to_trips: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Merge the unprocessed rows of ``landed`` and return the number of loads they belong to."""
        pending = self._loads.pending(landed)
        if pending.load_count:
            self.merge(to_trips(pending.rows), self._loads.open_batch())
            self._loads.record(pending.parts)
        return pending.load_count

    def catch_up(self, source_table: BatchTable) -> None:
        """Merge a trip table's newly committed batches, or do a full rebuild if the batch ledger is empty."""
        if not self._batches.entry_count():
            self.recount(source_table)
            return
        unprocessed = self._named(source_table, source_table.names()).join(
            self._batches.read(), "trip_batch", "left_anti"
        )
        if pending := [
            row.trip_batch
            for row in unprocessed.collect()
            if source_table.is_final(row.trip_batch)
        ]:
            self.merge(
                to_staging_schema(source_table.read_batches(pending)),
                self._batches.open_batch(),
            )
            self._batches.record(self._named(source_table, pending))

    def recount(self, source_table: BatchTable) -> None:
        """Rebuild the mart from a trip table's committed batches and record them as processed."""
        batches = source_table.names()
        committed_batches = [batch for batch in batches if source_table.is_final(batch)]
        self.rebuild(
            to_staging_schema(
                source_table.read_batches(committed_batches)
                if batches
                else source_table.read()
            )
        )
        if committed_batches:
            self._batches.record(self._named(source_table, committed_batches))

    def _named(self, source_table: BatchTable, batches: list[str]) -> DataFrame:
        return create_literal_df(
            source_table.spark, [(batch,) for batch in batches], self._batches.schema
        )


class WeeklyMart(CountMart):
    """Trip counts and daily averages by region and week, stored as plain Parquet partitioned by week.

    Each row also stores the ID of the last merge that overwrote its partition and the delta that merge applied.
    """

    NAME = "mart_city_weekly_avg"
    COLUMNS = schema(
        region=STRING, week=TIMESTAMP_NTZ, trip_count=LONG, avg_trips_per_day=DOUBLE
    )

    def __init__(self, spark: SparkSession, marts: str):
        super().__init__(spark, marts)
        storage_schema = schema(
            self.COLUMNS, last_merge=STRING, last_added=LONG, monday=DATE
        )
        self.table = Table(spark, self.path, storage_schema, partition_by=["monday"])
        self._merges = KeyedTable(
            spark,
            f"{self.path}/_ledgers/weeks",
            schema(monday=STRING, name=STRING),
            ["monday"],
        )

    def read(self, *extra_cols: str) -> DataFrame:
        """Read the mart. The optional ``refreshed`` column indicates whether a merge overwrote the row's week."""
        df = (
            self.table.read()
            .filter("trip_count > 0")
            .withColumn("refreshed", F.isnotnull("last_merge"))
        )
        return df.select(*self.COLUMNS.names, *extra_cols)

    def rebuild(self, trips: DataFrame) -> None:
        counts = weekly_counts(trips).selectExpr(
            "*", "string(NULL) AS last_merge", "0L AS last_added"
        )
        self.table.replace(self._arranged(counts))

    def merge(self, trips: DataFrame, merge_id: str, sign: int = 1) -> None:
        """Merge ``trips``, reading and overwriting only the affected weekly partitions."""
        self.table.finish_replacing()
        # Weeks have low cardinality, so collecting is safe. Record them first so a retry also covers this attempt's weeks.
        deltas, metrics = checkpoint_with_metrics(
            weekly_counts(trips), weeks=F.collect_set(_date_partition_value("week"))
        )
        deltas = deltas.select(
            "region", "week", (sign * F.col("trip_count")).alias("added")
        )
        attempted_weeks = (
            self._merges.read().filter(F.col("name") == merge_id).collect()
        )
        affected_weeks = sorted(
            {*metrics["weeks"], *(row.monday for row in attempted_weeks)}
        )
        ledger_entries = create_literal_df(
            trips.sparkSession,
            [(week, merge_id) for week in affected_weeks],
            self._merges.schema,
        )
        self._merges.upsert_named(ledger_entries.coalesce(1), new_batch_name())

        partition_filter = _date_partition_value("monday").isin(affected_weeks)
        applied_delta = F.when(
            F.col("last_merge") == merge_id, F.col("last_added")
        ).otherwise(0)
        base_count = (F.col("trip_count") - applied_delta).alias("earlier")
        existing = (
            self.table.read()
            .filter(partition_filter)
            .select("region", "week", base_count)
        )
        combined = existing.unionByName(deltas, allowMissingColumns=True).fillna(
            0, ["earlier", "added"]
        )
        merged = combined.groupBy("region", "week").agg(
            F.expr("sum(earlier + added) AS trip_count"),
            F.sum("added").alias("last_added"),
        )
        self.table.replace_partitions(
            self._arranged(merged.withColumn("last_merge", F.lit(merge_id)))
        )

    def _arranged(self, counts: DataFrame) -> DataFrame:
        df = counts.withColumns(
            {
                "avg_trips_per_day": daily_average("trip_count"),
                "monday": F.to_date("week"),
            }
        )
        return df.hint("rebalance", "monday").sortWithinPartitions("monday", "region")


def _date_partition_value(col_name: str) -> Column:
    return F.coalesce(F.to_date(col_name).cast("string"), F.lit("none"))


class _AdditiveTable(KeyedTable):
    """A keyed table that combines versions by summing the non-key columns."""

    def combine(self, versions: DataFrame) -> DataFrame:
        measure_cols = [name for name in self.schema.names if name not in self.key]
        return versions.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )


class RouteMart(CountMart):
    """Trip counts by origin city, destination city and time of day.

    Any Parquet reader can read it after a rebuild. Once merges have added versions, read it through this class.
    """

    NAME = "mart_trip_by_city_and_tod"
    COLUMNS = schema(
        origin_city=STRING, destination_city=STRING, time_of_day=STRING, trip_count=LONG
    )

    def __init__(self, spark: SparkSession, marts: str):
        super().__init__(spark, marts)
        self.table = _AdditiveTable(
            spark, self.path, schema(self.COLUMNS, added_count=LONG), ROUTE_KEY
        )

    def read(self, *extra_cols: str) -> DataFrame:
        """Read the mart. The optional ``added_count`` column counts the trips merged since the last rebuild."""
        return (
            self.table.read()
            .filter("trip_count > 0")
            .select(*self.COLUMNS.names, *extra_cols)
        )

    def rebuild(self, trips: DataFrame) -> None:
        self.table.replace(route_counts(trips).selectExpr("*", "0L AS added_count"))

    def merge(self, trips: DataFrame, merge_id: str, sign: int = 1) -> None:
        """Write one delta row per route in ``trips``. The mart itself is read only when versions are compacted."""
        delta = sign * F.col("trip_count")
        self.table.upsert_named(
            route_counts(trips).withColumns(
                {"trip_count": delta, "added_count": delta}
            ),
            merge_id,
        )


MARTS = (WeeklyMart, RouteMart)


def build_marts(trips: DataFrame, marts: str) -> None:
    """Create the staging view, then build both marts in the ``marts`` directory, overwriting existing data."""
    view = create_staging_view(trips)
    for mart_cls in MARTS:
        mart_cls(trips.sparkSession, marts).rebuild(view)


def describe_models(spark: SparkSession, marts: str) -> DataFrame:
    """Return the materialization type, row count and total trips for the staging view and each mart."""

    def summarize_model(
        model_name: str, materialization: str, df: DataFrame
    ) -> DataFrame:
        agg_exprs = [
            "count(*) AS row_count",
            "coalesce(sum(trip_count), 0) AS trip_total",
        ]
        return df.selectExpr(
            f"'{model_name}' AS model",
            f"'{materialization}' AS materialized",
            *agg_exprs,
        )

    summary = summarize_model(
        STAGING_VIEW, "view", spark.table(STAGING_VIEW).selectExpr("1 AS trip_count")
    )
    for mart_cls in MARTS:
        summary = summary.union(
            summarize_model(mart_cls.NAME, "table", mart_cls(spark, marts).read())
        )
    return summary


def update_marts(source_table: BatchTable, marts: str) -> None:
    """Incrementally update both marts from a trip table. After a failure, retry to complete the update."""
    for mart_cls in MARTS:
        mart_cls(source_table.spark, marts).catch_up(source_table)


def load_and_update_marts(
    spark: SparkSession,
    path: str,
    target: str,
    marts: str,
    geocoder: Geocoder,
    **load_options: Any,
) -> LoadReport:
    """Load the files under ``path``, then update the marts. If the load fails, the marts are unchanged."""
    report = load_files(spark, path, target, geocoder, **load_options)
    update_marts(trip_table(spark, target), marts)
    return report
