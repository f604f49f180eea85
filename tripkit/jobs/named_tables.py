"""Register the trip table, its staging view and both marts in the session catalog.

With a metastore, these objects persist across applications. Otherwise they are shared by all sessions for the
lifetime of the current application.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.text import quoted
from tripkit.jobs.marts import STAGING_VIEW, RouteMart, WeeklyMart
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.marts import STAGED_CASTS, route_counts, weekly_counts
from tripkit.schemas import TRIP, TRIP_SORT_COLUMNS
from tripkit.sources.trip_files import read_trip_files
from tripkit.workspace import checkpoint

MART_BUILDERS = {WeeklyMart.NAME: weekly_counts, RouteMart.NAME: route_counts}


class NamedTables:
    """Manages the four catalog objects in one namespace, which is created if missing, optionally at ``location``.

    ``namespace`` and ``table`` default to the ``TRIPKIT_NAMESPACE`` and ``TRIPKIT_TABLE_NAME`` environment
    variables, falling back to ``tripkit`` and ``trips``.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        table: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace or os.environ.get("TRIPKIT_NAMESPACE", "tripkit")
        self.table = table or os.environ.get("TRIPKIT_TABLE_NAME", "trips")
        location_clause, sql_args = (
            (" LOCATION :location", {"location": location}) if location else ("", None)
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)}{location_clause}",
            sql_args,
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._named(self.table)} ({TRIP.toDDL()}) USING parquet"
        )

    def append(self, trips: DataFrame) -> None:
        """Append the 13 trip columns of ``trips`` to the table. New rows are immediately visible in the view."""
        sorted_trips = trips.select(*TRIP.names).sortWithinPartitions(
            *TRIP_SORT_COLUMNS
        )
        sorted_trips.write.saveAsTable(
            self._named(self.table), format="parquet", mode="append"
        )

    def load_files(self, path: str, geocoder: Geocoder) -> None:
        """Read and enrich the CSV files under ``path``, then :meth:`append` the records."""
        self.append(geocoder.enrich(read_trip_files(self.spark, path)))

    def rebuild(self) -> None:
        """Create or replace the staging view over the table, then overwrite both marts from it."""
        view_name = self._named(STAGING_VIEW)
        select_list = ", ".join(STAGED_CASTS)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {self._named(self.table)}"
        )
        for name, build_mart in MART_BUILDERS.items():
            counts = build_mart(self.spark.table(view_name))
            schema_ddl = counts.schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._named(name)} ({schema_ddl}) USING parquet"
            )
            counts.write.insertInto(self._named(name), overwrite=True)

    def describe(self) -> DataFrame:
        """Return a snapshot of each catalog object's type, column names, row count and total trips."""

        def summarize_object(name: str) -> DataFrame:
            df = self.spark.table(self._named(name))
            is_view = self.spark.catalog.getTable(self._named(name)).tableType == "VIEW"
            return df.select(
                F.lit(name).alias("object_name"),
                F.lit("view" if is_view else "table").alias("kind"),
                F.lit(sorted(column.lower() for column in df.columns)).alias(
                    "column_names"
                ),
                F.count("*").alias("row_count"),
                F.coalesce(
                    F.sum("trip_count" if name in MART_BUILDERS else F.lit(1)), F.lit(0)
                ).alias("trip_total"),
            )

        summary = summarize_object(self.table)
        for name in (STAGING_VIEW, *MART_BUILDERS):
            summary = summary.union(summarize_object(name))
        return checkpoint(summary)

    def _named(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"
