"""Serve weekly averages in bulk, as JSON records or from a pre-aggregated summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators.boxes import BoxIndex
from tripkit.plans.averages import (
    compute_request_averages,
    aggregate_origins_by_cell,
    weekly_box_counts,
)
from tripkit.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, schema
from tripkit.sources import folders
from tripkit.sources.tables import Table


def write_answers(requests: DataFrame, trips: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with one JSON record per request and week, then read back and return the records."""
    spark = requests.sparkSession
    averages = compute_request_averages(requests, trips)
    folders.check_replaceable(spark, output_dir, "part-*.json")
    averages.write.json(output_dir, mode="overwrite", ignoreNullFields=False)
    return spark.read.schema(averages.schema).json(output_dir)


class OriginSummary:
    """Trip counts by week and origin grid cell. Supports any bounding box, accurate to half a cell at the edges."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            schema(latitude=DOUBLE, longitude=DOUBLE, week=TIMESTAMP_NTZ, weight=LONG),
        )

    def rebuild(self, trips: DataFrame) -> None:
        self.table.replace(aggregate_origins_by_cell(trips))

    def answer(self, box_index: BoxIndex) -> DataFrame:
        """Return weekly counts and averages for each bounding box, reading only the summary table."""
        return weekly_box_counts(self.table.read(), box_index)
