"""Validate rows before loading, and quarantine invalid rows with their original text and errors."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit import schemas
from tripkit.jobs.load import trip_table
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.validation import with_errors
from tripkit.sources.tables import BatchTable, new_batch_name
from tripkit.sources.uploads import read_uploads
from tripkit.workspace import cached

UPLOADED_RECORD_SCHEMA = schemas.schema(
    schemas.schema(upload_id=schemas.LONG, file_name=schemas.STRING), schemas.RAW_TRIP
)


@dataclass(frozen=True)
class ValidationCounts:
    """Counts of accepted and quarantined rows."""

    accepted_rows: int
    quarantined_rows: int


def quarantine_table(spark: SparkSession, path: str, schema: StructType) -> BatchTable:
    """Return a table that stores raw rows with the given ``schema`` plus an ``errors`` array column."""
    return BatchTable(spark, path, schemas.schema(schema, errors=schemas.STRING_ARRAY))


class Gate:
    """Routes each landed row, unchanged, to either the clean table or the quarantine table."""

    def __init__(self, spark: SparkSession, clean: str, quarantine: str):
        self.clean = BatchTable(spark, clean, schemas.LANDED_TRIP)
        self.quarantine = quarantine_table(spark, quarantine, schemas.LANDED_TRIP)

    def route(self, landed: DataFrame, batch: str | None = None) -> ValidationCounts:
        """Validate and write ``landed``. Safe to retry with the same ``batch`` after a failure."""
        batch = batch or new_batch_name()
        with cached(with_errors(landed)) as validated:
            accepted_count = self.clean.put(validated.filter("is_valid"), batch)
            return ValidationCounts(
                accepted_count,
                self.quarantine.put(validated.filter("NOT is_valid"), batch),
            )

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``errors``, ``n_errors`` and ``is_valid`` columns."""
        combined = self.quarantine.read().unionByName(
            self.clean.read().withColumn("errors", F.array().cast(schemas.STRING_ARRAY))
        )
        return combined.selectExpr(
            "*", "size(errors) AS n_errors", "size(errors) = 0 AS is_valid"
        )

    def progress_by_load(self) -> DataFrame:
        """Return per-load counts of accepted rows, quarantined rows and errors."""
        return (
            self.read()
            .groupBy("load_id")
            .agg(
                F.expr("count_if(is_valid) AS accepted_rows"),
                F.expr("count_if(NOT is_valid) AS quarantined_rows"),
                F.sum("n_errors").alias("error_count"),
            )
        )


class LayeredLoad:
    """Loads uploads into three tables: raw (all records), enriched (valid records) and quarantine (invalid records).

    Paths default to the ``TRIPKIT_RAW_TABLE``, ``TRIPKIT_TRIP_TABLE`` and ``TRIPKIT_QUARANTINE_TABLE``
    environment variables.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str | None = None,
        enriched: str | None = None,
        quarantine: str | None = None,
    ):
        self.raw = BatchTable(
            spark, _path(raw, "TRIPKIT_RAW_TABLE"), UPLOADED_RECORD_SCHEMA
        )
        self.enriched = trip_table(
            spark, _path(enriched, "TRIPKIT_TRIP_TABLE"), upload_id=schemas.LONG
        )
        self.quarantine = quarantine_table(
            spark, _path(quarantine, "TRIPKIT_QUARANTINE_TABLE"), UPLOADED_RECORD_SCHEMA
        )

    def run(
        self, uploads: DataFrame, geocoder: Geocoder, batch: str | None = None
    ) -> ValidationCounts:
        """Validate and load ``uploads``. Safe to retry with the same ``batch`` after a failure."""
        batch = batch or new_batch_name()
        with cached(
            with_errors(read_uploads(uploads, keep=["upload_id", "file_name"]))
        ) as validated:
            self.raw.put(validated, batch)
            quarantined_count = self.quarantine.put(
                validated.filter("NOT is_valid"), batch
            )
            accepted_count = self.enriched.put(
                geocoder.enrich(validated.filter("is_valid"), keep=["upload_id"]), batch
            )
        return ValidationCounts(accepted_count, quarantined_count)

    def summary(self, uploads: DataFrame) -> DataFrame:
        """Return each upload's row counts in the three tables and its number of distinct origin places."""
        origin_place_count = F.count_distinct("origin_city", "origin_country").alias(
            "origin_places"
        )
        for table, *agg_exprs in (
            (self.raw, F.count("*").alias("raw_rows")),
            (self.enriched, F.count("*").alias("enriched_rows"), origin_place_count),
            (self.quarantine, F.count("*").alias("quarantined_rows")),
        ):
            uploads = uploads.join(
                table.read().groupBy("upload_id").agg(*agg_exprs), "upload_id", "left"
            )
        count_cols = ["raw_rows", "enriched_rows", "quarantined_rows", "origin_places"]
        return uploads.select("upload_id", "file_name", *count_cols).fillna(
            0, count_cols
        )


def _path(explicit_path: str | None, env_var: str) -> str:
    path = explicit_path or os.environ.get(env_var)
    if not path:
        raise ValueError(f"name the table, or set {env_var}")
    return path
