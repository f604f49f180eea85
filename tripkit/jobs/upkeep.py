"""Maintenance jobs for the trip history: merging resent trips, repairing enrichment, deduplicating and exporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.functions.times import format_time, week_start_date, week_start_timestamp
from tripkit.operators.joins import (
    prepare_lookup,
    fits_broadcast,
    join_lookup,
    join_null_safe,
)
from tripkit.operators.parallelism import ensure_parallelism
from tripkit.plans.cleaning import clean
from tripkit.plans.enrichment import Geocoder
from tripkit.schemas import TRIP, TRIP_KEY_COLUMNS, TRIP_SORT_COLUMNS
from tripkit.sources import folders
from tripkit.sources.tables import BatchTable, Table
from tripkit.sources.trip_files import write_trip_files
from tripkit.workspace import checkpoint_with_metrics

# In-memory size of a row containing a single 64-bit hash.
HASH_ROW_BYTES = 16


def history_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the trip table with a ``trip_id`` on every row, including rows that were loaded without one."""
    return BatchTable(spark, path, schemas.STORED_TRIP, row_id="trip_id")


def merge_new_trips(
    landed: DataFrame, history: BatchTable, geocoder: Geocoder
) -> DataFrame:
    """Deduplicate the landed trips and insert those missing from ``history``, with IDs above the stored maximum.

    Trips are matched on the five sender-supplied columns. Returns an ``action`` for every landed row:
    ``already_stored`` (with the smallest matching ``stored_trip_id``), ``inserted`` or ``repeat``.
    """
    cleaned = clean(landed, keep=["row_id"])
    incoming = cleaned.groupBy(*TRIP_KEY_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("copies")
    )
    incoming, metrics = checkpoint_with_metrics(incoming, count=F.count("*"))
    existing = (
        _prefilter_stored_trips(history.read(), incoming, metrics["count"])
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(F.min("trip_id").alias("stored_trip_id"), F.lit(True).alias("is_held"))
    )
    first_new_row_id = F.min(F.when(F.isnull("is_held"), F.col("first_row_id")))
    match_results = join_null_safe(
        incoming, prepare_lookup(existing), TRIP_KEY_COLUMNS, "left"
    )
    match_results, metrics = checkpoint_with_metrics(
        match_results, first_new=first_new_row_id
    )

    if metrics["first_new"] is not None:
        id_offset = (
            (history.read().agg(F.max("trip_id")).first()[0] or 0)
            + 1
            - metrics["first_new"]
        )
        trip_id = F.expr(
            f"try_cast(cast(first_row_id AS decimal(20)) + {id_offset} AS bigint)"
        )
        new_trips = match_results.filter("is_held IS NULL").withColumn(
            "trip_id", trip_id
        )
        history.append(geocoder.enrich(new_trips, keep=["trip_id"]))

    # The match results already cover each trip's first row. Only the few duplicates need a join.
    duplicates = join_lookup(
        cleaned, match_results.filter("copies > 1"), TRIP_KEY_COLUMNS
    ).filter("row_id != first_row_id")
    action = "CASE WHEN is_held THEN 'already_stored' WHEN row_id = first_row_id THEN 'inserted' ELSE 'repeat' END"
    row_results = match_results.selectExpr("first_row_id AS row_id", "*").unionByName(
        duplicates
    )
    return row_results.selectExpr("row_id", f"{action} AS action", "stored_trip_id")


def _prefilter_stored_trips(
    stored: DataFrame, incoming: DataFrame, incoming_count: int
) -> DataFrame:
    """Return the stored trips that may match an incoming trip, without shuffling the history.

    The incoming batch is usually much smaller than the history. If its key hashes fit in a broadcast, they filter
    out nearly all stored trips. Otherwise, filter by departure date, which has bounded cardinality.
    """
    can_broadcast = fits_broadcast(stored.sparkSession, incoming_count * HASH_ROW_BYTES)
    join_key = (
        F.xxhash64(*TRIP_KEY_COLUMNS)
        if can_broadcast
        else F.xxhash64(F.to_date("departure_time"))
    )
    incoming_keys = F.broadcast(incoming.select(join_key.alias("sign")).distinct())
    return stored.withColumn("sign", join_key).join(incoming_keys, "sign", "left_semi")


def repair_enrichment(
    history: BatchTable, geocoder: Geocoder, keep: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Backfill missing enrichment and relabel all points with the geocoder's gazetteer.

    Returns the ``keep`` columns and the new enrichment of the changed trips.

    Every row is enriched once, into a temporary copy of the table. Only the batches with changes are then
    rewritten from that copy. Rebuild the marts afterwards.
    """
    return history.revise(
        lambda trips: geocoder.repair(ensure_parallelism(trips)),
        [*keep, *schemas.ENRICHMENT_COLUMNS],
    )


def compact(trips: DataFrame, target_path: str) -> DataFrame:
    """Deduplicate ``trips`` into a new trip table and return the kept and removed row counts per week.

    Among rows that match on all 13 columns, the one with the smallest ``trip_id`` is kept, with any extra columns.
    Each week is a batch named ``week-<Monday>``, split into evenly sized files and sorted by region and latitude,
    so weekly queries skip most of the table. The new table supports further loads and repairs.
    """
    # Grouping normalizes -0.0 to 0.0, so take the coordinates from the kept row rather than the grouping key.
    exact_keys = [field.name for field in TRIP if field.dataType != schemas.DOUBLE]
    passthrough_columns = [
        name for name in trips.columns if name not in (*exact_keys, "trip_id", "batch")
    ]
    original_values = (
        F.min_by(name, F.coalesce("trip_id", F.lit(0))).alias(f"kept_{name}")
        for name in passthrough_columns
    )
    deduplicated = trips.groupBy(*TRIP.names).agg(
        F.min("trip_id").alias("trip_id"), *original_values
    )
    deduplicated = deduplicated.withColumns(
        {name: F.col(f"kept_{name}") for name in passthrough_columns}
    )

    batch = F.concat_ws(
        "-",
        F.lit("week"),
        F.coalesce(week_start_date("departure_time").cast("string"), F.lit("none")),
    )
    output = deduplicated.select(*trips.drop("batch").columns, batch.alias("batch"))
    folders.check_replaceable(trips.sparkSession, target_path, "batch=week-*")
    table = Table(
        trips.sparkSession, target_path, output.schema, partition_by=["batch"]
    )
    table.replace(
        output.hint("rebalance", "batch").sortWithinPartitions(
            "batch", *TRIP_SORT_COLUMNS
        )
    )

    before = trips.select(
        week_start_timestamp(),
        F.lit(None).alias("trip_id"),
        F.lit(False).alias("is_kept"),
    )
    after = table.read().select(week_start_timestamp(), "trip_id", F.lit(True))
    return (
        before.union(after)
        .groupBy("week")
        .agg(
            F.expr("count_if(is_kept) AS kept_rows"),
            F.expr("count_if(NOT is_kept) - count_if(is_kept) AS removed_rows"),
            F.max("trip_id").alias("last_trip_id"),
        )
    )


def export_trips(trips: DataFrame, folder: str) -> None:
    """Write stored trips as CSV files in the upload format, overwriting any previous export in ``folder``."""
    write_trip_files(
        trips.withColumn("datetime", format_time(F.col("departure_time"))), folder
    )
