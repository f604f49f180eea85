"""Jobs that span a trip table and its marts: the full maintenance pipeline and load rollback."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.times import week_start_timestamp
from tripkit.jobs.load import ResumableLoad, load_files
from tripkit.jobs.marts import MARTS, WeeklyMart, update_marts
from tripkit.jobs.upkeep import compact, history_table, repair_enrichment
from tripkit.plans.enrichment import Geocoder
from tripkit.plans.marts import to_staging_schema
from tripkit.plans.rides import weekly_rides
from tripkit.schemas import BOOLEAN, LONG, STORED_TRIP, schema
from tripkit.sources.tables import BatchTable, KeyedTable, new_batch_name
from tripkit.workspace import create_literal_df


def maintain(
    input_path: str,
    landed: DataFrame,
    table_path: str,
    compacted_path: str,
    marts_dir: str,
    geocoder: Geocoder,
) -> DataFrame:
    """Load ``input_path`` into a trip table, repair and compact it, load ``landed`` and rebuild the marts.

    Compaction writes to ``compacted_path`` and leaves the original table unchanged. A failed stage makes no
    changes. Return weekly counts of repaired and removed rows, and of remaining trips, distinct IDs, routes and rides.
    """
    spark = landed.sparkSession
    load_files(spark, input_path, table_path, geocoder)
    repaired = repair_enrichment(
        history_table(spark, table_path), geocoder, keep=["departure_time"]
    )
    compaction_stats = compact(
        history_table(spark, table_path).read_all_columns(), compacted_path
    )
    ResumableLoad(spark, compacted_path, geocoder).run(landed)
    compacted_table = history_table(spark, compacted_path)
    for mart_cls in MARTS:
        mart_cls(spark, marts_dir).recount(compacted_table)

    trips = compacted_table.read()
    route = F.struct("origin_city", "destination_city")
    weekly_metrics = [
        repaired.select(week_start_timestamp(), F.lit(1).alias("repaired_rows")),
        compaction_stats.select("week", "removed_rows"),
        WeeklyMart(spark, marts_dir).read().select("week", "trip_count"),
        trips.groupBy(week_start_timestamp()).agg(
            F.count_distinct("trip_id").alias("distinct_ids")
        ),
        trips.groupBy(week_start_timestamp()).agg(
            F.count_distinct(route).alias("route_count")
        ),
        weekly_rides(trips).select("week", "ride_count"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), weekly_metrics
    ).fillna(0)
    return combined.groupBy("week").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )


def undo_load(spark: SparkSession, target: str, load_id: int, marts_dir: str) -> int:
    """Roll back a landed load from the trip table and its marts. Return the number of rows this call removed.

    Only batches containing the load are rewritten, and its counts are subtracted from the marts. If a previous
    attempt was interrupted, the amount already subtracted is unknown, so the marts are rebuilt instead. The load
    stays in the table's ledger, so the same landed rows are not ingested again.
    """
    table = BatchTable(
        spark, target, schema(STORED_TRIP, load_id=LONG), row_id="trip_id"
    )
    rollback_ledger = KeyedTable(
        spark,
        f"{target}/_ledgers/undone",
        schema(load_id=LONG, is_open=BOOLEAN),
        ["load_id"],
    )
    load_filter = F.col("load_id") == load_id

    def record_rollback_state(is_open: bool) -> None:
        rollback_ledger.upsert_named(
            create_literal_df(spark, [(load_id, is_open)], rollback_ledger.schema),
            new_batch_name(),
        )

    table.prepare_rewrite()
    was_interrupted = (
        not rollback_ledger.read().filter(load_filter & F.col("is_open")).isEmpty()
    )
    counts_by_batch = dict(
        table.read_with_batch().filter(load_filter).groupBy("batch").count().collect()
    )
    if not (counts_by_batch or was_interrupted):
        return 0

    record_rollback_state(is_open=True)
    if not was_interrupted:
        update_marts(table, marts_dir)
        committed_trips = table.read_batches(
            [batch for batch in counts_by_batch if table.is_final(batch)]
        )
        for mart_cls in MARTS:
            mart_cls(spark, marts_dir).merge(
                to_staging_schema(committed_trips.filter(load_filter)),
                new_batch_name(),
                sign=-1,
            )
    table.remove_rows(list(counts_by_batch), load_filter)
    for mart_cls in MARTS if was_interrupted else ():
        mart_cls(spark, marts_dir).recount(table)
    record_rollback_state(is_open=False)
    return sum(counts_by_batch.values())
