"""Datasource activity reports: regional coverage, latest trips, outages and arrival delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.times import epoch_micros, seconds_between
from tripkit.operators.joins import join_null_safe
from tripkit.plans.cleaning import clean

SECONDS_PER_HOUR = 3600


def _region_rank_order() -> list[Column]:
    return [F.desc("trip_count"), F.asc_nulls_last("region")]


def get_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Return the top ``k`` regions by trip count, with their rank as ``place``. Ties sort by name, nulls last."""
    top_regions = (
        trips.groupBy("region")
        .agg(F.count("*").alias("trip_count"))
        .orderBy(*_region_rank_order())
        .limit(k)
    )
    entry = F.expr(
        "struct(-trip_count AS rank, region IS NULL AS is_unnamed, region, trip_count)"
    )
    ranked = top_regions.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    ).selectExpr("posexplode(entries)")
    return ranked.selectExpr("pos + 1 AS place", "col.region", "col.trip_count")


def get_latest_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Return the ``datasource`` and ``departure_time`` of the latest trip in each of the top ``k`` regions.

    The null region can count toward ``k`` but is omitted from the output. Timestamp ties go to the smallest
    datasource. Aggregating the latest timestamp and joining it back avoids sorting the trips in either pass.
    """
    region_stats = trips.groupBy("region").agg(
        F.count("*").alias("trip_count"),
        F.max("departure_time").alias("departure_time"),
    )
    top_regions = (
        region_stats.orderBy(*_region_rank_order())
        .limit(k)
        .filter("region IS NOT NULL")
        .drop("trip_count")
    )
    latest_trips = join_null_safe(
        trips, F.broadcast(top_regions), ["region", "departure_time"], "left_semi"
    )
    deduplicated = latest_trips.groupBy("region", "departure_time").agg(
        F.min("datasource").alias("datasource")
    )
    return deduplicated.select("region", "datasource", "departure_time")


def get_latest_per_region(trips: DataFrame) -> DataFrame:
    """Return each non-null region's ``trip_count`` and latest trip, using one streaming-compatible aggregation."""
    sort_key = F.struct(
        F.isnull("departure_time").alias("is_timeless"),
        (-epoch_micros(F.col("departure_time"))).alias("age"),
        F.isnull("datasource").alias("is_anonymous"),
        "datasource",
        "departure_time",
    )
    by_region = trips.filter("region IS NOT NULL").groupBy("region")
    region_stats = by_region.agg(
        F.count("*").alias("trip_count"), F.min(sort_key).alias("latest")
    )
    return region_stats.select(
        "region", "trip_count", "latest.datasource", "latest.departure_time"
    )


def get_datasource_regions(trips: DataFrame, datasource: str) -> DataFrame:
    """Return the distinct regions, including null, in which ``datasource`` has reported a trip."""
    return (
        trips.filter(F.col("datasource") == F.lit(datasource))
        .select("region")
        .distinct()
    )


def _daily_activity(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(*keys, F.to_date("departure_time").alias("day")).agg(
        F.count("*").alias("trips"),
        F.min("departure_time").alias("first"),
        F.max("departure_time").alias("last"),
    )


def compute_coverage(trips: DataFrame) -> DataFrame:
    """Compute the trip count, regional share and active period for each datasource and region."""
    coverage = (
        _daily_activity(trips, "datasource", "region")
        .groupBy("datasource", "region")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.min("first").alias("first_departure"),
            F.max("last").alias("last_departure"),
            F.count("day").alias("active_days"),
        )
    )
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("region"))
    return coverage.select(
        "datasource",
        "region",
        "trip_count",
        share.alias("region_share"),
        "first_departure",
        "last_departure",
        "active_days",
    )


def find_outages(trips: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a datasource's consecutive departures.

    Such a gap cannot fall within a single day, so only each day's first and last departures need sorting.
    """
    daily_stats = _daily_activity(
        trips.dropna(subset=["datasource", "departure_time"]), "datasource"
    )
    previous_departure = F.lag("last").over(
        Window.partitionBy("datasource").orderBy("day")
    )
    gaps = daily_stats.select(
        "datasource",
        previous_departure.alias("last_before"),
        F.col("first").alias("first_after"),
    )
    gap_hours = (
        seconds_between(F.col("last_before"), F.col("first_after")) / SECONDS_PER_HOUR
    )
    return gaps.withColumn("gap_hours", gap_hours).filter("gap_hours > 24")


def arrival_delays(landed: DataFrame) -> DataFrame:
    """Count each datasource's rows by ``days_late``, the calendar days from departure to ``received_at``.

    ``share_so_far`` is the cumulative share of its rows with a valid departure time. Rows with a negative delay
    are invalid, so they are counted separately, with nulls in both columns, and excluded from the shares.
    """
    delay_days = F.datediff(F.to_date("received_at"), F.to_date("departure_time"))
    timestamped = clean(landed, keep=["received_at"]).filter(
        "departure_time IS NOT NULL"
    )
    days_late = F.when(delay_days >= 0, delay_days).alias("days_late")
    counts = timestamped.groupBy("datasource", days_late).agg(
        F.count("*").alias("row_count")
    )
    is_valid_delay = F.isnotnull("days_late")
    window = Window.partitionBy("datasource", is_valid_delay)
    cumulative_share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return counts.withColumn("share_so_far", F.when(is_valid_delay, cumulative_share))
