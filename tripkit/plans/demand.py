"""Demand time series. Trips are pre-aggregated, so window functions and date spines operate only on counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.times import (
    DAYS_PER_WEEK,
    midnight,
    daily_average,
    week_start_timestamp,
)
from tripkit.plans.marts import weekly_counts

HOURS_PER_WEEK = 168

# A daily count is anomalous if it differs from the weekday median by at least this many standard deviations
# and by at least this factor.
ANOMALY_SCORE_THRESHOLD = 3
ANOMALY_FACTOR = 2


def weekly_trend(trips: DataFrame) -> DataFrame:
    """Compute each region's weekly count, week-over-week change and four-week rolling daily average."""
    counts = weekly_counts(trips.filter("departure_time IS NOT NULL"))
    region_window = Window.partitionBy("region").orderBy(F.unix_date(F.to_date("week")))
    count = F.col("trip_count")
    previous_count = F.sum(count).over(
        region_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    four_week_total = F.sum(count).over(
        region_window.rangeBetween(-3 * DAYS_PER_WEEK, 0)
    )
    return counts.select(
        "region",
        "week",
        "trip_count",
        F.coalesce(previous_count, F.lit(0)).alias("previous_count"),
        ((count - previous_count) / previous_count).alias("change_ratio"),
        (four_week_total / (4 * DAYS_PER_WEEK)).alias("avg_per_day_4w"),
    )


def place_rollup(trips: DataFrame) -> DataFrame:
    """Roll up weekly counts and daily averages at each ``level``: origin city, origin country and all trips."""
    city_counts = trips.groupBy(
        week_start_timestamp(), "origin_country", "origin_city"
    ).count()
    grouping_sets = [
        ["week", "origin_country", "origin_city"],
        ["week", "origin_country"],
        ["week"],
    ]
    level = F.when(F.grouping("origin_country") == 1, "all").when(
        F.grouping("origin_city") == 1, "country"
    )
    totals = city_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("city").alias("level"), F.sum("count").alias("trip_count")
    )
    return totals.select(
        "level", *grouping_sets[0], "trip_count", daily_average("trip_count")
    )


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Count departures by weekday (Monday = 1) and hour, giving 168 rows per region, and flag the earliest peak."""
    hour_of_week = (F.weekday("departure_time") * 24 + F.hour("departure_time")).alias(
        "slot"
    )
    hourly_counts = (
        trips.filter("departure_time IS NOT NULL")
        .groupBy("region", hour_of_week)
        .count()
    )
    region_stats = hourly_counts.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("counts"),
        F.sum("count").alias("total"),
        F.expr("min_by(slot, struct(-count, slot))").alias("peak"),
    )
    return region_stats.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "region",
        "CAST(slot DIV 24 + 1 AS int) AS weekday",
        "slot % 24 AS hour_of_day",
        "coalesce(counts[slot], 0) AS trip_count",
        "coalesce(counts[slot], 0) / total AS share",
        "slot = peak AS is_peak",
    )


def daily_counts(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return a zero-filled ``trip_count`` per non-null region and ``trip_date`` in the inclusive date range."""
    departure_time = F.col("departure_time")
    in_period = (departure_time >= midnight(start_date)) & (
        departure_time < midnight(end_date + timedelta(days=1))
    )
    counts = (
        trips.filter("region IS NOT NULL")
        .groupBy("region", F.when(in_period, F.to_date(departure_time)).alias("day"))
        .agg(F.count("*").alias("trips"))
    )
    region_counts = counts.groupBy("region").agg(
        F.expr(
            "map_from_entries(collect_list(struct(day, trips)) FILTER (WHERE day IS NOT NULL))"
        ).alias("counts")
    )
    date_spine = region_counts.withColumn(
        "trip_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    return date_spine.selectExpr(
        "region", "trip_date", "coalesce(counts[trip_date], 0) AS trip_count"
    )


def detect_anomalies(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Detect spikes and drops in each region's daily trip count relative to its median for that weekday."""
    if start_date > end_date:
        raise ValueError("the period ends before it begins")
    weekday_window = Window.partitionBy("region", F.weekday("trip_date"))
    daily_stats = daily_counts(trips, start_date, end_date).withColumn(
        "usual_trips", F.median("trip_count").over(weekday_window)
    )
    count = F.col("trip_count")
    baseline = F.col("usual_trips")
    score = (count - baseline) / F.sqrt(baseline + 1)
    is_spike = (score >= ANOMALY_SCORE_THRESHOLD) & (count >= baseline * ANOMALY_FACTOR)
    is_drop = (score <= -ANOMALY_SCORE_THRESHOLD) & (count <= baseline / ANOMALY_FACTOR)
    kind = F.when(is_spike, "spike").when(is_drop, "drop").alias("kind")
    flagged = daily_stats.select(
        "region", "trip_date", kind, "trip_count", "usual_trips", score.alias("score")
    )
    return flagged.filter("kind IS NOT NULL")
