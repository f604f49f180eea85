"""Data quality reports for uploads, landed rows and stored trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions import csv_text
from tripkit.functions.times import parse_time, week_start_timestamp
from tripkit.plans.cleaning import explode_endpoints, with_coordinates
from tripkit.schemas import ENDPOINTS, ENRICHMENT_COLUMNS, ENRICHMENT_PARTS, RAW_TRIP
from tripkit.sources.trip_files import with_header
from tripkit.sources.uploads import read_uploads
from tripkit.workspace import checkpoint

ENRICHMENT_STATUSES = (
    "ok",
    "mismatch",
    "not_enriched",
    "orphan_enrichment",
    "no_point",
)

# Stored and parsed coordinates match if they differ by at most this many degrees.
TOLERANCE_DEGREES = 1e-9

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def audit_upload_headers(uploads: DataFrame) -> DataFrame:
    """Report each upload's missing (null-filled) and extra (dropped) columns, and its short and long record counts."""
    expected_columns = F.lit(RAW_TRIP.names)
    header_names = F.coalesce(
        csv_text.parse_header_names(F.lower("header")), F.array().cast("array<string>")
    )
    headers = (
        with_header(uploads)
        .select("upload_id", header_names.alias("names"))
        .select(
            "upload_id",
            F.sort_array(F.array_except(expected_columns, "names")).alias(
                "missing_columns"
            ),
            F.sort_array(F.array_except("names", expected_columns)).alias(
                "extra_columns"
            ),
        )
    )
    record_counts = (
        read_uploads(uploads)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("record_count"),
            F.expr("count_if(surplus_fields < 0)").alias("short_records"),
            F.expr("count_if(surplus_fields > 0)").alias("long_records"),
        )
    )
    return headers.join(record_counts, "upload_id", "left").fillna(0)


def compute_load_metrics(landed: DataFrame) -> DataFrame:
    """Count each load's rows, parse failures, distinct points, and points not seen in any earlier load."""
    parsed = with_coordinates(landed).withColumn(
        "is_timeless", parse_time(F.col("datetime")).isNull()
    )
    endpoints = parsed.select(
        "load_id", "is_timeless", explode_endpoints("latitude", "longitude")
    )
    # To parse the text only once, count rows via their origin and group unparseable endpoints under one null point.
    points = endpoints.groupBy("load_id", "latitude", "longitude").agg(
        F.expr("count_if(side = 'origin') AS origins"),
        F.expr("count_if(side = 'destination') AS destinations"),
        F.expr("count_if(side = 'origin' AND is_timeless) AS timeless"),
    )
    points = checkpoint(points)
    load_metrics = points.groupBy("load_id").agg(
        F.sum("origins").alias("row_count"),
        F.expr("sum(if(latitude IS NULL, origins, 0)) AS bad_origin"),
        F.expr("sum(if(latitude IS NULL, destinations, 0)) AS bad_destination"),
        F.sum("timeless").alias("bad_time"),
        F.count("latitude").alias("distinct_points"),
    )
    valid_points = points.filter("latitude IS NOT NULL")
    first_seen = valid_points.groupBy("latitude", "longitude").agg(
        F.min("load_id").alias("load_id")
    )
    return load_metrics.join(
        first_seen.groupBy("load_id").agg(F.count("*").alias("new_points")),
        "load_id",
        "left",
    ).fillna(0)


def audit_enrichment(trips: DataFrame) -> DataFrame:
    """Validate stored enrichment against the point text. Return ten rows, one per ``side`` and ``finding``."""
    parsed = with_coordinates(trips.withColumn("stored", F.struct(*ENRICHMENT_COLUMNS)))
    classified = parsed.select(
        "trip_id",
        *(_enrichment_status(side).alias(f"{side}_finding") for side in ENDPOINTS),
    )
    findings = classified.select(explode_endpoints("finding"), "trip_id")
    # Placeholder rows with a null trip_id ensure every side and finding appears without affecting the counts.
    placeholders = ", ".join(
        f"('{side}', '{finding}', CAST(NULL AS bigint))"
        for side in ENDPOINTS
        for finding in ENRICHMENT_STATUSES
    )
    grouped = findings.union(trips.sparkSession.sql(f"VALUES {placeholders}")).groupBy(
        "side", "finding"
    )
    return grouped.agg(
        F.count("trip_id").alias("row_count"), F.min("trip_id").alias("first_trip_id")
    )


def _enrichment_status(side: str) -> Column:
    non_null_count = F.expr(
        " + ".join(
            f"int(stored.{side}_{part} IS NOT NULL)" for part in ENRICHMENT_PARTS
        )
    )
    diff_exprs = (
        f"abs(stored.{side}_{axis} - {side}_{axis})"
        for axis in ("latitude", "longitude")
    )
    within_tolerance = F.greatest(*map(F.expr, diff_exprs)) <= TOLERANCE_DEGREES
    return (
        F.when(
            F.isnull(f"{side}_latitude"),
            F.when(non_null_count == 0, "no_point").otherwise("orphan_enrichment"),
        )
        .when(non_null_count == 0, "not_enriched")
        .when((non_null_count == len(ENRICHMENT_PARTS)) & within_tolerance, "ok")
        .otherwise("mismatch")
    )


def estimate_distinct_points(trips: DataFrame) -> DataFrame:
    """Return each week's point count, approximate distinct count and cumulative approximate distinct count."""
    endpoints = trips.select(
        week_start_timestamp(), explode_endpoints("latitude", "longitude")
    )
    endpoints = endpoints.filter(
        "week IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("latitude", "longitude"), SKETCH_BITS)
    weekly_sketches = endpoints.groupBy("week").agg(
        F.count("*").alias("point_count"), sketch.alias("sketch")
    )
    # The unpartitioned window processes only one small sketch per calendar week, regardless of trip volume.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("week"))
    return weekly_sketches.select(
        "week",
        "point_count",
        F.hll_sketch_estimate("sketch").alias("distinct_points"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )
