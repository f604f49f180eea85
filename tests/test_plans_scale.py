"""Scalability tests for predicate pushdown, shuffle avoidance, size-based broadcasts and hot key salting."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    make_dataframe,
    record,
    make_trip_csv,
    make_upload,
    write_files,
)
from tests.comparing import assert_matches_sql
from tripkit.operators import joins
from tripkit.plans.cleaning import with_coordinates
from tripkit.queries import averages, datasources
from tripkit.queries.catalog import all_queries, get_query_sql
from tripkit.schemas import UPLOAD
from tripkit.session import session_settings
from tripkit.sources.dataset import read_table
from tripkit.sources.trip_files import read_trip_files
from tripkit.sources.uploads import read_uploads

NO_COALESCE = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("query", "pushed", "columns"),
    [
        (averages.weekly_average_region, "EqualTo(region,Velmora)", 2),
        (averages.weekly_average_bbox, "LessThanOrEqual(origin_longitude,-46.0)", 3),
        (datasources.regions_for_datasource, "EqualTo(datasource,cheap_mobile)", 2),
    ],
)
def test_queries_push_down_filters_and_prune_columns(
    spark, sample_dir, query, pushed, columns
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert pushed in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == columns


def test_large_multiline_csv_is_enriched_in_parallel_without_shuffle(
    spark, geocoder, tmp_path
):
    input_dir = write_files(
        tmp_path, large=make_trip_csv(record('"two\nlines"'), *[record()] * 2000)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        trips_df = geocoder.enrich(read_trip_files(spark, input_dir))
        assert not re.search(r"\bExchange\b", get_physical_plan(trips_df))
        assert largest_task_share(trips_df) < 0.2


def test_large_upload_is_split_across_partitions(spark):
    uploads_df = make_dataframe(
        spark, UPLOAD, [make_upload(1, make_trip_csv(*[record()] * 40_000))]
    )
    with session_settings(spark, NO_COALESCE):
        assert largest_task_share(read_uploads(uploads_df)) < 0.25


def test_filter_does_not_reparse_coordinates(spark, sample_dir):
    parsed_df = with_coordinates(read_table(spark, sample_dir, "raw_trips"), ["origin"])
    assert (
        get_physical_plan(
            parsed_df.filter("origin_latitude BETWEEN 0 AND origin_longitude")
        ).count("regexp_replace")
        == 1
    )


def test_lookup_broadcast_uses_measured_size_instead_of_estimate(spark):
    # The optimizer estimates this 10 MB lookup at only a few kilobytes.
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 100_000))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10**9).join(joins.prepare_lookup(lookup_df), "id")
    )
    with session_settings(spark, {joins.BROADCAST_SETTING: "1000000"}):
        assert "BroadcastHashJoin" not in get_physical_plan(
            spark.range(10**9).join(joins.prepare_lookup(lookup_df), "id")
        )


@pytest.mark.parametrize(
    ("hot_key", "parts"),
    [("0", 24), ("NULL", 24), ("-1", 24), ("0", 1)],
    ids=["matched", "null", "unmatched", "alone"],
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, without_broadcast, monkeypatch, hot_key, parts
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2000)
    skewed_df = spark.range(120_000, numPartitions=parts).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(120_001).selectExpr(
        "nullif(id, 120000) AS key", "coalesce(key, 7) AS value"
    )
    with session_settings(spark, NO_COALESCE):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], "left")
        assert largest_task_share(joined_df) < 0.2
        assert (
            joined_df.filter("value <=> nullif(coalesce(key, 7), -1)").count()
            == joined_df.count()
            == 120_000
        )


@pytest.mark.parametrize(
    "name",
    [
        "weekly_average_requests",
        "latest_datasource_top_regions",
        "mart_refresh_incremental",
        "place_catchment",
        "misplaced_trips",
        "origin_hotspots",
        "cross_source_matches",
        "trip_match_clusters",
        "travel_zones",
    ],
)
def test_results_match_sql_with_broadcast_disabled_and_salting_forced(
    spark, odd_dir, without_broadcast, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "HOT_KEY_PROBE", 1.0)
    query = all_queries()[name]
    assert_matches_sql(query(spark, odd_dir), get_query_sql(query), odd_dir)
