"""Tests for ride matching at scales where an all-pairs comparison is infeasible."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, make_stored_trip, write_parquet
from tests.comparing import assert_matches_sql, assert_same_rows
from tripkit.operators import joins
from tripkit.plans import rides
from tripkit.plans.rides import assign_rides, find_matching_pairs
from tripkit.queries.rides import (
    CROSS_SOURCE_MATCHES_SQL,
    TRIP_MATCH_CLUSTERS_SQL,
    cross_source_matches,
    trip_match_clusters,
)
from tripkit.schemas import STORED_TRIP

CROWD = 200_000


def replicate_trip(spark, count: int, first_id: int = 0, **expressions: str):
    """Return ``count`` copies of a trip with sequential IDs, overriding columns with SQL ``expressions``."""
    trip_id_col = F.explode(
        F.sequence(F.lit(first_id).cast("long"), F.lit(first_id + count - 1))
    )
    copies_df = (
        make_dataframe(spark, STORED_TRIP, [make_stored_trip(0)])
        .withColumn("trip_id", trip_id_col)
        .repartition(8)
    )
    return copies_df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def test_duplicates_from_multiple_sources_form_one_ride(spark):
    assigned_df = assign_rides(
        replicate_trip(spark, CROWD, datasource="string(trip_id % 3)")
    )
    assert_same_rows(
        assigned_df.groupBy("ride_id", "ride_size").count(), [(0, CROWD, CROWD)]
    )


def test_near_duplicates_match_only_across_sources(spark):
    near_duplicates_df = replicate_trip(
        spark, CROWD, origin_latitude="45.01 + trip_id * 1e-10"
    )
    assert find_matching_pairs(near_duplicates_df).isEmpty()
    pairs_df = find_matching_pairs(
        near_duplicates_df.union(
            replicate_trip(spark, 1, first_id=-1, datasource="'bikes'")
        )
    )
    assert_same_rows(
        pairs_df.groupBy("trip_id_a").agg(F.count("*"), F.count_distinct("trip_id_b")),
        [(-1, CROWD, CROWD)],
    )


@pytest.mark.parametrize(
    "crowd_size", [0, 5, rides.CROWD], ids=["all cells cut up", "some", "none"]
)
def test_finds_matches_across_cell_boundaries(spark, tmp_path, monkeypatch, crowd_size):
    monkeypatch.setattr(rides, "CROWD", crowd_size)
    rng = random.Random(1)
    trips = []
    for trip_id in range(2500):
        base_time = at(rng.choice(["2025-03-09 01:58", "9999-12-31 23:00:59.999983"]))
        coordinates = {
            f"{endpoint}_{axis}": rng.gauss(0, 0.001)
            for endpoint in ("origin", "destination")
            for axis in ("latitude", "longitude")
        }
        departure_time = base_time + timedelta(seconds=20 * rng.randrange(15))
        trips.append(
            make_stored_trip(
                trip_id,
                datasource=rng.choice("abc"),
                departure_time=departure_time,
                **coordinates,
            )
        )
    write_parquet(tmp_path / "trips.parquet", STORED_TRIP, trips)
    pairs_df = cross_source_matches(spark, str(tmp_path))
    assert pairs_df.count() > 1000
    assert_matches_sql(pairs_df, CROSS_SOURCE_MATCHES_SQL, tmp_path)


def test_near_duplicates_from_two_sources_form_one_ride(spark):
    # The trips span about 45 m and 40 s, so they cross cell boundaries.
    near_duplicates_df = replicate_trip(
        spark,
        CROWD,
        datasource="string(trip_id % 2)",
        origin_latitude="45.01 + trip_id * 2e-9",
        departure_time="timestampadd(SECOND, trip_id % 41 - 20, departure_time)",
    )
    assert_same_rows(
        assign_rides(near_duplicates_df).groupBy("ride_id", "ride_size").count(),
        [(0, CROWD, CROWD)],
    )


def test_dense_cell_comparisons_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 100)
    near_duplicates_df = replicate_trip(
        spark,
        1200,
        datasource="string(trip_id % 2)",
        origin_latitude="45 + trip_id * 1e-9",
    )
    candidates_df = rides._candidate_reports(near_duplicates_df)
    partition_sizes = [
        count
        for _, count in rides._find_match_edges(candidates_df, candidates_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 600 * 600 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_dense_cell_optimizations_preserve_ride_assignments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rides, "FEW", 1)
    monkeypatch.setattr(rides, "CROWD", 5)
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 20)
    rng, trips = random.Random(2), []
    for _ in range(150):
        latitude = 45 + rng.random() * 0.02
        offset_seconds = rng.randrange(600)
        for _ in range(rng.choice([1, 1, 12])):
            departure_time = at("2025-03-03") + timedelta(
                seconds=offset_seconds + rng.randrange(20)
            )
            overrides = {
                "origin_latitude": rng.gauss(latitude, 1e-4),
                "departure_time": departure_time,
            }
            trips.append(
                make_stored_trip(len(trips), datasource=rng.choice("aaab"), **overrides)
            )
    write_parquet(tmp_path / "trips.parquet", STORED_TRIP, trips)
    assert_matches_sql(
        trip_match_clusters(spark, str(tmp_path)), TRIP_MATCH_CLUSTERS_SQL, tmp_path
    )


def test_null_trip_id_is_rejected(spark):
    with pytest.raises(Exception, match="has no trip_id"):
        assign_rides(
            make_dataframe(spark, STORED_TRIP, [make_stored_trip(None)])
        ).collect()
