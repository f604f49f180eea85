"""Scalability tests for trip table maintenance: balanced tasks and no redundant or unnecessary computation."""

from __future__ import annotations

import gzip
import random
from datetime import timedelta
from unittest import mock

import pytest

from tests.builders import (
    at,
    get_parquet_mtimes,
    make_dataframe,
    record,
    make_stored_trip,
    make_trip_csv,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import SimulatedCrash, inject_crash
from tests.test_plans_scale import largest_task_share
from tests.test_rides import replicate_trip
from tripkit.jobs import upkeep
from tripkit.operators import joins, proximity
from tripkit.plans import rides
from tripkit.queries.rides import WEEKLY_RIDE_COUNTS_SQL, weekly_ride_counts
from tripkit.schemas import STORED_TRIP
from tripkit.session import session_settings
from tripkit.sources import tables, trip_files
from tripkit.sources.dataset import read_table
from tripkit.sources.trip_files import read_trip_files
from tripkit.sources.uploads import land_uploads


@pytest.mark.parametrize("suffix", ["csv", "txt"])
def test_many_files_with_skewed_sizes_are_balanced_across_tasks(
    spark, tmp_path, suffix
):
    for file_no, record_count in enumerate([1] * 800 + [500] * 30):
        (tmp_path / f"{file_no}.{suffix}").write_text(
            make_trip_csv(*[record()] * record_count)
        )
    with mock.patch.object(type(spark.sparkContext), "defaultParallelism", 4):
        with session_settings(spark, {trip_files.LEAST_TASKS: "4"}):
            records_df = read_trip_files(spark, str(tmp_path))
            assert largest_task_share(records_df) < 0.7
            assert (
                records_df.select("source_file", "record_no").distinct().count()
                == 800 + 30 * 500
            )


def test_many_files_read_path_matches_line_based_read(
    spark, odd_dir, tmp_path, monkeypatch
):
    land_uploads(read_table(spark, odd_dir, "trip_files"), str(tmp_path))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(make_trip_csv(record()).encode())
    )
    (tmp_path / "a small one.csv").write_text(make_trip_csv(record()))
    (tmp_path / "large.csv").write_text(make_trip_csv(*[record('"two\nlines"')] * 2000))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        line_based_df = read_trip_files(spark, str(tmp_path))
        monkeypatch.setattr(trip_files, "MANY_FILES_PER_CORE", 0)
        assert_same_rows(read_trip_files(spark, str(tmp_path)), line_based_df)


def test_repair_runs_enrichment_once(spark, geocoder, tmp_path):
    history = upkeep.history_table(spark, str(tmp_path / "history"))
    history.append(
        make_dataframe(
            spark,
            STORED_TRIP,
            [make_stored_trip(1, origin_city="Old"), make_stored_trip(2)],
        )
    )
    with inject_crash(geocoder, "repair", after_calls=1):
        assert upkeep.repair_enrichment(history, geocoder).count() == 1
    assert_same_rows(
        spark.read.parquet(history.path).drop("batch"),
        make_dataframe(spark, STORED_TRIP, [make_stored_trip(1), make_stored_trip(2)]),
    )


def test_interrupted_repair_resumes_without_rewriting_valid_batches(
    spark, geocoder, tmp_path
):
    history = upkeep.history_table(spark, str(tmp_path / "history"))
    history.put(
        make_dataframe(spark, STORED_TRIP, [make_stored_trip(1, origin_city="Old")]),
        "damaged",
    )
    history.put(make_dataframe(spark, STORED_TRIP, [make_stored_trip(2)]), "sound")
    valid_batch_mtimes = get_parquet_mtimes(f"{history.path}/batch=sound")
    with inject_crash(tables.Table, "_take_incoming"), pytest.raises(SimulatedCrash):
        upkeep.repair_enrichment(history, geocoder)
    assert history.read().filter("origin_city = 'Old'").count() == 1

    upkeep.repair_enrichment(history, geocoder)
    assert_same_rows(
        history.read(),
        make_dataframe(spark, STORED_TRIP, [make_stored_trip(1), make_stored_trip(2)]),
    )
    assert get_parquet_mtimes(f"{history.path}/batch=sound") == valid_batch_mtimes


def test_matching_prunes_records_with_no_neighbour_from_another_datasource(spark):
    isolated_df = replicate_trip(
        spark,
        5000,
        datasource="string(trip_id % 2)",
        departure_time="departure_time + trip_id * INTERVAL 61 SECONDS",
    )
    candidates_df = rides._candidate_reports(
        isolated_df.union(replicate_trip(spark, 3, first_id=-3, datasource="'bikes'"))
    )
    assert candidates_df.count() < 100
    assert_same_rows(
        candidates_df.filter("report_id <= 0").select("report_id", "copies"),
        [(-3, 3), (0, 1)],
    )


@pytest.mark.parametrize(
    ("neighbours", "batch", "hot"),
    [(1, 10_000, 10**6), (64, 7, 40)],
    ids=["crowds", "cut, hot"],
)
def test_pruning_isolated_records_preserves_ride_counts(
    spark, tmp_path, monkeypatch, neighbours, batch, hot
):
    monkeypatch.setattr(proximity, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", hot)
    monkeypatch.setattr(joins, "HOT_KEY_PROBE", 1.0)
    rng, trips = random.Random(3), []
    # Cluster the records around a corner shared by several grid cells and around a week boundary.
    for _ in range(600):
        departure_time = at("2025-03-02 23:00") + timedelta(
            seconds=20 * rng.randrange(300)
        )
        coordinates = {
            name: rng.gauss(0, 0.0006)
            for name in STORED_TRIP.names
            if name.endswith("itude")
        }
        overrides = {
            "datasource": rng.choice("abc"),
            "departure_time": departure_time,
            **coordinates,
        }
        for _ in range(rng.choice([1, 1, 3])):
            trips.append(
                make_stored_trip(
                    len(trips), region=rng.choice(["North", "South", None]), **overrides
                )
            )
    write_parquet(tmp_path / "trips.parquet", STORED_TRIP, trips)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}
    ):
        assert_matches_sql(
            weekly_ride_counts(spark, str(tmp_path)), WEEKLY_RIDE_COUNTS_SQL, tmp_path
        )
