from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    get_parquet_mtimes,
    make_dataframe,
    make_landed_row,
    record,
    make_stored_trip,
    make_trip_csv,
    write_files,
)
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.faults import SimulatedCrash, FailingGeocoder, inject_crash
from tripkit.jobs import marts
from tripkit.jobs.load import ResumableLoad, trip_table
from tripkit.plans.cleaning import clean
from tripkit.plans.marts import route_counts, weekly_counts
from tripkit.queries import marts as queries
from tripkit.schemas import LANDED_TRIP, STORED_TRIP
from tripkit.sources import tables
from tripkit.sources.dataset import read_table
from tripkit.sources.tables import IngestLedger

JANUARY = at("2025-01-06")
MARCH = at("2025-03-03")


@pytest.fixture
def history(spark):
    return make_dataframe(
        spark,
        STORED_TRIP,
        [
            make_stored_trip(1),
            make_stored_trip(2, region="South"),
            make_stored_trip(3, departure_time=JANUARY),
        ],
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "marts")


def test_rebuild_replaces_marts_and_staging_view(spark, history, folder):
    marts.build_marts(history, folder)
    marts.build_marts(history.filter("trip_id = 1"), folder)

    assert spark.sql("SELECT count(*) FROM stg_trips").first()[0] == 1
    weekly_df = spark.read.parquet(f"{folder}/mart_city_weekly_avg").select(
        *marts.WeeklyMart.COLUMNS.names
    )
    assert to_tuples(weekly_df) == [("North", MARCH, 1, 1 / 7)]
    assert to_tuples(marts.RouteMart(spark, folder).read()) == [
        ("Aston", "Brill", "Morning", 1)
    ]


def test_rebuild_failure_during_aggregation_preserves_existing_marts(history, folder):
    marts.build_marts(history, folder)
    mtimes_before = get_parquet_mtimes(folder)
    failing_df = history.repartition(2).withColumn(
        "region", F.expr("if(trip_id = 2, raise_error('poisoned row'), region)")
    )
    with pytest.raises(Exception, match="poisoned row"):
        marts.build_marts(failing_df, folder)
    assert get_parquet_mtimes(folder) == mtimes_before


def test_route_mart_is_sorted_by_key(spark, odd_dir):
    expected = run_sql(queries.MART_TRIP_BY_CITY_AND_TOD_SQL, odd_dir)
    assert to_tuples(queries.mart_trip_by_city_and_tod(spark, odd_dir)) == to_tuples(
        expected
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, history, folder
):
    mart = marts.WeeklyMart(spark, folder)
    mart.rebuild(history)
    january_mtimes = get_parquet_mtimes(f"{mart.table.path}/monday=2025-01-06")
    landed_df = make_dataframe(
        spark, LANDED_TRIP, [make_landed_row(1), make_landed_row(2, datetime="soon")]
    )

    assert mart.merge_loads(landed_df, clean) == 1
    assert (
        january_mtimes
        and get_parquet_mtimes(f"{mart.table.path}/monday=2025-01-06") == january_mtimes
    )
    expected = [
        ("North", JANUARY, 1, False),
        ("North", MARCH, 2, True),
        ("South", MARCH, 1, True),
        ("North", None, 1, True),
    ]
    assert_same_rows(mart.read("refreshed").drop("avg_trips_per_day"), expected)

    refreshed_mtimes = get_parquet_mtimes(folder)
    assert mart.merge_loads(landed_df, clean) == 0
    assert get_parquet_mtimes(folder) == refreshed_mtimes


def test_uncommitted_merge_is_rolled_back(spark, geocoder, history, folder):
    mart = marts.RouteMart(spark, folder)
    mart.rebuild(history)
    landed_df = make_dataframe(
        spark,
        LANDED_TRIP,
        [
            make_landed_row(1, 1),
            make_landed_row(2, 1, datetime=None, origin_coord=None),
            make_landed_row(3, 2),
        ],
    )
    with inject_crash(IngestLedger, "record"), pytest.raises(SimulatedCrash):
        mart.merge_loads(landed_df.filter("load_id = 1"), geocoder.enrich)

    late_night_row = ("Aston", "Brill", "Late Night", 1, 0)
    mart.merge_loads(landed_df.filter("load_id = 2"), geocoder.enrich)
    assert_same_rows(
        mart.read("added_count"), [late_night_row, ("Aston", "Brill", "Morning", 3, 1)]
    )
    mart.merge_loads(landed_df, geocoder.enrich)
    assert_same_rows(
        mart.read("added_count"),
        [
            late_night_row,
            ("Aston", "Brill", "Morning", 4, 2),
            (None, "Brill", None, 1, 1),
        ],
    )


def test_marts_update_after_each_load_and_ignore_failed_loads(
    spark, geocoder, history, tmp_path, folder
):
    table = trip_table(spark, str(tmp_path / "trips"))
    table.append(history)
    marts.build_marts(table.read(), folder)

    def load_trip(region, departure_time, load_geocoder=geocoder):
        source_dir = write_files(
            tmp_path / region, trips=make_trip_csv(record(region, time=departure_time))
        )
        marts.load_and_update_marts(
            spark, source_dir, table.path, folder, load_geocoder
        )

    load_trip("East", "2025-03-04 20:00:00")
    mtimes_before = get_parquet_mtimes(folder)
    with pytest.raises(Exception, match="poisoned row"):
        load_trip("poison", "2025-03-04 20:00:00", FailingGeocoder(geocoder))
    assert get_parquet_mtimes(folder) == mtimes_before

    with inject_crash(IngestLedger, "record", after_calls=1), pytest.raises(
        SimulatedCrash
    ):
        load_trip("North", "2025-01-07 01:00:00")
    load_trip("West", "")
    assert table.read().count() == 6
    assert_same_rows(
        marts.WeeklyMart(spark, folder).read(), weekly_counts(table.read())
    )
    assert_same_rows(marts.RouteMart(spark, folder).read(), route_counts(table.read()))


def test_marts_exclude_uncommitted_rows_of_resumable_load(
    spark, geocoder, tmp_path, folder
):
    job = ResumableLoad(spark, str(tmp_path / "trips"), geocoder)
    landed_df = make_dataframe(
        spark,
        LANDED_TRIP,
        [make_landed_row(1, 1), make_landed_row(2, 2), make_landed_row(3, 2)],
    )

    def refresh_and_get_trip_count():
        marts.update_marts(job.table, folder)
        return marts.WeeklyMart(spark, folder).read().first().trip_count

    job.run(landed_df.filter("load_id = 1"))
    job.write(landed_df.filter("row_id = 2"))
    assert refresh_and_get_trip_count() == 1
    job.run(landed_df)
    assert refresh_and_get_trip_count() == 3


def test_small_merge_writes_only_affected_routes(spark, geocoder, sample_dir, folder):
    mart = marts.RouteMart(spark, folder)
    trips_df = read_table(spark, sample_dir, "trips")
    mart.rebuild(trips_df)
    mtimes_before = get_parquet_mtimes(folder)
    mart.merge(
        geocoder.enrich(
            make_dataframe(
                spark, LANDED_TRIP, [make_landed_row(row_id) for row_id in range(4)]
            )
        ),
        "four",
    )
    mtimes_after = get_parquet_mtimes(folder)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and spark.read.parquet(*mtimes_after.keys() - mtimes_before.keys()).count() == 1
    )
    assert mart.read().agg(F.sum("trip_count")).first()[0] == trips_df.count() + 4


def test_refresh_does_not_read_unaffected_partitions(spark, history, folder):
    mart = marts.WeeklyMart(spark, folder)
    mart.rebuild(history)
    # Deliberately corrupt the January partition's files so that any attempt to read them fails.
    for path in get_parquet_mtimes(f"{mart.path}/monday=2025-01-06"):
        Path(path).write_bytes(b"not a table")
    mart.merge(history.filter("trip_id = 1"), "one")
    march_df = spark.read.parquet(f"{mart.path}/monday=2025-03-03")
    assert_same_rows(
        march_df.select("region", "trip_count"), [("North", 2), ("South", 1)]
    )


def test_incrementally_landed_load_is_fully_counted(spark, history, folder):
    mart = marts.WeeklyMart(spark, folder)
    mart.rebuild(history.filter("trip_id = 1"))
    landed_df = make_dataframe(
        spark, LANDED_TRIP, [make_landed_row(row_id) for row_id in (10, 20, 30, 40, 50)]
    )
    assert [
        mart.merge_loads(landed_df.filter(predicate), clean)
        for predicate in ("row_id <= 20", "true", "row_id > 20")
    ] == [1, 1, 0]
    with pytest.raises(ValueError, match="load 1 has other rows"):
        mart.merge_loads(
            make_dataframe(spark, LANDED_TRIP, [make_landed_row(15)]), clean
        )
    assert mart.read().first().trip_count == 6


def test_crash_during_partition_overwrite_loses_no_data(spark, history, folder):
    mart = marts.WeeklyMart(spark, folder)
    original_write = tables._write
    mart.rebuild(history)

    def crash_during_commit(df, path, *args):
        if "dynamic" not in args:
            return original_write(df, path, *args)
        for file in get_parquet_mtimes(f"{path}/monday=2025-03-03"):
            Path(file).unlink()
        raise SimulatedCrash("staged crash in the commit")

    with mock.patch.object(tables, "_write", crash_during_commit), pytest.raises(
        SimulatedCrash
    ):
        mart.merge(history.filter("trip_id = 1"), "one")
    mart.merge(history.filter("trip_id = 1"), "one")
    expected = [("North", JANUARY, 1), ("North", MARCH, 2), ("South", MARCH, 1)]
    assert_same_rows(mart.read().drop("avg_trips_per_day"), expected)
