"""End-to-end tests for trip table maintenance, checked against hand-calculated results."""

from __future__ import annotations

import uuid

import pytest

from tests.builders import (
    CREWE,
    TOWNS,
    at,
    get_parquet_mtimes,
    make_dataframe,
    make_landed_row,
    record,
    make_stored_trip,
    make_trip_csv,
    make_upload,
    write_files,
    write_tables,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.faults import SimulatedCrash, inject_crash
from tripkit.jobs import marts
from tripkit.jobs.load import ResumableLoad
from tripkit.jobs.maintenance import undo_load
from tripkit.jobs.named_tables import NamedTables
from tripkit.jobs.upkeep import history_table
from tripkit.queries.upkeep import maintain_trip_table
from tripkit.schemas import LANDED_TRIP, STORED_TRIP
from tripkit.sources.tables import BatchTable

JANUARY = at("2025-01-06")
MARCH = at("2025-03-03")


def test_maintain_trip_table_end_to_end(spark, tmp_path):
    # Repair makes trip 2 a duplicate of trip 1, and the file contains a third trip twice. Both landed rows in March
    # then match trip 1's ride: one directly as a cross-datasource match, and the duplicate transitively through it.
    data_dir = write_tables(
        tmp_path,
        gazetteer=TOWNS,
        trips=[
            make_stored_trip(1),
            make_stored_trip(2, origin_city="Old Aston"),
            make_stored_trip(3, departure_time=JANUARY),
        ],
        trip_files=[
            make_upload(1, make_trip_csv(record(), record(), record(time="soon")))
        ],
        raw_trips=[
            make_landed_row(1),
            make_landed_row(2, datasource="bikes"),
            make_landed_row(3, datetime=None, origin_coord=None),
        ],
    )
    expected = [
        (JANUARY, 0, 0, 1, 1, 1, 1),
        (MARCH, 1, 2, 4, 4, 2, 2),
        (None, 0, 0, 2, 2, 2, 2),
    ]
    assert_same_rows(maintain_trip_table(spark, data_dir), expected)


@pytest.mark.parametrize(
    "is_interrupted", [False, True], ids=["at once", "interrupted"]
)
def test_undo_load_rolls_back_table_and_marts(
    spark, geocoder, tmp_path, is_interrupted
):
    history = history_table(spark, str(tmp_path / "trips"))
    marts_dir = str(tmp_path / "marts")
    history.append(make_dataframe(spark, STORED_TRIP, [make_stored_trip(1)]))
    # Load 7 spans two batches: one shared with load 8, and one containing only its own rows.
    job = ResumableLoad(spark, history.path, geocoder)
    job.run(
        make_dataframe(
            spark,
            LANDED_TRIP,
            [make_landed_row(1, 7), make_landed_row(2, 8, region="South")],
        )
    )
    job.run(
        make_dataframe(
            spark,
            LANDED_TRIP,
            [make_landed_row(3, 7, destination_coord=CREWE, datetime=None)],
        )
    )
    expected_rows = to_tuples(history.read().filter("trip_id = 1 OR region = 'South'"))

    if is_interrupted:
        with inject_crash(BatchTable, "remove_rows"), pytest.raises(SimulatedCrash):
            undo_load(spark, history.path, 7, marts_dir)
    assert undo_load(spark, history.path, 7, marts_dir) == 2
    assert_same_rows(history.read(), expected_rows)
    assert to_tuples(marts.RouteMart(spark, marts_dir).read()) == [
        ("Aston", "Brill", "Morning", 2)
    ]
    assert_same_rows(
        marts.WeeklyMart(spark, marts_dir).read(),
        [("North", MARCH, 1, 1 / 7), ("South", MARCH, 1, 1 / 7)],
    )

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        undo_load(spark, history.path, 7, marts_dir)
        == undo_load(spark, history.path, 99, marts_dir)
        == 0
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_new_session_reads_table_view_and_marts_from_catalog(
    spark, geocoder, tmp_path, monkeypatch
):
    namespace = f"test_{uuid.uuid4().hex}"
    monkeypatch.setenv("TRIPKIT_NAMESPACE", namespace)
    source_dir = write_files(
        tmp_path / "in", trips=make_trip_csv(record(), record("South"))
    )
    for _ in range(2):
        NamedTables(
            spark, table="journeys", location=str(tmp_path / "tables")
        ).load_files(source_dir, geocoder)
    NamedTables(spark, table="journeys").rebuild()

    new_session = spark.newSession()
    table_names = [
        "journeys",
        "stg_trips",
        "mart_city_weekly_avg",
        "mart_trip_by_city_and_tod",
    ]
    assert [
        new_session.sql(f"SELECT * FROM {namespace}.{name}").count()
        for name in table_names
    ] == [4, 4, 2, 1]
    assert new_session.table(f"{namespace}.{table_names[-1]}").collect() == [
        ("Aston", "Crewe", "Morning", 4)
    ]
