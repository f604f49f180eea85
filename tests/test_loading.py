"""Tests for batch loads: rows written and table state after a rerun or failure. The invalid rows are synthetic."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HEADER,
    get_parquet_mtimes,
    make_dataframe,
    make_landed_row,
    record,
    make_trip_csv,
    make_upload,
    write_files,
)
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.faults import SimulatedCrash, FailingGeocoder, inject_crash
from tripkit import schemas
from tripkit.jobs import chunked_load, load, run_log
from tripkit.jobs.quarantine import Gate, LayeredLoad, ValidationCounts
from tripkit.queries import loading
from tripkit.queries import shared_sql as sql
from tripkit.sources.tables import IngestLedger


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "trips")


def read_regions(spark, target):
    return sorted(
        region
        for (region,) in to_tuples(
            load.trip_table(spark, target).read().select("region")
        )
    )


def test_load_creates_table_then_appends(spark, geocoder, tmp_path, target):
    first_dir = write_files(
        tmp_path / "first",
        a=make_trip_csv(record("A"), record("B", origin="nowhere")),
        empty="",
    )
    second_dir = write_files(
        tmp_path / "second", b=make_trip_csv("cabs,C", header="DATASOURCE,Region")
    )
    reports = [
        load.load_files(spark, path, target, geocoder)
        for path in (first_dir, second_dir, f"{first_dir}/a.csv")
    ]

    assert [(report.rows_read, report.rows_written) for report in reports] == [
        (2, 2),
        (1, 1),
        (2, 2),
    ]
    stored_df = spark.read.parquet(target).drop("batch")
    assert stored_df.schema == schemas.TRIP
    expected = [("A", "Aston", "Crewe"), ("B", None, "Crewe")] * 2 + [("C", None, None)]
    assert_same_rows(
        stored_df.select("region", "origin_city", "destination_city"), expected
    )


@pytest.mark.parametrize("text", ["", HEADER], ids=["empty", "header only"])
def test_empty_load_still_creates_table(spark, geocoder, tmp_path, target, text):
    report = load.load_files(
        spark, write_files(tmp_path / "in", only=text), target, geocoder
    )
    assert (report.rows_read, report.rows_written) == (0, 0)
    assert spark.read.parquet(target).drop("batch").schema == schemas.TRIP


def test_load_preserves_rows_of_externally_written_table(
    spark, geocoder, tmp_path, target
):
    existing_df = make_dataframe(spark, schemas.TRIP, [("old",)])
    source_dir = write_files(tmp_path / "in", new=make_trip_csv(record("new")))
    existing_df.write.parquet(target)
    load.load_files(spark, source_dir, target, geocoder)
    assert read_regions(spark, target) == ["new", "old"]

    existing_df.write.parquet(f"{target}-by-region", partitionBy="region")
    with pytest.raises(FileExistsError, match="region=old"):
        load.load_files(spark, source_dir, f"{target}-by-region", geocoder)


def test_write_failure_aborts_load_and_adds_no_rows(spark, geocoder, tmp_path, target):
    load.load_files(
        spark,
        write_files(tmp_path / "good", a=make_trip_csv(record("A"))),
        target,
        geocoder,
    )
    source_dir = write_files(
        tmp_path / "bad", b=make_trip_csv(*map(record, "BCDEFGH"), record("poison"))
    )
    with pytest.raises(Exception, match="poisoned row"):
        load.load_files(spark, source_dir, target, FailingGeocoder(geocoder))
    assert read_regions(spark, target) == ["A"]


def test_strict_load_is_atomic_per_upload(spark, geocoder, target):
    cases = [
        (
            make_trip_csv(record("A"), "B", record("C", origin="unknown", time="NA")),
            None,
            3,
        ),
        (HEADER, None, 0),
        ("\n", "empty_file", 0),
        (make_trip_csv("D,1,2,3", header="region,origin_coord"), "missing_column", 0),
        (
            make_trip_csv(
                record("E", origin="POINT (1.2.3 4)"), record("F") + ",extra"
            ),
            "surplus_fields",
            0,
        ),
        (
            make_trip_csv(
                record("G", time="soon"), record("H", origin="POINT (1.2.3 4)")
            ),
            "malformed_point",
            0,
        ),
        (make_trip_csv(record("I"), record("J", time="soon")), "bad_time", 0),
    ]
    uploads_df = make_dataframe(
        spark,
        schemas.UPLOAD,
        [make_upload(upload_id, text) for upload_id, (text, _, _) in enumerate(cases)],
    )
    results_df = load.load_uploads_strictly(uploads_df, target, geocoder).orderBy(
        "upload_id"
    )
    assert to_tuples(results_df.select("error", "rows_loaded")) == [
        case[1:] for case in cases
    ]
    assert read_regions(spark, target) == ["A", "B", "C"]


def test_duplicate_files_are_skipped_across_runs_and_crashes(spark, geocoder, target):
    old_csv = make_trip_csv(record("old"), record("old"))
    new_csv = make_trip_csv(record("new"))
    first_df = make_dataframe(
        spark,
        schemas.UPLOAD,
        [
            make_upload(1, old_csv, received_at="2025-04-05"),
            make_upload(2, old_csv, "other.csv"),
        ],
    )
    assert_same_rows(
        load.load_new_uploads(first_df, target, geocoder),
        [(1, "skipped", 2, 0), (2, "loaded", 2, 2)],
    )

    second_df = make_dataframe(
        spark,
        schemas.UPLOAD,
        [make_upload(3, old_csv, received_at="2025-01-01"), make_upload(4, new_csv)],
    )
    with inject_crash(IngestLedger, "record"), pytest.raises(SimulatedCrash):
        load.load_new_uploads(second_df, target, geocoder)
    assert_same_rows(
        load.load_new_uploads(second_df, target, geocoder),
        [(3, "skipped", 2, 0), (4, "loaded", 4, 1)],
    )

    mtimes_before = get_parquet_mtimes(target)
    load.load_new_uploads(first_df.union(second_df), target, geocoder)
    assert get_parquet_mtimes(target) == mtimes_before
    assert read_regions(spark, target) == ["new", "old", "old"]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, geocoder, target
):
    landed_df = make_dataframe(
        spark,
        schemas.LANDED_TRIP,
        [make_landed_row(row_id, load_id=row_id // 10) for row_id in range(60)],
    )
    with inject_crash(IngestLedger, "record", after_calls=1), pytest.raises(
        SimulatedCrash
    ):
        load.ResumableLoad(spark, target, geocoder).run(landed_df, rows_per_commit=20)

    job = load.ResumableLoad(spark, target, geocoder)
    assert (
        job.table.read().count(),
        job.ledger.read().agg(F.sum("rows")).first()[0],
    ) == (40, 20)
    assert job.run(landed_df) == 40
    assert job.run(landed_df) == 0
    assert_same_rows(job.summary(), [(load_id, 10, 10, 10, 0) for load_id in range(6)])


def test_quarantine_router_writes_each_row_to_exactly_one_table(spark, tmp_path):
    router = Gate(spark, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert router.route(
        make_dataframe(
            spark,
            schemas.LANDED_TRIP,
            [make_landed_row(1), make_landed_row(2, region="NA")],
        )
    ) == ValidationCounts(1, 1)
    assert_same_rows(
        router.clean.read(),
        make_dataframe(spark, schemas.LANDED_TRIP, [make_landed_row(1)]),
    )
    assert to_tuples(router.quarantine.read().select("row_id", "region", "errors")) == [
        (2, "NA", ["region_missing"])
    ]


def test_layered_load_reads_table_paths_from_env_vars(
    spark, geocoder, tmp_path, monkeypatch
):
    monkeypatch.delenv("TRIPKIT_RAW_TABLE", raising=False)
    with pytest.raises(ValueError, match="TRIPKIT_RAW_TABLE"):
        LayeredLoad(spark)
    for layer in ("RAW", "TRIP", "QUARANTINE"):
        monkeypatch.setenv(f"TRIPKIT_{layer}_TABLE", str(tmp_path / layer))
    LayeredLoad(spark).run(
        make_dataframe(
            spark,
            schemas.UPLOAD,
            [make_upload(7, make_trip_csv(record("A"), record("None")))],
        ),
        geocoder,
    )

    def read_layer(name, *columns):
        return spark.read.parquet(str(tmp_path / name)).select(
            "upload_id", "region", *columns
        )

    assert_same_rows(
        read_layer("RAW", "file_name"),
        [(7, "A", "trips.csv"), (7, "None", "trips.csv")],
    )
    assert_same_rows(read_layer("TRIP", "origin_city"), [(7, "A", "Aston")])
    assert_same_rows(
        read_layer("QUARANTINE", "errors"), [(7, "None", ["region_missing"])]
    )


def test_resumable_load_appends_late_arriving_rows(spark, geocoder, target):
    job = load.ResumableLoad(spark, target, geocoder)
    landed_df = make_dataframe(
        spark, schemas.LANDED_TRIP, [make_landed_row(row_id) for row_id in range(5)]
    )
    assert [job.run(landed_df.filter("row_id < 2")), job.run(landed_df)] == [2, 3]
    assert to_tuples(job.summary()) == [(1, 5, 5, 5, 0)]


def test_progress_is_visible_during_load_and_rows_only_after_commit(
    spark, geocoder, tmp_path, target, monkeypatch
):
    text = make_trip_csv(*[record()] * 8, record(origin="unknown"))
    monkeypatch.setattr(chunked_load, "CHUNK_RECORDS", 2)
    monkeypatch.setattr(
        chunked_load,
        "WAVE_BYTES_PER_CORE",
        len(text) // spark.sparkContext.defaultParallelism,
    )
    monkeypatch.setattr(run_log, "HEARTBEAT_SECONDS", 1.0)
    log_table = run_log.run_log_table(spark, str(tmp_path / "log"))
    snapshots = []

    def enrich_with_delay(raw, keep):
        snapshots.append(
            (
                {row.event_type for row in log_table.read().collect()} - {"working"},
                read_regions(spark, target),
            )
        )
        time.sleep(1)
        return geocoder.enrich(raw, keep)

    source_dir = write_files(tmp_path / "in", nine=text)
    report = load.load_files(
        spark,
        source_dir,
        target,
        SimpleNamespace(enrich=enrich_with_delay),
        run_log=log_table.path,
    )
    initial_events = {"started", "chunk_read"}
    assert snapshots == [
        (initial_events, []),
        (initial_events | {"chunk_enriched", "chunk_inserted"}, []),
    ]
    assert {"working", "completed"} <= {
        row.event_type for row in log_table.read().collect()
    }
    chunks = run_log.chunk_progress(log_table.read()).orderBy("file_chunk_no").collect()
    assert [chunk[2:6] for chunk in chunks] == [
        *((chunk_no, 2, 0, 2) for chunk_no in range(1, 5)),
        (5, 1, 1, 1),
    ]
    assert all(
        1 <= chunk.enrich_seconds <= chunk.total_seconds <= report.seconds
        for chunk in chunks
    )
    assert (
        report.rows_read == report.rows_written == len(read_regions(spark, target)) == 9
    )


def test_failed_load_retains_log_events_and_adds_no_rows(
    spark, geocoder, tmp_path, target
):
    source_dir = write_files(
        tmp_path / "in", a=make_trip_csv(record(), record("poison"))
    )
    log_path = str(tmp_path / "log")
    with pytest.raises(Exception, match="poisoned row"):
        load.load_files(
            spark, source_dir, target, FailingGeocoder(geocoder), run_log=log_path
        )
    events = spark.read.parquet(log_path).orderBy("logged_at").collect()
    assert [event.event_type for event in events] == ["started", "chunk_read", "failed"]
    assert "poisoned row" in events[-1].error_text and read_regions(spark, target) == []


def test_progress_log_accounts_for_every_record(spark, odd_dir):
    statement = f"""
        SELECT upload_id, (record_no - 1) // 50000 + 1, count(*),
               count(*) FILTER (origin_reason = 'unrecognized') + count(*) FILTER (destination_reason = 'unrecognized'),
               count(*)
        FROM {sql.parse_trips_sql(sql.UPLOAD_RECORDS)} GROUP BY 1, 2"""
    progress_df = loading.ingest_progress_log(spark, odd_dir).filter(
        "enrich_seconds BETWEEN 0 AND total_seconds"
    )
    assert_same_rows(
        progress_df.drop("enrich_seconds", "total_seconds"), run_sql(statement, odd_dir)
    )
