"""Tests that streaming results match batch results regardless of arrival order, restarts, crashes and replays."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    make_landed_row,
    record,
    make_trip_csv,
    write_files,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.faults import SimulatedCrash, inject_crash
from tripkit.jobs.marts import RouteMart
from tripkit.jobs.quarantine import Gate
from tripkit.plans.averages import build_request_box_index
from tripkit.plans.enrichment import Geocoder
from tripkit.queries import streams
from tripkit.schemas import LANDED_TRIP, LOAD_EVENT
from tripkit.sources.dataset import read_table, stream_table
from tripkit.sources.tables import BatchTable
from tripkit.streaming import ingest, monitoring, summaries
from tripkit.streaming.runner import Schedule, await_all


def crash_before_batch_commit():
    """Patch streams to crash after a micro-batch is fully written but before Spark commits it."""
    original_start = Schedule.start

    def start_with_crash(config, stream, handle, mode="append"):
        def handle_then_crash(batch):
            handle(batch)
            raise SimulatedCrash("staged crash after the batch")

        return original_start(config, stream, handle_then_crash, mode)

    return mock.patch.object(Schedule, "start", start_with_crash)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver_roughly(spark, odd_dir, tmp_path):
    """Return a helper that streams a table to a job in three parts, one per run, and crashes the second run."""

    def deliver(table_name: str, start_stream: Callable) -> None:
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def process_part(part: int) -> None:
            pq.write_table(
                source_table.take(list(range(part, len(source_table), 3))),
                input_dir / f"part-{part}.parquet",
            )
            queries = start_stream(stream_table(spark, str(tmp_path), table_name))
            await_all(*queries if isinstance(queries, tuple) else [queries])

        process_part(0)
        with crash_before_batch_commit(), pytest.raises(
            StreamingQueryException, match="staged crash"
        ):
            process_part(1)
        process_part(2)

    return deliver


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(
            summaries.WeeklyCounts,
            "raw_trips",
            streams.STREAM_WEEKLY_COUNTS_SQL,
            id="weekly counts",
        ),
        pytest.param(
            summaries.LatestDatasources,
            "raw_trips",
            streams.STREAM_LATEST_DATASOURCE_SQL,
            id="latest",
        ),
        pytest.param(
            monitoring.RunStatus,
            "load_events",
            streams.STREAM_LOAD_STATUS_SQL,
            id="status",
        ),
        pytest.param(
            monitoring.ChunkTimings,
            "load_events",
            streams.STREAM_CHUNK_TIMINGS_SQL,
            id="timings",
        ),
        pytest.param(
            monitoring.Alerts,
            "load_events",
            streams.STREAM_LOAD_ALERTS_SQL,
            id="alerts",
        ),
    ],
)
def test_running_aggregates(
    spark, odd_dir, deliver_roughly, schedule, out, job, table, statement
):
    deliver_roughly(table, lambda df: job(spark, out).start(df, schedule))
    assert_matches_sql(job(spark, out).read(), statement, odd_dir)


def test_closed_weeks_route_late_rows_to_separate_table(
    spark, odd_dir, deliver_roughly, schedule, out
):
    counts = summaries.ClosingWeeklyCounts(spark, out, f"{out}-late")
    deliver_roughly("raw_trips", lambda df: counts.start(df, schedule))
    assert_matches_sql(counts.read(), streams.STREAM_WEEKLY_CLOSED_SQL, odd_dir)
    late_ids = to_tuples(counts.late_rows.read().select("row_id"))
    assert (
        len(set(late_ids))
        == len(late_ids)
        == counts.read().groupBy().sum("late_count").first()[0]
        > 0
    )


def test_box_averages(spark, odd_dir, deliver_roughly, schedule, out):
    averages = summaries.BoxAverages(spark, out)
    box_index = build_request_box_index(read_table(spark, odd_dir, "average_requests"))
    deliver_roughly("raw_trips", lambda df: averages.start(df, box_index, schedule))
    assert_matches_sql(averages.read(), streams.STREAM_BBOX_AVERAGES_SQL, odd_dir)


def test_route_mart(spark, odd_dir, deliver_roughly, schedule, out):
    mart = RouteMart(spark, out)
    geocoder = Geocoder(read_table(spark, odd_dir, "gazetteer"))
    deliver_roughly(
        "raw_trips",
        lambda df: summaries.start_route_mart_stream(df, mart, geocoder, schedule),
    )
    assert_matches_sql(mart.read(), streams.STREAM_TOD_MART_SQL, odd_dir)


def test_deduplication(spark, odd_dir, deliver_roughly, schedule, out):
    deliver_roughly(
        "raw_trips", lambda df: ingest.start_deduplication_stream(df, out, schedule)
    )
    assert_matches_sql(
        ingest.distinct_trip_table(spark, out).read(),
        streams.STREAM_DEDUP_TRIPS_SQL,
        odd_dir,
    )


def test_validation(spark, odd_dir, deliver_roughly, schedule, out):
    router = Gate(spark, out, f"{out}-quarantine")
    deliver_roughly(
        "raw_trips", lambda df: ingest.start_validation_stream(df, router, schedule)
    )
    assert_matches_sql(
        router.progress_by_load(), streams.STREAM_VALIDATE_TRIPS_SQL, odd_dir
    )


def test_crash_between_clean_and_quarantine_writes_loses_no_rows(
    spark, tmp_path, schedule, out
):
    write_parquet(
        tmp_path / "raw_trips.parquet",
        LANDED_TRIP,
        [make_landed_row(1), make_landed_row(2), make_landed_row(3, region=None)],
    )
    router = Gate(spark, out, f"{out}-quarantine")
    notifications = []

    def run_stream():
        await_all(
            ingest.start_validation_stream(
                stream_table(spark, str(tmp_path), "raw_trips"),
                router,
                schedule,
                [notifications.append],
            )
        )

    with inject_crash(BatchTable, "put", after_calls=1), pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        run_stream()
    run_stream()
    assert_same_rows(
        router.read().select("row_id", "is_valid"), [(1, True), (2, True), (3, False)]
    )
    assert notifications == [
        ingest.BatchProgress(batch_no=0, accepted_rows=2, quarantined_rows=1)
    ]


def test_watcher_loads_files_exactly_once_and_publishes_progress(
    spark, geocoder, tmp_path, schedule, out
):
    input_dir, notifications = tmp_path / "inbox", []

    def run_stream(**new_files):
        await_all(
            ingest.watch_folder(
                spark,
                write_files(input_dir, **new_files),
                out,
                geocoder,
                schedule,
                [notifications.append],
            )
        )

    run_stream(a=make_trip_csv(record("A"), record("A")))
    with crash_before_batch_commit(), pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        run_stream(b=make_trip_csv('"two\nlines",B', header="note,REGION"))
    run_stream(c=make_trip_csv(record("A"), record("A")))
    run_stream(nothing="")
    run_stream()

    rows = to_tuples(
        ingest.streamed_trip_table(spark, out)
        .read()
        .select("source_file", "region", "origin_city")
    )
    expected = [("a", "A", "Aston"), ("c", "A", "Aston")] * 2 + [("b", "B", None)]
    assert_same_rows([(Path(file).stem, *rest) for file, *rest in rows], expected)
    assert_same_rows(
        ingest.ProgressLog(spark, out).read(),
        [(0, 2, 0), (1, 1, 0), (2, 2, 0), (3, 0, 0)],
    )
    assert [progress.batch_no for progress in notifications] == [0, 1, 1, 2, 3]


def test_watcher_with_trigger_interval_stays_active_and_ingests_large_files(
    spark, geocoder, tmp_path, out
):
    input_dir = write_files(tmp_path / "inbox")
    query = ingest.watch_folder(
        spark,
        input_dir,
        out,
        geocoder,
        Schedule(str(tmp_path / "progress"), "100 milliseconds"),
    )
    try:
        write_files(
            tmp_path,
            large=make_trip_csv(
                *[record("padding " * 1000)] * 600, record('"two\nlines"')
            ),
        )
        (tmp_path / "large.csv").rename(Path(input_dir, "large.csv"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert ingest.streamed_trip_table(spark, out).read().count() == 601


def test_two_watchers_can_write_to_same_table(spark, geocoder, tmp_path, schedule, out):
    for name in ("first", "second"):
        input_dir = write_files(tmp_path / name, trips=make_trip_csv(record(name)))
        await_all(
            ingest.watch_folder(spark, input_dir, out, geocoder, schedule.part(name))
        )
    assert_same_rows(
        spark.read.parquet(out).select("region"), [("first",), ("second",)]
    )


@pytest.fixture
def log_line(spark, tmp_path):
    """Return a helper that appends one event to the progress log and returns the log as a stream."""

    def append_event(event_id: int, run_id: int, time: str, event_type: str):
        event = (event_id, run_id, at(f"2025-01-01 {time}"), event_type)
        write_parquet(
            tmp_path / "load_events.parquet" / f"{event_id}.parquet",
            LOAD_EVENT,
            [event],
        )
        return stream_table(spark, str(tmp_path), "load_events")

    return append_event


def test_stall_alert_fires_as_event_time_advances_and_is_retracted_by_late_event(
    spark, log_line, schedule, out
):
    alerts = monitoring.Alerts(spark, out)

    def process_event(*event):
        await_all(alerts.start(log_line(*event), schedule))
        return sorted(to_tuples(alerts.read().select("event_id", "alert")))

    assert process_event(1, 1, "10:05:00", "started") == []
    assert process_event(2, 2, "10:20:00", "completed") == []
    assert process_event(3, 3, "10:20:01", "completed") == [(1, "stalled")]
    assert process_event(4, 1, "10:16:00", "failed") == [(4, "run_failed")]
    assert process_event(5, 4, "09:00:00", "started") == [
        (4, "run_failed"),
        (5, "stalled"),
    ]


def test_subscribers_are_notified_only_of_changed_runs(spark, log_line, schedule, out):
    notifications = []
    for event in [
        (1, 1, "10:00", "started"),
        (2, 2, "10:01", "started"),
        (3, 1, "10:02", "completed"),
    ]:
        subscribers = [
            lambda changed_df: notifications.append(
                to_tuples(changed_df.select("run_id", "status"))
            )
        ]
        await_all(
            monitoring.RunStatus(spark, out).start(
                log_line(*event), schedule, subscribers
            )
        )
    assert notifications == [[(1, "running")], [(2, "running")], [(1, "completed")]]
