from __future__ import annotations

import json
import re
import shlex

import pytest

from tests.builders import (
    TOWNS,
    make_landed_row,
    record,
    make_trip_csv,
    make_upload,
    write_files,
    write_parquet,
)
from tripkit import cli, schemas
from tripkit.streaming.summaries import LatestDatasources


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and parses its JSON output."""
    write_parquet(tmp_path / "gazetteer.parquet", schemas.PLACE, TOWNS)
    write_parquet(
        tmp_path / "uploads.parquet",
        schemas.UPLOAD,
        [make_upload(1, make_trip_csv(record(), record("NA")))],
    )
    write_parquet(
        tmp_path / "raw_trips.parquet",
        schemas.LANDED_TRIP,
        [make_landed_row(1), make_landed_row(2), make_landed_row(3, datetime="")],
    )
    write_files(
        tmp_path / "files", trips=make_trip_csv(record(), record(), record("South"))
    )
    monkeypatch.setenv("TRIPKIT_GAZETTEER", str(tmp_path / "gazetteer.parquet"))
    monkeypatch.setenv("TRIPKIT_TRIP_TABLE", str(tmp_path / "trips"))

    def run_command(command: str) -> list[dict]:
        assert (
            cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
            == 0
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_load_and_query_end_to_end(run, spark, tmp_path):
    assert run("load-files --source ~/files --marts ~/marts")[0]["rows_written"] == 3
    assert [model["trip_total"] for model in run("build-marts --marts ~/marts")] == [
        3,
        3,
        3,
    ]
    week = "2025-03-03 00:00:00"
    assert run("weekly-average --mode region --region North") == [
        {"region": "North", "week": week, "avg_trips_per_day": 2 / 7}
    ]
    bbox_args = "--lat-min -24 --lat-max 46 --lon-min -47.5 --lon-max 8"
    assert run(f"weekly-average --mode bbox {bbox_args}") == [
        {"week": week, "avg_trips_per_day": 3 / 7}
    ]
    assert [row["region"] for row in run("latest-datasource --k 1")] == ["North"]
    assert sorted(row["region"] for row in run("regions --datasource cabs")) == [
        "North",
        "South",
    ]

    statement = "SELECT sum(trip_count) = (SELECT count(*) FROM trips) FROM mart_city_weekly_avg"
    run(f"sql --marts ~/marts --statement '{statement}' --output ~/agrees")
    assert spark.read.parquet(str(tmp_path / "agrees")).first()[0]

    write_parquet(
        tmp_path / "requests.parquet",
        schemas.AVERAGE_REQUEST,
        [(1, None, "region", "South")],
    )
    run("answer-requests --requests ~/requests.parquet --output ~/answers")
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in (tmp_path / "answers").glob("*.json")
        )
        == 1
    )


def test_all_load_commands_can_write_to_same_table(run):
    assert run("land-uploads --uploads ~/uploads.parquet --output ~/inbox") == [
        {"files": 1}
    ]
    assert (
        run("watch --source ~/inbox --progress ~/progress --marts ~/marts")[0][
            "accepted_rows"
        ]
        == 2
    )
    run("load-strict --uploads ~/uploads.parquet --output ~/strict")
    run("load-new --uploads ~/uploads.parquet --output ~/new")
    layered_counts = run(
        "load-layered --uploads ~/uploads.parquet --raw ~/raw --quarantine ~/quarantine"
    )
    assert layered_counts == [{"accepted_rows": 1, "quarantined_rows": 1}]
    run("merge --landed ~/raw_trips.parquet --output ~/merged")
    assert run("load-landed --landed ~/raw_trips.parquet") == [{"rows_written": 3}]
    assert run("repair") == [{"rows_changed": 0}]
    weeks = run("compact --output ~/compacted")
    assert (
        sum(week["kept_rows"] for week in weeks),
        sum(week["removed_rows"] for week in weeks),
    ) == (4, 8)


def test_resampled_and_exported_files_can_be_loaded(run):
    run(
        "resample --source ~/files --output ~/resampled --rows 50 --seed 3 --fresh-times"
    )
    assert run("load-files --source ~/resampled")[0]["rows_written"] == 50
    run("export --output ~/exported")
    assert run("measure-load --source ~/exported --sizes 70")[0]["rows_written"] == 70


def test_validate_and_query_commands(run, spark, tmp_path):
    validation_counts = run(
        "validate --landed ~/raw_trips.parquet --clean ~/clean --quarantine ~/quarantine"
    )
    assert validation_counts == [{"accepted_rows": 2, "quarantined_rows": 1}]
    run("query --name time_range --data ~ --output ~/range")
    assert spark.read.parquet(str(tmp_path / "range")).first().timed_rows == 2


def test_summarise_aggregates_landed_rows(run, spark, tmp_path):
    run(
        "summarise --landed ~/raw_trips.parquet --output ~/summaries --progress ~/progress"
    )
    assert (
        LatestDatasources(spark, str(tmp_path / "summaries" / "latest"))
        .read()
        .first()
        .trip_count
        == 3
    )


def test_incomplete_request_exits_with_usage_error(run, sample_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"weekly-average --trips {sample_dir}/trips.parquet --mode region")
    assert exc_info.value.code == 2 and "needs a region" in capsys.readouterr().err


def test_list_queries_prints_descriptions(capsys):
    assert cli.main(["list-queries"]) == 0
    assert "weekly_average_bbox: The weekly averages" in capsys.readouterr().out


def test_monitor_reports_final_status_of_logged_loads(run, tmp_path):
    run("load-files --source ~/files --strict --run-log ~/log")
    # Use a synthetic malformed point to make the strict load fail.
    write_files(
        tmp_path / "broken",
        trips=make_trip_csv(record(), record(origin="POINT (1.2.3 4)")),
    )
    with pytest.raises(SystemExit):
        run("load-files --source ~/broken --strict --run-log ~/log")

    runs = run("monitor --run-log ~/log --output ~/monitor --progress ~/progress")
    outcomes = {
        row["file_name"].rpartition("/")[2]: (row["status"], row["rows_inserted"])
        for row in runs
    }
    assert outcomes == {"files": ("completed", 3), "broken": ("failed", 0)}
    assert run("build-marts --marts ~/marts")[0]["row_count"] == 3


def test_maintain_and_undo_load_commands(run):
    weeks = run(
        "maintain --source ~/files --landed ~/raw_trips.parquet --compacted ~/compacted --marts ~/marts"
    )
    assert (
        sum(week["removed_rows"] for week in weeks),
        sum(week["trip_count"] for week in weeks),
    ) == (1, 5)
    assert run("undo-load --target ~/compacted --load-id 1 --marts ~/marts") == [
        {"rows_removed": 3}
    ]


def test_load_and_publish_catalog_tables(run, spark, tmp_path):
    spark.sql(
        "CREATE NAMESPACE from_commands LOCATION :location",
        {"location": str(tmp_path / "tables")},
    )
    run("load-named --source ~/files --namespace from_commands")
    assert [
        model["trip_total"] for model in run("publish --namespace from_commands")
    ] == [3, 3, 3, 3]


def test_resample_columns_preserves_arbitrary_header(run, tmp_path):
    write_files(
        tmp_path / "other",
        fares='fare,departure_time,note\n7,2025-03-03 08:00:00,"a,b"\n',
    )
    run("resample-columns --source ~/other --output ~/resampled --rows 1")
    text = max(
        (path.read_text() for path in (tmp_path / "resampled").glob("*.csv")), key=len
    )
    assert re.fullmatch(
        r'fare,departure_time,note\n7,2025-03-0[34] \d\d:\d\d:\d\d,"a,b"\n', text
    )
