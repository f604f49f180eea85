"""Tests for weekly averages and region queries, using inputs small enough to verify by hand."""

from __future__ import annotations

import json
import math

import pytest

from tests.builders import at, make_dataframe, make_stored_trip
from tests.comparing import assert_same_rows, to_tuples
from tripkit.jobs.answers import write_answers
from tripkit.plans import datasources
from tripkit.plans.averages import weekly_average
from tripkit.schemas import AVERAGE_REQUEST, STORED_TRIP

BOX = {"lat_min": 0, "lat_max": 1, "lon_min": -1, "lon_max": 0}


def make_trips_df(spark, *row_overrides):
    return make_dataframe(
        spark,
        STORED_TRIP,
        [
            make_stored_trip(trip_id, **overrides)
            for trip_id, overrides in enumerate(row_overrides)
        ],
    )


@pytest.mark.parametrize(
    ("mode", "parameters"),
    [
        ("region", {}),
        ("region", {"region": "", **BOX}),
        ("city", {"region": "North"}),
        ("country", {"country": ""}),
        ("bbox", {**BOX, "lon_max": None}),
        ("Region", {"region": "North"}),
    ],
)
def test_invalid_requests_are_rejected_before_reading_data(mode, parameters):
    with pytest.raises(ValueError):
        weekly_average(None, mode, **parameters)


def test_weeks_start_on_monday_are_sorted_and_average_over_seven_days(spark):
    departure_times = [
        None,
        at("2025-03-10 00:00"),
        at("2025-03-09 23:59:59"),
        at("2025-03-03 00:00"),
    ]
    trips_df = make_trips_df(
        spark,
        {"region": "north"},
        *({"departure_time": time} for time in departure_times),
    )
    expected = [
        ("North", at("2025-03-03"), 2 / 7),
        ("North", at("2025-03-10"), 1 / 7),
        ("North", None, 1 / 7),
    ]
    assert to_tuples(weekly_average(trips_df, "region", region="North")) == expected


def test_region_filter_is_safe_from_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    averages_df = weekly_average(
        make_trips_df(spark, {}, {"region": payload}), "region", region=payload
    )
    assert to_tuples(averages_df) == [(payload, at("2025-03-03"), 1 / 7)]


def test_bbox_bounds_are_inclusive_and_do_not_wrap(spark):
    origins = [(0.0, -1.0), (1.0, 0.0), (1.000001, 0.0), (math.nan, 0.0), (None, 0.0)]
    trips_df = make_trips_df(
        spark,
        *({"origin_latitude": lat, "origin_longitude": lon} for lat, lon in origins),
    )
    assert to_tuples(weekly_average(trips_df, "bbox", **BOX)) == [
        (at("2025-03-03"), 2 / 7)
    ]
    for overrides in ({"lon_min": 0, "lon_max": -1}, {"lat_max": math.nan}):
        assert weekly_average(trips_df, "bbox", **{**BOX, **overrides}).isEmpty()


def test_answers_are_json_records_with_named_fields(spark, tmp_path):
    requests_df = make_dataframe(
        spark, AVERAGE_REQUEST, [{"request_id": 9, "mode": "region", "region": "North"}]
    )
    write_answers(
        requests_df, make_trips_df(spark, {"departure_time": None}), str(tmp_path)
    )
    records = [
        json.loads(line)
        for path in tmp_path.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert records == [{"request_id": 9, "week": None, "avg_trips_per_day": 1 / 7}]


def test_top_regions_breaks_ties_by_name_with_nulls_last(spark):
    trips_df = make_trips_df(
        spark, *({"region": name} for name in (None, "b", "C", "z", "z"))
    )
    assert to_tuples(datasources.get_top_regions(trips_df, k=9)) == [
        (1, "z", 2),
        (2, "C", 1),
        (3, "b", 1),
        (4, None, 1),
    ]


def test_null_region_counts_toward_top_regions_but_has_no_latest_trip(spark):
    source_overrides = [
        {"datasource": None},
        {"datasource": "b"},
        {"datasource": "a", "departure_time": None},
    ]
    trips_df = make_trips_df(
        spark, *[{"region": None}] * 4, *source_overrides, {"region": "South"}
    )
    assert to_tuples(datasources.get_latest_in_top_regions(trips_df)) == [
        ("North", "b", at("2025-03-03 08:00"))
    ]


def test_region_with_only_null_timestamps_has_latest_datasource(spark):
    trips_df = make_trips_df(
        spark, {"departure_time": None}, {"departure_time": None, "datasource": "bikes"}
    )
    assert_same_rows(
        datasources.get_latest_in_top_regions(trips_df), [("North", "bikes", None)]
    )
    assert_same_rows(
        datasources.get_latest_per_region(trips_df), [("North", 2, "bikes", None)]
    )
