"""Query tests on small synthetic inputs, with hand-computed results covering ties, nulls and boundary values."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.builders import (
    ASTON,
    BRILL,
    CREWE,
    HEADER,
    TOWNS,
    at,
    make_landed_row,
    make_stored_trip,
    make_upload,
    write_tables,
)
from tests.comparing import assert_same_rows, to_tuples
from tripkit.queries.catalog import all_queries

# Mondays.
FEB_24, MAR_3, MAR_10, MAR_31 = map(
    at, ("2025-02-24", "2025-03-03", "2025-03-10", "2025-03-31")
)
MORNING = at("2025-03-03 08:00")
SUNDAY_NIGHT = at("2025-03-09 23:59:59.999999")
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *args, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables), *args
    )


def make_trips(*row_overrides: dict) -> list[dict]:
    """Build one stored trip per dict of field overrides, with IDs starting at 1."""
    return [
        make_stored_trip(trip_id, **overrides)
        for trip_id, overrides in enumerate(row_overrides, 1)
    ]


def rows(*row_overrides: dict) -> list[dict]:
    return [
        make_landed_row(row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides, 1)
    ]


def departure_overrides(*times: object, **overrides: object) -> list[dict]:
    return [{"departure_time": time, **overrides} for time in times]


def route(origin: str | None, destination: str | None, **overrides: object) -> dict:
    return {"origin_city": origin, "destination_city": destination, **overrides}


def origin_overrides(
    latitude: float | None, longitude: float, **overrides: object
) -> dict:
    return {"origin_latitude": latitude, "origin_longitude": longitude, **overrides}


@pytest.mark.parametrize(("level", "name"), [("city", "Velmora"), ("country", "XA")])
def test_weekly_average_by_place(run, level, name):
    non_matching = [
        {f"origin_{level}": other, f"destination_{level}": name}
        for other in (name.lower(), f"{name} ", None)
    ]
    matching = departure_overrides(
        MAR_10, SUNDAY_NIGHT, MAR_3, MAR_3, None, **{f"origin_{level}": name}
    )
    actual = to_tuples(
        run(f"weekly_average_{level}", trips=make_trips(*matching, *non_matching))
    )
    assert_same_rows(
        actual, [(name, MAR_3, 3 / 7), (name, MAR_10, 1 / 7), (name, None, 1 / 7)]
    )
    assert [week for _, week, _ in actual if week] == [MAR_3, MAR_10]


def test_validate_requests(run):
    cases = [
        ((None, "North"), "invalid_mode"),
        (("Region", "North"), "invalid_mode"),
        (("bbox ", None, 0, 1, 0, 1), "invalid_mode"),
        (("region", "", 0, 1, 0, 1), "region_required"),
        (("region", None), "region_required"),
        (("region", "  "), None),
        (("bbox", "North", 0, 1, 0, None), "bbox_required"),
        (("bbox", None, 0, math.nan, 999, -999), None),
    ]
    actual_df = run(
        "validate_requests",
        average_requests=[(i, MAR_3, *params) for i, (params, _) in enumerate(cases)],
    )
    assert_same_rows(
        actual_df, [(i, error is None, error) for i, (_, error) in enumerate(cases)]
    )


def test_upload_header_audit(run):
    csv_texts = [
        "",
        HEADER,
        'REGION,Departure_Time,b, origin_coord,B\n1,2,3,4,5\n\n,\n"a,b",2,3,4,5,\n',
    ]
    assert_same_rows(
        run(
            "upload_header_audit",
            trip_files=[
                make_upload(*upload_args) for upload_args in enumerate(csv_texts)
            ],
        ),
        [
            (
                0,
                [
                    "datasource",
                    "datetime",
                    "destination_coord",
                    "origin_coord",
                    "region",
                ],
                [],
                0,
                0,
                0,
            ),
            (1, [], [], 0, 0, 0),
            (
                2,
                ["datasource", "destination_coord", "origin_coord"],
                [" origin_coord", "b"],
                3,
                1,
                1,
            ),
        ],
    )


def test_validation_summary(run):
    missing_datasource = [
        {"datasource": "NA"},
        {"datasource": None, "origin_coord": "91,0"},
    ]
    raw = rows({}, {"region": "", "datetime": "soon"}, *missing_datasource)
    assert_same_rows(
        run("validation_summary", raw_trips=raw),
        [
            ("cabs", "valid", 1, 0.5),
            ("cabs", "region_missing", 1, 0.5),
            ("cabs", "time_malformed", 1, 0.5),
            (None, "datasource_missing", 2, 1.0),
            (None, "origin_out_of_range", 1, 0.5),
        ],
    )


def test_ingest_metrics(run):
    raw = rows(
        {"load_id": 2, "origin_coord": "45.010,7.01", "destination_coord": "99,999"},
        {},
        {"origin_coord": BRILL},
        {
            "load_id": 3,
            "origin_coord": None,
            "destination_coord": "here",
            "datetime": "2025-02-30 00:00:00",
        },
    )
    expected = [(1, 2, 0, 0, 0, 2, 2), (2, 1, 0, 0, 0, 2, 1), (3, 1, 1, 1, 1, 0, 0)]
    assert_same_rows(run("ingest_metrics", raw_trips=raw), expected)


def test_stored_trips_audit(run):
    unenriched = dict.fromkeys(
        ["origin_city", "origin_country", "origin_latitude", "origin_longitude"]
    )
    row_overrides = [
        origin_overrides(45.01 + 1e-10, 7.01),
        origin_overrides(45.01 + 1e-8, 7.01),
        {"origin_country": None},
        unenriched,
    ]
    actual_df = run(
        "stored_trips_audit",
        trips=make_trips(
            *row_overrides, {"origin_coord": "?"}, unenriched | {"origin_coord": None}
        ),
    )
    origin_findings = {"ok": (1, 1), "mismatch": (2, 2), "not_enriched": (1, 4)}
    origin_findings |= {"orphan_enrichment": (1, 5), "no_point": (1, 6)}
    expected = {
        "origin": origin_findings,
        "destination": dict.fromkeys(origin_findings, (0, None)) | {"ok": (6, 1)},
    }
    assert_same_rows(
        actual_df,
        [
            (side, finding, *expected[side][finding])
            for side in expected
            for finding in origin_findings
        ],
    )


def test_column_domains(run):
    raw = rows(
        {},
        {},
        {
            "region": "north",
            "datasource": "North",
            "origin_coord": "?",
            "destination_coord": "NA",
        },
    )
    values = {
        "region": ["North", "north"],
        "datasource": ["cabs", "North"],
        "origin_coord": [ASTON, "?"],
        "destination_coord": [BRILL],
    }
    assert_same_rows(
        run("column_domains", raw_trips=raw),
        [(name, value) for name in values for value in values[name]],
    )


def test_datasource_coverage(run):
    trips = make_trips(
        *departure_overrides(MAR_3, MORNING, MAR_10),
        *departure_overrides(None, datasource=None),
        {"region": None},
    )
    assert_same_rows(
        run("datasource_coverage", trips=trips),
        [
            ("cabs", "North", 3, 0.75, MAR_3, MAR_10, 2),
            (None, "North", 1, 0.25, None, None, 0),
            ("cabs", None, 1, 1.0, MORNING, MORNING, 1),
        ],
    )


def test_datasource_outages(run):
    # A gap of exactly 24 hours is not an outage. The session time zone's DST change on 9 March must have no effect.
    times = [
        at("2025-03-07 12:00"),
        at("2025-03-08 12:00"),
        at("2025-03-08 12:00"),
        at("2025-03-09 12:30"),
        None,
    ]
    other_datasources = departure_overrides(
        at("2025-03-09"), datasource="Cabs"
    ) + departure_overrides(MAR_3, MAR_31, datasource=None)
    trips = make_trips(*departure_overrides(*times), *other_datasources)
    assert to_tuples(run("datasource_outages", trips=trips)) == [
        ("cabs", times[1], times[3], 24.5)
    ]


def test_arrival_delays(run):
    times = [
        "2025-03-04 09:00:00",
        "2025-03-03 23:59:59",
        "2025-03-03 00:00:00",
        "2025-02-22 08:00:00",
    ]
    raw = rows(
        *({"datetime": time} for time in [*times, "2035-03-03 08:00:00", "soon"]),
        {"datasource": "NA"},
    )
    assert_same_rows(
        run("arrival_delays", raw_trips=raw),
        [
            ("cabs", 0, 1, 0.25),
            ("cabs", 1, 2, 0.75),
            ("cabs", 10, 1, 1.0),
            ("cabs", None, 1, None),
            (None, 1, 1, 1.0),
        ],
    )


def test_weekly_trend(run):
    trips = make_trips(
        *departure_overrides(MAR_3, SUNDAY_NIGHT, MAR_10, MAR_31, None),
        {"region": None},
    )
    assert_same_rows(
        run("weekly_trend", trips=trips),
        [
            ("North", MAR_3, 2, 0, None, 2 / 28),
            ("North", MAR_10, 1, 2, -0.5, 3 / 28),
            ("North", MAR_31, 1, 0, None, 2 / 28),
            (None, MAR_3, 1, 0, None, 1 / 28),
        ],
    )


def test_weekly_place_rollup(run):
    trips = make_trips(
        {}, {"origin_city": None}, {"origin_country": None, "departure_time": None}
    )
    assert_same_rows(
        run("weekly_place_rollup", trips=trips),
        [
            ("city", MAR_3, "XA", "Aston", 1, 1 / 7),
            ("city", MAR_3, "XA", None, 1, 1 / 7),
            ("country", MAR_3, "XA", None, 2, 2 / 7),
            ("all", MAR_3, None, None, 2, 2 / 7),
            ("city", None, None, "Aston", 1, 1 / 7),
            ("country", None, None, None, 1, 1 / 7),
            ("all", None, None, None, 1, 1 / 7),
        ],
    )


def test_hour_of_week_profile(run):
    trips = make_trips(
        *departure_overrides(
            SUNDAY_NIGHT,
            SUNDAY_NIGHT,
            MORNING,
            at("2025-03-10 08:59"),
            MAR_3,
            None,
            region=None,
        )
    )
    non_empty_slots = {
        (1, 0): (1, 0.2, False),
        (1, 8): (2, 0.4, True),
        (7, 23): (2, 0.4, False),
    }
    slots = [(weekday, hour) for weekday in range(1, 8) for hour in range(24)]
    expected = [
        (None, *slot, *non_empty_slots.get(slot, (0, 0.0, False))) for slot in slots
    ]
    assert_same_rows(run("hour_of_week_profile", trips=trips), expected)


def test_demand_anomalies(run):
    # The medians over four Mondays are 3 and 15. A score of exactly 3 is an anomaly; a missing day counts as zero.
    counts = {"North": [2, 2, 4, 9], "South": [15, 0, 15, 29], None: [0, 0, 0, 50]}
    row_overrides = [
        {"region": region, "departure_time": MAR_3 + timedelta(weeks=week)}
        for region in counts
        for week, count in enumerate(counts[region])
        for _ in range(count)
    ]
    assert_same_rows(
        run(
            "demand_anomalies",
            date(2025, 3, 3),
            date(2025, 3, 30),
            trips=make_trips(*row_overrides, *departure_overrides(*[MAR_31] * 30)),
        ),
        [
            ("North", date(2025, 3, 24), "spike", 9, 3.0, 3.0),
            ("South", date(2025, 3, 10), "drop", 0, 15.0, -3.75),
        ],
    )


def test_demand_forecast_trains_on_past_weeks_without_data_leakage(run):
    def daily_overrides(region: str, days: range, count: int) -> list[dict]:
        return departure_overrides(
            *[FEB_24 + timedelta(days=day) for day in days] * count, region=region
        )

    steady_region = daily_overrides("steady", range(-140, 0), 2) + daily_overrides(
        "steady", range(1), 50
    )
    other_regions = daily_overrides("gone", range(-140, -91), 2) + daily_overrides(
        "new", range(3), 1
    )
    actual_df = run(
        "demand_forecast",
        trips=make_trips(
            *steady_region,
            *departure_overrides(at("1970-01-01"), region="steady"),
            *other_regions,
        ),
    )
    predictions = {
        (row.region, row.trip_date): (row.predicted_trips, row.actual_trips)
        for row in actual_df.collect()
    }
    assert len(predictions) == 28 and predictions["steady", date(2025, 2, 24)] == (
        pytest.approx(2, rel=0.01),
        50,
    )
    assert 0.1 < predictions["gone", date(2025, 2, 24)][0] < 0.5


def test_similar_trip_groups(run):
    same_origin = [
        origin_overrides(-0.001, 0.009, datasource=datasource)
        for datasource in ("cabs", "cabs", "Cabs", None)
    ]
    edge_cases = [
        origin_overrides(90.0, -180.0, departure_time=None),
        origin_overrides(90.1, 0.0),
        origin_overrides(None, 0.0),
    ]
    destination = {"destination_latitude": 1.255, "destination_longitude": 2.5}
    assert_same_rows(
        run(
            "similar_trip_groups",
            trips=make_trips(
                *(overrides | destination for overrides in same_origin + edge_cases)
            ),
        ),
        [(-1, 0, 125, 250, "Morning", 4, 2), (9000, -18000, 125, 250, None, 1, 1)],
    )


def test_top_routes_per_region(run):
    routes = [
        route(*endpoints) for endpoints in ("zz", "zz", "aB", "Bb", "BC", (None, "z"))
    ]
    assert_same_rows(
        run(
            "top_routes_per_region",
            trips=make_trips(
                *routes,
                *departure_overrides(None),
                *departure_overrides(SUNDAY_NIGHT, region=None),
            ),
        ),
        [
            ("North", "Morning", 1, "z", "z", 2, 0.4),
            ("North", "Morning", 2, "B", "C", 1, 0.2),
            ("North", "Morning", 3, "B", "b", 1, 0.2),
            (None, "Evening", 1, "Aston", "Brill", 1, 1.0),
        ],
    )


def test_approx_heavy_routes(run):
    # Of the 3,000 trips with both cities set, three trips are exactly 0.1% and one trip is below 0.05%.
    trips = make_trips(
        *[route("a", "b")] * 2996,
        *[route("a", "a")] * 3,
        route("b", "a"),
        *[route(None, "b")] * 50,
    )
    assert_same_rows(
        run("approx_heavy_routes", trips=trips), [("a", "b", 2996), ("a", "a", 3)]
    )


def test_city_flow_balance(run):
    trips = make_trips(
        route("a", "a"),
        route("a", None),
        route(None, "a", destination_country=None, departure_time=None),
    )
    expected = [("XA", "a", "Morning", 2, 1, -1), (None, "a", None, 0, 1, 1)]
    assert_same_rows(run("city_flow_balance", trips=trips), expected)


def test_place_catchment(run):
    places = [
        (1, "East", "XA", 0.0, 179.999),
        (2, "Twin", "XA", 0.0, 179.999),
        (3, "Off", "XA", 0.0, 539.999),
    ]
    trips = make_trips(
        origin_overrides(0.0, -179.999),
        origin_overrides(1.99 / KM_PER_DEGREE, 179.999),
        origin_overrides(2.01 / KM_PER_DEGREE, 179.999),
    )
    assert_same_rows(
        run(
            "place_catchment",
            trips=trips,
            gazetteer=[*places, (4, "Brill", "XA", 45.0, 8.0)],
        ),
        [
            (1, "East", "XA", 2, 0),
            (2, "Twin", "XA", 2, 0),
            (3, "Off", "XA", 0, 0),
            (4, "Brill", "XA", 0, 3),
        ],
    )


def test_misplaced_trips(run):
    # Two cells tie, and the southern one is chosen as the centre. The swapped point is 10 degrees off on both axes.
    trips = make_trips(
        *[origin_overrides(0.05, 10.05), origin_overrides(1.05, 10.05)] * 2,
        origin_overrides(10.05, 0.05),
        origin_overrides(50, 50, region=None),
    )
    actual_df = run("misplaced_trips", trips=trips).selectExpr(
        "trip_id", "region", "round(distance_km)", "looks_swapped"
    )
    assert_same_rows(
        actual_df,
        [
            (2, "North", 111.0, False),
            (4, "North", 111.0, False),
            (5, "North", 1568.0, True),
        ],
    )


def test_origin_hotspots(run):
    # With 18 origins in 9 cells, a cell with four just meets the density threshold. Two such cells touch diagonally.
    dense_origins = [
        origin_overrides(0.015, -0.005),
        origin_overrides(0.005, 0.005),
        origin_overrides(5.005, 5.005),
    ] * 4
    trips = make_trips(
        *dense_origins,
        *(origin_overrides(0.025, -0.015 + offset) for offset in range(6)),
        origin_overrides(91.0, 0.0),
    )
    assert_same_rows(
        run("origin_hotspots", trips=trips),
        [
            (0, 0, 2, 8, 0.005, 0.015, -0.005, 0.005),
            (500, 500, 1, 4, 5.005, 5.005, 5.005, 5.005),
        ],
    )


def test_weekly_ride_counts(run):
    # A ride is attributed to the region and week of its first record. Two records from one datasource are two rides.
    trips = make_trips(
        *departure_overrides(SUNDAY_NIGHT),
        *departure_overrides(MAR_10, datasource="bikes", region=None),
        {},
        {},
        *departure_overrides(None),
    )
    expected = [
        ("North", MAR_3, 3, 3, 3 / 7),
        (None, MAR_10, 1, 0, 0.0),
        ("North", None, 1, 1, 1 / 7),
    ]
    assert_same_rows(run("weekly_ride_counts", trips=trips), expected)


def test_travel_zones(run):
    # b has two trips each with a and c; the tie is broken by name. c's top partner is d, so they form a separate zone.
    trips = make_trips(
        *(
            route(*endpoints)
            for endpoints in (
                "ab",
                "ba",
                "bc",
                "bc",
                "cd",
                "dc",
                "cd",
                "ee",
                ("f", None),
            )
        )
    )
    partners = [("a", "b", "a"), ("b", "a", "a"), ("c", "d", "c"), ("d", "c", "c")]
    expected = [
        ("XA", city, "XA", partner, "XA", zone, 2) for city, partner, zone in partners
    ]
    assert_same_rows(
        run("travel_zones", trips=trips),
        [*expected, ("XA", "e", None, None, "XA", "e", 1)],
    )


def test_stream_weekly_counts(run):
    times = [{"datetime": "2025-03-09 23:59:59"}, {"datetime": "1970-01-01 00:00:00"}]
    raw = rows({}, *times, {"region": "NA", "datetime": ""})
    expected = [
        ("North", MAR_3, 2, 2 / 7),
        ("North", at("1969-12-29"), 1, 1 / 7),
        (None, None, 1, 1 / 7),
    ]
    assert_same_rows(run("stream_weekly_counts", raw_trips=raw), expected)


def test_stream_weekly_closed(run):
    arrivals = [
        {"received_at": at("2025-03-10 23:59:59.999999")},
        {"received_at": at("2025-03-11")},
    ]
    raw = rows(*arrivals, {"region": None, "received_at": MAR_31}, {"datetime": None})
    expected = [("North", MAR_3, 1, 1, 1 / 7), (None, MAR_3, 0, 1, 0.0)]
    assert_same_rows(run("stream_weekly_closed", raw_trips=raw), expected)


def test_stream_tod_mart(run):
    times = [
        {"datetime": f"2025-03-03 {time}"}
        for time in ("05:59:59", "06:00:00", "11:59:59")
    ]
    raw = rows(
        *times, {"origin_coord": "?", "destination_coord": CREWE, "datetime": "NA"}
    )
    expected = [
        ("Aston", "Brill", "Late Night", 1),
        ("Aston", "Brill", "Morning", 2),
        (None, "Crewe", None, 1),
    ]
    assert_same_rows(run("stream_tod_mart", raw_trips=raw, gazetteer=TOWNS), expected)


def test_stream_bbox_averages(run):
    point = (45.01, 45.01, 7.01, 7.01)
    boxes = [
        ("bbox", box) for box in (point, point, (46, 45, 7, 8), (0, math.inf, 0, 9))
    ] + [("BBOX", (0, 90, 0, 9))]
    requests = [
        (request_id, MAR_3, mode, None, *box)
        for request_id, (mode, box) in enumerate(boxes)
    ]
    raw = rows(
        {}, {}, {"datetime": None}, {"origin_coord": BRILL}, {"origin_coord": None}
    )
    expected = [(*point, MAR_3, 2, 2 / 7), (*point, None, 1, 1 / 7)]
    assert_same_rows(
        run("stream_bbox_averages", raw_trips=raw, average_requests=requests), expected
    )


def test_stream_dedup_trips(run):
    late_duplicate = {"load_id": 9, "received_at": MAR_31}
    raw = rows(
        {},
        late_duplicate,
        {"origin_coord": "45.01,7.01"},
        {"region": "NA"},
        {"region": None},
    )
    origins = [("North", ASTON), ("North", "45.01,7.01"), (None, ASTON)]
    assert_same_rows(
        run("stream_dedup_trips", raw_trips=raw),
        [(*origin, BRILL, MORNING, "cabs") for origin in origins],
    )


def test_stream_chunk_timings(run):
    def make_event(
        event_id: int, chunk_no: int, step: str, offset_seconds: float, *details: object
    ) -> tuple:
        return (
            event_id,
            1,
            MAR_3 + timedelta(seconds=offset_seconds),
            f"chunk_{step}",
            None,
            chunk_no,
            *details,
        )

    first_chunk = [
        make_event(1, 1, "read", 0, 50),
        make_event(2, 1, "enriched", 1, None, 0.75),
        make_event(4, 1, "inserted", 2.5),
    ]
    second_chunk = [
        make_event(5, 2, "read", 9, 70),
        make_event(6, 2, "read", 8, 60),
        make_event(7, 2, "inserted", 7),
    ]
    events = [
        *first_chunk,
        first_chunk[0],
        make_event(3, 1, "failed", 2.5),
        *second_chunk,
        make_event(8, 3, "read", 9, 5),
        make_event(9, 4, "inserted", 9),
    ]
    expected = [
        (1, 1, 50, 0.75, "failed", 2.5),
        (1, 2, 60, None, "inserted", -1.0),
        (1, 3, 5, None, "open", None),
    ]
    assert_same_rows(run("stream_chunk_timings", load_events=events), expected)
