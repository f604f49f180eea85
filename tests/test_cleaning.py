"""Test schema conformance, point parsing and validation. All malformed values are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, make_landed_row, write_parquet
from tests.comparing import assert_matches_sql, to_tuples
from tripkit import schemas
from tripkit.functions import times
from tripkit.functions.text import NULL_MARKERS
from tripkit.plans.cleaning import conform_to_schema, with_point_parse_results
from tripkit.plans.validation import with_errors
from tripkit.queries import landing
from tripkit.session import session_settings

VALID_POINT_CASES = {
    "POINT (7.5 45.0)": (45.0, 7.5),
    "POINT(7.5 45)": (45.0, 7.5),
    "POINT\t(-7.5 \n -.5)": (-0.5, -7.5),
    "POINT (7. 45), then\nanything": (45.0, 7.0),
    "POINT (200 95)": (95.0, 200.0),
    "POINT (0 0)": (0.0, 0.0),
    "45.0,7.5": (45.0, 7.5),
    " +45 , -7.5 ": (45.0, -7.5),
}
INVALID_POINT_CASES = {
    "missing": [None, "", "NA", "#N/A N/A"],
    "malformed": [
        "POINT (1.2.3 4)",
        "POINT (- 4)",
        "POINT (1 2-3)",
        "POINT(1,2)",
        "1,2,3",
        "a,b",
        "1e3,2",
        "1d,2d",
        ",",
    ],
    "unrecognized": [
        "unknown",
        " ",
        "na",
        "point (1 2)",
        " POINT (1 2)",
        "POINT (1e-5 2)",
        "POINT (+1 2)",
        "1 2",
    ],
}


def parse_point_texts(spark, texts):
    df = make_dataframe(
        spark,
        "origin_coord string, destination_coord string",
        [(text, "1,2") for text in texts],
    )
    parsed_df = with_point_parse_results(df).select(
        "origin_coord", "origin_latitude", "origin_longitude", "origin_reason"
    )
    return {text: tuple(rest) for text, *rest in to_tuples(parsed_df)}


def test_parses_wkt_and_lat_lon_formats(spark):
    assert parse_point_texts(spark, VALID_POINT_CASES) == {
        text: (*point, None) for text, point in VALID_POINT_CASES.items()
    }


@pytest.mark.parametrize("reason", INVALID_POINT_CASES)
def test_unparseable_points_have_reason_and_null_coordinates(spark, reason):
    assert parse_point_texts(spark, INVALID_POINT_CASES[reason]) == dict.fromkeys(
        INVALID_POINT_CASES[reason], (None, None, reason)
    )


def test_fuzzed_point_parsing_matches_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    texts = []
    for _ in range(20_000):
        chars = list(
            rng.choice(["POINT (7.5 -45)", "POINT(.5 4.), x", "-4.5,+7", " 4 , 7 "])
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choices(
                "0.-+e,() \t\n\v\xa0", k=rng.randrange(2)
            )
        texts.append("".join(chars))
    rows = [
        make_landed_row(row_id, origin_coord=text) for row_id, text in enumerate(texts)
    ]
    write_parquet(tmp_path / "raw_trips.parquet", schemas.LANDED_TRIP, rows)
    assert_matches_sql(
        landing.parse_points(spark, str(tmp_path)), landing.PARSE_POINTS_SQL, tmp_path
    )


def test_normalizes_negative_zero(spark):
    latitude, longitude, _ = parse_point_texts(spark, ["-0,-0.0"])["-0,-0.0"]
    assert math.copysign(1, latitude) == math.copysign(1, longitude) == 1


def test_matches_columns_by_name_ignoring_order_and_case(spark):
    raw_df = make_dataframe(
        spark,
        "DataSource string, note string, DEPARTURE_TIME string, Region string, origin_latitude string",
        [("cabs", "dropped", "2025-03-09 02:30:00", "North", "45.5")],
    )
    conformed_df = conform_to_schema(raw_df)
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.TRIP
    ]
    non_null_values = {
        name: value
        for name, value in conformed_df.toArrow().to_pylist()[0].items()
        if value is not None
    }
    assert non_null_values == {
        "region": "North",
        "departure_time": at("2025-03-09 02:30"),
        "datasource": "cabs",
        "origin_latitude": 45.5,
    }


def test_only_exact_null_markers_become_null(spark):
    non_markers = [" NA", "NA ", "none", "Null", " "]
    regions_df = conform_to_schema(
        make_dataframe(
            spark, "region string", [(text,) for text in (*NULL_MARKERS, *non_markers)]
        )
    ).select("region")
    assert [region for (region,) in to_tuples(regions_df)] == [None] * len(
        NULL_MARKERS
    ) + non_markers


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2025-03-09 02:30:00",
    ]
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-03 24:00:00",
        "2025-03-03 23:59:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2025-03-03",
        "2025-03-03T08:00:00",
        "2025-03-03 08:00:00.5",
        "2025-03-03 08:00:00\n",
    ]
    parsed_df = conform_to_schema(
        make_dataframe(spark, "datetime string", [(text,) for text in valid + invalid])
    ).select("departure_time")
    assert [time for (time,) in to_tuples(parsed_df)] == [
        *map(at, valid),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Sao_Paulo", "Pacific/Apia"]
)
def test_calendar_functions_ignore_session_time_zone(spark, zone):
    expected = [
        ("2025-03-09 02:30:00", at("2025-03-03"), "Late Night"),
        ("2025-03-09 23:59:59", at("2025-03-03"), "Evening"),
        ("2025-03-10 00:00:00", at("2025-03-10"), "Late Night"),
        ("2025-03-10 05:59:59", at("2025-03-10"), "Late Night"),
        ("2025-03-10 06:00:00", at("2025-03-10"), "Morning"),
        ("2018-11-04 00:30:00", at("2018-10-29"), "Late Night"),
        ("2011-12-30 12:00:00", at("2011-12-26"), "Afternoon"),
        ("1969-12-31 18:00:00", at("1969-12-29"), "Evening"),
    ]
    df = make_dataframe(
        spark, "departure_time timestamp_ntz", [(at(text),) for text, _, _ in expected]
    )
    time_col = F.col("departure_time")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            to_tuples(
                df.select(
                    times.format_time(time_col),
                    times.week_start_timestamp(),
                    times.time_of_day(),
                )
            )
            == expected
        )
        seconds_into_week = to_tuples(
            df.select(times.seconds_between(times.week_start_timestamp(), time_col))
        )
    assert seconds_into_week == [
        ((at(text) - week_start).total_seconds(),) for text, week_start, _ in expected
    ]


def test_errors_are_listed_in_alphabetical_order(spark):
    rows = [
        make_landed_row(
            1,
            origin_coord="POINT (0 0)",
            datetime="1970-01-01 00:00:00",
            region=" north",
        ),
        make_landed_row(
            2,
            region="NULL",
            datasource=None,
            datetime="",
            origin_coord="1,2,3",
            destination_coord="?",
        ),
        make_landed_row(
            3, origin_coord="90.1,0", destination_coord="-90,180", datetime="soon"
        ),
    ]
    validated_df = with_errors(make_dataframe(spark, schemas.LANDED_TRIP, rows)).select(
        "errors", "n_errors", "is_valid"
    )
    assert to_tuples(validated_df) == [
        ([], 0, True),
        (
            [
                "datasource_missing",
                "destination_unrecognized",
                "origin_malformed",
                "region_missing",
                "time_missing",
            ],
            5,
            False,
        ),
        (["origin_out_of_range", "time_malformed"], 2, False),
    ]
