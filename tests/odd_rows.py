"""Generate a test dataset of edge-case values. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import HEADER, at, record, make_stored_trip, write_parquet
from tripkit.schemas import BOX, ENDPOINTS, RAW_TRIP
from tripkit.sources.dataset import INPUT_TABLES

REGIONS = (
    ["Velmora"] * 6
    + [None] * 7
    + [
        "velmora",
        " Velmora",
        "",
        "NA",
        "None",
        "Café",
        "Cafe\u0301",
        "\uff5e",
        "\U0001f695",
        "O'Hare",
        "#1",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "ends in cr\r",
        "\n",
        "back\\slash\\",
        "\ttab ",
    ]
)
DATASOURCES = ["cheap_mobile"] * 3 + [
    "cabs",
    "cabs",
    "bikes",
    "Cheap_Mobile",
    "cheap_mobile ",
    "null",
    "",
    None,
]
CITIES = [
    "Velmora",
    "Velmora",
    "Aston",
    "Brill",
    "Crewe",
    "None",
    "",
    "\uff5e",
    "\U0001f695",
    None,
]
COUNTRIES = ["XA", "XA", "XB", "NA", None]

POINTS = [(-23.5, -46.5)] * 3 + [
    (-23.505, -46.505),
    (-23.515, -46.495),
    (-24.0, -47.0),
    (-23.0, -46.0),
    (-22.999999, -46.0),
    (-46.5, -23.5),
    (0.0, 0.0),
    (-0.0, 0.0001),
    (0.0003, -0.0003),
    (-17.0, 179.9997),
    (-17.0, -179.9997),
    (10.0, 180.0),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (-90.0, 5.0),
    (23.5, 133.4),
    (95.0, 200.0),
    (-23.5, 313.5),
    (45.0, 7.0),
]
INVALID_POINTS = [
    (None, None),
    (None, 7.0),
    (45.0, None),
    (math.nan, 7.0),
    (45.0, math.inf),
]
POINT_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "nan",
    "unknown",
    "POINT EMPTY",
    "point (1 2)",
    " POINT (1 2)",
    "POINT ( 1 2 )",
    "POINT (1 2",
    "POINT (1e-5 2)",
    "POINT (+1 2)",
    "POINT (1.2.3 4)",
    "POINT (- 4)",
    "POINT (. .)",
    "POINT(1,2)",
    "1,2,3",
    "a,b",
    "1,",
    "1d,2d",
    "1e1,2",
    "NaN,NaN",
    "Infinity,1",
    "\u0661,\u0662",
    "1,\u00a02",
    "+1.,-.5",
    "1,2\n",
    " 1 , 2 ",
    "-0,-0.0",
    "POINT(7 45)",
    "POINT\t(7\n45)",
    'POINT (7 45), "fix"\n3',
    "POINT (7 45) " + "long tail " * 900,
]
TIMES = [
    None,
    "2025-03-02 23:59:59",
    "2025-03-03 00:00:00",
    "2025-03-03 05:59:59.999999",
    "2025-03-03 06:00:00",
    "2025-03-03 06:01:00",
    "2025-03-03 06:01:00.000001",
    "2025-03-04 06:01:00",
    "2025-03-09 01:59:30",
    "2025-03-09 02:00:10",
    "2025-03-09 02:30:00",
    "2025-03-09 03:00:10",
    "2024-11-03 01:30:00",
    "2024-11-13 00:00:00",
    "2024-12-30 12:00:00",
    "2025-01-01 17:59:59",
    "2025-02-03 18:00:00",
    "2025-02-23 23:59:59",
    "2025-02-24 00:00:00",
    "1969-12-31 23:59:40",
    "1970-01-01 00:00:00",
    "1582-10-10 11:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
TIME_TEXTS = [
    "",
    "NULL",
    "pending",
    "2025-02-29 10:00:00",
    "2025-03-03 24:00:00",
    "2025-03-03 23:59:60",
    "2025-03-03T10:00:00",
    "2025-03-03",
    "2025-3-3 10:00:00",
    " 2025-03-03 10:00:00",
    "2025-03-03 10:00:00\n",
    "2025-03-03 10:00:00+01:00",
    "0000-01-01 00:00:00",
    "2025-13-01 00:00:00",
    "12025-01-01 00:00:00",
]
BOXES = [
    (-24.0, -23.0, -47.0, -46.0),
    (-23.0, -24.0, -47.0, -46.0),
    (-90.0, 90.0, -180.0, 180.0),
    (0.0, 0.0, 0.0, 1.0),
    (-23.5, -23.5, -46.5, -46.5),
    (-18.0, -16.0, 179.5, -179.5),
    (-1e300, 1e300, -1e300, 1e300),
    (90.0, 99.0, 0.0, 900.0),
    (-math.inf, math.inf, -180.0, 180.0),
    (-24.0, math.nan, -47.0, -46.0),
    (None, -23.0, -47.0, -46.0),
    (-1.0, 0.0, -1.0, 0.0),
    (-23.51, -23.5, -180.0, 180.0),
    (None, None, None, None),
]
FILE_TEXTS = [
    "",
    "",
    "\n\r\n",
    "\ufeff",
    HEADER,
    HEADER + "\n",
    f"\ufeff\r\n\n{HEADER}\r\n\r\n{record()}\r\n",
    f"{HEADER}\n{record()}",
    f"{HEADER}\n{record()}",
    f"{HEADER}\n{record()}\n{HEADER}\n{record()}\n",
    f'{HEADER}\n \n""\n,,,,\nshort\n',
    f"{HEADER}\n{record()},surplus\n",
    f"{record()}\n{record()}\n",
    "note2,REGION, datasource,ÉTAT,note2,\nn,r,d,e,n,\n",
    'departure_time,datetime,"no\nte",region,region\n2025-03-03 08:00:00,later,"x\n\n""y"",\nz",first,second\n',
]


def write(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    trips = _generate_trips(rng)
    tables = {
        "trips": trips,
        "raw_trips": _generate_landed_rows(rng, trips),
        "trip_files": _generate_uploads(rng),
        "gazetteer": _places(rng),
        "average_requests": _generate_requests(rng),
        "load_events": generate_log_lines(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", INPUT_TABLES[name], rows)
    return str(output_dir)


def _generate_point_text(rng: random.Random, point: tuple | None = None) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(POINT_TEXTS)
    latitude, longitude = point or rng.choice(POINTS)
    return rng.choice(
        [f"POINT ({longitude:f} {latitude:f})", f"{latitude:f},{longitude:f}"]
    )


def _generate_trips(rng: random.Random) -> list[dict]:
    trips = [{}, {}]
    for _ in range(700):
        time = rng.choice(TIMES)
        trip = {"region": rng.choice(REGIONS), "datasource": rng.choice(DATASOURCES)}
        trip["departure_time"] = time and at(time)
        for endpoint in ENDPOINTS:
            point = rng.choice(POINTS)
            trip[f"{endpoint}_coord"] = _generate_point_text(rng, point)
            if rng.random() < 0.95:
                trip[f"{endpoint}_latitude"], trip[f"{endpoint}_longitude"] = (
                    rng.choice([point] * 30 + INVALID_POINTS)
                )
                trip[f"{endpoint}_city"], trip[f"{endpoint}_country"] = rng.choice(
                    CITIES
                ), rng.choice(COUNTRIES)
        trips.append(trip)
    # Add a chain of transitive matches across the antimeridian; the first and last records do not match directly.
    for step in range(12):
        departure_time = at("2025-01-15 12:00") + timedelta(seconds=60 * step)
        origin = {"origin_latitude": -17.0, "origin_longitude": 179.9997 * (-1) ** step}
        trips.append(
            make_stored_trip(
                0,
                departure_time=departure_time,
                datasource=f"source {step % 2}",
                **origin,
            )
        )
    trips += [
        {**trip, "datasource": rng.choice(DATASOURCES)}
        for trip in rng.sample(trips, 60)
    ]
    trips += rng.choices(trips, k=80)
    return [{**trip, "trip_id": 7 * i - 100} for i, trip in enumerate(trips)]


def _generate_raw_trip(rng: random.Random) -> dict:
    return {
        "region": rng.choice(REGIONS),
        "origin_coord": _generate_point_text(rng),
        "destination_coord": _generate_point_text(rng),
        "datetime": rng.choice(TIMES * 2 + TIME_TEXTS),
        "datasource": rng.choice(DATASOURCES),
    }


def _generate_landed_rows(rng: random.Random, trips: list[dict]) -> list[dict]:
    rows = [_generate_raw_trip(rng) for _ in range(400)]
    rows += [{**_generate_raw_trip(rng), "origin_coord": text} for text in POINT_TEXTS]
    rows += [
        {**trip, "datetime": str(trip.get("departure_time"))}
        for trip in rng.sample(trips, 60)
    ]
    rows += [{}, *rng.choices(rows, k=80)]
    received_times = [
        at("2025-03-10 23:59:59"),
        at("2025-03-11 00:00:00"),
        at("2025-01-02 00:00:00"),
    ]
    return [
        {
            **row,
            "row_id": 3 * i - 50,
            "load_id": rng.randint(-2, 9),
            "received_at": rng.choice(received_times),
        }
        for i, row in enumerate(rows)
    ]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    texts = list(FILE_TEXTS)
    for _ in range(40):
        columns = rng.sample([*RAW_TRIP.names, "note"], rng.choice([4, 5, 6, 6, 6]))
        text = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            text, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(rng.choice([name, name.upper()]) for name in columns)
        writer.writerows(
            map(_generate_raw_trip(rng).get, columns)
            for _ in range(rng.choice([1, 1, 2, 30]))
        )
        texts.append(text.getvalue())
    texts += rng.choices(texts, k=10)
    return [
        (
            i - 3,
            rng.choice(["a.csv", "b.csv", None]),
            at(rng.choice(["2025-04-03", "2025-04-04"])),
            text,
        )
        for i, text in enumerate(texts)
    ]


def _places(rng: random.Random) -> list[tuple]:
    places = [
        ("Twin B", "XA", -23.5, -46.5),
        ("Twin A", "XB", -23.5, -46.5),
        ("Twin A", "XA", -23.5, -46.5),
        ("None", "NA", -17.0, -179.99),
        ("West", "XA", 0.0, -0.01),
        ("East", "XA", 0.0, 0.01),
        ("Pole", "XP", 89.995, 100.0),
        ("Beyond", "XP", 94.0, 201.0),
        ("Nowhere", "XP", math.nan, 0.0),
        ("Endless", "XP", 0.0, math.inf),
    ]
    places += [
        (f"Town {i}", "XT", rng.uniform(-80, 80), rng.uniform(-180, 180))
        for i in range(60)
    ]
    return [(i, *place) for i, place in enumerate(places)]


def _generate_requests(rng: random.Random) -> list[dict]:
    modes = ["bbox"] * 6 + ["region"] * 4 + ["BBOX", " region", "city", "", None]
    return [
        {
            "request_id": request_id,
            "received_at": at("2025-01-01"),
            "mode": rng.choice(modes),
            "region": rng.choice([*REGIONS, " ", "unheard of"]),
            **dict(zip(BOX.names, rng.choice(BOXES))),
        }
        for request_id in range(200)
    ]


def generate_log_lines(rng: random.Random) -> list[dict]:
    """Generate a progress log with tied timestamps, duplicate and missing events, and gaps at or near 15 minutes."""
    event_types = ["started", "completed", "failed", "FAILED", "chunk_failed"] + [
        "chunk_read",
        "chunk_enriched",
        "chunk_inserted",
    ] * 3
    gap_seconds = [0, 0, 0.25, 40, 600, 899.999999, 900, 900.000001, 1799, 4000]
    events = []
    for run_id in range(-2, 40):
        logged_at = at(
            rng.choice(
                ["2025-03-09 01:30:00", "2025-03-09 03:44:59", "1969-12-31 23:20:00"]
            )
        )
        for _ in range(rng.choice([1, 2, 8, 15])):
            logged_at += timedelta(seconds=rng.choice(gap_seconds))
            details = {
                "file_name": rng.choice([None, None, "b.csv", "a.csv"]),
                "chunk_no": rng.choice([None, 1, 1, 2]),
                "chunk_rows": rng.choice([None, 10, 50_000]),
                "enrich_seconds": rng.choice([None, 0.5, 44.0]),
            }
            events.append(
                {
                    "run_id": run_id,
                    "logged_at": logged_at,
                    "event_type": rng.choice(event_types),
                    **details,
                }
            )
    rng.shuffle(events)
    events = [{**event, "event_id": event_id} for event_id, event in enumerate(events)]
    return events + rng.choices(events, k=40)
