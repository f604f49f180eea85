"""Builders for small test inputs. All places and trips are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripkit.sources.dataset import INPUT_TABLES

HEADER = "region,origin_coord,destination_coord,datetime,datasource"

TOWNS = [
    (1, "Aston", "XA", 45.0, 7.0),
    (2, "Brill", "XA", 45.0, 8.0),
    (3, "Crewe", "XB", 50.0, 14.0),
]
ASTON = "POINT (7.01 45.01)"
BRILL = "45.01,8.01"
CREWE = "POINT (14.01 50.01)"

Rows = Iterable[Mapping | tuple]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from mappings or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Rows
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(directory: Path, **tables: Rows) -> str:
    """Write the given input tables to ``directory`` as Parquet and return its path."""
    for name, rows in tables.items():
        write_parquet(directory / f"{name}.parquet", INPUT_TABLES[name], rows)
    return str(directory)


def make_landed_row(row_id: int, load_id: int = 1, **overrides: object) -> dict:
    """Build a valid landed row for a Monday morning trip from Aston to Brill."""
    return {
        "row_id": row_id,
        "load_id": load_id,
        "received_at": at("2025-03-04 00:00"),
        "region": "North",
        "origin_coord": ASTON,
        "destination_coord": BRILL,
        "datetime": "2025-03-03 08:00:00",
        "datasource": "cabs",
        **overrides,
    }


def make_stored_trip(trip_id: int, **overrides: object) -> dict:
    """Build the same trip as :func:`make_landed_row` in the trip table's schema."""
    return {
        "trip_id": trip_id,
        "region": "North",
        "origin_coord": ASTON,
        "destination_coord": BRILL,
        "departure_time": at("2025-03-03 08:00"),
        "datasource": "cabs",
        "origin_city": "Aston",
        "origin_country": "XA",
        "origin_latitude": 45.01,
        "origin_longitude": 7.01,
        "destination_city": "Brill",
        "destination_country": "XA",
        "destination_latitude": 45.01,
        "destination_longitude": 8.01,
        **overrides,
    }


def record(
    region: str = "North", origin: str = ASTON, time: str = "2025-03-03 08:00:00"
) -> str:
    """Build one CSV line for a trip to Crewe."""
    return f"{region},{origin},{CREWE},{time},cabs"


def make_trip_csv(*records: str, header: str = HEADER) -> str:
    return "\n".join([header, *records]) + "\n"


def make_upload(
    upload_id: int,
    text: str,
    filename: str = "trips.csv",
    received_at: str = "2025-04-03",
) -> tuple:
    return upload_id, filename, at(received_at), text


def write_files(directory: Path, **contents: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time, so tests can detect rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Compute great-circle distance from the angle between position vectors, independently of the library's formula."""
    vec_a, vec_b = np.broadcast_arrays(on_sphere(lat_a, lon_a), on_sphere(lat_b, lon_b))
    return 6371 * np.arctan2(
        np.linalg.norm(np.cross(vec_a, vec_b), axis=-1), (vec_a * vec_b).sum(axis=-1)
    )


def on_sphere(latitude, longitude) -> np.ndarray:
    lat_rad = np.radians(np.asarray(latitude, float))
    lon_rad = np.radians(np.asarray(longitude, float))
    return 6371 * np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ],
        axis=-1,
    )
