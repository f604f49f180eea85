"""Schemas of the tables that tripkit reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
# All timestamps are wall-clock times, so results do not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ENDPOINTS = ("origin", "destination")
ENRICHMENT_PARTS = ("city", "country", "latitude", "longitude")
ENRICHMENT_COLUMNS = [
    f"{endpoint}_{part}" for endpoint in ENDPOINTS for part in ENRICHMENT_PARTS
]

# Trip columns provided by the source. They form the natural key: rows that match on all of them are the same trip.
CLEAN_TRIP = schema(
    region=STRING,
    origin_coord=STRING,
    destination_coord=STRING,
    departure_time=TIMESTAMP_NTZ,
    datasource=STRING,
)
TRIP_KEY_COLUMNS = CLEAN_TRIP.names

# The fields of a trip file, in the usual header order.
RAW_TRIP = schema(
    region=STRING,
    origin_coord=STRING,
    destination_coord=STRING,
    datetime=STRING,
    datasource=STRING,
)

# The 13 columns of the trip table.
TRIP = schema(
    CLEAN_TRIP,
    origin_city=STRING,
    origin_country=STRING,
    origin_latitude=DOUBLE,
    origin_longitude=DOUBLE,
    destination_city=STRING,
    destination_country=STRING,
    destination_latitude=DOUBLE,
    destination_longitude=DOUBLE,
)

# Sort order within each file, so that region and bounding box filters can skip most row groups.
TRIP_SORT_COLUMNS = ("region", "origin_latitude")

STORED_TRIP = schema(schema(trip_id=LONG), TRIP)
LANDED_TRIP = schema(
    schema(row_id=LONG, load_id=LONG, received_at=TIMESTAMP_NTZ), RAW_TRIP
)
UPLOAD = schema(
    upload_id=LONG, file_name=STRING, received_at=TIMESTAMP_NTZ, csv_text=STRING
)
PLACE = schema(
    place_id=LONG, city=STRING, country=STRING, latitude=DOUBLE, longitude=DOUBLE
)
BOX = schema(lat_min=DOUBLE, lat_max=DOUBLE, lon_min=DOUBLE, lon_max=DOUBLE)
AVERAGE_REQUEST = schema(
    schema(request_id=LONG, received_at=TIMESTAMP_NTZ, mode=STRING, region=STRING), BOX
)
LOAD_EVENT = schema(
    event_id=LONG,
    run_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    event_type=STRING,
    file_name=STRING,
    chunk_no=INT,
    chunk_rows=LONG,
    enrich_seconds=DOUBLE,
    error_text=STRING,
)
