"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from tripkit.functions.text import NULL_WORDS_SQL

WEEK = "date_trunc('week', departure_time)::TIMESTAMP"

TIME_OF_DAY = """CASE WHEN hour(departure_time) < 6 THEN 'Late Night' WHEN hour(departure_time) < 12 THEN 'Morning'
    WHEN hour(departure_time) < 18 THEN 'Afternoon' WHEN hour(departure_time) < 24 THEN 'Evening' END"""


def valid_coordinates_sql(latitude: str, longitude: str) -> str:
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


ORIGIN_VALID = valid_coordinates_sql("origin_latitude", "origin_longitude")
BOTH_ENDPOINTS_VALID = f"{ORIGIN_VALID} AND {valid_coordinates_sql('destination_latitude', 'destination_longitude')}"
TRIP_KM = km(
    "origin_latitude",
    "origin_longitude",
    "destination_latitude",
    "destination_longitude",
)

# Unpivot each stored trip into an origin row and a destination row.
TRIP_ENDPOINTS = """(
    SELECT trip_id, departure_time, 'origin' AS side, origin_coord AS coord, origin_city AS city,
           origin_country AS country, origin_latitude AS latitude, origin_longitude AS longitude FROM trips
    UNION ALL
    SELECT trip_id, departure_time, 'destination', destination_coord, destination_city,
           destination_country, destination_latitude, destination_longitude FROM trips)"""


def normalize_nulls_sql(column: str) -> str:
    return f"(CASE WHEN {column} NOT IN ({NULL_WORDS_SQL}) THEN {column} END)"


# A timestamp string is valid only if it round-trips through parsing and formatting unchanged.
DEPARTURE = """(CASE WHEN strftime(try_strptime(datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = datetime
    AND length(datetime) = 19 AND datetime >= '0001' THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END)"""


def point_columns_sql(column: str, prefix: str) -> str:
    """Build SQL that parses a point string into ``<prefix>latitude``, ``<prefix>longitude`` and ``<prefix>reason``."""
    whitespace = r"[ \t\n\v\f\r]"
    wkt_pattern = rf"'^POINT{whitespace}*\(([-0-9.]+){whitespace}+([-0-9.]+)\)'"
    pair_pattern = rf"'^{whitespace}*([-+0-9.]+){whitespace}*,{whitespace}*([-+0-9.]+){whitespace}*$'"
    latitude, longitude = (
        f"(regexp_extract({column}, {wkt_pattern}, {wkt_group}) || regexp_extract({column}, {pair_pattern}, {pair_group}))"
        for wkt_group, pair_group in ((2, 1), (1, 2))
    )
    number_pattern = r"'[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
    is_parseable = f"regexp_full_match({latitude}, {number_pattern}) AND regexp_full_match({longitude}, {number_pattern})"
    return f"""
        CASE WHEN {is_parseable} THEN try_cast({latitude} AS DOUBLE) + 0.0 END AS {prefix}latitude,
        CASE WHEN {is_parseable} THEN try_cast({longitude} AS DOUBLE) + 0.0 END AS {prefix}longitude,
        CASE WHEN {is_parseable} THEN NULL WHEN {normalize_nulls_sql(column)} IS NULL THEN 'missing'
             WHEN regexp_matches({column}, {wkt_pattern}) OR contains({column}, ',') THEN 'malformed'
             ELSE 'unrecognized' END AS {prefix}reason"""


def clean_trips_sql(source: str = "raw_trips") -> str:
    """Build a subquery that replaces null markers in ``source`` with NULL and adds ``departure_time``."""
    columns = ("region", "origin_coord", "destination_coord", "datasource")
    replacements = ", ".join(
        f"{normalize_nulls_sql(column)} AS {column}" for column in columns
    )
    return f"(SELECT * REPLACE ({replacements}), {DEPARTURE} AS departure_time FROM {source})"


def parse_trips_sql(source: str = "raw_trips") -> str:
    """Extend :func:`clean_trips_sql` with the coordinates and parse failure reasons of both endpoints."""
    point_columns = ", ".join(
        point_columns_sql(f"{endpoint}_coord", f"{endpoint}_")
        for endpoint in ("origin", "destination")
    )
    return f"(SELECT *, {point_columns} FROM {clean_trips_sql(source)})"


def extract_points_sql(source: str) -> str:
    """Build a subquery of the origin and destination coordinates in ``source``, including duplicates."""
    return f"""(SELECT * FROM (SELECT unnest([origin_latitude, destination_latitude]) AS latitude,
        unnest([origin_longitude, destination_longitude]) AS longitude FROM {source}) WHERE latitude IS NOT NULL)"""


def nearest_place_sql(points: str) -> str:
    """Build a subquery that finds the nearest place to each distinct point by brute-force search."""

    def with_ecef_sql(source: str) -> str:
        return f"""SELECT *, 6378.137 / sqrt(1 - 0.00669437999014 * pow(sin(radians(latitude)), 2)) AS n,
            n * cos(radians(latitude)) * cos(radians(longitude)) AS x,
            n * cos(radians(latitude)) * sin(radians(longitude)) AS y,
            n * (1 - 0.00669437999014) * sin(radians(latitude)) AS z
            FROM {source} WHERE isfinite(latitude) AND isfinite(longitude)"""

    squared_distance = "(p.x - g.x) * (p.x - g.x) + (p.y - g.y) * (p.y - g.y) + (p.z - g.z) * (p.z - g.z)"
    return f"""(
        WITH wanted AS MATERIALIZED (SELECT DISTINCT latitude, longitude FROM {points}),
        g AS MATERIALIZED ({with_ecef_sql("gazetteer")}),
        least AS MATERIALIZED (
            SELECT p.latitude, p.longitude, p.x, p.y, p.z, min({squared_distance}) AS squared
            FROM ({with_ecef_sql("wanted")}) p, g GROUP BY ALL),
        found AS (
            SELECT p.latitude, p.longitude, g.city, g.country, sqrt(p.squared) AS distance_km
            FROM least p JOIN g ON {squared_distance} <= p.squared
            QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY g.city, g.country) = 1)
        SELECT * FROM wanted LEFT JOIN found USING (latitude, longitude))"""


def geocode_trips_sql(source: str) -> str:
    """Build a subquery that adds each endpoint's city and country to ``source``, which must have parsed coordinates."""
    return f"""(
        WITH located AS MATERIALIZED (SELECT * FROM {source}),
        places AS MATERIALIZED {nearest_place_sql(extract_points_sql("located"))}
        SELECT located.*, o.city AS origin_city, o.country AS origin_country,
               d.city AS destination_city, d.country AS destination_country
        FROM located
        LEFT JOIN places o ON o.latitude = origin_latitude AND o.longitude = origin_longitude
        LEFT JOIN places d ON d.latitude = destination_latitude AND d.longitude = destination_longitude)"""


def enriched(source: str = "raw_trips") -> str:
    return geocode_trips_sql(parse_trips_sql(source))


ENRICHMENT = """origin_city, origin_country, origin_latitude, origin_longitude,
    destination_city, destination_country, destination_latitude, destination_longitude"""
SOURCE_COLUMNS = "region, origin_coord, destination_coord, departure_time, datasource"
TRIP_COLUMNS = f"{SOURCE_COLUMNS}, {ENRICHMENT}"


def with_errors_sql(source: str = "raw_trips") -> str:
    """Extend :func:`parse_trips_sql` with an ``errors`` column listing each row's validation errors."""
    return f"""(SELECT *, list_sort(list_filter([
        CASE WHEN region IS NULL THEN 'region_missing' END,
        CASE WHEN datasource IS NULL THEN 'datasource_missing' END,
        CASE WHEN {normalize_nulls_sql("datetime")} IS NULL THEN 'time_missing'
             WHEN departure_time IS NULL THEN 'time_malformed' END,
        'origin_' || origin_reason,
        'destination_' || destination_reason,
        CASE WHEN NOT {ORIGIN_VALID} THEN 'origin_out_of_range' END,
        CASE WHEN NOT {valid_coordinates_sql("destination_latitude", "destination_longitude")} THEN 'destination_out_of_range' END
    ], lambda error: error IS NOT NULL)) AS errors FROM {parse_trips_sql(source)})"""


# Split each line of each upload into a list of fields. Line 1 is the header.
_UPLOAD_LINES = r"""(
    SELECT upload_id, generate_subscripts(lines, 1) AS line_no,
           unnest(list_transform(lines, lambda line: list_transform(
               regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           ))) AS fields
    FROM (SELECT upload_id, list_filter(
              regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
              lambda line: line <> chr(13)) AS lines
          FROM trip_files))"""

UPLOAD_HEADERS = f"""(
    SELECT upload_id, list_transform(fields,
        lambda name: CASE lower(name) WHEN 'departure_time' THEN 'datetime' ELSE lower(name) END) AS names
    FROM {_UPLOAD_LINES} WHERE line_no = 1)"""

UPLOAD_RECORDS = f"""(
    SELECT upload_id,
           nullif(fields[list_position(names, 'region')], '') AS region,
           nullif(fields[list_position(names, 'origin_coord')], '') AS origin_coord,
           nullif(fields[list_position(names, 'destination_coord')], '') AS destination_coord,
           nullif(fields[list_position(names, 'datetime')], '') AS datetime,
           nullif(fields[list_position(names, 'datasource')], '') AS datasource,
           len(fields) - len(names) AS surplus, line_no - 1 AS record_no
    FROM {_UPLOAD_LINES} JOIN {UPLOAD_HEADERS} USING (upload_id) WHERE line_no > 1)"""

FINITE_BOX = "isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)"
ORIGIN_IN_BOX = "origin_latitude BETWEEN lat_min AND lat_max AND origin_longitude BETWEEN lon_min AND lon_max"
