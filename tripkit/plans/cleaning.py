"""Parse raw text fields into typed columns and coordinates. All functions also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tripkit.functions.evaluation import evaluate_once
from tripkit.functions.points import (
    normalize_coordinates,
    point_from_pair,
    point_error_reason,
)
from tripkit.functions.text import quoted, normalize_nulls
from tripkit.functions.times import parse_time
from tripkit.schemas import ENDPOINTS, TRIP, TRIP_KEY_COLUMNS


def conform_to_schema(
    raw: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = tuple(TRIP.names)
) -> DataFrame:
    """Conform rows to the given ``columns`` of the trip schema, preceded by the passthrough columns in ``keep``.

    Input columns are matched by case-insensitive name, and ``datetime`` is an alias for ``departure_time``.
    Null markers, invalid timestamps and missing columns become null. Extra columns are dropped.
    """
    source_fields: dict[str, StructField] = {}
    for field in raw.schema:
        name = field.name.lower()
        source_fields.setdefault(
            "departure_time" if name == "datetime" else name, field
        )
    exprs = {
        name: _conform_column(source_fields.get(name), TRIP[name]).alias(name)
        for name in columns
    }
    if "departure_time" in exprs:
        exprs["departure_time"] = evaluate_once(departure_time=exprs["departure_time"])
    return raw.select(*keep, *exprs.values())


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`conform_to_schema` to only the five columns that a datasource supplies."""
    return conform_to_schema(raw, keep, TRIP_KEY_COLUMNS)


def _conform_column(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return F.lit(None).cast(target.dataType)
    if not isinstance(source.dataType, StringType):
        return F.col(quoted(source.name)).try_cast(target.dataType)
    if target.name == "departure_time":
        return parse_time(F.col(quoted(source.name)))
    text = normalize_nulls(source.name)
    return (
        text
        if isinstance(target.dataType, StringType)
        else text.try_cast(target.dataType)
    )


def with_coordinates(df: DataFrame, sides: Sequence[str] = ENDPOINTS) -> DataFrame:
    """Parse each endpoint's ``_coord`` text into ``_latitude`` and ``_longitude``; both are null if parsing fails."""
    pairs = {f"{side}_pair": normalize_coordinates(f"{side}_coord") for side in sides}
    coordinates = {}
    for side in sides:
        point = point_from_pair(F.col(f"{side}_pair"))
        coordinates |= {
            f"{side}_latitude": point.latitude,
            f"{side}_longitude": point.longitude,
        }
    with_pairs = df.select("*", evaluate_once(**pairs))
    return with_pairs.withColumns(coordinates).drop(*pairs)


def with_point_parse_results(df: DataFrame) -> DataFrame:
    """Add each endpoint's coordinates and a ``_reason``: null if parsed, else missing, malformed or unrecognized."""
    reasons = {
        f"{side}_reason": F.when(
            F.isnull(f"{side}_latitude"), point_error_reason(f"{side}_coord")
        )
        for side in ENDPOINTS
    }
    return with_coordinates(df).withColumns(reasons)


def explode_endpoints(*parts: str) -> Column:
    """Build a generator that unpivots each trip into two rows, with ``side`` and each ``<side>_<part>`` as ``<part>``."""
    struct_args = (
        ", ".join(
            [f"'side', '{side}'", *(f"'{part}', {side}_{part}" for part in parts)]
        )
        for side in ENDPOINTS
    )
    return F.expr(
        "inline(array("
        + ", ".join(f"named_struct({args})" for args in struct_args)
        + "))"
    )
