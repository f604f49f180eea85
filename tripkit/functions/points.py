"""Column expressions for parsing coordinates from point strings.

Two formats are supported: WKT ``POINT (lon lat)``, with any trailing text ignored, and ``lat,lon``.
Numbers must be plain decimals. Range checks are left to validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.functions.text import is_missing, quoted

_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)"
_WKT_POINT = rf"POINT\s*+\((-?{_DECIMAL})\s++(-?{_DECIMAL})\).*+"
_COMMA_PAIR = rf"\s*+([-+]?{_DECIMAL})\s*+,\s*+([-+]?{_DECIMAL})\s*+"
_POINT_OR_FALLBACK = rf"(?s)\A(?:{_WKT_POINT}|{_COMMA_PAIR}|.*+)\z"

# Matches the structure of a WKT point even if its numbers are invalid.
_WKT_POINT_LOOSE = r"\APOINT\s*\([-\d.]+\s+[-\d.]+\)"


def normalize_coordinates(col_name: str) -> Column:
    """Normalize the point string in ``col_name`` to ``lat,lon``, or to a single comma if it cannot be parsed.

    A single regex pass matches either format and extracts both coordinates.
    """
    return F.regexp_replace(quoted(col_name), _POINT_OR_FALLBACK, "$2$3,$1$4")


def point_from_pair(pair: Column) -> Point:
    """Parse :func:`normalize_coordinates` output into a point, with null coordinates if empty. -0.0 becomes 0.0."""
    is_parseable = pair != ","
    parts = (F.substring_index(pair, ",", index) for index in (1, -1))
    return Point(*(F.when(is_parseable, part.cast("double") + 0.0) for part in parts))


def point_error_reason(col_name: str) -> Column:
    """Return the parse error reason for the point string in ``col_name``, assuming it failed to parse."""
    text = F.col(quoted(col_name))
    return (
        F.when(is_missing(col_name), "missing")
        .when(text.contains(",") | text.rlike(_WKT_POINT_LOOSE), "malformed")
        .otherwise("unrecognized")
    )
