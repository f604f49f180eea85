"""Column expressions for parsing the CSV dialect of trip files.

Fields are separated by commas and records by LF or CRLF. Double quotes may enclose commas, line breaks and
doubled quotes; backslashes are literal. A byte-order mark and empty lines are ignored. A quote that does not
start a field, or that has no closing quote in the rest of the file, is treated as literal text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.schemas import RAW_TRIP

# Options that configure Spark's built-in CSV reader and writer for this dialect.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_TEXT}")?+[^,\n]*+'
_NEXT_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\r?\z)({_FIELD}(?:,{_FIELD})*+)"
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'


def split_records(file_text: Column) -> Column:
    """Split a file into records, header first. The CR of a CRLF is retained; see :func:`strip_trailing_cr`."""
    return F.regexp_extract_all(file_text, F.lit(_NEXT_RECORD), 1)


def first_record(file_text: Column) -> Column:
    """Return the header record of a file, or null if the file has no records."""
    return F.nullif(
        F.regexp_replace(F.regexp_extract(file_text, _NEXT_RECORD, 1), r"\r\z", ""),
        F.lit(""),
    )


def strip_trailing_cr(record: Column) -> Column:
    """Remove the trailing CR that a CRLF line ending leaves on ``record``."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def ends_inside_quotes(line: Column, begins_inside: bool) -> Column:
    """Return whether ``line`` ends inside a quoted field, given whether it begins inside one."""
    normalized_line = F.concat(F.lit('"'), line) if begins_inside else line
    return F.when(
        line.contains('"'), normalized_line.rlike(_ENDS_INSIDE_QUOTES)
    ).otherwise(begins_inside)


def split_fields(record: Column) -> Column:
    """Split ``record`` into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if the value is empty."""
    return F.when(~field.isin("", '""'), unquote(field))


def parse_header_names(header: Column) -> Column:
    """Parse a header into column names, lowercasing ASCII letters and mapping ``departure_time`` to ``datetime``."""

    def normalize_name(field: Column) -> Column:
        name = unquote(field)
        return F.when(name == "departure_time", "datetime").otherwise(name)

    lowercase_header = F.translate(
        header, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.transform(split_fields(lowercase_header), normalize_name)


def parse_header_layout(header: Column) -> Column:
    """Return a struct of the header's column count (``width``) and raw trip field ``positions`` (-1 if missing)."""
    names = parse_header_names(header)
    positions = [
        (F.array_position(names, name) - 1).cast("int") for name in RAW_TRIP.names
    ]
    return F.struct(
        F.size(names).alias("width"), F.array(*positions).alias("positions")
    )
