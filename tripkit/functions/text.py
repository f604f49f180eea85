"""Helpers for detecting and normalizing null markers in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers commonly written by CSV tools. Matching is exact: case-sensitive, with no trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
NULL_WORDS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(name: str) -> Column:
    """Return whether the string column ``name`` is null or a null marker."""
    return F.expr(f"{quoted(name)} IS NULL OR {quoted(name)} IN ({NULL_WORDS_SQL})")


def normalize_nulls(name: str) -> Column:
    """Replace null markers in the string column ``name`` with nulls."""
    return F.when(~is_missing(name), F.col(quoted(name)))
