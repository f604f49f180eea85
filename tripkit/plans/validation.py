"""Data quality rules for raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.functions.text import is_missing, normalize_nulls
from tripkit.functions.times import parse_time
from tripkit.plans.cleaning import with_point_parse_results
from tripkit.schemas import ENDPOINTS

# Fields to validate, in alphabetical order. Errors are named <field>_<error_type>.
VALIDATED_FIELDS = ("datasource", "destination", "origin", "region", "time")
FIELD_ERROR_COLUMNS = [f"{field}_fault" for field in VALIDATED_FIELDS]


def with_field_errors(raw_df: DataFrame) -> DataFrame:
    """Add a ``<field>_fault`` column with the error type of each validated field, or null if it is valid.

    Any field can be ``missing``; times and points can be ``malformed``; points can also be ``unrecognized`` or
    ``out_of_range``. Duplicates, (0, 0), implausible dates and unusual spellings of names are not errors.
    """
    error_columns = {
        f"{name}_fault": F.when(is_missing(name), "missing")
        for name in ("datasource", "region")
    }
    is_invalid_time = parse_time(F.col("datetime")).isNull()
    error_columns["time_fault"] = F.when(is_missing("datetime"), "missing").when(
        is_invalid_time, "malformed"
    )
    for endpoint in ENDPOINTS:
        error_columns[f"{endpoint}_fault"] = F.coalesce(
            f"{endpoint}_reason",
            F.when(~Point.of(endpoint).is_usable(), "out_of_range"),
        )
    return (
        with_point_parse_results(raw_df)
        .withColumns(error_columns)
        .select(*raw_df.columns, *FIELD_ERROR_COLUMNS)
    )


def with_errors(raw_df: DataFrame) -> DataFrame:
    """Add an alphabetically sorted ``errors`` array, ``n_errors`` and ``is_valid`` to each row."""
    validated_df = _combine_field_errors(with_field_errors(raw_df))
    return validated_df.selectExpr(
        "*", "size(errors) AS n_errors", "size(errors) = 0 AS is_valid"
    )


def _combine_field_errors(df: DataFrame) -> DataFrame:
    error_names_sql = ", ".join(
        f"coalesce('{field}_' || {field}_fault, '')" for field in VALIDATED_FIELDS
    )
    return df.withColumn(
        "errors", F.expr(f"array_remove(array({error_names_sql}), '')")
    ).drop(*FIELD_ERROR_COLUMNS)


def error_shares(raw_df: DataFrame) -> DataFrame:
    """Count rows by datasource and ``reason`` (an error name or ``valid``), with their share of the datasource total."""
    combinations = with_field_errors(raw_df).groupBy(
        normalize_nulls("datasource").alias("datasource"), *FIELD_ERROR_COLUMNS
    )
    # Each datasource's window partition holds at most a few hundred error combinations.
    counts = combinations.count().withColumn(
        "sent", F.sum("count").over(Window.partitionBy("datasource"))
    )
    return (
        _combine_field_errors(counts)
        .withColumn("error", F.explode_outer("errors"))
        .groupBy("datasource", F.coalesce("error", F.lit("valid")).alias("reason"))
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") / F.max("sent")).alias("share"),
        )
    )
