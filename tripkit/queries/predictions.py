"""Queries for predicting a trip's region and destination from historical trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import predictions
from tripkit.sources.dataset import read_table


def region_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 24)
) -> DataFrame:
    """Train on trip origins before ``cutoff``, then predict a region for later trips and any trips missing one."""
    return predictions.impute_regions(read_table(spark, data_dir, "trips"), cutoff)


def destination_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 24)
) -> DataFrame:
    """Predict the destination city of each trip on or after ``cutoff`` from its origin and departure time."""
    return predictions.predict_destinations(
        read_table(spark, data_dir, "trips"), cutoff
    )
