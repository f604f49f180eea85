"""Fault injection helpers that fail jobs at specific points."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.plans.enrichment import Geocoder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def inject_crash(
    target: object, name: str, after_calls: int = 0
) -> AbstractContextManager:
    """Patch a method or module function to raise :class:`SimulatedCrash` after the first ``after_calls`` calls."""
    original = getattr(target, name)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash(f"staged crash in {name}")
        return original(*args, **kwargs)

    return mock.patch.object(target, name, call_or_crash)


class FailingGeocoder:
    """Geocoder wrapper that fails the final write in the task that processes the region ``poison``."""

    def __init__(self, geocoder: Geocoder):
        self._geocoder = geocoder

    def enrich(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        region = F.when(
            F.col("region") == "poison", F.raise_error("poisoned row")
        ).otherwise(F.col("region"))
        return (
            self._geocoder.enrich(raw_df, keep)
            .repartition(4)
            .withColumn("region", region)
        )
