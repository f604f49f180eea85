"""Spark session setup tuned for tripkit jobs. Every job also runs in a user-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed write metrics arrive as a listener event, which must not be dropped when task events fill the queue.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the Python call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripkit").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
