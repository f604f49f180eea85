"""Repartitioning for inputs that have too few partitions to use all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.workspace import estimated_bytes

# Below this size, shuffling the rows costs more than processing them.
MIN_REPARTITION_BYTES = 512 << 10

# Between these sizes per core, size alone does not tell whether a table has enough row groups for all cores.
SMALL_BYTES_PER_CORE = 2 << 20
LARGE_BYTES_PER_CORE = 128 << 20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a moderately sized table before expensive per-row work if most cores would otherwise be idle.

    Each row group is read by a single task. Large tables have enough row groups and are returned unchanged, so
    this never shuffles more than about one row group per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if not MIN_REPARTITION_BYTES < size < cores * LARGE_BYTES_PER_CORE:
        return df
    if (
        size > cores * SMALL_BYTES_PER_CORE
        and df.select(F.spark_partition_id()).distinct().count() > cores / 2
    ):
        return df
    return df.repartition(cores)
