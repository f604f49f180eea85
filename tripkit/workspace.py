"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing that a job needs later lives only on an executor, so losing one costs a retry and no more.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripkit.session import session_settings
from tripkit.sources import folders

# Above this compressed input size per core, cached data would just spill to executor disks.
CACHE_BYTES_PER_CORE = 1 << 30

CACHE_SETTINGS = {
    # Compressing rows that are read only twice takes about as long as computing them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce partitions, or a small load would write one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all nodes. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripkit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{shared_root(spark)}/tripkit/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a directory at a :func:`new_folder` path and delete it when the ``with`` block exits."""
    scratch_dir = new_folder(spark, label)
    fs, hadoop_path = folders.resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Suitable for aggregates and iterative state."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and evaluate the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def stage_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Suitable for wide data that benefits from column pruning."""
    staging_dir = new_folder(rows.sparkSession, label)
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. Use for performance tuning, never for broadcast decisions."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for multiple writes, unless the data is so large that recomputing it is cheaper.

    Lineage is preserved, so cached blocks are recomputed after executor loss.
    """
    spark = rows.sparkSession
    if (
        estimated_bytes(rows)
        > CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        yield rows
        return
    with session_settings(spark, CACHE_SETTINGS):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()
