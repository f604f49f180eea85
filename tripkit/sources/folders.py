"""Directory utilities backed by the same Hadoop file system that Spark uses."""

from __future__ import annotations

from fnmatch import fnmatchcase

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Metadata and temporary entries that a job leaves alongside the data in an output directory.
METADATA_PATTERNS = ("_SUCCESS", "_temporary", "_ledgers", ".spark-staging-*", ".*.crc")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"could not move {path} to {new_path}")


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as a single string to avoid several Py4J calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def check_replaceable(spark: SparkSession, path: str, data_pattern: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but job metadata and entries matching ``data_pattern``.

    This prevents overwriting a mistyped target, such as a home directory or another table.
    """
    for name in list_entries(spark, path):
        if not any(
            fnmatchcase(name, pattern) for pattern in (data_pattern, *METADATA_PATTERNS)
        ):
            raise FileExistsError(
                f"refusing to replace {path}: it holds {name!r}, which this job does not write"
            )
