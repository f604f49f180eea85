"""Read and write trip CSV files.

Spark's CSV reader applies one header to all files, and cannot split a file across tasks when quoted fields may
contain line breaks. Headers vary by sender and file sizes can be heavily skewed, so files are read as lines
instead, which Spark splits into blocks of bounded size. :mod:`tripkit.sources.blocks` reassembles these into
record-aligned chunks. The same regex then splits the text into records, for files and uploads of any size.
When there are many files, small ones are read whole to avoid the overhead of a line reader per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripkit.functions import csv_text
from tripkit.functions.evaluation import evaluate_once
from tripkit.schemas import RAW_TRIP
from tripkit.sources import folders
from tripkit.sources.blocks import (
    build_record_aligned_chunks,
    enforce_record_size_limit,
)
from tripkit.workspace import estimated_bytes

LEAST_TASKS = "spark.sql.files.minPartitionNum"

# Above this many files per core, small files are read whole and several read tasks run per parsing task.
MANY_FILES_PER_CORE = 128
READERS_PER_TASK = 4


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the file, directory or glob ``path``, parsing each file with its own header.

    The columns are ``source_file``, ``record_no`` (1-based within each file), the five raw fields and
    ``surplus_fields``; see :func:`extract_raw_fields`.
    """
    # If this is unset, the block size depends on the executor count, which may change between the two passes.
    if spark.conf.get(LEAST_TASKS, None) is None:
        spark.conf.set(LEAST_TASKS, spark.sparkContext.defaultParallelism)
    lines = read_lines(spark.read, path)
    if (
        len(lines._jdf.inputFiles())
        <= MANY_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        return parse_lines(lines)

    # Read a file whole only if Spark would neither split nor decompress it.
    max_unsplit_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), spark._jconf.filesOpenCostInBytes()
    )
    is_small = (F.col("file_size") <= max_unsplit_bytes) & F.col(
        "source_file"
    ).endswith(".csv")
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_size",
        "string(content) AS csv_text",
    )
    num_tasks = _task_count(lines)
    small_files = with_header(
        files.filter(is_small).coalesce(READERS_PER_TASK * num_tasks)
    )
    chunks = small_files.selectExpr(
        "source_file", "0L AS first_record_no", "csv_text AS text", "header"
    )
    return _parse_chunks(
        chunks.union(
            _chunks_with_headers(lines.filter(~is_small), READERS_PER_TASK * num_tasks)
        ),
        dealt_to=num_tasks,
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` under ``path`` with its ``source_file``, ``block`` offset, and file and block sizes."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_size",
        "value AS line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of :func:`read_lines`, or one micro-batch of it, into records."""
    num_tasks = _task_count(lines)
    if lines.rdd.getNumPartitions() <= READERS_PER_TASK * num_tasks:
        return _parse_chunks(_chunks_with_headers(lines, num_tasks))
    return _parse_chunks(
        _chunks_with_headers(lines, READERS_PER_TASK * num_tasks), dealt_to=num_tasks
    )


def _chunks_with_headers(lines: DataFrame, num_tasks: int) -> DataFrame:
    # The file's leading byte-order mark is already stripped. Prepending a newline preserves any other BOM.
    leading_text, text = (F.concat(F.lit("\n"), name) for name in ("opening", "text"))
    chunks = build_record_aligned_chunks(lines.coalesce(num_tasks))
    header = evaluate_once(header=csv_text.first_record(leading_text))
    return chunks.select("source_file", "first_record_no", text.alias("text"), header)


def _parse_chunks(chunks: DataFrame, dealt_to: int | None = None) -> DataFrame:
    if dealt_to:
        # Spark orders files by size, so the first read task gets all the largest. Repartition to remove the skew.
        chunks = chunks.repartition(dealt_to, "source_file", "first_record_no")
    records = _split_into_records(
        chunks, ["source_file"], F.col("text"), F.col("first_record_no")
    )
    return extract_raw_fields(
        records.withColumn(
            "record",
            enforce_record_size_limit(F.col("record"), F.octet_length("record")),
        )
    )


def _task_count(lines: DataFrame) -> int:
    # Avoid small output files: Spark packs only about 30 files into a task, however small, and each task writes a file.
    spark = lines.sparkSession
    num_tasks = (
        spark.sparkContext.defaultParallelism
        + estimated_bytes(lines) // spark._jconf.filesMaxPartitionBytes()
    )
    return min(num_tasks, (1 << 30) // READERS_PER_TASK)


def explode_csv_records(files: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per ``record``, with its ``record_no`` and header ``layout``."""
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    return _split_into_records(
        with_header(files), passthrough_columns, F.col("csv_text"), F.lit(0)
    )


def _split_into_records(
    chunks: DataFrame, kept: list[str], text: Column, first_record_no: Column
) -> DataFrame:
    with_layout = chunks.withColumns(
        {
            "layout": csv_text.parse_header_layout(F.col("header")),
            "first": first_record_no,
        }
    )
    exploded = with_layout.select(
        *kept,
        "layout",
        "first",
        F.posexplode(csv_text.split_records(text)).alias("n", "record"),
    )
    record = csv_text.strip_trailing_cr(F.col("record")).alias("record")
    return exploded.select(
        *kept, "layout", F.expr("first + n AS record_no"), record
    ).filter("record_no > 0")


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the first record of ``csv_text``, or null if there is none."""
    return files.select(
        "*", evaluate_once(header=csv_text.first_record(F.col("csv_text")))
    )


def extract_raw_fields(records: DataFrame) -> DataFrame:
    """Replace ``record`` and its header ``layout`` with the five raw fields and ``surplus_fields``.

    Empty or missing fields are null. ``surplus_fields`` is the record's field count minus the header's,
    so it is negative when the record has too few fields.
    """
    with_fields = records.withColumn("fields", csv_text.split_fields(F.col("record")))
    extracted = with_fields.selectExpr(
        *(name for name in records.columns if name not in ("record", "layout")),
        *(
            f"get(fields, layout.positions[{index}]) AS {name}"
            for index, name in enumerate(RAW_TRIP.names)
        ),
        "size(fields) - layout.width AS surplus_fields",
    )
    return extracted.withColumns(
        {name: csv_text.field_value(F.col(name)) for name in RAW_TRIP.names}
    )


def write_trip_files(records: DataFrame, output_dir: str) -> None:
    """Write the five raw fields as CSV files with a header, overwriting any previous output."""
    write_csv_files(records.select(*RAW_TRIP.names), output_dir)


def write_csv_files(rows: DataFrame, output_dir: str) -> None:
    """Write all columns in the trip file CSV dialect, overwriting any previous output."""
    folders.check_replaceable(rows.sparkSession, output_dir, "part-*.csv")
    rows.write.options(**csv_text.CSV_OPTIONS).csv(output_dir, mode="overwrite")
