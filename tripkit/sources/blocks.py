"""Assemble CSV lines into record-aligned chunks within the tasks that read them.

Spark reads a file in blocks (input splits), and a block may start inside a quoted field. Each line is therefore
annotated with its ending quote state for both possible starting states. For multi-block files, a first pass composes
these transitions block by block to find each block's starting state and record offset. Only records that span a
block boundary are then shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripkit.functions import csv_text
from tripkit.operators.batches import group_batches
from tripkit.operators.joins import join_lookup
from tripkit.workspace import checkpoint

# The read fails if a record or an unterminated quoted field exceeds this size.
MAX_RECORD_BYTES = 256 << 20

# A task emits its buffered chunks once their total size reaches this many bytes.
BATCH_BYTES = 1 << 20

# Each list has two entries: one assuming the block starts outside quotes, then one assuming it starts inside.
_SUMMARY = pa.schema(
    {
        "source_file": pa.string(),
        "block": pa.int64(),
        "block_id": pa.int64(),
        "ends_inside": pa.list_(pa.bool_()),
        "records": pa.list_(pa.int64()),
        "opening": pa.binary(),
    }
)
_TEXT = pa.schema(
    {
        "source_file": pa.string(),
        "block": pa.int64(),
        "first_record_no": pa.int64(),
        "opening": pa.binary(),
        "text": pa.binary(),
    }
)


class _ParserState(NamedTuple):
    """Parser state at a line boundary: whether it is inside quotes, and the number of records started so far."""

    inside: bool = False
    records: int = 0


class _TextChunk(NamedTuple):
    first_record_no: int
    text: bytes
    is_whole: bool


def build_record_aligned_chunks(lines: DataFrame) -> DataFrame:
    """Combine the output of ``read_lines`` into ``text`` chunks that start and end on record boundaries.

    Each row also has its ``source_file``, that file's first chunk (``opening``, which starts with the header) and
    its ``first_record_no``. The header is record 0.
    """
    line = F.col("line")
    max_record_bytes = MAX_RECORD_BYTES
    annotated_lines = lines.select(
        "source_file",
        "file_size",
        "block",
        F.xxhash64("source_file", "block", "block_size").alias("block_id"),
        (F.col("block_size") < F.col("file_size")).alias("is_cut"),
        line.cast("binary"),
        (~csv_text.is_blank(line)).alias("is_filled"),
        csv_text.ends_inside_quotes(line, begins_inside=False).alias("opens"),
        csv_text.ends_inside_quotes(line, begins_inside=True).alias("stays"),
    )
    # Spark never splits files below this size. Filtering on it lets the first pass avoid opening them.
    sql_conf = lines.sparkSession._jconf
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    split_file_lines = annotated_lines.where(
        (F.col("file_size") > min_split_bytes) & F.col("is_cut")
    )
    if split_file_lines.isEmpty():
        return _extract_chunks(annotated_lines, {}, max_record_bytes, whole=True).drop(
            "block"
        )

    summaries = checkpoint(
        split_file_lines.mapInArrow(_summarise_blocks, from_arrow_schema(_SUMMARY))
    )
    start_states = _places(summaries)
    chunks = _extract_chunks(
        annotated_lines, start_states, max_record_bytes, whole=True
    ).drop("block")
    nonempty_blocks_by_file = summaries.where("records[0] > 0").groupBy("source_file")
    headers = nonempty_blocks_by_file.agg(
        F.min_by("opening", "block").cast("string").alias("known")
    ).dropna()
    if any(state.inside for state in start_states.values()):
        spanning_records = checkpoint(
            _merge_record_fragments(
                _extract_chunks(
                    split_file_lines, start_states, max_record_bytes, whole=False
                )
            )
        )
        headers = headers.union(
            spanning_records.where("first_record_no = 0").select("source_file", "text")
        )
        chunks = chunks.unionByName(spanning_records, allowMissingColumns=True)
    chunks_with_headers = join_lookup(chunks, headers, ["source_file"], "left")
    return chunks_with_headers.withColumn(
        "opening", F.coalesce("known", "opening")
    ).drop("known")


def enforce_record_size_limit(text: Column, record_bytes: Column) -> Column:
    """Return ``text``, or raise an error naming the ``source_file`` if the record exceeds the size limit."""
    size_error = F.raise_error(
        F.format_string(
            _oversized_record_message("%s", MAX_RECORD_BYTES), "source_file"
        )
    )
    return F.when(record_bytes > MAX_RECORD_BYTES, size_error).otherwise(text)


def _places(summaries: DataFrame) -> dict[int, _ParserState]:
    """Compute each block's start state. Collects only a few values per input split, which the plan already lists."""
    blocks = (
        summaries.drop("opening")
        .toArrow()
        .sort_by([("source_file", "ascending"), ("block", "ascending")])
    )
    start_states = {}
    for _, file_blocks in groupby(
        blocks.to_pylist(), key=lambda block: block["source_file"]
    ):
        state = _ParserState()
        for block in file_blocks:
            start_states[block["block_id"]] = state
            state = _ParserState(
                block["ends_inside"][state.inside],
                state.records + block["records"][state.inside],
            )
    return start_states


def _extract_chunks(
    annotated_lines: DataFrame,
    places: Mapping[int, _ParserState],
    max_record_bytes: int,
    whole: bool,
) -> DataFrame:
    """Extract chunks of complete records if ``whole`` is true, otherwise the fragments of records that span blocks."""

    def iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block, block_batches in _iter_blocks(batches):
            if block["is_cut"] and block["block_id"] not in places:
                raise ValueError(
                    f"{block['source_file']} is now cut into other blocks than in the first pass"
                )
            reader = _BlockReader(places.get(block["block_id"], _ParserState()))
            first_chunk_text = None
            for chunk in reader.read(
                block_batches, max_record_bytes, block["source_file"]
            ):
                first_chunk_text = first_chunk_text or chunk.text
                if whole == (chunk.is_whole or not block["is_cut"]):
                    yield {**block, **chunk._asdict(), "opening": first_chunk_text}

    def build_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in group_batches(iter_chunk_rows(batches), BATCH_BYTES, _text_bytes):
            yield pa.RecordBatch.from_pylist(rows, _TEXT)

    chunks = annotated_lines.mapInArrow(build_chunk_batches, from_arrow_schema(_TEXT))
    return chunks.withColumns(
        {name: F.col(name).cast("string") for name in ("opening", "text")}
    )


def _text_bytes(row: dict) -> int:
    return sum(len(row[name]) for name in ("source_file", "opening", "text"))


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    record_key = ["source_file", "first_record_no"]
    record_bytes = F.sum(F.octet_length("text")).over(Window.partitionBy(*record_key))
    validated = fragments.withColumn(
        "text", enforce_record_size_limit(F.col("text"), record_bytes)
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    return validated.groupBy(*record_key).agg(
        F.array_join(sorted_fragments, "\n").alias("text")
    )


def _oversized_record_message(source_file: str, max_record_bytes: int) -> str:
    return f"{source_file} has a record of more than {max_record_bytes} bytes, or a quote that is never closed"


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, block_batches in _iter_blocks(batches):
        end_states, reader, first_chunks = (
            [_ParserState(False), _ParserState(True)],
            _BlockReader(_ParserState()),
            [],
        )
        for batch in block_batches:
            first_chunks = first_chunks or list(reader.feed(batch))
            end_states = [
                _ParserState(
                    *(values[-1].item() for values in _scan_parser_states(batch, state))
                )
                for state in end_states
            ]
        ends_in_quotes, record_counts = zip(*end_states)
        summary = {
            "ends_inside": ends_in_quotes,
            "records": record_counts,
            "opening": first_chunks[0].text if first_chunks else None,
        }
        yield pa.RecordBatch.from_pylist([block | summary], _SUMMARY)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group a task's lines, which arrive in order, by block. Yields each block's metadata and its batch slices."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["block_id"]).run_ends.to_pylist()]
        )
    )
    return groupby(
        slices,
        lambda batch_slice: batch_slice.select(
            ["source_file", "block", "block_id", "is_cut"]
        )[:1].to_pylist()[0],
    )


def _scan_parser_states(
    batch: pa.RecordBatch, start: _ParserState
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote states and record counts before the first line of ``batch`` and after each of its lines."""
    opens_quote, stays_quoted, is_nonblank = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("opens", "stays", "is_filled")
    )
    # Each line resets, toggles or preserves the quote state, so the state is the last reset value XOR all later toggles.
    is_reset = np.append(True, opens_quote == stays_quoted)
    reset_states = np.append(start.inside, opens_quote)
    toggle_parity = np.logical_xor.accumulate(
        np.append(False, opens_quote & ~stays_quoted)
    )
    in_quotes = (reset_states ^ toggle_parity)[
        np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    ] ^ toggle_parity
    return in_quotes, start.records + np.cumsum(
        np.append(False, is_nonblank & ~in_quotes[:-1])
    )


class _BlockReader:
    """Splits one block's lines into chunks. The first chunk is a single record, or this block's fragment of one."""

    def __init__(self, start: _ParserState):
        self._start = self._place = start
        self._waiting: list[bytes] = []
        self._has_cut = False

    def read(
        self,
        block_batches: Iterator[pa.RecordBatch],
        max_record_bytes: int,
        source_file: str,
    ) -> Iterator[_TextChunk]:
        for batch in block_batches:
            yield from self.feed(batch)
            if sum(map(len, self._waiting)) > max_record_bytes:
                raise ValueError(
                    _oversized_record_message(source_file, max_record_bytes)
                )
        if self._place.inside:
            yield self._cut(self._place)

    def feed(self, batch: pa.RecordBatch) -> Iterator[_TextChunk]:
        in_quotes, record_counts = _scan_parser_states(batch, self._place)
        record_ends = np.flatnonzero(~in_quotes[1:] & (record_counts[1:] > 0)) + 1
        offset = 0
        for end in sorted(
            {*record_ends[: 0 if self._has_cut else 1], *record_ends[-1:]}
        ):
            self._wait(batch["line"][offset:end])
            yield self._cut(_ParserState(False, int(record_counts[end])))
            offset = end
        self._wait(batch["line"][offset:])
        self._place = _ParserState(bool(in_quotes[-1]), int(record_counts[-1]))

    def _wait(self, lines: pa.Array) -> None:
        if len(lines):
            self._waiting.append(b"\n".join(lines.to_numpy(zero_copy_only=False)))

    def _cut(self, end: _ParserState) -> _TextChunk:
        start = self._start
        text = b"\n".join(self._waiting)
        self._start, self._waiting, self._has_cut = end, [], True
        return _TextChunk(
            start.records - start.inside,
            text,
            is_whole=not (start.inside or end.inside),
        )
