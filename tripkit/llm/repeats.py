"""Remove long byte sequences that already occurred earlier in the corpus.

Implements the substring deduplication of Lee et al., "Deduplicating training data makes language models better"
(ACL 2022), without building a global suffix array:

1. Identical windows have the same minimizer, so a window whose minimizer is unique in the corpus is not a duplicate.
2. The remaining windows are shuffled as contiguous passages, keyed by the chunk that owns their minimizer, so
   identical windows end up in the same group. Hashes are used only for partitioning, never to establish equality.
3. Each task splits its passages into shards, builds a Burrows-Wheeler transform per shard and merges them. Rows
   sharing a window-length prefix form an interval, in which all but the earliest occurrence are duplicates.
4. Groups too large for one merge are salted. The first occurrences within each salt go through another round, keyed
   by the full window, so even a passage found in a third of all documents is reduced to one copy per salt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.bwt import build_shard, merge_transforms
from tripkit.llm.minimizers import find_minimizer_runs
from tripkit.llm.tables import (
    Materializer,
    join_with_frequencies,
    scratch_tables,
    stored,
)
from tripkit.llm.texts import lengths_to_offsets, select_doc_texts, slice_batches

# Texts are split into overlapping chunks of this many windows each. Offsets within a chunk fit in 16 bits.
PIECE_WINDOWS = 4096
LONGEST_WINDOW = 10_000

# Groups larger than GROUP_BYTES are salted. A merge accumulates whole groups until it has about MERGE_BYTES.
GROUP_BYTES = 1 << 20
MERGE_BYTES = 1 << 15
SHARD_BYTES = 1 << 15

# Minimizers are computed over this many bytes at a time so that their arrays fit in the CPU cache.
HASHED_BYTES = 1 << 15

DOCUMENT = ["doc_id", "text_hash"]
RUN = "minimizer long, piece long, span int, places int"
PASSAGE = "owner long, doc_id long, text_hash int, start long, data binary"
FINDING = "doc_id long, text_hash int, start long, end long, data binary"
RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` every UTF-8 byte in a ``window``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by offset. They may overlap, never cross document boundaries, and
    are matched against the original input. For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed``
    byte ranges (end exclusive) and the ``kept`` bytes. ``kept`` is binary because a range can end mid-character.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped. Rows with the
    same id and text count as one document and get the same result; different texts with one id are ordered by hash.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= window <= LONGEST_WINDOW:
        raise ValueError(f"the window must be from 1 to {LONGEST_WINDOW} bytes")
    data = F.make_valid_utf8("text").cast("binary").alias("data")
    texts = select_doc_texts(docs).select(
        "doc_id", F.hash("text").alias("text_hash"), data
    )

    with scratch_tables(docs.sparkSession, "repeats") as store:
        chunks, width, round_results = (
            _split_into_chunks(texts, window),
            max(1, window * 2 // 5),
            [],
        )
        while not round_results or not chunks.isEmpty():
            findings = store(
                _judged(
                    store(_find_shared_passages(chunks, window, width, store)),
                    window,
                    store,
                )
            )
            round_results.append(findings.filter("data IS NULL").drop("data"))
            chunks, width = (
                findings.filter("data IS NOT NULL").drop("end").distinct(),
                window,
            )
        ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
        duplicate_ranges = stored(
            reduce(DataFrame.union, round_results).groupBy(*DOCUMENT).agg(ranges),
            "repeats",
        )
    return texts.join(duplicate_ranges, DOCUMENT, "left").mapInArrow(
        _remove_byte_ranges, RESULT
    )


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    last_start = (F.length("data") - window).cast("long")
    starts = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(PIECE_WINDOWS)))
    )
    chunk = F.substring("data", F.col("start") + 1, PIECE_WINDOWS + window - 1)
    return texts.withColumn("start", starts).withColumn("data", chunk)


def _find_shared_passages(
    chunks: DataFrame, window: int, width: int, store: Materializer
) -> DataFrame:
    """Return the passages of ``chunks`` whose ``width``-byte minimizers occur more than once, with their owners."""
    keyed_chunks = chunks.withColumn(
        "piece", F.xxhash64(*DOCUMENT, "start", F.length("data"))
    )
    runs = keyed_chunks.select("piece", "data").mapInArrow(
        partial(_find_runs, window=window, width=width), RUN
    )
    counts = runs.groupBy("minimizer").agg(
        F.min("piece").alias("owner"), F.sum("places").alias("frequency")
    )
    shared_runs = join_with_frequencies(
        runs.drop("places"),
        store(counts.filter("frequency > 1")),
        "minimizer",
        F.col("piece"),
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("span", "owner"))).alias("runs")
    chunk_runs = (
        shared_runs.select("piece", "span", "owner")
        .repartition("piece")
        .groupBy("piece")
        .agg(sorted_runs)
    )
    return keyed_chunks.join(store(chunk_runs), "piece").mapInArrow(
        partial(_merge_runs_into_passages, window=window), PASSAGE
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    def compute_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = find_minimizer_runs(batch["data"].to_pylist(), window, width)
        spans = (runs.first << 16 | runs.end).astype(np.int32)
        counts = runs.places.astype(np.int32)
        chunk_ids = batch["piece"].to_numpy()[runs.string]
        return pa.record_batch(
            {
                "minimizer": runs.minimizer,
                "piece": chunk_ids,
                "span": spans,
                "places": counts,
            }
        )

    for batch in slice_batches(batches, "data"):
        yield pa.concat_batches(
            [
                compute_runs(sub_batch)
                for sub_batch in slice_batches([batch], "data", HASHED_BYTES)
            ]
        )


def _merge_runs_into_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same chunk and owner into one passage covering all their windows."""
    for batch in slice_batches(batches, "data"):
        row_idx = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        span, owner = (field.to_numpy() for field in batch["runs"].flatten().flatten())
        start, end = span >> 16, span & 0xFFFF
        is_boundary = (
            (row_idx[1:] != row_idx[:-1])
            | (owner[1:] != owner[:-1])
            | (start[1:] >= end[:-1] + window)
        )
        first_runs = np.flatnonzero(np.append(True, is_boundary))
        passages = _slice_byte_ranges(
            batch,
            row_idx[first_runs],
            start[first_runs],
            np.maximum.reduceat(end, first_runs) + window - 1,
        )
        yield passages.drop_columns("end").add_column(
            0, "owner", pa.array(owner[first_runs])
        )


def _slice_byte_ranges(
    rows: pa.RecordBatch,
    row_idx: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
    with_data: bool = True,
) -> pa.RecordBatch:
    """Slice bytes ``[first, end)`` from ``data`` in the rows at ``row_idx``, with document-relative output offsets."""
    data = pa.nulls(len(row_idx), pa.binary())
    if with_data and len(row_idx):
        strings = rows["data"].to_pylist()
        data = pa.array(
            [
                strings[i][a:b]
                for i, a, b in zip(row_idx.tolist(), first.tolist(), end.tolist())
            ],
            pa.binary(),
        )
    base_offsets = rows["start"].to_numpy()[row_idx]
    doc_keys = {name: rows[name].take(row_idx) for name in DOCUMENT}
    return pa.record_batch(
        {
            **doc_keys,
            "start": base_offsets + first,
            "end": base_offsets + end,
            "data": data,
        }
    )


def _judged(passages: DataFrame, window: int, store: Materializer) -> DataFrame:
    """Return the duplicate ranges (null ``data``) and the ranges left unresolved by salting (non-null ``data``)."""
    salt_counts = passages.groupBy("owner").agg(
        F.ceil(F.sum(F.length("data")) / GROUP_BYTES).alias("salts")
    )
    joined = passages.join(store(salt_counts.filter("salts > 1")), "owner", "left")
    salt = F.pmod(F.xxhash64(*DOCUMENT, "start"), F.col("salts"))
    group_key = F.xxhash64("owner", salt).alias("group")
    is_salted = F.col("salts").isNotNull().alias("salted")
    grouped = (
        joined.select(group_key, is_salted, *DOCUMENT, "start", "data")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return grouped.mapInArrow(partial(_find_duplicate_ranges, window=window), FINDING)


def _find_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for passages in _rebatch_by_group(batches):
        strings = passages["data"].to_pylist()
        offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        is_duplicate, is_first = _flag_duplicate_windows(
            strings, _corpus_offsets(passages), offsets, window
        )
        yield _slice_byte_ranges(
            passages,
            *_flags_to_byte_ranges(is_duplicate, offsets, window),
            with_data=False,
        )
        is_salted = passages["salted"].to_numpy(zero_copy_only=False)
        if is_salted.any():
            yield _slice_byte_ranges(
                passages,
                *_flags_to_byte_ranges(
                    is_first & np.repeat(is_salted, np.diff(offsets)), offsets, window
                ),
            )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``group`` into merge-sized batches without splitting any group."""
    buffer = []
    for batch in slice_batches(batches, "data", MERGE_BYTES):
        groups = batch["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if last_group_start or (buffer and buffer[-1]["group"][0].as_py() != groups[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _corpus_offsets(passages: pa.RecordBatch) -> np.ndarray:
    """Return a sort key for each passage's first byte. Adding a byte offset gives that byte's key in corpus order."""
    id_rank, hash_rank = (
        np.unique(passages[name].to_numpy(), return_inverse=True)[1]
        for name in DOCUMENT
    )
    doc_rank = np.unique(id_rank * len(passages) + hash_rank, return_inverse=True)[1]
    return doc_rank << 32 | passages["start"].to_numpy()


def _flag_duplicate_windows(
    strings: list[bytes], corpus_offsets: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the symbols of ``strings``: starts of duplicate windows and of first occurrences."""
    lengths = np.diff(offsets)
    sentinel = np.iinfo(np.int64).max
    local_offsets = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    is_full_window = local_offsets + window < np.repeat(lengths, lengths)
    positions = np.where(
        is_full_window, np.repeat(corpus_offsets, lengths) + local_offsets, sentinel
    )

    # Duplicates are adjacent. Round-robin sharding separates them, deferring the long comparisons to the merge.
    num_shards = min(len(strings), offsets[-1] // SHARD_BYTES + 2)
    transforms, suffix_starts = [], []
    for i in range(num_shards):
        shard = build_shard(strings[i::num_shards])
        shifts = np.repeat(
            offsets[:-1][i::num_shards]
            - lengths_to_offsets(lengths[i::num_shards])[:-1],
            lengths[i::num_shards],
        )
        transforms.append(shard.transform)
        suffix_starts.append(shard.starts + shifts.take(shard.starts))
    merged = merge_transforms(transforms, window)

    suffix_array = np.concatenate(suffix_starts).take(merged.rows)
    interval_starts = np.flatnonzero(merged.common < window)
    min_positions = np.minimum.reduceat(positions.take(suffix_array), interval_starts)
    earliest = np.empty_like(positions)
    earliest[suffix_array] = np.repeat(
        min_positions, np.diff(interval_starts, append=len(suffix_array))
    )
    return is_full_window & (positions > earliest), is_full_window & (
        positions == earliest
    )


def _flags_to_byte_ranges(
    flags: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index and the start and end byte offsets covered by each run of flagged window starts."""
    transitions = np.flatnonzero(np.diff(flags, prepend=False))
    string_idx = np.searchsorted(offsets, transitions[::2], "right") - 1
    return (
        string_idx,
        transitions[::2] - offsets[string_idx],
        transitions[1::2] - offsets[string_idx] + window - 1,
    )


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        removed_ranges = [
            _merge_ranges(ranges or ()) for ranges in batch["ranges"].to_pylist()
        ]
        remaining_bytes = [
            b"".join(
                data[end:start]
                for (_, end), (start, _) in pairwise([(0, 0), *ranges, (len(data), 0)])
            )
            for data, ranges in zip(batch["data"].to_pylist(), removed_ranges)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["data"]).cast(pa.int64()),
            "removed": pa.array(removed_ranges, batch["ranges"].type),
            "kept": pa.array(remaining_bytes, pa.binary()),
        }
        yield pa.record_batch(columns)


def _merge_ranges(ranges: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    merged = []
    for span in ranges:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged
