"""Burrows-Wheeler transforms (BWTs) of small string collections, merged by interleave refinement.

Based on Holt and McMillan, "Merging of multi-string BWTs with applications" (Bioinformatics 2014). Each shard's
suffixes are sorted once. The merge reads only the transforms and computes how their rows interleave: first by
the leading symbols, then in passes that split the blocks of tied rows. Here each pass doubles the number of
symbols compared instead of adding one, so a hundred symbols take only a few passes. The blocks from all passes
then give the longest common prefix (LCP) lengths of adjacent rows.

A symbol is a byte value plus one; zero is the terminator. The byte 0xFF, which UTF-8 never uses, must not occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tripkit.llm.texts import lengths_to_offsets

# Number of symbols that fit in one machine word.
PACKED_SYMBOLS = 8


class Shard(NamedTuple):
    """The BWT and suffix array of a string collection: each sorted suffix's preceding symbol and start offset."""

    transform: np.ndarray
    starts: np.ndarray


class Interleave(NamedTuple):
    """The global row indices of all shards in merged order, and each row's LCP length with the previous row."""

    rows: np.ndarray
    common: np.ndarray


def build_shard(strings: Sequence[bytes]) -> Shard:
    """Concatenate ``strings`` with terminators and build their suffix array and BWT by prefix doubling."""
    symbols = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    num_symbols = len(symbols)
    index_bits = (num_symbols + PACKED_SYMBOLS).bit_length()
    if 3 * index_bits > 63:
        raise ValueError(f"a shard of {num_symbols} symbols is too large")

    # Pack each suffix's start offset into the low bits of its key, so a plain sort reorders both.
    depth = (63 - index_bits) // 8
    padded = np.concatenate([symbols, np.zeros(PACKED_SYMBOLS, np.uint8)])
    keys = (
        np.ndarray(num_symbols, ">u8", padded, strides=1) >> np.uint64(64 - 8 * depth)
    ).astype(np.int64)
    suffix_array = np.arange(num_symbols)
    unresolved = np.arange(num_symbols)
    ranks = np.zeros(num_symbols + PACKED_SYMBOLS, np.int64)
    # Ranks decrease past the end, so a suffix sorts before any longer suffix that has it as a prefix.
    ranks[num_symbols:] = np.arange(PACKED_SYMBOLS)[::-1]
    while len(unresolved):
        packed = np.sort(keys << index_bits | suffix_array[unresolved])
        sorted_starts = packed & ((1 << index_bits) - 1)
        is_block_start = _differs_from_previous(packed >> index_bits)
        suffix_array[unresolved] = sorted_starts
        ranks[sorted_starts] = (
            np.maximum.accumulate(unresolved * is_block_start) + PACKED_SYMBOLS
        )
        is_tied = ~(is_block_start & np.append(is_block_start[1:], True))
        unresolved = unresolved[is_tied]
        sorted_starts = sorted_starts[is_tied]
        keys = ranks[sorted_starts] << index_bits | ranks.take(
            sorted_starts + depth, mode="clip"
        )
        depth *= 2
    return Shard(symbols[suffix_array - 1], suffix_array)


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave the rows of ``transforms`` by at least their first ``depth`` symbols.

    Tied rows stay in shard order. LCP lengths are capped at ``depth`` and computed as if each string were
    padded indefinitely with terminators.
    """
    offsets = lengths_to_offsets([len(transform) for transform in transforms])
    # Inverse LF mapping: the k-th row starting with a symbol maps to the k-th row preceded by that symbol.
    successors = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    labels = np.concatenate(transforms)[successors]
    terminator_rows = np.flatnonzero(labels == 0)
    successors[terminator_rows] = terminator_rows

    # Invariant: rows with equal labels share their first ``length`` symbols, and ``successors`` skips those symbols.
    length, passes = 1, []
    while length < PACKED_SYMBOLS:
        passes.append((length, labels, successors))
        widened = labels.astype(f"u{2 * length}")
        labels = widened << 8 * length | labels.take(successors)
        successors = successors.take(successors)
        length = 2 * length

    # Each shard is already sorted, so a stable sort only has to merge the runs.
    rows = np.argsort(labels, kind="stable")
    keys = labels.take(rows)
    lcp = np.full(len(rows), depth, np.int32)
    was_block_start = np.zeros(len(rows), bool)
    while True:
        is_block_start = _differs_from_previous(keys)
        new_splits = np.flatnonzero(is_block_start & ~was_block_start)
        lcp[new_splits] = np.minimum(
            _common_prefix_lengths(rows[new_splits - 1], rows[new_splits], passes),
            depth,
        )
        if length >= depth:
            lcp[0] = 0
            return Interleave(rows, lcp)

        was_block_start = is_block_start
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        labels = np.empty_like(block_ids)
        labels[rows] = block_ids
        passes.append((length, labels, successors))
        keys = block_ids.astype(np.int64) << 32 | labels.take(successors.take(rows))
        sort_order = np.argsort(keys, kind="stable")
        rows = rows.take(sort_order)
        keys = keys.take(sort_order)
        successors = successors.take(successors)
        length = 2 * length


def _common_prefix_lengths(
    a: np.ndarray, b: np.ndarray, passes: list[tuple[int, np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the LCP length of each pair of rows in ``a`` and ``b``, trying the longest strides first."""
    lcp = np.zeros(len(a), np.int32)
    for length, labels, successors in reversed(passes):
        matches = np.flatnonzero(labels.take(a) == labels.take(b))
        lcp[matches] += length
        a[matches], b[matches] = successors.take(a[matches]), successors.take(
            b[matches]
        )
    return lcp


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs
