"""Minimizers: short substrings selected from each sliding window by content alone, so identical windows share one.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripkit.llm.texts import lengths_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same minimizer.

    ``first`` (inclusive) and ``end`` (exclusive) are window start offsets within the string at index ``string``.
    ``places`` is the number of distinct positions at which the run's windows selected that minimizer.
    """

    string: np.ndarray
    first: np.ndarray
    end: np.ndarray
    minimizer: np.ndarray
    places: np.ndarray


def find_minimizer_runs(strings: list[bytes], window: int, width: int) -> MinimizerRuns:
    """Find runs of ``window``-byte windows with the same minimum hash over their ``width``-byte substrings.

    Every string must be at least ``window`` bytes long.
    """
    offsets = lengths_to_offsets([len(string) for string in strings])
    hashes = _rolling_hashes(b"".join(strings), width)

    # Pack the position into the low bits, so the minimum also gives the argmin and ties resolve to the leftmost.
    position_mask = np.uint64((1 << 24) - 1)
    minima = _sliding_minimum(
        hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
        window - width + 1,
    )
    is_new_minimum = np.ones(len(minima), bool)
    np.not_equal(minima[1:], minima[:-1], out=is_new_minimum[1:])
    is_new_minimum[offsets[:-1]] = True
    starts = np.flatnonzero(is_new_minimum)
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[string_ids + 1]
    starts = starts[in_bounds]
    string_ids = string_ids[in_bounds]
    minimizers = hashes[minima[starts] & position_mask].view(np.int64)

    run_indices = np.flatnonzero(
        np.append(
            True,
            (minimizers[1:] != minimizers[:-1]) | (string_ids[1:] != string_ids[:-1]),
        )
    )
    position_counts = np.diff(run_indices, append=len(starts))
    starts = starts[run_indices]
    string_ids = string_ids[run_indices]
    ends = np.minimum(
        np.append(starts[1:], offsets[-1]), offsets[string_ids + 1] - window + 1
    )
    return MinimizerRuns(
        string_ids,
        starts - offsets[string_ids],
        ends - offsets[string_ids],
        minimizers[run_indices],
        position_counts,
    )


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at every position by combining the hashes of shorter substrings."""
    span = min(width, 8)
    words = np.ndarray(len(data) - span + 1, "<u8", data + bytes(8), strides=1)
    hashes = (words << np.uint64(64 - 8 * span)) * HASH_MULTIPLIER
    while span < width:
        step = min(span, width - span)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
