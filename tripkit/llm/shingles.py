"""Word shingle sets and overlap bounds for similarity joins.

Each shingle is represented by a 64-bit hash.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripkit.llm.texts import split_words

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum recursion depth of the suffix filter before falling back to exact verification.
SUFFIX_FILTER_DEPTH = 2


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as sorted signed hashes, after ASCII lowercasing.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    return [
        _build_shingle_set(hashes[start:end], shingle_size)
        for start, end in pairwise(words.bounds.tolist())
    ]


def _build_shingle_set(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    width = min(shingle_size, max(len(hashes), 1))
    shingles = hashes[: len(hashes) - width + 1].copy()
    for offset in range(1, width):
        shingles ^= shingles >> np.uint64(29)
        shingles *= HASH_MULTIPLIER
        shingles += hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles.view(np.int64))
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first]


def overlap_upper_bound(
    x: np.ndarray, y: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return an upper bound on the overlap of two sorted sets using a few binary searches (the suffix filter)."""
    if not (depth and len(x) and len(y)):
        return min(len(x), len(y))
    middle = len(y) // 2
    split = int(np.searchsorted(x, y[middle]))
    pivot_found = int(split < len(x) and x[split] == y[middle])
    left_bound = overlap_upper_bound(x[:split], y[:middle], depth - 1)
    return (
        left_bound
        + pivot_found
        + overlap_upper_bound(x[split + pivot_found :], y[middle + 1 :], depth - 1)
    )


def overlaps_enough(x: np.ndarray, y: np.ndarray, prefix_end: int, needed: int) -> bool:
    """Check whether two sorted sets share at least ``needed`` values. Values above ``prefix_end`` form the suffixes."""
    i = np.searchsorted(x, prefix_end, "right")
    j = np.searchsorted(y, prefix_end, "right")
    remaining = needed - _intersection_size(x[:i], y[:j])
    return (
        overlap_upper_bound(x[i:], y[j:]) >= remaining
        and _intersection_size(x[i:], y[j:]) >= remaining
    )


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))
