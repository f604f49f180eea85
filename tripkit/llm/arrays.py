"""Column expressions for processing a long string or array within a single row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so prefix scans are computed in blocks of this size.
BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used repeatedly or in nested loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into non-empty tokens. A single-character split avoids a regex search."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of the non-empty integer array ``values`` using ``combine``.

    ``combine`` must be associative and have zero as its identity, like addition.
    """

    def append_combined(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan_from_zero(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), append_combined)

    def merge_blocks(blocks: Column) -> Column:
        def apply_offsets(offsets: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.transform(
                    F.slice(block, 2, BLOCK_SIZE), lambda x: combine(offsets[i], x)
                ),
            )

        return F.flatten(
            let(
                scan_from_zero(
                    F.transform(blocks, lambda block: F.element_at(block, -1))
                ),
                apply_offsets,
            )
        )

    def scan_in_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK_SIZE))
        return let(
            F.transform(
                starts,
                lambda start: scan_from_zero(F.slice(numbers, start, BLOCK_SIZE)),
            ),
            merge_blocks,
        )

    return let(values, scan_in_blocks)
