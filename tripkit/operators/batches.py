"""Helpers for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

Batch = TypeVar("Batch", bound=Sized)


def group_batches(
    batches: Iterable[Batch], min_size: int, size_fn: Callable[[Batch], int] = len
) -> Iterator[list[Batch]]:
    """Group consecutive batches, yielding each group as soon as it reaches ``min_size``. The last may be smaller."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= min_size:
            yield buffer
            buffer, buffered_size = [], 0
    if buffered_size:
        yield buffer
