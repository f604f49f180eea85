"""Text helpers shared by the corpus operators: input column selection and word splitting in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate bytes of text a task processes at a time. Its arrays use about ten times as much memory.
SLICE_BYTES = 4 << 20


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices with about ``size`` bytes of ``column`` each."""
    for batch in batches:
        if len(batch):
            slice_ids = (
                np.cumsum(
                    pc.binary_length(batch[column]).fill_null(0).to_numpy(),
                    dtype=np.int64,
                )
                // size
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
            ):
                yield batch.slice(start, end - start)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split ``texts`` into words as defined by :data:`WORD_PATTERN`. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(word_lists.values, "")
    encoded = word_lists.values.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]).astype(np.int32),
        np.concatenate(arrays),
    )


def to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list in ``list_array``, which must not contain nulls."""
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
