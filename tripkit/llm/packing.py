"""Pack documents into training sequences so that similar documents are adjacent.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions. A Hilbert curve over that
space gives a locality-preserving sort key. Documents are range-sorted by this key, concatenated and split at every
multiple of the sequence length, so only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.hilbert import hilbert_keys
from tripkit.llm.tables import (
    disable_broadcast,
    scratch_tables,
    stored,
    with_prefix_sum,
)
from tripkit.llm.texts import lengths_to_offsets, select_doc_texts, slice_batches
from tripkit.llm.tokenizing import Encoder

HASHED_FEATURES = 512
DIMENSIONS, BITS_PER_DIMENSION = 4, 15

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, seed: int = 0
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, append ``end_id`` to each, and split them into pieces at sequence boundaries.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``curve_key``. Every
    token is in exactly one piece, and every sequence but the last has exactly ``length`` tokens.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed. Ties on
    the curve key are broken by the smaller id. Duplicate rows are packed separately, and rows with a null id are
    dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if length < 1 or end_id < 0:
        raise ValueError(
            "a sequence must hold at least one token, and token ids are not negative"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    token_dtype = np.dtype(
        "<u2"
        if max(Encoder(definition).vocabulary_size, end_id + 1) <= 1 << 16
        else "<u4"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer_broadcast.value["encoder"].encode(batch["text"])
            terminated_ids, sizes = (
                np.insert(ids, offsets[1:], end_id).astype(token_dtype),
                np.diff(offsets) + 1,
            )
            tokens = pa.array(
                [
                    terminated_ids[a:b].tobytes()
                    for a, b in pairwise(lengths_to_offsets(sizes).tolist())
                ],
                pa.binary(),
            )
            columns = [
                batch["doc_id"],
                compute_curve_keys(ids, offsets, seed),
                sizes,
                tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "curve_key", "doc_tokens", "ids"])

    tokenized = select_doc_texts(docs).mapInArrow(
        tokenize, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )
    tokenized = stored(
        tokenized.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    tokenizer_broadcast.unpersist()

    # Sort only the keys and lengths; the token ids are joined back afterwards.
    with scratch_tables(docs.sparkSession, "packing") as materialize:
        cumulative = with_prefix_sum(
            tokenized.drop("ids"),
            F.col("doc_tokens"),
            ["curve_key", "doc_id", "row"],
            materialize,
        )
        doc_offsets = stored(cumulative.select("row", "total_before"), "token-places")
    joined = tokenized.join(disable_broadcast(doc_offsets), "row")
    return joined.mapInArrow(
        partial(_cut, length=length, stored_as=token_dtype), PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``length``, plus its ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    padding = F.repeat(
        F.lit(pad_id.to_bytes(4, "little").hex()),
        (length - F.col("n_tokens")).cast("int"),
    )
    ids = F.unhex(
        F.concat_ws("", F.transform("parts.ids", lambda part: F.hex(part)), padding)
    ).alias("ids")
    metadata_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", ids, "n_tokens", *metadata_cols)


def compute_curve_keys(ids: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Compute each document's Hilbert curve key. ``offsets`` marks the document boundaries in ``ids``."""
    num_docs = len(offsets) - 1
    features = (
        ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16)
    ) % np.uint32(HASHED_FEATURES)
    flat_indices = (
        np.repeat(np.arange(num_docs) * HASHED_FEATURES, np.diff(offsets)) + features
    )
    vectors = np.bincount(flat_indices, minlength=num_docs * HASHED_FEATURES).reshape(
        num_docs, HASHED_FEATURES
    )

    # Integer sums are exact, so keys are deterministic across batches and machines.
    signs = np.random.default_rng(seed).choice([-1, 1], (HASHED_FEATURES, DIMENSIONS))
    norms = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))
    projected = vectors @ signs / norms[:, None]
    # Projections are approximately standard normal. Map them to a near-uniform distribution on (0, 1).
    uniform = (1 + projected / np.sqrt(1 + projected * projected)) / 2
    return hilbert_keys(
        (uniform * (1 << BITS_PER_DIMENSION)).astype(np.int64), BITS_PER_DIMENSION
    )


def _cut(
    batches: Iterator[pa.RecordBatch], length: int, stored_as: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        doc_starts = batch["total_before"].to_numpy()
        sizes = batch["doc_tokens"].to_numpy()
        piece_counts = (doc_starts + sizes - 1) // length - doc_starts // length + 1
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = (
            doc_starts[row_idx] // length
            + np.arange(len(row_idx))
            - lengths_to_offsets(piece_counts)[row_idx]
        )
        piece_starts = np.maximum(sequence_ids * length, doc_starts[row_idx])
        lengths = (
            np.minimum((sequence_ids + 1) * length, (doc_starts + sizes)[row_idx])
            - piece_starts
        )

        tokens = np.frombuffer(b"".join(batch["ids"].to_pylist()), stored_as).astype(
            "<u4"
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": piece_starts - doc_starts[row_idx],
            "length": lengths,
            "ids": pa.array(
                [
                    tokens[a:b].tobytes()
                    for a, b in pairwise(lengths_to_offsets(lengths).tolist())
                ],
                pa.binary(),
            ),
            "doc_tokens": sizes[row_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * length,
            "curve_key": batch["curve_key"].take(row_idx),
        }
        yield pa.record_batch(columns)
