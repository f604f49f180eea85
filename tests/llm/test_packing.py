"""Test that sequence packing preserves every document's tokens and groups similar documents together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, generate_text, records, read_sample_rows
from tripkit.llm import queries, tokenizing
from tripkit.llm.hilbert import hilbert_keys
from tripkit.llm.packing import assemble_sequences, compute_curve_keys, pack_documents
from tripkit.llm.tokenizing import Encoder, resolve_tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sequences_have_fixed_length_and_contain_each_token_once(spark, path):
    rows = [(i, generate_text(i, 5 * i)) for i in range(1, 30)]
    rows += [
        (30, None),
        (31, ""),
        (32, generate_text(0, 20_000)),
        (33, rows[0][1]),
        rows[4],
        (None, "no id"),
    ]
    chunks_df = pack_documents(
        make_documents_df(spark, rows), path, end_id=1, length=64
    )
    tokenizer = Tokenizer.from_file(path)
    expected = {doc_id: [*encode_text(tokenizer, text), 1] for doc_id, text in rows}

    sorted_chunks = sorted(
        records(chunks_df), key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    doc_keys = [
        (chunk["curve_key"], chunk["doc_id"])
        for chunk in sorted_chunks
        if chunk["start"] == 0
    ]
    assert doc_keys == sorted(doc_keys) and Counter(
        doc_id for _, doc_id in doc_keys
    ) == Counter(row[0] for row in rows[:-1])
    token_stream = [token for _, doc_id in doc_keys for token in expected[doc_id]]
    sequences = records(
        assemble_sequences(chunks_df, pad_id=7, length=64).orderBy("sequence_id")
    )
    packed_ids = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4")
    assert packed_ids.tolist() == token_stream + [7] * (-len(token_stream) % 64)
    assert all(len(row["ids"]) == 4 * 64 for row in sequences)


def test_empty_input_returns_no_chunks(spark, path):
    assert pack_documents(make_documents_df(spark, []), path, end_id=1).count() == 0


def test_curve_packing_query_on_sample_documents(spark, data_root, path):
    tokenizer = Tokenizer.from_file(path)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in records(
        queries.curve_packing(spark, str(data_root / "sf0.001")).orderBy(
            "sequence_id", "offset"
        )
    ):
        by_document[chunk["doc_id"]].append(chunk)
        by_sequence[chunk["sequence_id"]].append(chunk)
    for row in read_sample_rows(data_root):
        ids, chunks = (
            np.array([*encode_text(tokenizer, row["text"]), 1], "<u4"),
            by_document[row["doc_id"]],
        )
        boundaries = [0, *accumulate(chunk["length"] for chunk in chunks)]
        assert boundaries[-1] == len(ids)
        for chunk, (start, end) in zip(chunks, pairwise(boundaries)):
            assert (chunk["start"], chunk["doc_tokens"]) == (start, len(ids))
            assert chunk["ids_crc32"] == zlib.crc32(ids[start:end])
    for sequence_id, chunks in by_sequence.items():
        *offsets, total = [0, *accumulate(chunk["length"] for chunk in chunks)]
        assert [chunk["offset"] for chunk in chunks] == offsets and (
            total == 2048 or sequence_id == len(by_sequence) - 1
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 150)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    parts = [
        *"aAΣς'sİ7. \t\n\x0b\x1c\x85\xa0\u0301\u2003😀\0",
        "<|endoftext|>",
        " the ",
        "'LL",
    ]
    rng = random.Random(0)
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(20)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            encode_text(tokenizer, text) for text in texts
        ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    rng = np.random.default_rng(0)
    vocabularies = rng.integers(0, 40_000, (8, 300))
    topics = rng.integers(0, 8, 800)
    ids = np.concatenate(
        [vocabularies[topic][rng.zipf(1.3, 400) % 300] for topic in topics]
    )
    ordered_topics = topics[
        np.argsort(compute_curve_keys(ids, np.arange(801) * 400, seed=0))
    ]
    assert (ordered_topics[1:] == ordered_topics[:-1]).mean() > 0.9
