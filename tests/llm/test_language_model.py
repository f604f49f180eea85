"""Test the lattice against brute-force segmentation, and document scores against an in-memory reference model."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    words_of,
)
from tripkit.llm import language_model, queries, tables
from tripkit.llm.language_model import PRIOR_PIECES, score_documents
from tripkit.llm.lattice import Segmenter, Vocabulary, read_vocabulary
from tripkit.llm.tokenizing import resolve_tokenizer_path

TINY_VOCABULARY = Vocabulary(
    [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aab"],
    np.log([0.1, 0.2, 0.25, 0.15, 0.1, 0.15, 0.05]),
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary(resolve_tokenizer_path(queries.SUBWORD_VOCABULARY))


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(text[len(piece) :])
            )


def expected_scores(rows: list[tuple], vocabulary: Vocabulary) -> list[tuple]:
    """Compute reference scores in memory for ``(doc_id, text, held_out)`` rows."""
    tokenized_docs = [
        [word.encode() for word in words_of(text, lower=True)] for _, text, _ in rows
    ]
    word_counts = Counter(
        word
        for words, row in zip(tokenized_docs, rows)
        if not row[2]
        for word in [*words, None]
    )
    train_words = [word for word in word_counts if word]
    n_tokens = word_counts.total()
    continue_log_prob = math.log(
        1 - (word_counts[None] + 1) / (n_tokens + PRIOR_PIECES + 1)
    )
    initial_model = Segmenter(
        Vocabulary(vocabulary.pieces, vocabulary.log_probabilities + continue_log_prob)
    )
    piece_counts = initial_model.expected_counts(
        train_words, np.array([word_counts[word] for word in train_words])
    )
    piece_counts += PRIOR_PIECES * np.exp(vocabulary.log_probabilities)
    total = piece_counts.sum() + word_counts[None] + 1
    fitted_model = Segmenter(
        Vocabulary(vocabulary.pieces, np.log(piece_counts / total))
    )
    results = []
    for (doc_id, _, held_out), words in zip(rows, tokenized_docs):
        train_counts = [word_counts[word] for word in [*words, None]]
        word_log10_prob = sum(
            math.log10((count + 1) / (n_tokens + len(word_counts) + 1))
            for count in train_counts
        )
        piece_log_prob = (
            fitted_model.log_probabilities(words).sum() if words else 0
        ) + math.log((word_counts[None] + 1) / total)
        n_known = len(train_counts) - train_counts.count(0)
        results.append(
            (
                doc_id,
                held_out,
                len(train_counts),
                n_known,
                n_tokens,
                word_log10_prob,
                piece_log_prob / math.log(10),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_marginalizes_over_all_segmentations(words):
    marginals = []
    piece_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for frequency, word in enumerate(words, 1):
        paths = [
            (path, math.exp(TINY_VOCABULARY.log_probabilities[path].sum()))
            for path in enumerate_segmentations(b" " + word)
        ]
        marginals.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(piece_counts, path, frequency * prob / marginals[-1])
    assert Segmenter(TINY_VOCABULARY).log_probabilities(words) == pytest.approx(
        np.log(marginals)
    )
    assert Segmenter(TINY_VOCABULARY).expected_counts(
        words, np.arange(1, len(words) + 1)
    ) == pytest.approx(piece_counts)


@pytest.mark.parametrize("common_words", [0, 40])
def test_scores_are_independent_of_common_word_limit(
    spark, vocabulary, monkeypatch, common_words
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common_words)
    texts = [
        None,
        "",
        " \n",
        "The THE the É é",
        "x" * 5000,
        "😀\0▁ 漢字",
        generate_text(0, 3000),
    ]
    texts += [generate_text(i, 30) for i in range(20)]
    rows = [*enumerate(texts), (3, texts[3])]
    result_df = score_documents(
        make_documents_df(spark, [*rows, (None, "no id")]),
        vocabulary,
        F.col("doc_id") % 4 == 1,
    )
    assert_same_rows(
        result_df,
        expected_scores([(i, text, i % 4 == 1) for i, text in rows], vocabulary),
    )


def test_salting_preserves_counts_for_frequent_word_too_long_to_broadcast(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 5)
    rows = [(i, f"{'=' * 100} {generate_text(i, 5)} {'=' * 100}") for i in range(30)]
    result_df = score_documents(
        make_documents_df(spark, rows), vocabulary, F.lit(False)
    )
    assert_same_rows(
        result_df, expected_scores([(i, text, False) for i, text in rows], vocabulary)
    )


def test_fitting_improves_held_out_score_only_for_in_domain_text(spark, vocabulary):
    docs = make_documents_df(
        spark,
        [
            (0, "the quick brown fox jumps over it"),
            *((i, generate_text(i, 400)) for i in range(1, 40)),
        ],
    )
    before, after = (
        score_documents(docs, vocabulary, F.col("doc_id") < 2, n_iter)
        .orderBy("doc_id")
        .take(2)
        for n_iter in (0, 2)
    )
    assert after[0].score < before[0].score and after[1].score > before[1].score


def test_handles_empty_training_set_and_empty_input(spark, vocabulary):
    row = score_documents(
        make_documents_df(spark, [(1, "two words")]), vocabulary, F.lit(True)
    ).first()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -50 < row.score < 0
    assert (
        score_documents(make_documents_df(spark, []), vocabulary, F.lit(False)).count()
        == 0
    )


def test_lattice_scoring_matches_reference_on_sample_data(spark, data_root, vocabulary):
    rows = [
        (r["doc_id"], r["text"], zlib.crc32(b"%d" % r["doc_id"]) % 7 == 2)
        for r in read_sample_rows(data_root)
    ]
    assert_same_rows(
        queries.lattice_scoring(spark, str(data_root / "sf0.001")),
        expected_scores(rows, vocabulary),
    )
