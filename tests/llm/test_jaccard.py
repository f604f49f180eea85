"""Test the prefix-filtered Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    words_of,
)
from tripkit.llm import jaccard, queries, tables
from tripkit.llm.shingles import overlap_upper_bound, overlaps_enough


def make_shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text, lower=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    rows: list[tuple], width: int, percent: int
) -> tuple[dict, list[tuple]]:
    shingles = {
        doc_id: make_shingles(text, width)
        for doc_id, text in rows
        if doc_id is not None
    }
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    return shingles, [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]


def expected_groups(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingles, edges = brute_force_similar_pairs(rows, width, percent)
    group_ids = {doc_id: doc_id for doc_id in shingles}
    while any(group_ids[a] != group_ids[b] for a, b in edges):
        for a, b in edges:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    ]


def make_near_threshold_rows() -> list[tuple]:
    """Generate clusters of randomly edited documents so that many pairs fall near the similarity threshold."""
    rng, texts = random.Random(1), []
    for cluster_id in range(8):
        variants = [generate_text(cluster_id, rng.randint(40, 160)).split()]
        for _ in range(20):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["x", "y", "z"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    long_text = generate_text(99, 30_000)
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "One\ttwo ",
        "É",
        "é",
        long_text,
        long_text + " tail",
        "a " * 50,
    ]
    # Pairs exactly at the threshold: they share 9 of 10 three-word shingles and 4 of 5 five-word shingles.
    texts += [
        generate_text(7, 12),
        generate_text(7, 11),
        generate_text(8, 9),
        generate_text(8, 8),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    return [*rows, rows[0], rows[3], (None, texts[0])]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_match_brute_force(spark, width, percent):
    rows = make_near_threshold_rows()
    result_df = jaccard.similarity_groups(
        make_documents_df(spark, rows), width, percent
    )
    assert_same_rows(result_df, expected_groups(rows, width, percent))


def test_salting_and_blocking_preserve_all_similar_pairs(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    rows = make_near_threshold_rows()
    members_df, pairs_df = jaccard.similar_pairs(make_documents_df(spark, rows), 3, 85)
    class_ids = {doc_id: class_id for doc_id, _, class_id in to_tuples(members_df)}
    expected = {
        tuple(sorted((class_ids[a], class_ids[b])))
        for a, b in brute_force_similar_pairs(rows, 3, 85)[1]
    }
    assert_same_rows(pairs_df, [(a, b) for a, b in expected if a != b])


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original = jaccard._PrefixJoin.verified

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verified", count_and_verify)
    docs = make_documents_df(
        spark,
        [(i, f"{generate_text(0, 80)} copy{i}") for i in range(1000)] + [(1000, None)],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [0, 1000]
    assert candidate_counts == [999]


def test_duplicate_ids_resolve_to_max_text(spark):
    min_text = "a " + generate_text(1, 60)
    max_text = "b " + generate_text(2, 60)
    docs = make_documents_df(
        spark,
        [
            (1, min_text),
            (1, max_text),
            (1, None),
            (2, f"{max_text} more"),
            (3, min_text),
            (4, None),
        ],
    )
    assert_same_rows(
        jaccard.similarity_groups(docs),
        [(1, 57, 1)] * 3 + [(2, 58, 1), (3, 57, 3), (4, 0, 4)],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs).select("doc_id", "text")
    assert_same_rows(deduplicated_df, [(1, max_text), (3, min_text), (4, None)])


def test_empty_input_returns_no_groups(spark):
    assert jaccard.similarity_groups(make_documents_df(spark, [])).count() == 0


def test_jaccard_join_matches_reference_on_sample_data(spark, data_root):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(data_root)]
    assert_same_rows(
        queries.jaccard_join(spark, str(data_root / "sf0.001")),
        expected_groups(rows, 3, 90),
    )


@given(
    st.sets(st.integers(0, 40)),
    st.sets(st.integers(0, 40)),
    st.integers(0, 40),
    st.integers(0, 20),
)
def test_suffix_filter_has_no_false_negatives(x, y, prefix_end, min_overlap):
    a = np.array(sorted(x), int)
    b = np.array(sorted(y), int)
    assert len(x & y) <= overlap_upper_bound(a, b) <= min(len(x), len(y))
    assert overlaps_enough(a, b, prefix_end, min_overlap) == (len(x & y) >= min_overlap)


def test_overlap_upper_bound_is_low_for_disjoint_ranges():
    assert overlap_upper_bound(np.arange(100), np.arange(100, 200)) <= 25
