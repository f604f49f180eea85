"""Test the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tripkit.llm import neighbours, queries
from tripkit.llm.neighbours import PermutationIndex
from tripkit.llm.permutations import InvertedFile

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and scores, then return recall@20 against the exact nearest neighbours."""
    rows_by_query = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores[[row.vec_id for row in rows]])[::-1], 1e-12
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:20]))
    return hits / (20 * len(rows_by_query))


@pytest.mark.parametrize("shape", ["even", "clumped", "uneven lengths"])
def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(16_000, 64))
    if shape == "clumped":
        vectors[::3] = vectors[0] + vectors[::3] / 1000
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
        vectors[1:9] *= 1e9
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    result_df = PermutationIndex(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), 20
    )
    assert compute_recall(result_df, vectors, range(0, len(vectors), 100)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (4, [2.0, -1.0]),
        (4, [2.0, -1.0]),
        (1, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors, 6), (None, [1.0, 1.0])], SCHEMA
        )
    )
    result_df = PermutationIndex(vectors_df).search(
        vectors_df.filter("vec_id >= 5"), 20
    )
    assert_same_rows(result_df, [(5, 1, 3, 2.0), (5, 2, 4, 2.0), (5, 3, 1, -1.0)])


def test_empty_index_returns_no_results(spark):
    vectors_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert PermutationIndex(vectors_df.limit(0)).search(vectors_df, 20).count() == 0


def test_closeness_is_complement_of_footrule_distance():
    rng = np.random.default_rng(1)
    permutations = np.array([rng.permutation(12)[:4] for _ in range(30)])
    query = rng.permutation(12)[:6]

    def get_pivot_ranks(prefix):
        return np.array(
            [list(prefix).index(pivot) if pivot in prefix else 6 for pivot in range(12)]
        )

    footrule_distances = [
        np.abs(get_pivot_ranks(prefix) - get_pivot_ranks(query)).sum()
        for prefix in permutations
    ]
    shard = InvertedFile(np.arange(30), np.ones((30, 2)), permutations, 12)
    assert set(shard.closeness(query) + footrule_distances) == {
        (6 + 5 + 4 + 3) + (6 + 5 + 4 + 3 + 2 + 1)
    }


def test_permutation_search_recall_on_sample_data(spark, data_root):
    rows = sorted(
        read_sample_rows(data_root, "embeddings", "sf0.1"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            queries.permutation_search(spark, str(data_root / "sf0.1")),
            vectors,
            range(0, len(rows), 20),
        )
        >= 0.9
    )
