"""Pivot permutation encoding for vectors, and inverted file search within a single shard.

Based on Chávez, Figueroa and Navarro, "Effective proximity retrieval by ordering permutations" (TPAMI 2008), and
Amato and Savino, "Approximate similarity search in metric spaces using inverted files" (2008).
"""

from __future__ import annotations

import numpy as np

from tripkit.llm.texts import lengths_to_offsets


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` unit-length pivots by farthest-first traversal, using at most half of ``sample``.

    A cluster of near-duplicates therefore yields a single pivot instead of dominating every permutation.
    """
    unit_vectors = normalize_vectors(sample)
    max_similarity = np.full(len(unit_vectors), -np.inf, np.float32)
    selected = []
    for _ in range(min(count, (len(unit_vectors) + 1) // 2)):
        selected.append(max_similarity.argmin())
        np.maximum(
            max_similarity,
            unit_vectors @ unit_vectors[selected[-1]],
            out=max_similarity,
        )
    return unit_vectors[selected]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero ``vectors`` and return them as float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    distances = -(normalize_vectors(vectors) @ pivots.T)
    nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


class InvertedFile:
    """Per-shard inverted index from each pivot to the vectors whose permutation contains it, and its rank there."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        num_pivots: int,
    ):
        """Build the posting lists. ``ids`` must be sorted ascending so that ties are broken by the smaller id."""
        self._ids, self._vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        self._norms = np.linalg.norm(scaled, axis=1)
        postings = np.argsort(permutations, axis=None, kind="stable")
        self._rows, self._positions = (
            indices.astype(np.int32)
            for indices in np.divmod(postings, permutations.shape[1])
        )
        self._bounds = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=num_pivots)
        )

    def closeness(self, permutation: np.ndarray) -> np.ndarray:
        """Score each vector's similarity to ``permutation`` using Spearman's footrule.

        The score is the reduction in distance relative to a vector that shares no pivot with ``permutation``.
        A pivot missing from a list is assigned rank ``len(permutation)``.
        """
        starts = self._bounds[permutation]
        lengths = self._bounds[permutation + 1] - starts
        postings = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
        postings += np.arange(len(postings))
        query_positions = np.repeat(
            np.arange(len(permutation), dtype=np.int32), lengths
        )
        contributions = len(permutation) - np.maximum(
            query_positions, self._positions.take(postings)
        )
        return 2 * np.bincount(self._rows.take(postings), contributions, len(self._ids))

    def search(
        self,
        query: np.ndarray,
        permutation: np.ndarray,
        count: int,
        rerank_batch_size: int,
        exclude_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``count`` vectors found, excluding ``exclude_id``.

        Candidates are scored exactly in footrule order, batch by batch, until a batch leaves the top results
        unchanged. To account for differing magnitudes, each vector's mean-centred closeness is scaled by its norm.
        """
        closeness = self.closeness(permutation)
        candidates = np.argsort(
            (closeness.mean() - closeness) * self._norms, kind="stable"
        )
        candidates = candidates[self._ids[candidates] != exclude_id]

        best_rows, scores = candidates[:0], np.zeros(0)
        for start in range(0, len(candidates), rerank_batch_size):
            batch = candidates[start : start + rerank_batch_size]
            prev_count = len(best_rows)
            best_rows = np.append(best_rows, batch)
            scores = np.append(scores, (self._vectors[batch] * query).sum(axis=1))
            top_indices = np.lexsort((best_rows, -scores))[:count]
            best_rows = best_rows[top_indices]
            scores = scores[top_indices]
            if top_indices.max() < prev_count:
                break
        return self._ids[best_rows], scores
