"""Lattice of all segmentations of words into the pieces of a subword vocabulary.

Based on Kudo, "Subword regularization" (ACL 2018). Under a unigram model, a segmentation's probability is the product
of its piece probabilities, and a word's probability is the sum over its segmentations. The forward algorithm computes
that sum in log space. This implementation is vectorised over all words in a batch and advances one byte at a time.
"""

from __future__ import annotations

from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import sentencepiece

from tripkit.llm.texts import lengths_to_offsets


class Vocabulary(NamedTuple):
    """UTF-8 encoded pieces and their natural log probabilities. A leading space marks the start of a word."""

    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Load the pieces of a SentencePiece model that can occur within one word, and add single-byte fallbacks.

    A unigram model's scores are log probabilities. A BPE model stores ranks instead, which are converted to
    probabilities using Zipf's law. Fallback bytes get the minimum score.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_scores = {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        if not any(check(piece_id) for check in special_checks) and (
            piece == b" " or piece.split() == [piece.removeprefix(b" ")]
        ):
            piece_scores[piece] = model.get_score(piece_id)
    min_score = min(piece_scores.values())
    for byte in set(range(256)) - set(b"\t\n\v\f\r"):
        piece_scores.setdefault(bytes([byte]), min_score)

    scores = np.array(list(piece_scores.values()))
    if (scores == scores.round()).all():
        scores = -np.log(1 + np.searchsorted(np.sort(-scores), -scores))
    return Vocabulary(list(piece_scores), scores - np.logaddexp.reduce(scores))


class Segmenter:
    """Marginalises over the segmentations of words. Each word is prefixed with a space."""

    def __init__(self, vocabulary: Vocabulary):
        self._weights = vocabulary.log_probabilities
        self._lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(vocabulary.pieces):
            self._automaton.add_word(piece.decode("latin-1"), piece_id)
        self._automaton.make_automaton()

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        lattice = self._lattice(words)
        return np.bincount(
            lattice.word, self._forward(lattice)[lattice.last_nodes], len(words)
        )

    def expected_counts(
        self, words: list[bytes], occurrences: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by ``occurrences``."""
        lattice = self._lattice(words)
        log_alpha = self._forward(lattice)
        edge_counts = np.exp(
            log_alpha[lattice.source]
            + self._weights[lattice.piece]
            - log_alpha[lattice.target]
        )
        node_counts = np.zeros(len(log_alpha))
        node_counts[lattice.last_nodes] = occurrences[lattice.word]
        for step in reversed(lattice.steps):
            edge_counts[step] *= node_counts[lattice.target[step]]
            node_counts[lattice.source[step]] += edge_counts[step]
        return np.bincount(lattice.piece, edge_counts, len(self._weights))

    def _lattice(self, words: list[bytes]) -> _Lattice:
        text = (b" " + b" ".join(words)).decode("latin-1")
        last_byte, piece = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
            .reshape(-1, 2)
            .T
        )
        source = last_byte + 1 - self._lengths[piece]
        target = last_byte + 1

        # Every path visits the positions that no piece spans, so these cut points delimit independent sublattices.
        spanning_counts = np.cumsum(
            np.bincount(source + 1, minlength=len(text) + 1) - np.bincount(target)
        )
        cut_points = np.flatnonzero(spanning_counts == 0)
        source[spanning_counts[source] == 0] = 0
        word_indices = (
            np.searchsorted(
                lengths_to_offsets([len(word) + 1 for word in words]), cut_points[1:]
            )
            - 1
        )

        depth = last_byte - np.repeat(cut_points[:-1], np.diff(cut_points))[last_byte]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(depth)).tolist())
        ]
        return _Lattice(
            source[order],
            target[order],
            piece[order],
            steps,
            cut_points[1:],
            word_indices,
        )

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        """Return each node's forward log probability, marginalised over all paths from the start of its sublattice."""
        log_alpha = np.zeros(lattice.last_nodes[-1] + 1)
        weights = self._weights[lattice.piece]
        is_new_target = np.diff(lattice.target, prepend=-1) != 0
        for step in lattice.steps:
            group_starts = is_new_target[step].nonzero()[0]
            incoming_scores = log_alpha[lattice.source[step]] + weights[step]
            log_alpha[lattice.target[step][group_starts]] = np.logaddexp.reduceat(
                incoming_scores, group_starts
            )
        return log_alpha


class _Lattice(NamedTuple):
    """Edges between byte positions. Each sublattice starts at node 0 and has a last node and a ``word`` index.

    Each slice in ``steps`` selects the edges that end at the same depth within their sublattice.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    steps: list[slice]
    last_nodes: np.ndarray
    word: np.ndarray
