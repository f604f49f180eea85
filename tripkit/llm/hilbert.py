"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given as integer coordinates below ``2 ** bits``.

    Cells with consecutive keys are adjacent. A cell's coordinates must fit in 63 bits in total.
    """
    axes = cells.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & bit_mask != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(is_bit_set, bit_mask - 1, swap_mask)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for bit_mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit_mask, bit_mask - 1, 0)
    axes ^= flip_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
