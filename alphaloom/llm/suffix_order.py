"""Suffix arrays by doubling: suffixes in the order of 8, 16, 32, ... of their first bytes.

A suffix's place among all for the first ``n`` bytes, and that of the suffix ``n``
bytes further on, together order it by its first ``2 * n`` bytes.  So every step is one
sort of numbers, whatever the text repeats.
"""

from __future__ import annotations

import numpy as np


def prefix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The rank of every suffix of ``text`` (bytes) by its first ``depth`` bytes, at least 8; equal ones share a rank.

    A suffix that ends before goes on with zeros.
    """
    keys, width = text.astype(np.uint64), 1
    while width < 8:
        keys, width = (keys << np.uint64(8 * width)) | _shifted(keys, width), 2 * width
    ranks, most = _ranked(keys)
    while width < depth and most < len(text):
        step = min(width, depth - width)
        ranks, most = _ranked(ranks * np.uint64(most + 1) + _shifted(ranks, step))
        width += step
    return ranks.astype(np.int64)


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of each key among the different ones, from 1, and how many those are."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), np.uint64)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(new, dtype=np.uint64)
    return ranks, int(ranks[order[-1]]) if len(keys) else 0


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in order.  The last byte must be lower than all others."""
    return np.argsort(prefix_ranks(np.frombuffer(text, np.uint8), len(text))).tolist()
