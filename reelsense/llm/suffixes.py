"""Suffix arrays by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np


def _joined(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """One number per pair, in the order of the pairs; ``second`` is below ``width``."""
    if int(first.max(initial=0)) + 1 > (1 << 62) // width:
        first = np.unique(first, return_inverse=True)[1]
    return first * width + second


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (int64, values above 0) in sorted order.

    Suffixes that start at positions 1 or 2 modulo 3 are the sample: their triples are
    sorted and named, and where names repeat, the string of names is sorted by the same
    method. The other suffixes follow from the sample's ranks and are merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t, width = np.concatenate((text, [0, 0, 0, 0])), int(text.max()) + 1
    sample = np.concatenate((np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)))
    triples = _joined(_joined(t[sample], t[sample + 1], width), t[sample + 2], width)
    order = np.argsort(triples)
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate(([1], np.diff(triples[order]) != 0)))
    if names[order[-1]] < len(sample):
        order = suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    ordered = sample[order]

    ranks = len(sample) + 1
    rest = np.arange(0, n, 3)
    short = _joined(t[:n + 1], rank[1:n + 2], ranks)  # orders 0 against 1 modulo 3
    rest = rest[np.argsort(short[rest])]
    long = _joined(_joined(t[:n + 1], t[1:n + 2], width), rank[2:n + 3], ranks)  # and 0 against 2
    ones, twos = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    at = np.arange(len(rest)) + np.searchsorted(short[ones], short[rest]) + np.searchsorted(long[twos], long[rest])
    out = np.empty(len(rest) + len(ordered), np.int64)
    free = np.ones(len(out), bool)
    free[at] = False
    out[at], out[free] = rest, ordered
    return out[out < n]
