"""Largest eigenvalues of a symmetric matrix by FEAST contour integration, in numpy.

Integrating (zI - V)^-1 around an interval of the real axis projects onto the eigenvectors
of that interval. A quadrature with few complex solves does this well enough for a
Rayleigh-Ritz step to extract them, and repeating both sharpens them to full precision.
How many there must be follows from the inertia of shifted matrices, so none goes missing.
"""

from __future__ import annotations

import numpy as np

NODES = 8
STEPS = 12
SPREAD = 4  # an interval's upper end over its lower end, at most


def eigenvalues_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: by Sylvester's law, the positive pivots of v - shift.

    A pivot is the largest diagonal entry or, where that is small, the 2 x 2 block around the
    largest entry, which has one eigenvalue of either sign.
    """
    a, above = v - shift * np.eye(len(v)), 0
    while len(a):
        size = np.abs(a)
        i, (p, q) = int(size.diagonal().argmax()), np.unravel_index(size.argmax(), a.shape)
        if size[p, q] == 0:
            break
        single = size[i, i] >= 0.64 * size[p, q]
        pivot = [i] if single else [int(p), int(q)]
        above += int(a[i, i] > 0) if single else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return above


def _between(v: np.ndarray, low: float, high: float, count: int) -> tuple[float, float]:
    """Bounds around the ``count``-th largest eigenvalue, so close that at most ties lie between."""
    for _ in range(60):
        middle = (low + high) / 2
        above = eigenvalues_above(v, middle)
        low, high = (middle, high) if above >= count else (low, middle)
        if above == count or high - low < 1e-13:
            break
    return low, high


def _project(v: np.ndarray, low: float, high: float, start: np.ndarray) -> np.ndarray:
    """Quadrature of the contour integral over the circle through ``low`` and ``high``, times ``start``."""
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    out = np.zeros_like(start)
    for angle, weight in zip((nodes + 1) * np.pi / 2, weights, strict=True):
        step = (high - low) / 2 * np.exp(1j * angle)
        # the lower half of the circle gives the conjugate
        out += weight / 2 * (step * np.linalg.solve(((low + high) / 2 + step) * np.eye(len(v)) - v, start)).real
    return out


def _interval_eigenpairs(v: np.ndarray, low: float, high: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between ``low`` and ``high``, falling, with their vectors."""
    above = eigenvalues_above(v, high)
    inside = eigenvalues_above(v, low) - above
    size = min(len(v), 2 * inside + 8)
    while inside:
        found = np.random.default_rng(seed).normal(size=(len(v), size))
        for _ in range(STEPS if size < len(v) else 1):
            basis, _ = np.linalg.qr(_project(v, low, high, found) if size < len(v) else found)
            values, inner = np.linalg.eigh(basis.T @ v @ basis)
            found = basis @ inner
            wanted = (low < values) & (values <= high)
            error = np.abs(v @ found[:, wanted] - found[:, wanted] * values[wanted]).max(initial=0)
            if wanted.sum() == inside and error < 3e-16 * high * max(8, len(v) ** 0.5):
                return values[wanted][::-1], found[:, wanted][:, ::-1]
        if size == len(v):  # a full basis holds every eigenvector
            return values[::-1][above:above + inside], found[:, ::-1][:, above:above + inside]
        size = min(len(v), 2 * size)
    return np.zeros(0), np.zeros((len(v), 0))


def largest_eigenpairs(v: np.ndarray, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that are zero up to rounding are left out, so a matrix of low rank gives fewer.
    """
    total = float(np.trace(v))
    if not total > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    v = v / total  # now all eigenvalues lie between 0 and 1
    none = len(v) * 1e-14
    count = min(count, eigenvalues_above(v, none))
    lowest, _ = _between(v, none, 1.0, count)
    _, high = _between(v, lowest, 1.0 + 1e-9, 1)
    found = []
    while high > lowest:
        # a circle parts eigenvalues well that are about as large as its radius
        low = max(lowest, high / SPREAD)
        found.append(_interval_eigenpairs(v, low, high, seed))
        high = low
    values, vectors = (np.concatenate(part, -1) for part in zip(*found, strict=True))
    return values[:count] * total, vectors[:, :count]
