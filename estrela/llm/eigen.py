"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections reduce the matrix to three diagonals.  There, the signs of a
short recurrence tell how many eigenvalues lie below any number, so bisection finds
the wanted ones alone.  Inverse iteration gives their vectors; those of close
eigenvalues are made orthogonal to each other at every step.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
#: Eigenvalues closer than this share of the largest have their vectors made orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of a similar matrix, and the reflections that lead to it."""
    a = np.array(matrix, dtype=np.float64)
    reflections = []
    for k in range(len(a) - 2):
        below = a[k + 1 :, k].copy()
        end = -np.copysign(np.linalg.norm(below), below[0])
        below[0] -= end
        size = np.linalg.norm(below)
        v = below / size if size else below
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = end
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each ``x``: the negative terms of a Sturm sequence."""
    tiny = np.finfo(np.float64).tiny / _EPS
    squares = np.concatenate(([0.0], off**2))
    q, count = np.ones(len(x)), np.zeros(len(x), dtype=np.int64)
    for value, square in zip(diagonal, squares):
        q = value - x - square / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, by bisection."""
    reach = np.concatenate(([0.0], np.abs(off))) + np.concatenate((np.abs(off), [0.0]))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    low, high = low - _EPS * np.abs(low) - _EPS, high + _EPS * np.abs(high) + _EPS
    below = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= _EPS * np.abs(middle))).all():
            return middle
        under = count_below(diagonal, off, middle) <= below
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, and unit eigenvectors as rows in the same order.

    Of the two signs of a vector, its largest entry is positive.
    """
    size = np.abs(matrix).max() or 1.0
    diagonal, off, reflections = tridiagonal(matrix / size)
    values = leading_values(diagonal, off, min(k, len(diagonal)))
    banded = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(banded).sum(axis=1).max() or 1.0
    random = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    first = 0  # of the cluster of close eigenvalues
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * scale:
            first = i
        # Just beside the eigenvalue the system can be solved and still points at the vector.
        shifted = banded - (value - (1 + i - first) * 4 * _EPS * scale) * np.eye(len(banded))
        vector = random.standard_normal(len(banded))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for other in vectors[first:i] * 2:
                vector -= (other @ vector) * other
        vectors.append(vector / np.linalg.norm(vector))
    out = np.array(vectors).reshape(len(values), len(banded))
    for k, v in reversed(list(enumerate(reflections))):
        out[:, k + 1 :] -= 2 * np.outer(out[:, k + 1 :] @ v, v)
    largest = np.abs(out).argmax(axis=1)
    return size * values, out * np.sign(out[np.arange(len(out)), largest])[:, None]
