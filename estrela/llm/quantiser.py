"""Product quantisation of unit vectors: coarse cells and short codes for what remains.

A vector belongs to the nearest of some cell centres.  Its difference from that centre is
cut into subspaces, and each part is coded by the nearest of up to 256 code words.  Squared
distances from an uncoded vector to all codes of a cell are then sums of table entries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACES, CODE_WORDS = 8, 256
ROUNDS = 12
#: Rows whose distances to all centres are held at once.
ROWS_AT_ONCE = 2_048


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T), 0)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of every point, the first of equally near ones."""
    slices = range(0, len(points), ROWS_AT_ONCE)
    found = [squared_distances(points[i : i + ROWS_AT_ONCE], centres).argmin(axis=1) for i in slices]
    return np.concatenate([np.zeros(0, np.int64), *found])


def cluster(points: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` distinct centres of ``points`` by k-means, starting from their first rows."""
    centres = np.unique(points[:k], axis=0)
    for _ in range(ROUNDS):
        at = nearest(points, centres)
        order = np.argsort(at, kind="stable")
        used, first = np.unique(at[order], return_index=True)
        sums = np.add.reduceat(points[order], first, axis=0)
        centres = sums / np.diff(np.append(first, len(points)))[:, None]
    return np.unique(centres, axis=0)


@dataclass(frozen=True)
class Quantiser:
    """Cell centres, and the code words of each subspace."""

    centres: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int) -> Quantiser:
        centres = cluster(sample, cells)
        left = sample - centres[nearest(sample, centres)]
        width = sample.shape[1]
        parts = np.array_split(np.arange(width), min(SUBSPACES, width))
        return cls(centres, parts, [cluster(left[:, part], CODE_WORDS) for part in parts])

    def encode(self, vectors: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in their cells, and how far each vector lies from what its code says."""
        left = vectors - self.centres[cells]
        codes = np.stack(
            [nearest(left[:, p], w).astype(np.uint8) for p, w in zip(self.parts, self.words)], axis=1
        )
        errors = np.zeros(len(vectors))
        for k, (part, words) in enumerate(zip(self.parts, self.words)):
            errors += ((left[:, part] - words[codes[:, k]]) ** 2).sum(axis=1)
        return codes, np.sqrt(errors)

    def distances(self, vectors: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distances from every vector to what every code of ``cell`` says, by table look-up."""
        left = vectors - self.centres[cell]
        total = np.zeros((len(vectors), len(codes)), dtype=np.float32)
        for k, (part, words) in enumerate(zip(self.parts, self.words)):
            table = squared_distances(left[:, part], words).astype(np.float32)
            total += table[:, codes[:, k]]
        return np.sqrt(total)

    def neighbour_cells(
        self, vectors: np.ndarray, reach: float, miss_rate: float
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Each vector's cell, and the pairs (vector, other cell) that a partner may lie in.

        A partner within ``reach`` lies in another cell only if the plane between the two
        centres is crossed.  The share of directions that lead further than ``t * reach``
        towards a plane is at most ``exp(-width * t * t / 2)``, so planes beyond that
        are left out where it falls below ``miss_rate``.  With 0, none is.
        """
        t = min(1.0, math.sqrt(2 * math.log(1 / miss_rate) / vectors.shape[1])) if miss_rate else 1.0
        far = squared_distances(vectors, self.centres)
        own = far.argmin(axis=1)
        apart = np.sqrt(squared_distances(self.centres, self.centres))[own]
        margin = far - far[np.arange(len(far)), own][:, None]
        near = margin <= 2 * apart * (t * reach) + 1e-9
        near[np.arange(len(far)), own] = False
        return own, np.nonzero(near)
