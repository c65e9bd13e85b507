"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are first put on a grid of whole numbers, so that sums over any number of
rows are exact.  Tasks add up the products of centred entries, and the driver only
sees the covariance matrix, whose size depends on the length of a vector and not on
the number of rows.  The leading components go back to all tasks with their closures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.eigen import leading_eigenpairs
from estrela.llm.vectors import finite_rows

#: Grid steps per unit, and what is added to make entries positive.
GRID_STEPS, GRID_SHIFT = 64, 1_000_000
#: Rows whose arrays are held at once.
ROWS_AT_ONCE = 4_096

_OUT_TYPE = "vec_id bigint, deviation decimal(38,0), whitened array<double>"


@dataclass(frozen=True)
class Centre:
    """Number of vectors and, per dimension, the whole and the remaining part of their mean.

    The sum of dimension ``i`` is ``n * whole[i] + rest[i]``.
    """

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Per row, the exact sum of ``(n * x - sum) ** 2``."""
        from_whole = x - self.whole
        if not len(x):
            return pa.array([], pa.decimal128(38, 0))
        if x.shape[1] * (self.n * (float(np.abs(from_whole).max()) + 1)) ** 2 < 2**62:
            total = ((self.n * from_whole - self.rest) ** 2).sum(axis=1)
            return pa.array(total).cast(pa.decimal128(38, 0))
        total = ((self.n * from_whole.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([Decimal(t) for t in total.tolist()], pa.decimal128(38, 0))


def on_grid(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole grid steps; those beyond 2**55 steps count as that many."""
    steps = np.clip(np.floor(GRID_STEPS * vectors), -(2.0**55), 2.0**55)
    return steps.astype(np.int64) + GRID_SHIFT


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length of vector: rows, and sums of upper and lower halves of the entries."""
    totals: dict[int, list] = {}
    for batch in _slices(batches):
        for length, (rows, vectors) in finite_rows(batch["vector"]).items():
            x = on_grid(vectors)
            new = [len(rows), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]
            old = totals.get(length, [0, 0, 0])
            totals[length] = [a + b for a, b in zip(old, new)]
    for length, (n, upper, lower) in totals.items():
        columns = [np.full(length, length), np.arange(length), np.full(length, n), upper, lower]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["length", "i", "n", "upper", "lower"]
        )


def find_centre(vectors: DataFrame) -> Centre | None:
    """The centre of all vectors of the most frequent length (the longest of those), if any."""
    sums = vectors.mapInArrow(_sums, "length bigint, i bigint, n bigint, upper bigint, lower bigint")
    per_length = sums.groupBy("length", "i").agg(*(F.sum(c).alias(c) for c in ("n", "upper", "lower")))
    best = per_length.where("i = 0").orderBy(F.desc("n"), F.desc("length")).select("length").limit(1)
    rows = per_length.join(F.broadcast(best), "length").orderBy("i").collect()
    if not rows:
        return None
    n = rows[0]["n"]
    parts = [divmod((r["upper"] << 32) + r["lower"], n) for r in rows]
    return Centre(n, np.array([p[0] for p in parts]), np.array([p[1] for p in parts]))


def _projected(
    batches: Iterator[pa.RecordBatch], centre: Centre, project: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the input with the rows they use, their grid entries and their projection."""
    for batch in _slices(batches):
        found = finite_rows(batch["vector"]).get(len(centre.whole))
        if found:
            x = on_grid(found[1])
            yield batch, found[0], x, project(centre.centred(x))


def covariance(vectors: DataFrame, centre: Centre, axes: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors along ``axes`` (rows), over all of them."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(axes), len(axes)))
        for _, _, _, values in _projected(batches, centre, lambda c: c @ axes.T):
            total += values.T @ values
        i, j = np.triu_indices(len(axes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"]
        )

    sums = vectors.mapInArrow(products, "i bigint, j bigint, product double")
    out = np.zeros((len(axes), len(axes)))
    for i, j, product in sums.groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = product / centre.n
    return out


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Project ``embeddings (vec_id, embedding)`` on their leading components, scaled to variance 1.

    Returns ``vec_id, n, deviation, whitened, explained, identity_error``:
    ``deviation`` is the exact sum of squares of ``n`` times the distance from the mean in
    grid steps, ``whitened`` has one entry per component by falling variance,
    ``explained`` their shares of all variance, and ``identity_error`` the largest
    entry by which the covariance of ``whitened``, measured over all rows, differs
    from the identity.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out,
    and so are those of another length than most (of equally frequent lengths, the
    longest stays).  Repeated rows count and are returned as often as they occur.
    Directions without variance are no components: equal vectors, or a single one,
    give empty lists.  An empty table gives an empty result.  Other columns are ignored.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    only_vectors = vectors.select("vector")
    centre = find_centre(only_vectors)
    if centre is None:
        axes, shares, error, centre = np.zeros((0, 0)), [], 0.0, Centre(1, np.zeros(0), np.zeros(0))
    else:
        matrix = covariance(only_vectors, centre, np.eye(len(centre.whole)))
        values, directions = leading_eigenpairs(matrix, components)
        real = values > len(matrix) * np.finfo(np.float64).eps * max(np.trace(matrix), 0)
        axes = directions[real] / np.sqrt(values[real])[:, None]
        shares = (values[real] / np.trace(matrix)).tolist() if real.any() else []
        error = float(np.abs(covariance(only_vectors, centre, axes) - np.eye(len(axes))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, x, values in _projected(batches, centre, lambda c: c @ axes.T):
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * len(axes), pa.int32()), pa.array(values.reshape(-1))
            )
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), centre.deviations(x), lists],
                names=["vec_id", "deviation", "whitened"],
            )

    return vectors.mapInArrow(project, _OUT_TYPE).select(
        "vec_id",
        F.lit(centre.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(shares).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
