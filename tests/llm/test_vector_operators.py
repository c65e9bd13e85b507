"""Whitening and near-duplicate search of embeddings against plain versions on small rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from estrela.llm import eigen, vector_duplicates, whitening
from estrela.llm.quantiser import Quantiser

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int, n string, key string, cell int"


def unit_vectors(seed: int, n: int, width: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).standard_normal((n, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, rows):
    """Rows of ``(vec_id, embedding, label)`` with extra columns named like those of the operators."""
    return spark.createDataFrame([(*r, "x", "y", 0) for r in rows], EMBEDDINGS)


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(unit_vectors(1, 300, 40).T * np.arange(1, 41)[:, None]),
        np.diag([3.0, 3.0, 3.0, 1.0, 0.0]),
        np.ones((6, 6)),
        np.zeros((3, 3)),
        np.array([[2.0]]),
        np.array([[1.0, 2.0], [2.0, 1.0]]),
    ],
)
def test_leading_eigenpairs(matrix):
    k = min(len(matrix), 5)
    values, vectors = eigen.leading_eigenpairs(matrix, k)
    scale = max(np.abs(matrix).sum(axis=1).max(), 1)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-14 * scale)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * scale)


def test_sturm_count_matches_eigenvalues():
    diagonal, off = np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.5, 0.0, 0.5])
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1))
    x = np.linspace(0, 5, 23)
    assert eigen.count_below(diagonal, off, x).tolist() == [(values < at).sum() for at in x]


def test_whitening_matches_plain_version(spark):
    vectors = unit_vectors(2, 60, 5).astype(np.float32) * np.array([9, 5, 3, 2, 1], np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [
        (100, None, 1),
        (101, [], 1),
        (102, [1.0, None, 1.0, 1.0, 1.0], 1),
        (103, [1.0, math.nan, 1.0, 1.0, 1.0], 1),
        (104, [1.0, math.inf, 1.0, 1.0, 1.0], 1),
        (105, [1.0, 2.0], 1),
    ]
    used = np.concatenate((vectors, vectors[:1]))  # one row is repeated
    found = whitening.whiten(table(spark, [*rows, *odd, rows[0]]), components=3).toPandas()
    assert sorted(found["vec_id"]) == sorted([*range(60), 0])
    x = np.floor(64 * used.astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = found.drop_duplicates("vec_id").set_index("vec_id").sort_index()
    got = np.stack(found["whitened"].to_list())
    np.testing.assert_allclose(got * np.sign((got * expected[:60]).sum(axis=0)), expected[:60], atol=1e-9)
    assert [int(d) for d in found["deviation"]] == ((n * x - sums) ** 2).sum(axis=1)[:60].tolist()
    np.testing.assert_allclose(found["explained"].iloc[0], values[::-1][:3] / values.sum())
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None, 1)])).count() == 0
    same = whitening.whiten(table(spark, [(1, [0.5, 0.25], 1), (2, [0.5, 0.25], 1)])).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in same] == [(0, [], [])] * 2


def test_deviations_stay_exact_beyond_64_bits():
    centre = whitening.Centre(3_000_000_001, np.array([5, 7]), np.array([2, 3_000_000_000]))
    x = np.array([[5, 7], [1_000_000, -2_000_000]])
    plain = [
        sum((centre.n * (int(v) - int(w)) - int(r)) ** 2 for v, w, r in zip(row, centre.whole, centre.rest)) for row in x
    ]
    assert [int(d) for d in centre.deviations(x).to_pylist()] == plain


def plain_links(rows, similarity):
    """Number of links and smallest reachable id of every row, from all pairs."""
    n_links, smallest = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    usable = [
        (i, np.array(v, dtype=np.float64), label)
        for i, v, label in rows
        if v and label is not None and all(e is not None and math.isfinite(e) for e in v) and any(v)
    ]
    pairs = [
        (a[0], b[0])
        for k, a in enumerate(usable)
        for b in usable[:k]
        if a[2] == b[2]
        and len(a[1]) == len(b[1])
        and a[1] @ b[1] / (np.linalg.norm(a[1]) * np.linalg.norm(b[1])) >= similarity
    ]
    for a, b in pairs:
        n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
    for _ in rows:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: (n_links[i], smallest[i], smallest[i] == i) for i in n_links}


@pytest.mark.parametrize("small_blocks", [False, True])
def test_vector_links_match_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:  # several cells, and lists cut into blocks
        monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 25)
        monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 7)
    random = np.random.default_rng(3)
    alone, family = unit_vectors(4, 60, 12), unit_vectors(5, 2, 12)
    near = family.repeat(25, axis=0) + random.standard_normal((50, 12)) * np.linspace(0, 0.06, 50)[:, None]
    vectors = np.concatenate((alone, near, near[:6] * 3)).astype(np.float32)
    rows = [(7 * i % 997, v.tolist(), int(i % 5 == 0)) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[70].tolist(), 0) for i in range(9)]  # equal vectors
    rows += [
        (2000, None, 0),
        (2001, [0.0] * 12, 0),
        (2002, vectors[70].tolist(), None),
        (2003, [math.nan] * 12, 0),
        (2004, [1.0, 1.0], 0),
        (2005, [2.0, 2.0], 0),
        (2006, [1e-30, 1e-30], 1),
        (2007, [1e30, 1e30], 1),
        (2008, [None, 1.0], 1),
        (2009, [], 1),
    ]
    found = vector_duplicates.near_duplicate_vectors(table(spark, rows), miss_rate=0).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == plain_links(rows, 0.98)
    assert len(found) == len(rows)


def test_vector_links_of_empty_and_keyless_rows(spark):
    assert vector_duplicates.near_duplicate_vectors(table(spark, [])).count() == 0
    found = vector_duplicates.near_duplicate_vectors(table(spark, [(1, None, 1)])).collect()
    assert [tuple(r) for r in found] == [(1, 0, 1, True)]
    rows = [(None, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (6, [1.0, 0.0], 1)]
    found = vector_duplicates.near_duplicate_vectors(table(spark, rows)).collect()
    assert {tuple(r) for r in found} == {(None, 0, None, True), (5, 1, 5, True), (6, 1, 5, False)}


def test_lists_that_are_visited_hold_nearly_all_partners():
    """Of pairs at the limit in random directions, the usual choice of lists misses almost none."""
    vectors = unit_vectors(6, 4_000, 64)
    quantiser = Quantiser.fit(vectors, 40)
    beside = vectors + 0.2 * unit_vectors(7, 4_000, 64)
    beside /= np.linalg.norm(beside, axis=1, keepdims=True)
    partner = quantiser.neighbour_cells(beside, 0.2, 1e-7)[0]
    own, (at, cell) = quantiser.neighbour_cells(vectors, 0.2, 1e-7)
    met = (partner == own) | np.isin(np.arange(4_000) * 40 + partner, at * 40 + cell)
    assert met.mean() == 1.0
    assert len(at) < 0.9 * 4_000 * 39


def test_codes_never_hide_a_near_vector():
    vectors = unit_vectors(8, 500, 10)
    quantiser = Quantiser.fit(vectors, 3)
    cells, _ = quantiser.neighbour_cells(vectors, 0.2, 0)
    codes, errors = quantiser.encode(vectors, cells)
    for cell in range(len(quantiser.centres)):
        inside = cells == cell
        seen = quantiser.distances(vectors, cell, codes[inside])
        true = np.linalg.norm(vectors[:, None] - vectors[inside], axis=2)
        assert (seen <= true + errors[inside] + 1e-4).all()
