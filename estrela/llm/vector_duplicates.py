"""Near-duplicate embeddings by product quantisation.

Equal vectors of one label are first taken together.  The others are dealt to lists, one
for each label and cell of a quantiser, and also visit the lists in which partners may lie.
Within a list, distances to short codes rule out nearly all pairs: the error of every code is
known, so no similar pair is lost there.  The cosine of what remains is taken in full.

A list's task returns a count and one link per vector, never the pairs it found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from estrela.llm.components import connected_components
from estrela.llm.memory import releasing
from estrela.llm.quantiser import Quantiser
from estrela.llm.streams import sorted_groups
from estrela.llm.vectors import finite_rows
from estrela.session import materialize, materialize_counted

#: The quantiser is fitted on up to so many distinct vectors, chosen by a hash.
SAMPLE_VECTORS = 32_768
#: Distinct vectors per cell that are aimed at, and the most cells.
CELL_VECTORS, MOST_CELLS = 8_192, 1_024
#: A task compares at most about so many vectors of a list with as many others.
BLOCK_VECTORS = 8_192
#: A similar pair is missed by the choice of lists with at most this probability per list.
MISS_RATE = 1e-7
#: Vectors whose distances to a list are held at once, and pairs whose cosine is.
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 256, 65_536
#: What names a comparison task.
TASK_KEYS = ["list_key", "cell", "block", "query_block"]

_CLASS_TYPE = "id bigint, weight bigint, list_key string, vector binary"


@releasing
def _usable(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Vectors with a direction as bytes, and their length as part of the label."""
    for batch in batches:
        for width, (rows, vectors) in finite_rows(batch["vector"]).items():
            some = vectors.any(axis=1)
            rows = pa.array(rows[some])
            keys = [f"{width}:{label}" for label in batch["label"].take(rows).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(rows), batch["key"].take(rows), pa.array(keys, pa.string()), _binary_rows(vectors[some].astype(kind))],
                names=["vec_id", "key", "list_key", "vector"],
            )


def _binary_rows(values: np.ndarray) -> pa.Array:
    width = values.shape[1] * values.itemsize
    ends = pa.array(np.arange(len(values) + 1) * width, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    )


def _matrix(column: pa.Array | pa.ChunkedArray, kind: str, width: int) -> np.ndarray:
    """Binary rows as a matrix; shorter ones end in zeros, which change no cosine."""
    size = width * np.dtype(kind).itemsize
    return np.frombuffer(b"".join(v.ljust(size, b"\0") for v in column.to_pylist()), kind).reshape(-1, width)


def _scaled(column: pa.Array | pa.ChunkedArray, kind: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as doubles times powers of two that keep their squares finite, and their norms."""
    vectors = _matrix(column, kind, width).astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


@dataclass(frozen=True)
class _Search:
    """What all tasks of a search share."""

    similarity: float
    miss_rate: float
    kind: str
    width: int
    quantiser: Quantiser

    @property
    def reach(self) -> float:
        """Distance of unit vectors with the least cosine that counts."""
        return math.sqrt(max(2 - 2 * self.similarity, 0))


@releasing
def _listed(batches: Iterator[pa.RecordBatch], search: _Search) -> Iterator[pa.RecordBatch]:
    """The cell and code of every vector, and the lower cells it visits.

    A pair needs to meet once, in the list of the lower cell.
    """
    for batch in batches:
        vectors, norms = _scaled(batch["vector"], search.kind, search.width)
        units = vectors / norms[:, None]
        cells, (at, other) = search.quantiser.neighbour_cells(units, search.reach, search.miss_rate)
        at, other = at[other < cells[at]], other[other < cells[at]]
        codes, errors = search.quantiser.encode(units, cells)
        visited = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(at, np.arange(len(cells) + 1)), pa.int32()), pa.array(other, pa.int32())
        )
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(cells, pa.int32()), visited, _binary_rows(codes), pa.array(errors)],
            names=[*batch.schema.names, "own_cell", "visited", "codes", "error"],
        )


def _similar_pairs(group: pa.Table, search: _Search) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of similar pairs of a list's members and its queries, some at a time."""
    members, queries = (np.flatnonzero(group[role].to_numpy()) for role in ("member", "query"))
    vectors, norms = _scaled(group["vector"], search.kind, search.width)
    ids, cell = group["id"].to_numpy(), group["cell"][0].as_py()
    own = group["own_cell"].to_numpy() == cell
    codes = _matrix(group["codes"], "uint8", len(search.quantiser.parts))[members]
    # A code is wrong by a known distance, so no similar vector looks further away than this.
    reach = (search.reach + group["error"].to_numpy()[members] + 1e-4).astype(np.float32)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[start : start + QUERIES_AT_ONCE]
        near = search.quantiser.distances(vectors[some] / norms[some][:, None], cell, codes) <= reach
        # Two members of the list meet twice, since both are also queries.
        near &= ~own[some][:, None] | (ids[some][:, None] < ids[members])
        left, right = np.nonzero(near)
        for at in range(0, len(left), PAIRS_AT_ONCE):
            a, b = some[left[at : at + PAIRS_AT_ONCE]], members[right[at : at + PAIRS_AT_ONCE]]
            cosine = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
            yield a[cosine >= search.similarity], b[cosine >= search.similarity]


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of each pair, and all rows labelled like them, one label."""
    while True:
        a, b = a[labels[a] != labels[b]], b[labels[a] != labels[b]]
        if not len(a):
            return labels
        high, low = np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        target = np.arange(len(labels))
        np.minimum.at(target, high, low)
        while (target[target] != target).any():
            target = target[target]
        labels = target[labels]


@releasing
def _compared(batches: Iterator[pa.RecordBatch], search: _Search) -> Iterator[pa.RecordBatch]:
    """For every vector with links in a task: their number, and a vector it is joined with."""
    for group in sorted_groups(batches, TASK_KEYS):
        ids, weights = group["id"].to_numpy(), group["weight"].to_numpy()
        counts, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for a, b in _similar_pairs(group, search):
            np.add.at(counts, a, weights[b])
            np.add.at(counts, b, weights[a])
            labels = _joined(labels, a, b)
        linked = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(counts[linked]), pa.array(ids[labels[linked]])],
            names=["id", "links", "joined"],
        )


def _dealt(listed: DataFrame) -> DataFrame:
    """One row per vector and task that it takes part in.

    Long lists are cut into blocks of members and blocks of queries (all members and
    visitors), and every two of them meet in a task of their own.
    """
    visits = listed.withColumn("cell", F.explode(F.expr("concat(array(own_cell), visited)")))
    sizes = visits.groupBy("list_key", "cell").agg(
        F.ceil(F.count_if(F.col("own_cell") == F.col("cell")) / BLOCK_VECTORS).alias("blocks"),
        F.ceil(F.count("*") / BLOCK_VECTORS).alias("query_blocks"),
    )
    placed = (
        visits.join(sizes.where("blocks > 0"), ["list_key", "cell"])
        .withColumn("my_block", F.expr("pmod(xxhash64(id, 1), blocks)"))
        .withColumn("my_query_block", F.expr("pmod(xxhash64(id, 2), query_blocks)"))
        .withColumn("own", F.expr("own_cell = cell"))
    )
    # A vector asks every block of members, and as a member it is asked by every block of queries.
    as_query = """transform(sequence(0, blocks - 1), b -> named_struct(
        'block', b, 'query_block', my_query_block, 'member', own AND b = my_block, 'query', true))"""
    as_member = """transform(filter(sequence(0, query_blocks - 1), q -> own AND q <> my_query_block),
        q -> named_struct('block', my_block, 'query_block', q, 'member', true, 'query', false))"""
    return placed.withColumn("task", F.explode(F.expr(f"concat({as_query}, {as_member})"))).select(
        "list_key", "cell", "task.*", "own_cell", "id", "weight", "vector", "codes", "error"
    )


def _fit(classes: DataFrame, kind: str, width: int, count: int) -> Quantiser:
    sample = classes.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_VECTORS).toArrow()
    vectors, norms = _scaled(sample["vector"], kind, width)
    return Quantiser.fit(vectors / norms[:, None], min(MOST_CELLS, -(-count // CELL_VECTORS)))


def near_duplicate_vectors(
    embeddings: DataFrame, similarity: float = 0.98, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Link rows of ``embeddings (vec_id, embedding, label)`` with equal labels and a cosine of
    ``similarity`` or more.

    Returns ``vec_id, n_links, component_id, kept`` for every row: ``n_links`` counts the
    other rows it is linked with, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row that bears it.  No pair below ``similarity`` is linked.  A pair above
    it is missed with a probability of at most ``miss_rate`` per list if vectors differ in random
    directions; with 0, lists are chosen so that none can be missed, at a higher cost.

    Rows link with nothing if they have no label, or a vector that is null, empty, zero or
    holds a null or non-finite entry.  Vectors of different lengths are never linked.  Equal vectors
    are linked like others.  ``vec_id`` is a key: rows that repeat it with other vectors
    share their links.  Rows without it take no part and have a null ``component_id``.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    entry = embeddings.schema["embedding"].dataType.elementType
    kind = "float32" if isinstance(entry, FloatType) else "float64"
    hashes = F.array(*(F.xxhash64(F.lit(salt), "label", "embedding") for salt in (1, 2)))
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"), hashes.alias("key"))
    classes, count = materialize_counted(
        rows.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .mapInArrow(
            lambda batches: _usable(batches, kind),
            "vec_id bigint, key array<bigint>, list_key string, vector binary",
        )
        .groupBy("key", "list_key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    )
    if not count:
        return rows.select("vec_id", *_result(F.lit(0), F.col("vec_id")))
    width = classes.agg(F.max(F.octet_length("vector"))).first()[0] // np.dtype(kind).itemsize
    search = _Search(similarity, miss_rate, kind, width, _fit(classes, kind, width, count))
    listed = materialize(
        classes.select("id", "weight", "list_key", "vector").mapInArrow(
            lambda batches: _listed(batches, search),
            f"{_CLASS_TYPE}, own_cell int, visited array<int>, codes binary, error double",
        )
    )
    found = materialize(
        _dealt(listed)
        .repartition(*TASK_KEYS)
        .sortWithinPartitions(*TASK_KEYS)
        .mapInArrow(lambda batches: _compared(batches, search), "id bigint, links bigint, joined bigint")
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    results = (
        classes.select("key", "id", "weight")
        .join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
            F.coalesce("component", "id").alias("smallest"),
        )
        .where("n > 0")
    )
    takes_part = F.col("vec_id").isNotNull()
    return rows.select("vec_id", "key").join(results, "key", "left").select(
        "vec_id",
        *_result(
            F.when(takes_part, F.coalesce("n", F.lit(0))).otherwise(0),
            F.when(takes_part, F.coalesce("smallest", "vec_id")),
        ),
    )


def _result(n_links: Column, component: Column) -> list[Column]:
    return [
        n_links.cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    ]
