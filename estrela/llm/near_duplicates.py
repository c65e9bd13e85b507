"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles.  Its sketch has a fixed number
of coordinates, filled in rounds: in each of the first rounds every shingle is
hashed to one coordinate and offers a value there, smaller rounds first; later
rounds aim all shingles at one coordinate each, so none stays empty.  Two
sketches agree in a coordinate with probability equal to the Jaccard similarity
of the sets, with the concentration of independent samples, at a cost near one
hash per shingle instead of one per shingle and coordinate.

Groups of coordinates form bands.  Documents that share a band are compared on
their full shingle sets, so the sketch only decides what is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.components import connected_components
from estrela.llm.memory import releasing
from estrela.llm.streams import sorted_groups
from estrela.llm.words import mix, shingles, split_words, text_slices
from estrela.session import materialize, materialize_counted

#: 32 bands of 6 coordinates: two sets of similarity 0.85 share no band with
#: probability 3e-7, two of similarity 0.8 with 6e-5.
COORDINATES, BAND_ROWS = 192, 6
#: A comparison task holds about this many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_000, 2_000_000
#: Lists of document ids up to this length are broadcast (8 MB of ids).
BROADCAST_IDS = 1_000_000

_EMPTY = np.iinfo(np.uint64).max


def sketch(values: np.ndarray, first: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Sketch the sets ``values[first[i]:first[i+1]]``; one row of coordinates per set."""
    sizes = np.diff(first)
    out = np.full((len(sizes), coordinates), _EMPTY, dtype=np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for step in range(2 * coordinates):
        if not len(values):
            break
        hashed = mix(values ^ mix(np.array([step + 1], dtype=np.uint64)))
        if step < coordinates:
            place = (hashed % np.uint64(coordinates)).astype(np.int64)
        else:
            place = step - coordinates
        # The step leads the value, so an earlier step always wins a coordinate.
        offered = (hashed >> np.uint64(9)) | (np.uint64(step) << np.uint64(55))
        np.minimum.at(flat, owner * coordinates + place, offered)
        unfinished = (out == _EMPTY).any(axis=1)[owner]
        values, owner = values[unfinished], owner[unfinished]
    return out


def _distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes, sorted, and where each document starts."""
    values, first = shingles(split_words(texts), size)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, owner))
    values = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(first)))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[first[1:]] - total[first[:-1]]


def _set_keys(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A 128-bit key per set; equal sets have equal keys."""
    halves = np.stack([_sums(mix(values), first), _sums(mix(~values), first)], axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(halves), [None, pa.py_buffer(halves.tobytes())]
    ).cast(pa.binary())


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key per band, which also tells the bands apart."""
    bands = sketches.shape[1] // BAND_ROWS
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketches), 1))
    for row in range(BAND_ROWS):
        keys = mix(keys + sketches[:, row : bands * BAND_ROWS : BAND_ROWS])
    return keys


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


@releasing
def _sketch_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch["text"]):
            values, first = _distinct_shingles(texts, size)
            keys = _band_keys(sketch(values, first))
            keys = keys[np.diff(first) > 0]
            at = np.concatenate(([0], np.cumsum(np.diff(first) > 0))) * (COORDINATES // BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(row, len(texts)),
                    pa.array(np.diff(first)),
                    _set_keys(values, first),
                    _lists(keys.reshape(-1), at),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )


@releasing
def _set_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            values, first = _distinct_shingles(texts, size)
            yield pa.RecordBatch.from_arrays(
                [_set_keys(values, first), _lists(values, first)], names=["set_key", "shingles"]
            )


def similar_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets so that those joined by a chain of similar pairs share a label.

    Sets are similar when their intersection is at least ``percent`` hundredths
    of their union.  Shingles that occur in the same sets are counted together,
    and all intersections then come from one small matrix product.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = times[element] > 1
    element, owner = element[shared], owner[shared]
    common = np.zeros((n, n), dtype=np.float32)
    if len(element):
        marks = mix(np.arange(1, n + 1, dtype=np.uint64))
        pattern = np.zeros(len(times), dtype=np.uint64)
        np.add.at(pattern, element, marks[owner])
        found, example, weight = np.unique(
            pattern[np.unique(element)], return_index=True, return_counts=True
        )
        column = np.full(len(times), -1)
        column[np.unique(element)[example]] = np.arange(len(found))
        keep = column[element] >= 0
        owner, column = owner[keep], column[element[keep]]
        for start in range(0, len(found), 4096):
            inside = (column >= start) & (column < start + 4096)
            has = np.zeros((n, min(4096, len(found) - start)), dtype=np.float32)
            has[owner[inside], column[inside] - start] = 1
            common += (has * weight[start : start + 4096].astype(np.float32)) @ has.T
    linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    labels = np.arange(n)
    while True:
        smaller = np.where(linked, labels, n).min(axis=1)
        smaller = np.minimum(labels, smaller)
        smaller = smaller[smaller]
        if (smaller == labels).all():
            return labels
        labels = smaller


@releasing
def _link_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    for group in sorted_groups(batches, ["pivot", "left", "right"]):
        ids = group["id"].to_numpy()
        sets = [s.values.to_numpy().view(np.uint64) for s in group["shingles"]]
        labels = similar_labels(sets, percent)
        moved = labels != np.arange(len(ids))
        a.append(ids[labels[moved]])
        b.append(ids[moved])
        if len(a) >= 1_000:
            yield pa.RecordBatch.from_arrays([np.concatenate(a), np.concatenate(b)], names=["a", "b"])
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_arrays([np.concatenate(a), np.concatenate(b)], names=["a", "b"])


def _comparison_groups(classes: DataFrame) -> DataFrame:
    """``(pivot, id)``: the documents to be compared with each other share a pivot.

    Every band that several sets share takes its most connected member as pivot.
    Bands of one family of copies thus agree on a pivot, and a document is
    compared once with its family instead of once per band.
    """
    bands = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(bands.join(shared, "band"))
    links = members.groupBy("id").agg(F.sum("size").alias("links"))
    pivots = (
        members.join(links, "id")
        .groupBy("band")
        .agg(F.max(F.struct("links", "id")).getField("id").alias("pivot"))
    )
    return members.join(pivots, "band").select("pivot", "id", "n_shingles").distinct()


def _blocks(groups: DataFrame) -> DataFrame:
    """Split large comparison groups: every two blocks of a group meet in one task."""
    sizes = groups.groupBy("pivot").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    blocked = groups.join(sizes, "pivot").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks"))
    )
    met = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.where("blocks = 1 OR block <> other").select(
        "pivot",
        "id",
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
    )


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle_words: int = 5
) -> DataFrame:
    """Group documents whose shingle sets are joined by chains of similar pairs.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs (doc_id, text)``: ``component_id`` is the smallest id of the group and
    ``kept`` marks the row that bears it.  Words are split at white space and
    ``A-Z`` is folded.  A text with fewer words than a shingle is one shingle; an
    empty or null text has none and is its own group.  Rows that repeat a doc_id
    with other text are judged by their own text.  A row without doc_id counts
    towards no group and has a null ``component_id``.
    """
    texts = docs.select("doc_id", "text")
    sketched = materialize(
        texts.mapInArrow(
            lambda batches: _sketch_batches(batches, shingle_words),
            "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>",
        )
    )
    named = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = materialize(
        named.groupBy("set_key", "n_shingles").agg(
            F.min("doc_id").alias("id"), F.first("bands").alias("bands")
        )
    )
    groups = materialize(_comparison_groups(classes))
    wanted, count = materialize_counted(groups.select("id").distinct())
    wanted = wanted.select(F.col("id").alias("doc_id"))
    found = texts.join(F.broadcast(wanted) if count <= BROADCAST_IDS else wanted, "doc_id")
    sets = (
        found.select("text")
        .mapInArrow(
            lambda batches: _set_batches(batches, shingle_words),
            "set_key binary, shingles array<bigint>",
        )
        .dropDuplicates(["set_key"])
    )
    sets = classes.select("id", "set_key").join(sets, "set_key").select("id", "shingles")
    links = (
        _blocks(groups)
        .join(sets, "id")
        .repartition("pivot", "left", "right")
        .sortWithinPartitions("pivot", "left", "right")
        .mapInArrow(lambda batches: _link_batches(batches, percent), "a bigint, b bigint")
    )
    components = connected_components(links)
    named_classes = classes.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("set_key", F.coalesce("component", "id").alias("component_id"))
    return sketched.join(named_classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that repeat both doc_id and text one stays; rows without doc_id all do.
    """
    found = materialize(near_duplicates(docs, **settings).where("doc_id IS NOT NULL"))
    dropped = found.where("NOT kept").select("doc_id").distinct()
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    marked, count = materialize_counted(
        dropped.withColumn("again", F.lit(False)).union(repeated.withColumn("again", F.lit(True)))
    )
    marked = marked.withColumnRenamed("doc_id", "marked_id")
    # Whole rows travel in one column, so their names meet no others.
    packed = docs.select(F.col("doc_id").alias("of"), F.struct(*map(_quoted, docs.columns)).alias("document"))
    joined = packed.join(
        F.broadcast(marked) if count <= BROADCAST_IDS else marked, F.col("of") == F.col("marked_id"), "left"
    )
    once = joined.where("marked_id IS NULL").select("document.*")
    if not count or marked.where("again").isEmpty():
        return once
    return once.union(joined.where("again").select("document.*").dropDuplicates(["doc_id", "text"]))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
