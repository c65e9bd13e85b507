"""Benchmark passages inside training documents, found by spaced-seed hashing.

A spaced seed looks at some words of a window and ignores the rest, so a passage
whose ignored words were replaced still hashes like the original.  All windows of
the benchmark are hashed under a few fixed masks; windows of the documents with
an equal hash are seeds.  Around each seed, the whole benchmark item is laid over
the document and the longest stretch is kept in which enough words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.llm.memory import release
from estrela.llm.words import Words, bits_set, split_words, text_slices, window_hashes

#: Word positions that each mask compares.  Together they leave no passage of 15
#: words with 3 replaced, or longer with a fifth replaced, without a seed.
MASKS = (
    (0, 1, 2, 4, 7),
    (0, 1, 3, 6, 8),
    (0, 2, 3, 5, 6),
    (0, 1, 2, 3, 4),
    (0, 3, 4, 5, 8),
    (0, 1, 4, 6, 7),
)
#: Benchmark text searched for in one pass, in characters; an index takes about 50 times as much.
BLOCK_CHARS = 1_000_000
FILTER_BITS = 22

LEAK_TYPE = (
    "array<struct<item_id: bigint, doc_word: bigint, item_word: bigint, words: bigint, matched: bigint>>"
)


@dataclass
class SeedIndex:
    """The hashed windows of some benchmark items, sorted within each mask."""

    item_ids: np.ndarray
    words: Words
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    filters: list[np.ndarray]


def build_index(item_ids: np.ndarray, texts: pa.Array) -> SeedIndex:
    words = split_words(texts)
    index = SeedIndex(item_ids, words, [], [], [])
    for mask in MASKS:
        hashes, places = _windows(words, mask)
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
        index.hashes.append(hashes[order])
        index.places.append(places[order])
        index.filters.append(np.packbits(seen))
    return index


def _windows(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under ``mask`` of the windows that lie inside one text, and their first words."""
    hashes = window_hashes(words.hashes, mask)
    inside = np.ones(len(words.hashes) + max(mask), dtype=bool)
    for back in range(1, max(mask) + 1):
        inside[np.maximum(words.first[1:] - back, 0)] = False
    places = np.flatnonzero(inside[: len(hashes)])
    return hashes[places], places


def longest_agreement(same: np.ndarray, percent: int) -> tuple[int, int]:
    """The longest stretch of ``same`` with at least ``percent`` of it true, as ``(start, stop)``."""
    height = np.concatenate(([0], np.cumsum(np.where(same, 100 - percent, -percent))))
    lowest = np.minimum.accumulate(height)
    start = np.searchsorted(-lowest, -height, side="left")
    length = np.arange(len(height)) - start
    stop = int(np.argmax(length))
    return stop - int(length[stop]), stop


def _seeds(words: Words, index: SeedIndex) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of (document word, benchmark word) at which some mask agrees, one per alignment."""
    ours, theirs = [], []
    for mask, hashes, places, seen in zip(MASKS, index.hashes, index.places, index.filters):
        found, at = _windows(words, mask)
        maybe = bits_set(seen, (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64))
        found, at = found[maybe], at[maybe]
        low = np.searchsorted(hashes, found, side="left")
        times = np.searchsorted(hashes, found, side="right") - low
        offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        ours.append(np.repeat(at, times))
        theirs.append(places[np.repeat(low, times) + offset])
    ours, theirs = np.concatenate(ours), np.concatenate(theirs)
    doc = np.searchsorted(words.first, ours, side="right")
    item = np.searchsorted(index.words.first, theirs, side="right")
    if not len(ours):
        return ours, theirs
    _, one = np.unique(np.stack([doc, item, ours - theirs]), axis=1, return_index=True)
    return ours[one], theirs[one]


def find_passages(
    words: Words, index: SeedIndex, percent: int, least_words: int
) -> list[list[dict[str, int]]]:
    """For every document, the best agreement with each benchmark item that it holds."""
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    for ours, theirs in zip(*_seeds(words, index)):
        doc = int(np.searchsorted(words.first, ours, side="right")) - 1
        item = int(np.searchsorted(index.words.first, theirs, side="right")) - 1
        doc_from, doc_to = words.first[doc], words.first[doc + 1]
        item_from, item_to = index.words.first[item], index.words.first[item + 1]
        back = min(ours - doc_from, theirs - item_from)
        ahead = min(doc_to - ours, item_to - theirs)
        same = (
            words.hashes[ours - back : ours + ahead]
            == index.words.hashes[theirs - back : theirs + ahead]
        )
        start, stop = longest_agreement(same, percent)
        if stop - start < min(least_words, item_to - item_from):
            continue
        matched = int(same[start:stop].sum())
        place = (matched, -int(ours - back + start - doc_from), int(theirs - back + start - item_from))
        best[doc, item] = max(best.get((doc, item), (0, 0, 0, 0)), (*place, stop - start))
    out: list[list[dict[str, int]]] = [[] for _ in range(len(words.first) - 1)]
    for (doc, item), (matched, doc_word, item_word, length) in sorted(best.items()):
        out[doc].append(
            {
                "item_id": int(index.item_ids[item]),
                "doc_word": -doc_word,
                "item_word": item_word,
                "words": length,
                "matched": matched,
            }
        )
    return out


def _blocks(benchmark: DataFrame) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The benchmark in blocks of bounded size; every item is in one of them."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        table = items.where(block == number).distinct().toArrow()
        yield table["item_id"].to_numpy(), table["text"].combine_chunks()


def leaks(text: Column, benchmark: DataFrame, percent: int = 80, least_words: int = 12) -> Column:
    """The benchmark passages in a text column, as an array of structs.

    An entry says that ``words`` words from word ``doc_word`` on agree with the
    item from its word ``item_word`` on, ``matched`` of them exactly and at least
    ``percent`` in all.  Shorter agreements than ``least_words`` do not count,
    unless they cover the whole item; items of fewer than five words are never
    found.  Of several agreements with one item the one with most matched words
    counts, then the first.  A null or empty text has none.

    The benchmark (``item_id, text``) is read in blocks of bounded size, each of
    which is searched for in all documents; the documents are never shuffled.
    """
    session = benchmark.sparkSession.sparkContext
    found = []
    for item_ids, texts in _blocks(benchmark):
        shared = session.broadcast(build_index(item_ids, texts))
        found.append(_search(shared, percent, least_words)(text))
    return found[0] if len(found) == 1 else F.flatten(F.array(*found))


def _search(shared, percent: int, least_words: int):
    @F.arrow_udf(LEAK_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for _, some in text_slices(texts):
            rows += find_passages(split_words(some), shared.value, percent, least_words)
        release()
        fields = ("item_id", "doc_word", "item_word", "words", "matched")
        return pa.array(rows, pa.list_(pa.struct([(name, pa.int64()) for name in fields])))

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """One row per document and benchmark item it holds; see ``leaks`` for the columns."""
    found = docs.select("doc_id", F.explode(leaks(F.col("text"), benchmark, **settings)).alias("leak"))
    return found.select("doc_id", "leak.*")
