"""Vectorised word and shingle hashing over Arrow text columns.

Several corpus operators compare documents by their words.  Splitting text in
Python would dominate their cost, so this module works on the UTF-8 bytes of a
whole Arrow column at once: a lookup table marks separators, and a prefix sum of
a polynomial hash gives every word's 64-bit hash without visiting the words one
by one.  The hash of a word depends on its characters only (with ``A-Z`` folded
to ``a-z``), so hashes made on different executors compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return separate words.
SPACES = b" \t\n\v\f\r"
#: Text handled at once, in bytes; working arrays take about 40 times as much.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = _byte_values()
_power_tables: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    if name not in _power_tables or len(_power_tables[name]) < n:
        _power_tables[name] = _powers(base, max(n, SLICE_BYTES + 1))
    return _power_tables[name][:n]


def forget_power_tables() -> None:
    """Free the tables, which grow with the longest text seen."""
    _power_tables.clear()


def bits_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at ``places`` of a packed array are set."""
    return (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


@dataclass
class Words:
    """The words of consecutive documents: document ``i`` has words ``first[i]:first[i+1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of all longer words, and which words those are."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        starts = self.starts[longer]
        return _span_hashes(self.sums, starts, starts + size) + np.uint64(size), longer


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of whole documents of about ``max_bytes``; yields (row, run)."""
    sizes = np.diff(text_bytes(texts)[1])
    ends = np.cumsum(sizes)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield row, texts.slice(row, stop - row)
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each document starts in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    """Find and hash all words of a text column."""
    data, bounds = text_bytes(texts)
    n = len(data)
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    inside = table[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table("up", _BASE, n + 1)[:-1], out=sums[1:])
    return Words(_span_hashes(sums, starts, ends), np.searchsorted(starts, bounds), starts, ends, sums)


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans that do not depend on where they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(sums))[starts])


def window_hashes(hashes: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """Hash the words at ``positions`` of every window that starts at a word."""
    span = max(positions) + 1
    n = max(len(hashes) - span + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in positions:
        total = (total + hashes[k : k + n]) * _STEP
    return mix(total)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each document's runs start.

    A document with fewer words has its whole word sequence as its only run; one
    without words has none.
    """
    counts = words.counts()
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    out = np.zeros(first[-1], dtype=np.uint64)
    whole = window_hashes(words.hashes, tuple(range(size)))
    long = np.flatnonzero(counts >= size)
    if len(long):
        take = np.repeat(words.first[long] - first[long], runs[long])
        at = np.repeat(counts >= size, runs)
        out[at] = whole[np.flatnonzero(at) + take]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        few = words.hashes[words.first[i] : words.first[i + 1]]
        out[first[i]] = window_hashes(few, tuple(range(len(few))))[0] + np.uint64(len(few))
    return out, first

