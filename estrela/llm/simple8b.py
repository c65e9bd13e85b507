"""Simple-8b coding of integers in 64-bit words, vectorised over blocks.

The top four bits of a word select how many values it packs and how wide they
are.  Values come in blocks of ``BLOCK`` that start at a known word, so a reader
can decode all words at once or any block alone.  A value of 60 bits or more is
an escape: its word holds a place in a list of full-width values instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
BLOCKS_AT_ONCE = 512
ESCAPE = 15
#: Values per word and bits per value, by selector; the last entry is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
_MASK = np.uint64((1 << 60) - 1)


@dataclass
class Packed:
    """Encoded values: ``words``, the word at which each block starts, and the escaped values."""

    n: int
    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> Packed:
    """Pack non-negative integers; every word takes as many values as fit."""
    parts, words, escapes = [], 0, 0
    for start in range(0, max(len(values), 1), BLOCKS_AT_ONCE * BLOCK):
        some = np.asarray(values[start : start + BLOCKS_AT_ONCE * BLOCK], dtype=np.uint64)
        part = _encode_blocks(some, escapes)
        part.block_offsets = part.block_offsets[bool(parts) :] + words
        parts.append(part)
        words, escapes = words + len(part.words), escapes + len(part.escapes)
    columns = ("words", "block_offsets", "escapes")
    return Packed(len(values), *(np.concatenate([getattr(p, c) for p in parts]) for c in columns))


def _encode_blocks(values: np.ndarray, escapes: int) -> Packed:
    """Pack some blocks, after ``escapes`` escaped values in the blocks before."""
    n, blocks = len(values), -(-len(values) // BLOCK)
    large = np.flatnonzero(values > _MASK)
    codes = values.copy()
    codes[large] = np.arange(escapes, escapes + len(large), dtype=np.uint64)
    grid = np.zeros((blocks, BLOCK), dtype=np.uint64)
    grid.reshape(-1)[:n] = codes
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, n) - np.arange(blocks) * BLOCK
    selectors = _selectors(grid, ends)
    selectors.reshape(-1)[large] = ESCAPE
    # An escape may not lie inside a packed run: runs that reach one are cut before it.
    if len(large):
        _stop_before_escapes(selectors, ends)
    # All blocks advance together, one word per step.
    at = np.zeros(blocks, dtype=np.int64)
    lines, firsts, steps = [], [], []
    active = np.arange(blocks)
    step = 0
    while len(active):
        lines.append(active)
        firsts.append(at[active])
        steps.append(np.full(len(active), step))
        at[active] += COUNTS[selectors[active, at[active]]]
        active = active[at[active] < ends[active]]
        step += 1
    if not lines:
        return Packed(0, np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint64))
    line, first, order = np.concatenate(lines), np.concatenate(firsts), np.concatenate(steps)
    sort = np.lexsort((order, line))
    start = (line * BLOCK + first)[sort]
    chosen = selectors.reshape(-1)[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    flat = grid.reshape(-1)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector]):
            words[rows] |= flat[start[rows] + k] << np.uint64(k * WIDTHS[selector])
    offsets = np.searchsorted(line[sort], np.arange(blocks + 1))
    return Packed(n, words, offsets, values[large])


def _selectors(grid: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every place, the selector that packs most values from there on."""
    best = np.full(grid.size, ESCAPE - 1, dtype=np.int8)
    left = (ends[:, None] - np.arange(BLOCK)).astype(np.int16).reshape(-1)
    # Rounding may overstate the width of values beyond 53 bits, which fill a word anyway.
    width = np.frexp(grid.reshape(-1).astype(np.float64))[1].astype(np.int8)
    for selector in range(ESCAPE - 2, 0, -1):
        fits, count = width <= WIDTHS[selector], 1
        # Runs of narrow values are joined to twice their length until they are long enough.
        while count < COUNTS[selector] and fits.any():
            step = min(count, COUNTS[selector] - count)
            fits[:-step] &= fits[step:].copy()
            fits[-step:] = False
            count += step
        at = np.flatnonzero(fits)
        best[at[left[at] >= COUNTS[selector]]] = selector
    return best.reshape(grid.shape)


def _stop_before_escapes(selectors: np.ndarray, ends: np.ndarray) -> None:
    places = np.arange(BLOCK)
    escape = np.where(selectors == ESCAPE, places, BLOCK)
    room = np.minimum(np.minimum.accumulate(escape[:, ::-1], axis=1)[:, ::-1], ends[:, None]) - places
    short = (COUNTS[selectors] > room) & (selectors != ESCAPE)
    # Fewer values in a word leave more bits for each, so any smaller count is safe.
    for selector in range(1, ESCAPE):
        fix = short & (COUNTS[selectors] > room)
        selectors[fix & (selectors < selector)] = selector


def decode(packed: Packed, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The values of all blocks, or of blocks ``first_block`` up to before ``last_block``."""
    last = len(packed.block_offsets) - 1 if last_block is None else last_block
    words = packed.words[packed.block_offsets[first_block] : packed.block_offsets[last]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    start = np.cumsum(counts) - counts
    out = np.zeros(counts.sum(), dtype=np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            got = (words[rows] >> np.uint64(k * WIDTHS[selector])) & mask
            out[start[rows] + k] = packed.escapes[got.astype(np.int64)] if selector == ESCAPE else got
    return out
