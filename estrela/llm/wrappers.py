"""Wrappers of page templates: union-free regular expressions over nested elements.

A wrapper describes pages of one template by one expression: a sequence of elements and
text slots, some of them optional, some repeated, without alternatives.  A page is an
expression itself, in which repeated neighbours are folded.  Aligning two expressions
gives one that fits both: where they differ, the elements that only one of them has
become optional.  Text that all pages share stays fixed; other text becomes a slot.

Aligning takes time in proportion to the two expressions, not to the pages behind them.
So the pages of a host may be aligned in any grouping, first within each task and
then across tasks.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

#: Labels of text, and of groups of elements that repeat together.
TEXT, GROUP = "#", "()"
#: Up to this many neighbours are recognised as a repeated group.
LONGEST_GROUP = 3
#: A longer sequence becomes a repeated group in which each kind of element is optional.
LONGEST_SEQUENCE = 64


@dataclass(slots=True)
class Part:
    """An element, a text or a group within a wrapper.

    ``text`` is a checksum of all text inside, or None where pages differ in it; ``chars``
    adds up the text of all pages, and ``pages`` counts those that have the part.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    text: int | None = 0
    chars: int = 0
    pages: int = 1
    parts: list[Part] = field(default_factory=list)

    def add_text(self, text: str) -> None:
        self.parts.append(Part(TEXT, text=zlib.crc32(text.encode("utf-8", "replace")), chars=len(text)))


def close(part: Part) -> Part:
    """Finish the expression of a single page: add up its text and fold what repeats."""
    for inner in part.parts:
        if inner.label != TEXT:
            close(inner)
        part.text = _joined(part.text, inner.text)
        part.chars += inner.chars
    part.parts = _fold(part.parts)
    return part


def align(a: Part, b: Part, same_page: bool = False) -> Part:
    """One part that fits both; ``same_page`` where they are repetitions within a page."""
    if same_page:
        text, pages = _joined(a.text, b.text), max(a.pages, b.pages)
    else:
        text, pages = a.text if a.text == b.text else None, a.pages + b.pages
    if a.label == GROUP:
        parts = _any_order([*a.parts, *b.parts], same_page)[0].parts
    else:
        parts = _align_sequences(a.parts, b.parts, same_page)
    return Part(a.label, a.optional or b.optional, a.repeated or b.repeated, text, a.chars + b.chars, pages, parts)


def elements(part: Part) -> Iterator[Part]:
    """The elements and texts directly inside ``part``, also those in groups."""
    for inner in part.parts:
        if inner.label.startswith(GROUP):
            yield from elements(inner)
        else:
            yield inner


def to_json(part: Part) -> str:
    return json.dumps(astuple(part), separators=(",", ":"))


def from_json(text: str) -> Part:
    def part(values: list) -> Part:
        return Part(*values[:-1], [part(inner) for inner in values[-1]])

    return part(json.loads(text))


def _joined(a: int | None, b: int | None) -> int | None:
    return None if a is None or b is None else zlib.crc32(b.to_bytes(4, "little"), a)


def _fold(parts: list[Part]) -> list[Part]:
    """Make one repeated part of equal neighbours, and one repeated group of equal runs of neighbours."""
    for length in range(1, LONGEST_GROUP + 1):
        folded, at = [], 0
        while at < len(parts):
            run, end = parts[at : at + length], at + length
            while end + length <= len(parts) and all(p.label == q.label for p, q in zip(run, parts[end : end + length])):
                run = [align(p, q, same_page=True) for p, q in zip(run, parts[end : end + length])]
                end += length
            if end == at + length:
                folded.append(parts[at])
                at += 1
                continue
            folded.append(run[0] if length == 1 else _group(run))
            folded[-1].repeated = True
            at = end
        parts = folded
    return parts if len(parts) <= LONGEST_SEQUENCE else _any_order(parts, same_page=True)


def _group(parts: list[Part]) -> Part:
    group = Part(GROUP + " ".join(p.label for p in parts), parts=parts, pages=max(p.pages for p in parts))
    for part in parts:
        group.text = _joined(group.text, part.text)
        group.chars += part.chars
    return group


def _any_order(parts: list[Part], same_page: bool) -> list[Part]:
    """A repeated group that has each kind of element once, as an optional part."""
    kinds: dict[str, Part] = {}
    for part in elements(Part(GROUP, parts=parts)):
        known = kinds.get(part.label)
        kinds[part.label] = align(known, part, same_page) if known else part
    for part in kinds.values():
        part.optional = True
    group = _group(list(kinds.values()))
    group.label, group.repeated = GROUP, True
    return [group]


def _align_sequences(a: list[Part], b: list[Part], same_page: bool) -> list[Part]:
    """Align two sequences; at a mismatch, what stands before the nearest match is optional."""
    places: tuple[dict[str, list[int]], ...] = (defaultdict(list), defaultdict(list))
    for found, parts in zip(places, (a, b)):
        for at, part in enumerate(parts):
            found[part.label].append(at)

    def distance(side: int, label: str, start: int) -> float:
        found = places[side].get(label, ())
        at = bisect_left(found, start)
        return found[at] - start if at < len(found) else float("inf")

    aligned: list[Part] = []

    def only_one_has(parts: list[Part]) -> None:
        for part in parts:
            part.optional = True
            aligned.append(part)

    i = j = 0
    while i < len(a) and j < len(b):
        if a[i].label == b[j].label:
            aligned.append(align(a[i], b[j], same_page))
            i, j = i + 1, j + 1
            continue
        skip_b, skip_a = distance(1, a[i].label, j), distance(0, b[j].label, i)
        if skip_a == skip_b == float("inf"):
            skip_a = skip_b = 1
        elif skip_b <= skip_a:
            skip_a = 0
        else:
            skip_b = 0
        only_one_has(a[i : i + int(skip_a)])
        only_one_has(b[j : j + int(skip_b)])
        i, j = i + int(skip_a), j + int(skip_b)
    only_one_has(a[i:])
    only_one_has(b[j:])
    return aligned if len(aligned) <= LONGEST_SEQUENCE else _any_order(aligned, same_page)
