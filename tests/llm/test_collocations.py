"""Collocations against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from estrela.llm import collocations


def plain_collocations(rows, least_uses, percent, best):
    uses, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                uses[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in uses.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least_uses}
        scored = []
        for phrase, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) == 3 and len(phrase) == 2 and phrase in (q[:2], q[1:])]
            if any(100 * b >= percent * a for b in longer):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_match_plain_count(spark, seed):
    choose = random.Random(seed)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    words = ["The", "the", "Éa", "éa", "b", "c", "dd", "x-y", "'q'", "\x1f", "😀"]
    rows = [
        ("".join(choose.choice(words) + choose.choice(marks) for _ in range(choose.randint(0, 90))), lang)
        for lang in ["en", "en", "de", None, "und"] * 8
    ]
    rows += [(None, "en"), ("", "en"), (" . ", "de"), ("a b", ""), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int")
    found = collocations.collocations(docs, least_uses=4, best=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 50, 40)


def test_no_documents_and_no_frequent_phrase(spark):
    columns = "text string, lang string"
    assert collocations.collocations(spark.createDataFrame([], columns)).count() == 0
    assert collocations.collocations(spark.createDataFrame([("one two", "en")], columns)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 4_000_000_007, 9_000_000_011, 5_000_000_029
    phrases = spark.createDataFrame([([1, 2], a)], "words array<bigint>, a bigint")
    counts = spark.createDataFrame([([1], left), ([2], right)], "words array<bigint>, uses bigint")
    cut = collocations._scored(phrases, counts).first()["cut"]
    assert (cut["score"], cut["l"], cut["r"]) == (10**6 * a * a // (left * right), left, right)


def test_trie_counts_survive_bursts():
    choose = random.Random(3)
    phrases = [(choose.randint(1, 3), choose.randint(1, 9), choose.choice([0, *range(1, 99)])) for _ in range(3_000)]
    packed = np.array([(a << 42) | (b << 21) | c for a, b, c in phrases])
    trie = collocations.PhraseTrie(burst_at=50)
    for start in range(0, len(packed), 700):
        trie.add(*np.unique(packed[start : start + 700], return_counts=True))
    expected = Counter(packed.tolist())
    assert trie.burst and trie.size == len(expected)
    found = Counter()
    for some, counts in trie.spill():
        found.update(dict(zip(some.tolist(), counts.tolist())))
    assert found == expected and not trie.subtrees and trie.size == 0


def test_long_texts_are_cut_after_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 10)
    texts = pa.array(["a b. c", None, "é é é é é. ü ü, long piece without end", "abcdefghijklmnopqrst! x", ""])
    runs = [(row, run.to_pylist()) for row, run in collocations._text_runs(texts)]
    assert all(len(run) == 1 or sum(len((t or "").encode()) for t in run) <= 10 for _, run in runs)
    whole = defaultdict(str)
    for row, run in runs:
        for k, text in enumerate(run):
            whole[row + k] += text or ""
    assert [whole[i] for i in range(5)] == [t or "" for t in texts.to_pylist()]
    assert (3, ["abcdefghijklmnopqrst!"]) in runs
