"""Collocations: phrases whose words occur together more often than their parts explain.

First all words are counted.  A phrase of ``n`` uses has only words of ``n`` uses or more,
so a bit filter of fixed size, filled by a hash of every frequent word, lets most other phrases
be skipped at once; a word that passes by accident costs time and changes nothing.

Every task counts its phrases in a HAT-trie over word numbers.  Small subtrees are hash
containers for whole phrases; one that grows too large bursts into a node with a container per next word.
When the trie is full, whole subtrees leave as sorted runs.  All runs of one range of first
two words meet in one task, which adds them up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.llm.memory import releasing
from estrela.llm.streams import sorted_groups
from estrela.llm.words import Words, bits_set, mix, split_words, text_bytes, text_slices
from estrela.session import materialize

#: Spaces separate words; punctuation and line ends also separate pieces, which phrases don't cross.
SPACES, PIECE_ENDS = b" \t", b".,;:!?\n\v\f\r"
_ENDS = [bytes([code]) for code in PIECE_ENDS]
#: Words of the longest phrase.
LONGEST = 3
#: Text counted at once, in bytes.
SLICE_BYTES = 1 << 20
#: Bits of the filter of frequent words, and the parts it is built in, as powers of two.
FILTER_BITS, FILTER_PARTS = 26, 6
#: A word number takes so many bits; three of them fit a signed 64-bit integer.
NUMBER_BITS = 21
#: Words whose phrases are counted at once, and numbered words at which a trie is emptied.
WORDS_AT_ONCE, NUMBERED_WORDS = 1 << 20, 1 << 19
#: Phrases that a trie holds, and those that a hash container holds before it bursts.
TRIE_PHRASES, CONTAINER_PHRASES = 400_000, 4_096
#: Phrases aimed at in one range of prefixes.
RANGE_PHRASES = 1_000_000
#: Parts that rank a language's phrases before the best of all are ranked.
RANKING_PARTS = 64


class PhraseTrie:
    """Counts phrases, given as word numbers; an absent last word is 0."""

    def __init__(self, burst_at: int = CONTAINER_PHRASES):
        self.burst_at, self.size = burst_at, 0
        self.subtrees: dict[int, dict] = {}
        self.burst: set[int] = set()

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of distinct phrases, packed in order of their words."""
        rest_bits = NUMBER_BITS * (LONGEST - 1)
        heads = phrases >> rest_bits
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(heads)) + 1, [len(heads)])).tolist()
        rests, counts = (phrases & ((1 << rest_bits) - 1)).tolist(), counts.tolist()
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start < stop:
                self._add_subtree(int(heads[start]), rests[start:stop], counts[start:stop])

    def _add_subtree(self, head: int, rests: list[int], counts: list[int]) -> None:
        tree = self.subtrees.setdefault(head, {})
        if head in self.burst:
            for rest, count in zip(rests, counts):
                container = tree.setdefault(rest >> NUMBER_BITS, {})
                self.size -= len(container)
                last = rest & ((1 << NUMBER_BITS) - 1)
                container[last] = container.get(last, 0) + count
                self.size += len(container)
            return
        self.size -= len(tree)
        for rest, count in zip(rests, counts):
            tree[rest] = tree.get(rest, 0) + count
        self.size += len(tree)
        if len(tree) > self.burst_at:
            self._split(head, tree)

    def _split(self, head: int, container: dict[int, int]) -> None:
        node: dict[int, dict[int, int]] = {}
        for rest, count in container.items():
            node.setdefault(rest >> NUMBER_BITS, {})[rest & ((1 << NUMBER_BITS) - 1)] = count
        self.subtrees[head] = node
        self.burst.add(head)

    def spill(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out every subtree as a run of packed phrases and their counts."""
        while self.subtrees:
            head, tree = self.subtrees.popitem()
            parts = [(second << NUMBER_BITS, last) for second, last in tree.items()] if head in self.burst else [(0, tree)]
            phrases = np.concatenate([np.fromiter(c, np.int64, len(c)) + base for base, c in parts])
            counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for _, c in parts])
            yield phrases + (head << NUMBER_BITS * (LONGEST - 1)), counts
        self.burst.clear()
        self.size = 0


def _text_runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole documents and their first row; a long document comes in several runs.

    It is cut after the end of a piece, so no phrase is lost.
    """
    for row, run in text_slices(texts, SLICE_BYTES):
        data = text_bytes(run)[0]
        if len(data) <= SLICE_BYTES:
            yield row, run
            continue
        text, start = data.tobytes(), 0
        while start < len(text):
            limit = start + SLICE_BYTES
            cut = max(text.rfind(end, start, limit) for end in _ENDS)
            if cut < 0:
                later = [text.find(end, limit) for end in _ENDS]
                cut = min((at for at in later if at >= 0), default=len(text))
            yield row, pa.array([text[start : cut + 1].decode()], pa.large_string())
            start = cut + 1


def _language_keys(languages: pa.Array) -> np.ndarray:
    """A number for the language of every row."""
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(blake2b(str(v).encode(), digest_size=8).digest()) for v in coded.dictionary.to_pylist()]
    return np.array(keys, dtype=np.uint64)[coded.indices.to_numpy()]


def _word_ids(texts: pa.Array, languages: np.ndarray) -> tuple[np.ndarray, Words]:
    """Ids of all words, which differ between languages and are never 0."""
    words = split_words(texts, SPACES + PIECE_ENDS)
    return mix(words.hashes ^ np.repeat(languages, words.counts())) | np.uint64(1), words


@releasing
def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every run with their uses; id 0 stands for all words of a language."""
    for batch in batches:
        keys = _language_keys(batch["lang"])
        for row, texts in _text_runs(batch["text"]):
            langs = batch["lang"].slice(row, len(texts))
            ids, words = _word_ids(texts, keys[row : row + len(texts)])
            found, example, uses = np.unique(ids, return_index=True, return_counts=True)
            data = text_bytes(texts)[0].tobytes().lower()
            spans = zip(words.starts[example].tolist(), words.ends[example].tolist())
            owners = np.searchsorted(words.first, example, side="right") - 1
            totals = pa.table({"lang": langs, "uses": words.counts()}).group_by("lang").aggregate([("uses", "sum")])
            none = totals.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([langs.take(pa.array(owners)), totals["lang"].combine_chunks()]),
                    pa.array(np.concatenate((found.view(np.int64), np.zeros(none, np.int64)))),
                    pa.array([data[a:b].decode() for a, b in spans] + [""] * none, pa.string()),
                    pa.array(np.concatenate((uses, totals["uses_sum"].to_numpy()))),
                ],
                names=["lang", "id", "word", "uses"],
            )


@releasing
def _filter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits that the ids of a partition set, one row per part of the filter."""
    inside = FILTER_BITS - FILTER_PARTS
    parts: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(1 << inside, dtype=bool))
    for batch in batches:
        slots = (batch["id"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        for part in np.unique(slots >> inside).tolist():
            parts[part][slots[slots >> inside == part] & ((1 << inside) - 1)] = True
    for part, bits in parts.items():
        yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(bits).tobytes()]})


def _frequent_filter(words: DataFrame) -> np.ndarray:
    """A bit for every value of the first ``FILTER_BITS`` bits of an id, set if a word has it."""
    part = F.shiftrightunsigned("id", 64 - FILTER_PARTS)
    rows = words.select("id").repartition(part).mapInArrow(_filter_parts, "part bigint, bits binary")
    out = np.zeros((1 << FILTER_PARTS, 1 << (FILTER_BITS - FILTER_PARTS - 3)), dtype=np.uint8)
    for row in rows.toLocalIterator():
        out[row["part"]] |= np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _in_filter(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return bits_set(bits, (ids >> np.uint64(64 - FILTER_BITS)).astype(np.int64))


def _phrases(ids: np.ndarray, follows: np.ndarray, frequent: np.ndarray, stop: int) -> Iterator[list[np.ndarray]]:
    """Word ids of all phrases that start before ``stop``: the first words, the second ones and so on."""
    whole = frequent
    for size in range(2, LONGEST + 1):
        whole = whole[: max(len(ids) - size + 1, 0)] & follows[size - 1 :] & frequent[size - 1 :]
        at = np.flatnonzero(whole[:stop])
        yield [ids[at + k] for k in range(size)]


@releasing
def _phrase_runs(batches: Iterator[pa.RecordBatch], bits: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of counted phrases, one row per run and range of prefixes."""
    trie, numbers = PhraseTrie(), {}
    for batch in batches:
        keys = _language_keys(batch["lang"])
        for row, texts in _text_runs(batch["text"]):
            all_ids, words = _word_ids(texts, keys[row : row + len(texts)])
            data = text_bytes(texts)[0]
            pieces = np.cumsum(np.isin(data, np.frombuffer(PIECE_ENDS, np.uint8)), dtype=np.int64)[words.starts]
            follows = np.ones(len(all_ids), dtype=bool)  # the word before, in the same piece
            follows[1:] = pieces[1:] == pieces[:-1]
            follows[words.first[:-1][words.counts() > 0]] = False
            frequent = _in_filter(bits, all_ids)
            for at in range(0, len(all_ids), WORDS_AT_ONCE):
                some = slice(at, at + WORDS_AT_ONCE + LONGEST - 1)
                known, places = np.unique(all_ids[some][frequent[some]], return_inverse=True)
                codes = np.zeros(len(all_ids[some]), dtype=np.int64)
                codes[frequent[some]] = np.array(
                    [numbers.setdefault(i, len(numbers) + 1) for i in known.tolist()], dtype=np.int64
                )[places]
                packed = [
                    sum(column << NUMBER_BITS * (LONGEST - 1 - k) for k, column in enumerate(columns))
                    for columns in _phrases(codes, follows[some], frequent[some], WORDS_AT_ONCE)
                ]
                trie.add(*np.unique(np.concatenate(packed), return_counts=True))
                if trie.size > TRIE_PHRASES or len(numbers) > NUMBERED_WORDS:
                    yield from _spilled(trie, numbers, ranges)
    yield from _spilled(trie, numbers, ranges)


def _spilled(trie: PhraseTrie, numbers: dict[int, int], ranges: int) -> Iterator[pa.RecordBatch]:
    """Empty a trie and its word numbers into one sorted run for every range of prefixes."""
    runs = list(trie.spill())
    if runs:
        packed, uses = (np.concatenate(columns) for columns in zip(*runs))
        names = np.concatenate((np.zeros(1, np.uint64), np.fromiter(numbers, np.uint64, len(numbers))))
        columns = [
            names[(packed >> NUMBER_BITS * (LONGEST - 1 - k)) & ((1 << NUMBER_BITS) - 1)] for k in range(LONGEST)
        ]
        part = (mix(columns[0] ^ mix(columns[1])) % np.uint64(ranges)).astype(np.int64)
        order = np.lexsort((*reversed(columns), part))
        part = part[order]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
        offsets = pa.array(cuts, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order].view(np.int64))) for c in (*columns, uses)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[cuts[:-1]]), *lists], names=["part", *_WORD_COLUMNS, "uses"]
        )
    numbers.clear()


_WORD_COLUMNS = [f"word{k + 1}" for k in range(LONGEST)]


@releasing
def _merged(batches: Iterator[pa.RecordBatch], least_uses: int) -> Iterator[pa.RecordBatch]:
    """Add up the runs of each range of prefixes; phrases of few uses are left out."""
    for group in sorted_groups(batches, ["part"]):
        columns = [group[c].combine_chunks().flatten().to_numpy() for c in (*_WORD_COLUMNS, "uses")]
        order = np.lexsort(columns[-2::-1])
        *words, uses = (c[order] for c in columns)
        new = np.ones(len(uses), dtype=bool)
        new[1:] = np.any([w[1:] != w[:-1] for w in words], axis=0)
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(uses, starts)
        enough = totals >= least_uses
        found = np.stack([w[starts[enough]] for w in words], axis=1)
        sizes = np.concatenate(([0], np.cumsum((found != 0).sum(axis=1))))
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(found[found != 0])), pa.array(totals[enough])],
            names=["words", "a"],
        )


def _outside_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer phrase with ``percent`` hundredths of their uses contains."""
    shorter = """flatten(transform(sequence(2, size(words) - 1), n ->
        transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"""
    longest = (
        phrases.where("size(words) > 2")
        .select(F.explode(F.expr(shorter)).alias("words"), F.col("a").alias("longer"))
        .groupBy("words")
        .agg(F.max("longer").alias("longer"))
    )
    kept = F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))
    return phrases.join(longest, "words", "left").where(kept).select("words", "a")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Every phrase with its lowest-scoring cut into two parts."""
    parts = phrases.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    for name, part in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words))")):
        parts = parts.withColumn("part", F.expr(part)).join(counts.toDF("part", name), "part").drop("part")
    a, left, right = (f"CAST({c} AS DECIMAL(19, 0))" for c in "alr")
    score = F.expr(f"({a} * {a} * 1000000BD) div ({left} * {right})").alias("score")
    return parts.groupBy("words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``lang`` and ``phrase``, the words as text."""
    named = phrases.select("*", F.posexplode("words").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
    return named.groupBy(*phrases.columns, "lang").agg(F.array_join(ordered, " ").alias("phrase"))


def collocations(docs: DataFrame, least_uses: int = 10, inside_percent: int = 50, best: int = 2_000) -> DataFrame:
    """The ``best`` collocations of two or three words of every language of ``docs (text, lang)``.

    Words are lower-cased in ``A-Z`` and lie between spaces and tabs; punctuation and line
    ends close a piece of text, and phrases stay within pieces.  A phrase counts
    with ``least_uses`` or more, overlapping ones included.  Cutting it in two gives parts with ``l``
    and ``r`` uses and a score of ``a * a / (l * r)`` in millionths, rounded down; the lowest-scoring
    cut counts, the first of equal ones.  A phrase is left out if a longer one that contains it has at least
    ``inside_percent`` hundredths of its uses.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of the
    language.  Ties are ranked by uses, then by phrase in byte order.  A null language is
    ``und``; a null or empty text has no words.  Repeated rows count as often as they occur.  Without
    frequent phrases, the result is empty.  Other columns are ignored.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialize(
        texts.mapInArrow(_word_counts, "lang string, id bigint, word string, uses bigint")
        .groupBy("lang", "id", "word")
        .agg(F.sum("uses").alias("uses"))
        .where(f"id = 0 OR uses >= {int(least_uses)}")
    )
    totals = words.where("id = 0").select("lang", F.col("uses").alias("n"))
    words = words.where("id <> 0")
    ranges = 1 + int(totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) * (LONGEST - 1) // RANGE_PHRASES
    bits = _frequent_filter(words)
    run_type = ", ".join(f"{c} array<bigint>" for c in (*_WORD_COLUMNS, "uses"))
    phrases = materialize(
        texts.mapInArrow(lambda batches: _phrase_runs(batches, bits, ranges), f"part bigint, {run_type}")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(lambda batches: _merged(batches, least_uses), "words array<bigint>, a bigint")
    )
    counts = phrases.union(words.select(F.array("id"), "uses"))
    scored = _spelled(_scored(_outside_longer(phrases, inside_percent), counts), words)
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    ranked = (
        scored.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        .where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= best)
    )
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
