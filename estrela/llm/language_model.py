"""Language-model scores of a whole corpus, learned from the same corpus.

The model is a weighted backoff automaton.  Its states are the runs of up to two words seen in
training.  A word seen after a state leaves by an arc that bears its smoothed
probability; any other word follows the failure arc to the state without the first word, whose weight
is what that state leaves to shorter histories.  A text is read once from left to right, and the
weights on its way add up to its log-probability.

Every run of up to three words counts, however rare, and counts grow with the corpus, so
they are never held in one place.  Documents are read in blocks, and each block is stored as
its distinct words and the places where they stand.  A block asks for the counts of
its distinct runs in parcels, one for each range of their hashes.  A shuffle by range brings the
parcels of all blocks together and adds them up, and a shuffle by block takes the totals back, from which
the block builds the part of the automaton that its texts pass.

A run of three words can only occur in another block if both its pairs do.  So words and
pairs are asked for first, and a bit filter of the pairs that several blocks have then rules
out most runs of three.  The filter has a fixed size: in a very large corpus it
rules out fewer, and the scores stay the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.memory import releasing
from estrela.llm.words import bits_set, split_words, text_slices, window_hashes
from estrela.session import materialize

#: Longest run of words that is counted.
ORDER = 3
#: Taken off the count of every word and given to the words never seen.
DISCOUNT = 0.5
#: Uses of a history at which its own counts weigh as much as the shorter history.
PRIOR_USES = 2.0
#: Stand for the start and the end of a document.
START, END = np.uint64(0x5851F42D4C957F2C), np.uint64(0x14057B7EF767814F)
#: Hashes have so many bits more than the number of runs: one run in 2**24 shares its counts with another.
SPARE_BITS = 24
#: Bits of the filter of pairs that several blocks have, as a power of two.
FILTER_BITS = 27
#: Ranges of hashes, as a power of two: at least so many, and more from so many runs in each.
LEAST_RANGE_BITS, RANGE_RUNS = 10, 1 << 22
#: Text whose distinct words are counted together, in bytes.
BLOCK_BYTES = 1 << 22

_BLOCK_TYPE = (
    "block bigint, doc_ids array<bigint>, held_out array<boolean>, counts array<bigint>, "
    "codes binary, words array<bigint>, n_tokens bigint, n_trained bigint"
)
_PARCEL_TYPE = "range bigint, block bigint, n bigint, runs binary, uses binary"
_TOTAL_TYPE = "block bigint, range bigint, n bigint, totals binary, new_words bigint, shared_pairs binary"
_DOCUMENT_TYPE = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double, score double, new_words bigint"
)


@releasing
def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of every block."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        held_out = batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        for row, texts in text_slices(batch["text"], BLOCK_BYTES):
            parts = [split_words(some) for _, some in text_slices(texts)]
            counts = np.concatenate([p.counts() for p in parts])
            outside = held_out[row : row + len(texts)]
            known, codes, uses = np.unique(
                np.concatenate([p.hashes for p in parts]), return_inverse=True, return_counts=True
            )
            # Frequent words get small numbers, which take less room.
            order = np.argsort(-uses)
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            columns = {
                "block": block,
                "doc_ids": batch["doc_id"].slice(row, len(texts)),
                "held_out": pa.array(outside),
                "counts": pa.array(counts),
                "codes": _pack(rank[codes]),
                "words": pa.array(known[order].view(np.int64)),
                "n_tokens": int((counts + 1).sum()),
                "n_trained": int((counts + 1)[~outside].sum()),
            }
            yield pa.RecordBatch.from_arrays([_one_row(c) for c in columns.values()], names=list(columns))
            block += 1


def _one_row(value) -> pa.Array:
    """A column of one row: a list of all values of an array, or a single value."""
    if isinstance(value, pa.Array):
        return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value)
    return pa.array([value])


def _block_arrays(blocks: pa.Table | pa.RecordBatch, row: int) -> dict[str, np.ndarray]:
    """One block row as arrays, without Python objects for its many values."""
    out = {}
    for name in blocks.schema.names:
        value = blocks[name][row]
        if isinstance(value, pa.ListScalar):
            out[name] = value.values.to_numpy(zero_copy_only=False)
        elif name == "codes":
            out[name] = _unpack(value, int(out["counts"].sum()), np.int64)
    return out


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, first bytes together, then second bytes and so on."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, n: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).reshape(-1)


@dataclass(frozen=True)
class _Keys:
    """How runs are named: bits of a hash, and those of them that choose a range."""

    bits: int
    range_bits: int

    def of(self, hashes: np.ndarray, words: np.ndarray | bool) -> np.ndarray:
        """Only single words have odd keys."""
        return ((hashes >> np.uint64(65 - self.bits)) << np.uint64(1)) | np.asarray(words).astype(np.uint64)

    def top(self, keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys >> np.uint64(self.bits - bits)).astype(np.int64)


@dataclass(frozen=True)
class _Runs:
    """The distinct runs of a block in order of their keys, and where they stand.

    Tokens are the words with a start and an end around each document, which begins at
    ``starts``.  Row ``k`` of ``places`` has, for every token, the number of the run of ``k + 1``
    tokens that ends there, or -1 if that would reach over the start.  ``size``,
    ``shorter`` and ``history`` say of every run how long it is, and which runs are left without its
    first and without its last token.
    """

    keys: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    size: np.ndarray
    shorter: np.ndarray
    history: np.ndarray

    @classmethod
    def of_block(cls, block: dict, naming: _Keys) -> _Runs:
        codes, counts = block["codes"], block["counts"]
        starts = np.concatenate(([0], np.cumsum(counts + 2)))
        tokens = np.empty(starts[-1], dtype=np.uint64)
        tokens[starts[:-1]], tokens[starts[1:] - 1] = START, END
        words = np.arange(len(codes)) + np.repeat(2 * np.arange(len(counts)) + 1, counts)
        tokens[words] = block["words"].view(np.uint64)[codes]
        whole = np.ones((ORDER, len(tokens)), dtype=bool)
        is_word = np.ones(len(tokens), dtype=bool)
        is_word[starts[:-1]] = False
        keys = [naming.of(tokens, is_word)]
        for k in range(1, ORDER):
            for place in range(k):  # every document has two tokens or more
                whole[k, starts[:-1] + place] = False
            ends = np.zeros(len(tokens), dtype=np.uint64)
            ends[k:] = window_hashes(tokens, tuple(range(k + 1)))
            keys.append(naming.of(ends[whole[k]], False))
        keys, numbers = np.unique(np.concatenate(keys), return_inverse=True)
        places = np.full(whole.shape, -1, dtype=np.int32)
        places[whole] = numbers
        size, shorter, history = (np.zeros(len(keys), dtype=np.int32) for _ in range(3))
        size[places[0]] = 1
        for k in range(1, ORDER):
            at = np.flatnonzero(whole[k])
            run = places[k, at]
            size[run], shorter[run], history[run] = k + 1, places[k - 1, at], places[k - 1, at - 1]
        return cls(keys, places, starts, size, shorter, history)

    def asked(self, naming: _Keys, shared_pairs: np.ndarray | None) -> np.ndarray:
        """Runs to ask for: words and pairs at first, then those of three that other blocks may have."""
        if shared_pairs is None:
            return np.flatnonzero(self.size < ORDER)
        elsewhere = bits_set(shared_pairs, naming.top(self.keys, FILTER_BITS))
        return np.flatnonzero((self.size == ORDER) & elsewhere[self.shorter] & elsewhere[self.history])

    def own_uses(self, held_out: np.ndarray) -> np.ndarray:
        """Uses of every run in the training documents of its block."""
        trained = self.places[:, np.repeat(~held_out, np.diff(self.starts))]
        return np.bincount(trained[trained >= 0], minlength=len(self.keys))


@releasing
def _parcels(
    batches: Iterator[pa.RecordBatch], naming: _Keys, shared_pairs: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """The runs that every block asks for, with their uses in it, by range of keys."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = _block_arrays(batch, row)
            runs = _Runs.of_block(block, naming)
            asked = runs.asked(naming, shared_pairs)
            if not len(asked):
                continue
            keys, uses = runs.keys[asked], runs.own_uses(block["held_out"])[asked]
            ranges = naming.top(keys, naming.range_bits)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(ranges)) + 1, [len(keys)]))
            spans = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ranges[cuts[:-1]]),
                    pa.array(np.full(len(spans), batch["block"][row].as_py())),
                    pa.array(np.diff(cuts)),
                    pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                    pa.array([_pack(uses[a:b]) for a, b in spans], pa.binary()),
                ],
                names=["range", "block", "n", "runs", "uses"],
            )


def _add_up(parcels: pa.Table, naming: _Keys) -> pa.Table:
    """Answer all parcels of one range with the uses of their runs in the whole corpus.

    The first answer also has the range's part of the filter of shared pairs.
    """
    sizes = parcels["n"].to_pylist()
    runs = [np.cumsum(_unpack(p, n, np.uint64), dtype=np.uint64) for p, n in zip(parcels["runs"], sizes)]
    uses = [_unpack(p, n, np.int64) for p, n in zip(parcels["uses"], sizes)]
    distinct, numbers, blocks = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    totals = np.bincount(numbers, np.concatenate(uses)).astype(np.int64)
    new_words = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    inside = 1 << (FILTER_BITS - naming.range_bits)
    shared = np.zeros(inside, dtype=bool)
    shared[naming.top(distinct[blocks > 1], FILTER_BITS) % inside] = True
    answers = np.split(totals[numbers], np.cumsum(sizes)[:-1])
    others = len(sizes) - 1
    return pa.table(
        {
            "block": parcels["block"],
            "range": parcels["range"],
            "n": parcels["n"],
            "totals": pa.array([_pack(a) for a in answers], pa.binary()),
            "new_words": [new_words] + [0] * others,
            "shared_pairs": pa.array([np.packbits(shared).tobytes()] + [None] * others, pa.binary()),
        }
    )


def _totals(parcels: DataFrame, naming: _Keys) -> DataFrame:
    return materialize(parcels.groupBy("range").applyInArrow(lambda table: _add_up(table, naming), _TOTAL_TYPE))


def _pair_filter(totals: DataFrame, naming: _Keys) -> np.ndarray:
    """The filter of pairs that several blocks have, put together from its parts."""
    bits = np.zeros((1 << naming.range_bits, 1 << (FILTER_BITS - naming.range_bits - 3)), dtype=np.uint8)
    for row in totals.where("shared_pairs IS NOT NULL").select("range", "shared_pairs").toLocalIterator():
        bits[row["range"]] = np.frombuffer(row["shared_pairs"], np.uint8)
    return bits.reshape(-1)


@dataclass(frozen=True)
class Automaton:
    """The states and arcs of some runs.

    ``known`` runs are arcs from their history, with a log-probability in ``arcs``.  As
    states, runs have the weight of their failure arc in ``failures``; it leads to the run in ``shorter``.
    """

    known: np.ndarray
    arcs: np.ndarray
    failures: np.ndarray

    @classmethod
    def build(cls, runs: _Runs, uses: np.ndarray, tokens: int) -> Automaton:
        """Smooth counts by those of shorter histories.  Unknown words count as certain: their
        share of all tokens is a factor that does not depend on the history."""
        known = uses > 0
        chance = np.where(known, np.maximum(uses - DISCOUNT, DISCOUNT) / max(tokens, 1), 1.0)
        for size in range(2, ORDER + 1):
            run = np.flatnonzero(runs.size == size)
            prior = PRIOR_USES * chance[runs.shorter[run]]
            chance[run] = (uses[run] + prior) / (uses[runs.history[run]] + PRIOR_USES)
        return cls(known, np.log10(chance), np.log10(PRIOR_USES / (uses + PRIOR_USES)))

    def read(self, places: np.ndarray) -> np.ndarray:
        """What every token adds to the log-probability of its text.

        The state before a token is the run of two tokens that ends there.  All tokens take a step at
        once: those whose arc exists take it, and the others follow their failure arc.
        """
        weights = np.zeros(places.shape[1])
        waiting = np.arange(places.shape[1])
        for k in reversed(range(ORDER)):
            here = waiting[places[k, waiting] >= 0]
            arc = places[k, here]
            found = self.known[arc] if k else np.ones(len(here), dtype=bool)
            weights[here[found]] += self.arcs[arc[found]]
            failed = here[~found]
            weights[failed] += self.failures[places[k - 1, failed - 1]]
            waiting = np.concatenate((waiting[places[k, waiting] < 0], failed))
        return weights


def _score_block(
    blocks: pa.Table, answers: pa.Table, naming: _Keys, shared_pairs: np.ndarray, tokens: int
) -> pa.Table:
    """Score the documents of one block, given the corpus counts of the runs it asked for."""
    block = _block_arrays(blocks, 0)
    runs = _Runs.of_block(block, naming)
    uses = runs.own_uses(block["held_out"])  # complete for runs that no other block has
    for step, bits in enumerate((None, shared_pairs)):
        some = answers.filter(pc.equal(answers["step"], step)).sort_by("range")
        totals = [_unpack(p, n, np.int64) for p, n in zip(some["totals"], some["n"].to_pylist())]
        uses[runs.asked(naming, bits)] = np.concatenate([np.zeros(0, np.int64), *totals])
    weights = Automaton.build(runs, uses, tokens).read(runs.places)
    word_uses = uses[runs.places[0]]

    def per_document(values: np.ndarray) -> np.ndarray:
        values[runs.starts[:-1]] = 0  # a start is no token of the text
        return np.diff(np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))[runs.starts])

    n_documents = len(runs.starts) - 1
    return pa.table(
        {
            "doc_id": blocks["doc_ids"][0].values,
            "held_out": blocks["held_out"][0].values,
            "n_tokens": np.diff(runs.starts) - 1,
            "n_known": per_document((word_uses > 0).astype(np.int64)),
            "logs": per_document(np.log10(word_uses + 0.1)),
            "score": per_document(weights),
            "new_words": [sum(answers["new_words"].to_pylist())] + [0] * (n_documents - 1),
        }
    )


def score_corpus(docs: DataFrame) -> DataFrame:
    """Score ``docs (doc_id, text, held_out)`` by a model of those that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for every row.  Tokens are the lower-cased words and one end per
    document; ``n_known`` of them occur in the ``train_tokens`` training tokens.
    ``base_score`` is the log10 probability of the tokens one by one, with 0.1
    added to each count, and ``score`` that of each token after the two before it,
    in which all words never seen in training are one word.  An empty or null text
    has its end only; without training documents every word is unseen.
    """
    blocks = materialize(docs.select("doc_id", "text", "held_out").mapInArrow(_word_blocks, _BLOCK_TYPE))
    everywhere, tokens = blocks.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_trained"), F.lit(0))
    ).first()
    runs = ORDER * everywhere
    range_bits = min(max(LEAST_RANGE_BITS, (runs // RANGE_RUNS).bit_length()), FILTER_BITS - 3)
    naming = _Keys(min(64, max(32, runs.bit_length() + SPARE_BITS)), range_bits)
    first = _totals(blocks.mapInArrow(lambda batches: _parcels(batches, naming), _PARCEL_TYPE), naming)
    shared = _pair_filter(first, naming)
    second = _totals(blocks.mapInArrow(lambda batches: _parcels(batches, naming, shared), _PARCEL_TYPE), naming)
    answers = first.withColumn("step", F.lit(0)).union(second.withColumn("step", F.lit(1))).drop("shared_pairs")
    scored = materialize(
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(lambda left, right: _score_block(left, right, naming, shared, tokens), _DOCUMENT_TYPE)
    )
    distinct = scored.agg(F.coalesce(F.sum("new_words"), F.lit(0))).first()[0]
    # All unseen words together have what the discount took off the others.
    unseen = max(DISCOUNT * distinct, DISCOUNT) / max(tokens, 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(tokens + 0.1 * (distinct + 1))).alias("base_score"),
        (F.col("score") + (F.col("n_tokens") - F.col("n_known")) * math.log10(unseen)).alias("score"),
    )
