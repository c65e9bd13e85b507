"""Token-id files: documents in ascending doc_id order, packed by ``simple8b``.

A file set is a folder of Parquet files whose rows are chunks of whole documents.
``part`` and ``first`` order the chunks: ``first`` is the number of ids that the
same part holds before the chunk.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.llm import simple8b
from estrela.llm.memory import releasing
from estrela.llm.words import text_bytes, text_slices

#: Text encoded into one chunk, in bytes.
CHUNK_BYTES = 4_000_000

CHUNK_SCHEMA = (
    "part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "words binary, block_offsets array<bigint>, escapes binary"
)


#: White space beyond ASCII, in UTF-8.
_WIDE_SPACE = re.compile(
    "|".join("\x85 \xa0 \u1680 \u2028 \u2029 \u202f \u205f \u3000".split(" ") + [chr(c) for c in range(0x2000, 0x200B)]).encode()
)


#: Pieces whose ids a task keeps, the longest of them in bytes, and pieces encoded at once.
REMEMBERED, REMEMBERED_BYTES, ENCODED_AT_ONCE = 400_000, 64, 10_000


@functools.cache
def load_tokenizer(path: str, special_as_text: bool = False):
    """The tokenizer at ``path``; names of special tokens in a text become their ids, or plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece and keeps the ids of pieces that it has met."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        names = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(re.escape, names)) if names and not tokenizer.encode_special_tokens else ""
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each."""
        whole = np.zeros(len(texts), dtype=bool)
        if self.special:  # a special token changes how what stands beside it is cut
            found = pc.fill_null(pc.match_substring_regex(texts, self.special), False)
            whole = found.to_numpy(zero_copy_only=False)
        pieces, counts = _pieces(texts, whole)
        coded = pieces.dictionary_encode()
        ids = self._ids(coded.dictionary).take(coded.indices)
        ends = ids.offsets.to_numpy()
        return ids.flatten().to_numpy(), np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces; those not met before are encoded."""
        place = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(pc.is_null(place))
        encoded = self._encode_new(new)
        place = place.to_numpy(zero_copy_only=False).copy()
        place[np.isnan(place)] = len(self.pieces) + np.arange(len(new))
        out = pa.concat_arrays([self.ids, encoded]).take(pa.array(place.astype(np.int64)))
        short = np.flatnonzero(pc.binary_length(new).to_numpy() <= REMEMBERED_BYTES)
        kept = pa.array(short[: REMEMBERED - len(self.pieces)])
        self.pieces = pa.concat_arrays([self.pieces, new.take(kept)])
        self.ids = pa.concat_arrays([self.ids, encoded.take(kept)])
        return out

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for start in range(0, len(pieces), ENCODED_AT_ONCE):
            some = pieces.slice(start, ENCODED_AT_ONCE).to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths[-1].sum()))
        return pa.LargeListArray.from_arrays(np.cumsum(np.concatenate(lengths)), np.concatenate(ids))


def _pieces(texts: pa.Array, whole: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where a byte-level tokenizer always separates words; also counts each text's pieces.

    Texts marked as ``whole`` are one piece.

    Such a tokenizer never joins a letter and the punctuation after it, nor a
    character and the white space after it.  Within white space only its last
    character can belong to the next word.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    space = np.zeros(n + 2, dtype=bool)  # with one place before and after the text
    space[1:-1] = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)) | ((data >= 0x1C) & (data <= 0x1F))
    opens, closes = space.copy(), space.copy()
    for start, size in _wide_spaces(data):
        opens[start + 1], closes[start + size] = True, True
    before, here, after = closes[:-2], space[1:-1], opens[2:].copy()
    after[bounds[1:][np.diff(bounds) > 0] - 1] = True  # white space ends with its text
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    mark = (data > 0x20) & (data < 0x30)
    cut = np.zeros(n + 1, dtype=bool)
    cut[:-1] = here & (~before | ~after)
    cut[1:-1] |= letter[:-1] & mark[1:]
    # A line break is never part of the word after it.
    cut[1:-1] |= (data[:-1] == 0x0A) & ~opens[2:-1]
    for text in np.flatnonzero(whole):
        cut[bounds[text] : bounds[text + 1]] = False
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(
        pa.large_string(), max(len(starts) - 1, 0), [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    )
    return pieces, np.diff(np.searchsorted(starts, bounds))


def _wide_spaces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of white space beyond ASCII."""
    if np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3)).any():
        for match in _WIDE_SPACE.finditer(data.tobytes()):
            yield match.start(), match.end() - match.start()


@releasing
def _chunks(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, special_as_text: bool
) -> Iterator[pa.RecordBatch]:
    part, first = TaskContext.get().partitionId(), 0
    encoder = PieceEncoder(load_tokenizer(path, special_as_text))
    for batch in batches:
        for row, texts in text_slices(batch["text"], CHUNK_BYTES):
            ids, lengths = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            packed = simple8b.encode(ids)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "first": first,
                        "doc_ids": batch["doc_id"].slice(row, len(texts)).to_pylist(),
                        "lengths": lengths + 1,
                        "words": packed.words.tobytes(),
                        "block_offsets": packed.block_offsets,
                        "escapes": packed.escapes.tobytes(),
                    }
                ],
                schema=_ARROW_SCHEMA,
            )
            first += len(ids)


_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("block_offsets", pa.list_(pa.int64())),
        ("escapes", pa.binary()),
    ]
)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, special_as_text: bool = False
) -> None:
    """Encode ``docs (doc_id, text)`` into a new ``folder``, in ascending doc_id order.

    Every document, empty and null texts too, ends with ``end_id``.  Documents
    without doc_id come first; those that share one are ordered by a hash of
    their text.  The name of a special token in a text becomes the id of that token,
    or with ``special_as_text`` those of its characters.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(lambda b: _chunks(b, tokenizer_path, end_id, special_as_text), CHUNK_SCHEMA).write.parquet(folder)


def read_chunk(row: dict) -> np.ndarray:
    """All ids of one chunk row."""
    return simple8b.decode(
        simple8b.Packed(
            int(np.sum(row["lengths"])),
            np.frombuffer(row["words"], np.uint64),
            np.asarray(row["block_offsets"]),
            np.frombuffer(row["escapes"], np.uint64),
        )
    )


@releasing
def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = read_chunk(row).astype("<u4")
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            data = memoryview(ids.tobytes())
            sums = [crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first"] + ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ],
                names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document of a file set lies, with a checksum of its decoded ids.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is taken
    over its ids as little-endian 32-bit integers.
    """
    chunks = spark.read.parquet(folder)
    parts = chunks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = chunks.mapInArrow(
        _documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
