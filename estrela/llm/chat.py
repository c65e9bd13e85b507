"""Chat formatting with typed content parts.

A message is a list of parts: text, images, audio and documents.  A visitor turns
each part into text; attachments become placeholders, and their references and the
number of tokens they will take are recorded in order.  Turns are framed by marks.
Wherever a text itself holds a mark, a backslash is put into it, so texts can
neither end a turn nor forge one, and can be read back unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.streams import sorted_groups

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
#: Strings that steer a model, in this format and in other usual ones.
CONTROL = re.compile(
    r"([<\[])(\\*)(\|(?:turn|content|end|image|audio|document|im_start|im_end|endoftext)\|>|/?s>|/?INST\])"
)
_ESCAPED = re.compile(CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
_FRAME = re.compile(re.escape(TURN) + "(.*?)" + re.escape(CONTENT) + "(.*?)" + re.escape(END), re.DOTALL)

PART_TYPE = "array<struct<type: string, text: string, ref: string, width: bigint, height: bigint, seconds: double, pages: bigint>>"


def escape(text: str) -> str:
    """Put one more backslash into every control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class TokenRates:
    """Tokens that attachments take: image tiles of ``tile`` pixels, seconds of audio, pages."""

    tile: int = 28
    per_second: float = 25.0
    per_page: int = 1024


@dataclass
class PartVisitor:
    """Flattens content parts into text and collects what they attach."""

    rates: TokenRates = field(default_factory=TokenRates)
    attachments: list[dict] = field(default_factory=list)

    def visit_all(self, parts: list[dict]) -> str:
        """The text for all parts; neighbouring texts are escaped together, since they may join into a
        control string."""
        runs = []
        for is_text, run in groupby(parts, lambda part: part["type"] == "text"):
            run = list(run)
            runs += [{"type": "text", "text": "".join(p["text"] or "" for p in run)}] if is_text else run
        return "".join(map(self.visit, runs))

    def visit(self, part: dict) -> str:
        """The text for ``part``; an unknown type is an error."""
        return getattr(self, f"visit_{part['type']}")(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        tiles = [math.ceil((part[side] or 1) / self.rates.tile) for side in ("width", "height")]
        return self._attach(part, tiles[0] * tiles[1])

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, math.ceil((part["seconds"] or 0) * self.rates.per_second))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, (part["pages"] or 1) * self.rates.per_page)

    def _attach(self, part: dict, tokens: int) -> str:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})
        return f"<|{part['type']}|>"


def format_conversation(messages: list[dict], rates: TokenRates = TokenRates()) -> dict:
    """Format messages with ``role`` and ``parts``, in their order.

    ``loss`` lists the character ranges that a model is trained on: the contents of
    assistant turns.
    """
    visitor, pieces, loss, length = PartVisitor(rates), [], [], 0
    for message in messages:
        role = message["role"] or ""
        head = f"{TURN}{escape(role)}{CONTENT}"
        content = visitor.visit_all(message["parts"] or [])
        start = length + len(head)
        if role == "assistant":
            loss.append({"start": start, "stop": start + len(content)})
        pieces += [head, content, END]
        length = start + len(content) + len(END)
    return {"formatted": "".join(pieces), "loss": loss, "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation; placeholders stay in the text."""
    return [(unescape(role), unescape(content)) for role, content in _FRAME.findall(formatted)]


def text_messages(conversations: DataFrame) -> DataFrame:
    """Turn ``conversations (conv_id, turn, role, text)`` into messages with one text part each."""
    fields = {"type": F.lit("text"), "text": F.col("text")}
    names = ("type", "text", "ref", "width", "height", "seconds", "pages")
    part = F.struct(*(fields.get(name, F.lit(None)).alias(name) for name in names))
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(PART_TYPE).alias("parts"))


_FORMATTED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        (
            "attachments",
            pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])),
        ),
    ]
)


def format_chats(messages: DataFrame, rates: TokenRates = TokenRates()) -> DataFrame:
    """Format every conversation of ``messages (conv_id, turn, role, parts)``.

    Turns come in ascending order, those without a number first; turns with the
    same number are ordered by role and content.  Repeated rows are all kept, and
    rows without conv_id form one conversation.  A null text, role or part list is
    empty.  Conversations are read one after another from sorted partitions, so a
    task holds one at a time.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["conv_id"]):
            rows = group.to_pylist()
            row = {"conv_id": rows[0]["conv_id"], "n_turns": len(rows)} | format_conversation(rows, rates)
            yield pa.RecordBatch.from_pylist([row], schema=_FORMATTED)

    order = ["conv_id", "turn", "role", F.to_json("parts")]
    return (
        messages.select("conv_id", "turn", "role", "parts")
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(
            formatted,
            "conv_id bigint, n_turns bigint, formatted string, "
            "loss array<struct<start: bigint, stop: bigint>>, "
            "attachments array<struct<type: string, ref: string, tokens: bigint>>",
        )
    )


def digest_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back and report digests of their turns and trained text.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss ranges.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chat in batch.to_pylist():
                turns = read_turns(chat["formatted"])
                trained = "".join(unescape(chat["formatted"][s["start"] : s["stop"]]) for s in chat["loss"])
                rows.append(
                    {
                        "conv_id": chat["conv_id"],
                        "n_turns": len(turns),
                        "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
                        "trained": trained,
                        "formatted_chars": len(chat["formatted"]),
                    }
                )
            schema = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns", pa.string())]
            yield pa.RecordBatch.from_pylist(
                rows, schema=pa.schema([*schema, ("trained", pa.string()), ("formatted_chars", pa.int64())])
            )

    read = chats.mapInArrow(
        digests, "conv_id bigint, n_turns bigint, turns string, trained string, formatted_chars bigint"
    )
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
