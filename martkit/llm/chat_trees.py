"""Format chats for training, with turns that several conversations share written once.

Conversations are sorted by the hashes of their turns, so those with the same beginning are
neighbours, and neighbours are packed into prefix trees of bounded size. A pack's text is its
tree's turns, depth first. Each turn has the position of its first character within its
conversation and the intervals of the pack that it may attend to: its ancestors, joined where
they touch. A shared turn is repeated only where a pack is full.

A turn is written as ``<turn ROLE>``, line feed, text, line feed, ``</turn>``, line feed. Angle
brackets and backslashes inside roles and texts are escaped, so no text can look like markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.scratch import materialise

#: A pack closes once so many characters were added to its first conversation, or so many conversations.
PACK_CHARS = 200_000
PACK_CONVERSATIONS = 10_000
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g", "\n": "\\n"}
TURN = re.compile(r"<turn ([^<>]*)>\n([^<>]*)\n</turn>\n")

INTERVAL = "struct<start: int, end: int>"
SEGMENT = f"struct<start: int, end: int, position: int, learn: {INTERVAL}, attends: array<{INTERVAL}>>"


def escape(text: str) -> str:
    """Text without markup characters; line feeds stay."""
    return text.replace("\\", ESCAPES["\\"]).replace("<", ESCAPES["<"]).replace(">", ESCAPES[">"])


def unescape(text: str) -> str:
    plain = {v: k for k, v in ESCAPES.items()}
    return re.sub(r"\\.", lambda found: plain[found[0]], text)


class Pack:
    """A prefix tree of conversations, written out while it grows.

    Conversations come in sorted order, so the tree's open path is the last one added.
    """

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.first = 0  # characters of the first conversation
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turn and segment number

    def add(self, conv_id, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.path.append((turn, self.write(*turn)))
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})
        self.first = self.first or self.length

    def is_full(self) -> bool:
        """Whether the next conversation should start a new pack.

        The first conversation doesn't count: a new pack would write the turns it shares again.
        """
        return self.length - self.first >= PACK_CHARS or len(self.conversations) >= PACK_CONVERSATIONS

    def write(self, role: str, text: str) -> int:
        head, body = f"<turn {escape(role).replace('\n', ESCAPES['\n'])}>\n", escape(text)
        start, position, attends = self.length, 0, []
        if self.path:
            parent = self.segments[self.path[-1][1]]
            position = parent["position"] + parent["end"] - parent["start"]
            attends = [dict(i) for i in parent["attends"]]
            if attends and attends[-1]["end"] == parent["start"]:
                attends[-1]["end"] = parent["end"]
            else:
                attends.append({"start": parent["start"], "end": parent["end"]})
        self.parts += [head, body, "\n</turn>\n"]
        self.length += len(head) + len(body) + len("\n</turn>\n")
        begin = start + len(head)
        learn = {"start": begin, "end": begin + (len(body) if role == "assistant" else 0)}
        self.segments.append(
            {"start": start, "end": self.length, "position": position, "learn": learn, "attends": attends}
        )
        return len(self.segments) - 1

    def row(self) -> dict:
        return {"text": "".join(self.parts), "segments": self.segments, "conversations": self.conversations}


def _pack(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for row in batch.slice(at, 100).to_pylist():
                    pack.add(row["conv_id"], [(t["role"], t["text"]) for t in row["turns"]])
                    if pack.is_full():
                        yield pa.RecordBatch.from_pylist([pack.row()], schema)
                        pack = Pack()
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    return run


def pack_conversations(turns: DataFrame) -> DataFrame:
    """Pack all conversations into prefix trees.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are ordered by number, missing numbers last, equal numbers by role and text; repeated rows
    are turns of their own, and null roles and texts count as empty. Null ids form one
    conversation. An empty table gives an empty result. One conversation must fit a task's
    memory; the number of conversations that share a turn has no limit.

    Returns one row per pack: its ``text``; its ``segments``, one per turn, with ``start`` and
    ``end`` in the text, the ``position`` of the first character, the interval to ``learn`` (the
    text of assistant turns, else empty) and the intervals that it ``attends`` to beside itself;
    and its ``conversations``, each with the ``segment`` of its last turn.
    """
    plain = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("none"), "turn", plain("role"), plain("text"))))
    whole = materialise(
        turns.groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
        .withColumn("order", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))),
        "conversations",
    )
    kind = dict(turns.dtypes)["conv_id"]
    out = f"text string, segments array<{SEGMENT}>, conversations array<struct<conv_id: {kind}, segment: int>>"
    interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    segment = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("learn", interval), ("attends", pa.list_(interval))]
    )
    ids = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema(
        [("text", pa.string()), ("segments", pa.list_(segment)), ("conversations", pa.list_(pa.struct([("conv_id", ids), ("segment", pa.int32())])))]
    )
    return (
        whole.repartitionByRange("order", "conv_id")
        .sortWithinPartitions("order", "conv_id")
        .select("conv_id", "turns")
        .mapInArrow(_pack(schema), out)
    )


def read_conversation(text: str, starts: dict[int, dict], leaf: dict) -> tuple[str, list[tuple[str, str]], list[str]]:
    """One conversation of a pack, seen through the intervals of its last segment, ``leaf``.

    ``starts`` holds the pack's segments by their start. Returns the conversation's formatted
    text, its turns, and the texts to learn.
    """
    seen = [*leaf["attends"], {"start": leaf["start"], "end": leaf["end"]}]
    formatted = "".join(text[i["start"] : i["end"]] for i in seen)
    learned = []
    for interval in seen:
        at = interval["start"]
        while at < interval["end"]:
            segment = starts[at]
            learned.append(unescape(text[segment["learn"]["start"] : segment["learn"]["end"]]))
            at = segment["end"]
    turns = [(unescape(role), unescape(body)) for role, body in TURN.findall(formatted)]
    return formatted, turns, learned


def read_packs(packs: DataFrame) -> DataFrame:
    """Read every conversation back from its pack.

    Returns ``conv_id``, ``formatted``, ``turns`` (role and text of each) and ``learned``, the
    texts under the loss mask joined without anything between them.
    """
    kind = dict(packs.select("conversations.conv_id").dtypes)["conv_id"].removeprefix("array<").removesuffix(">")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                pack = batch.slice(at, 1).to_pylist()[0]
                starts = {s["start"]: s for s in pack["segments"]}
                rows, size = [], 0
                for conversation in pack["conversations"]:
                    leaf = pack["segments"][conversation["segment"]]
                    formatted, turns, learned = read_conversation(pack["text"], starts, leaf)
                    rows.append(
                        (conversation["conv_id"], formatted, [{"role": r, "text": t} for r, t in turns], "".join(learned))
                    )
                    size += len(formatted)
                    if size > PACK_CHARS:
                        yield _read_rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _read_rows(rows)

    return packs.mapInArrow(
        run, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, learned string"
    )


def _read_rows(rows: list[tuple]) -> pa.RecordBatch:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    ids, formatted, turns, learned = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(formatted, pa.string()), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.string())],
        ["conv_id", "formatted", "turns", "learned"],
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the packs."""
    written = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_packs(materialise(pack_conversations(turns), "chat-packs")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
