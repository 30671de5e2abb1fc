r"""Format conversations for training, with shared beginnings written once.

Conversations that start with the same turns share those turns in a prefix
tree. A pack is such a tree written depth first as one text. Every turn carries
the position at which it continues its own conversation and the intervals of
its ancestors, which are all that it may attend to, so each conversation reads
as if it stood alone.

A turn is written ``<|turn|>role<|says|>text<|end|>``. Control strings inside
roles and texts get a backslash after their first character, on top of any that
stand there already, so that removing one restores the original.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows "<" or "[" in the control strings of this and other common chat templates.
_AFTER_ANGLE, _AFTER_SQUARE = r"(?:\||/?s>|</?SYS>>)", r"/?INST\]"
_PLAIN = re.compile(rf"<(?=\\*{_AFTER_ANGLE})|\[(?=\\*{_AFTER_SQUARE})")
_ESCAPED = re.compile(rf"(<(?=\\+{_AFTER_ANGLE})|\[(?=\\+{_AFTER_SQUARE}))\\")
PACK_CHARS = 1 << 20

_INTERVAL = "struct<start: int, end: int>"
_NODE = (
    f"struct<start: int, end: int, position: int, attend: array<{_INTERVAL}>, "
    f"loss: {_INTERVAL}, conversations: array<binary>>"
)


def escape(text: str) -> str:
    """The text with every control string broken by a backslash."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def write_tree(conversations: dict[bytes, list[tuple[str, str]]]) -> tuple[str, list[dict]]:
    """One text that holds all conversations, and its nodes in the order of the text.

    A node is a turn: its interval, its position in its conversation, the
    intervals of its ancestors (joined where they touch), the interval under
    the loss (the text of an assistant's turn) and the names of the
    conversations that end with it. All count code points.
    """
    root: dict = {"next": {}, "names": []}
    for name, turns in sorted(conversations.items()):
        node = root
        for turn in turns:
            node = node["next"].setdefault(turn, {"next": {}, "names": []})
        node["names"].append(name)
    pieces: list[str] = []
    nodes: list[dict] = []
    size = 0
    if root["names"]:
        nodes.append({"start": 0, "end": 0, "position": 0, "attend": [], "loss": None, "conversations": root["names"]})
    ahead = [(turn, node, 0, []) for turn, node in reversed(root["next"].items())]
    while ahead:
        (role, text), node, position, attend = ahead.pop()
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        start, end = size, size + len(head) + len(body) + len(END)
        pieces += [head, body, END]
        loss = {"start": start + len(head), "end": end - len(END)} if role == "assistant" else None
        own = {"start": start, "end": end, "position": position, "attend": attend, "loss": loss, "conversations": node["names"]}
        nodes.append(own)
        if attend and attend[-1]["end"] == start:
            seen = [*attend[:-1], {"start": attend[-1]["start"], "end": end}]
        else:
            seen = [*attend, {"start": start, "end": end}]
        ahead += [(turn, below, position + end - start, seen) for turn, below in reversed(node["next"].items())]
        size = end
    return "".join(pieces), nodes


def read_tree(text: str, nodes: list[dict]) -> Iterator[tuple[bytes, str, list[str]]]:
    """``(name, formatted text, texts under the loss)`` of every conversation in a pack.

    A conversation is what its last turn attends to, and that turn itself.
    """
    losses = {n["start"]: text[n["loss"]["start"] : n["loss"]["end"]] for n in nodes if n["loss"]}
    starts = sorted(losses)
    for node in nodes:
        if node["conversations"]:
            parts = [*node["attend"], {"start": node["start"], "end": node["end"]}]
            under = [losses[s] for p in parts for s in _between(starts, p["start"], p["end"])]
            whole = "".join(text[p["start"] : p["end"]] for p in parts)
            for name in node["conversations"]:
                yield name, whole, [unescape(t) for t in under]


def _between(values: list[int], low: int, high: int) -> list[int]:
    return values[bisect_left(values, low) : bisect_left(values, high)]


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = [t.removeprefix(TURN).split(SAYS, 1) for t in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def collect_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(key, content, turns)``: each conversation's turns in order, and a digest that equal conversations share.

    Rows with equal turn numbers are ordered by role, then text. A missing
    turn number comes first; a missing role or text is empty. Rows without a
    key form one conversation.
    """
    said = F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = turns.select(F.col(key).alias(key), F.struct(F.col(turn).alias("turn"), said.alias("said")).alias("row"))
    whole = rows.groupBy(key).agg(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["said"]).alias("turns"))
    return whole.select(key, F.unhex(F.sha2(F.to_json("turns").cast("binary"), 256)).alias("content"), "turns")


def pack_conversations(conversations: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """``(text, nodes)``: prefix trees of all distinct conversations; see :func:`write_tree`.

    ``conversations`` comes from :func:`collect_turns`. Those with one first
    turn share a pack. If they hold more than ``pack_chars`` characters, they
    are dealt over several, and each repeats the turns that its own share.
    """
    distinct = conversations.groupBy("content").agg(F.first("turns").alias("turns"))
    chars = F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + F.length(t["text"]) + F.length(t["role"]))
    sized = distinct.select("content", "turns", F.xxhash64(F.get("turns", F.lit(0))).alias("first"), chars.alias("chars"))
    packs = sized.groupBy("first").agg((F.sum("chars") / pack_chars + 1).cast("long").alias("packs"))
    # One column names a pack, so that a common first turn is dealt by pack and not by turn.
    pack = F.xxhash64("first", F.pmod(F.xxhash64("content"), F.col("packs")))
    dealt = sized.join(packs, "first").select(pack.alias("pack"), "content", "turns")

    def write(table: pa.Table) -> pa.Table:
        names, turns = table.column("content").to_pylist(), table.column("turns").to_pylist()
        text, nodes = write_tree({n: [(t["role"], t["text"]) for t in ts] for n, ts in zip(names, turns, strict=True)})
        interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        node = pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attend", pa.list_(interval)), ("loss", interval), ("conversations", pa.list_(pa.binary()))]
        )
        return pa.table([pa.array([text]), pa.array([nodes], pa.list_(node))], ["text", "nodes"])

    return dealt.groupBy("pack").applyInArrow(write, f"text string, nodes array<{_NODE}>")


def unpack_conversations(packs: DataFrame) -> DataFrame:
    """``(content, formatted, turns, trained)`` read back from packs; ``trained`` lists the texts under the loss."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, nodes in zip(batch.column("text"), batch.column("nodes"), strict=True):
                rows = list(read_tree(text.as_py(), nodes.as_py()))
                turns = [[{"role": r, "text": t} for r, t in parse_turns(whole)] for _, whole, _ in rows]
                columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
                columns += [pa.array(turns, pa.list_(turn)), pa.array([r[2] for r in rows], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["content", "formatted", "turns", "trained"])

    return packs.select("text", "nodes").mapInArrow(
        read, "content binary, formatted string, turns array<struct<role: string, text: string>>, trained array<string>"
    )


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the packs hold of each conversation: turn count, digests of all turns and of the trained texts, sizes."""
    whole = collect_turns(turns, key)
    back = unpack_conversations(pack_conversations(whole))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    digests = back.select(
        "content",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return whole.select(key, "content").join(digests, "content").drop("content")
