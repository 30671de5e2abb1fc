r"""Repair the structure of conversations with the fewest edits.

A conversation should read ``system? (user assistant)+``, or be empty, and no
turn should be blank, said before or cut short. Turns can be kept, given
the other speaker's role, deleted, or inserted without text. Each edit has a
price, and the cheapest edits win.

What to do with a turn depends only on its role and its fault, so a
conversation is a string of *marks*. The roles so far leave it in one of four
states: at the start, after a system turn, after a user or after an assistant.
A mark is then a 4 x 4 matrix: the price of the cheapest edits that lead from one
state to another, with those edits. Matrices multiply like numbers, with + for *
and the minimum for +. Frequent pairs of marks become symbols of a grammar,
pairs of those as well, and so on (Re-Pair). A symbol's matrix is worked out
once, from the two it stands for, and serves every conversation in which it occurs.

The edits of a matrix are a rope: the ropes of both factors, not joined until the
end. Of equally cheap edits the string of initials that sorts first wins. Ropes
are never compared for that: the strings of one row of a matrix are as long in
turns and never begin with each other, so their ranks tell the order of products.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.llm.lineage import settled

RENAME, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: Pairs that make up less of all pairs of neighbours get no symbol of their own.
PAIR_SHARE = 0.01

START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_LEGAL = {"su", "ua", "au"}
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
#: A turn that has to go. Others have the initial of their role, in upper case if they are cut short.
_BAD = "-"


def _speaker(state: int) -> str:
    """The initial of the role that renamed and inserted turns get in a state."""
    return "a" if state == USER else "u"


def mark_matrix(mark: str) -> list:
    """The matrix of one turn. An entry is (price, rank in its row, rope) or None."""
    rows = []
    for state in range(4):
        found: dict[int, list] = {}
        at, inserts = state, 0
        while inserts < 3:
            edits = [(at, DELETE, "D")]
            if mark != _BAD:
                extra = CUT_SHORT if mark.isupper() else 0
                edits.append((_AFTER.get((at, mark.lower())), extra, "K"))
                edits.append((_AFTER[at, _speaker(at)], RENAME + extra, "R"))
            for after, price, name in edits:
                if after is not None:
                    found.setdefault(after, []).append((price + INSERT * inserts, "I" * inserts + name))
            at, inserts = _AFTER[at, _speaker(at)], inserts + 1
        best = {after: min(options) for after, options in found.items()}
        order = sorted(edits for _, edits in best.values())
        rows.append([(best[j][0], order.index(best[j][1]), best[j][1]) if j in best else None for j in range(4)])
    return rows


def product(left: list, right: list) -> list:
    """The matrix of two stretches of a conversation, one after the other."""
    rows = []
    for row in left:
        best = []
        for j in range(4):
            ways = [
                (row[k][0] + right[k][j][0], row[k][1], right[k][j][1], k)
                for k in range(4)
                if row[k] is not None and right[k][j] is not None
            ]
            best.append(min(ways, default=None))
        order = sorted(way[1:3] for way in best if way)
        rows.append([way and (way[0], order.index(way[1:3]), (row[way[3]][2], right[way[3]][j][2])) for j, way in enumerate(best)])
    return rows


def rope_text(rope) -> str:
    """The edits of a rope as one string."""
    pieces, ahead = [], [rope]
    while ahead:
        part = ahead.pop()
        if isinstance(part, tuple):
            ahead += [part[1], part[0]]
        else:
            pieces.append(part)
    return "".join(pieces)


class Grammar:
    """Symbols for frequent pairs, in the order in which they replace them, and a matrix for each."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.matrices = {mark: mark_matrix(mark) for mark in (_BAD, *"suaxSUAX")}
        for pair, symbol in rules:
            self.matrices[symbol] = product(self.matrices[pair[0]], self.matrices[pair[1]])

    def cheapest_edits(self, marks: str) -> tuple[int, str]:
        """Price and initials of the cheapest edits of a conversation."""
        way = [[(0, 0, ""), None, None, None]]
        for symbol in _packed(marks, self.rules):
            way = product(way, self.matrices[symbol])
        ends = []
        for state, entry in enumerate(way[0]):
            if entry is not None:
                missing = {SYSTEM: 2, USER: 1}.get(state, 0)
                ends.append((entry[0] + INSERT * missing, entry[1], missing, entry[2]))
        price, _, missing, rope = min(ends, key=lambda end: end[:2])
        return price, rope_text(rope) + "I" * missing


def _packed(marks: str, rules: list[tuple[str, str]]) -> str:
    for pair, symbol in rules:
        marks = marks.replace(pair, symbol)
    return marks


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Symbols for the pairs that are frequent in the column ``marks``.

    Every round counts the pairs of neighbours in all sequences and replaces
    the frequent ones that can't overlap. Equal sequences are counted once. The
    driver gets one count per pair: each symbol stands for a hundredth of all
    pairs at least, so they stay few however many conversations there are.
    """
    distinct = settled(sequences.groupBy("marks").agg(F.count(F.lit(1)).alias("n")))
    rules: list[tuple[str, str]] = []

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for marks, n in zip(batch.column("marks").to_pylist(), batch.column("n").to_pylist()):
                packed = _packed(marks, rules)
                for pair in zip(packed, packed[1:]):
                    counts["".join(pair)] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["pair", "n"])

    while True:
        pairs = distinct.mapInArrow(count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
        least = max(2, PAIR_SHARE * sum(row["n"] for row in pairs))
        firsts: set[str] = set()
        seconds: set[str] = set()
        found = []
        for pair, n in sorted(pairs, key=lambda row: (-row["n"], row["pair"])):
            first, second = pair
            overlaps = first in seconds or second in firsts or (first == second and first in firsts)
            if n >= least and not overlaps:
                found.append((pair, chr(0x4E00 + len(rules) + len(found))))
                firsts.add(first)
                seconds.add(second)
        if not found:
            return Grammar(rules)
        rules = rules + found


def _marks(turns: list[dict]) -> tuple[str, dict[str, int]]:
    """The marks of a conversation and the number of turns with each fault."""
    seen: set[tuple[str, str]] = set()
    marks, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for turn in turns:
        said = (turn["role"], turn["text"])
        initial = said[0][:1] if said[0][:1] in ("s", "u", "a") else "x"
        last = _LAST.search(said[1])
        if last is None or said in seen:
            faults["duplicate" if last else "blank"] += 1
            marks.append(_BAD)
        elif last[0] not in ".!?":
            faults["truncated"] += 1
            marks.append(initial.upper())
        else:
            marks.append(initial)
        seen.add(said)
    initials = [turn["role"][:1] for turn in turns]
    faults["illegal"] = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
    return "".join(marks), faults


def _edited(turns: list[dict], edits: str) -> list[dict]:
    """The conversation after its edits."""
    state, out, ahead = START, [], iter(turns)
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(ahead)
        if edit == "D":
            continue
        if edit != "K":
            turn = {"role": "assistant" if state == USER else "user", "text": turn["text"]}
        out.append({"role": turn["role"], "text": turn["text"]})
        state = _AFTER[state, turn["role"][0]]
    return out


_TURNS = "array<struct<role: string, text: string>>"
_COUNTS = "blank long, duplicate long, truncated long, illegal long"


def repair_turns(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    Turns follow each other by number, missing ones first, then by role and
    text. ``gaps`` counts the numbers missing between the first and the last
    turn; ``blank``, ``duplicate`` and ``truncated`` turns count under their first
    fault; ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has the initials of the edits (Keep, Rename, Delete, Insert) and
    ``cost`` their price. ``repaired`` lists the turns that result.

    A missing role or text is taken as one space: such a turn is renamed or
    deleted. Keys in ``conversations`` without any turn give an empty result with
    zeros, and an empty table gives no rows. Other columns are ignored. A
    conversation must fit in a task's memory.
    """
    said = F.struct(
        F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text")
    )
    rows = turns.select(F.col(key).alias("_key"), said.alias("_said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("_key")).distinct(), allowMissingColumns=True)
    number = F.col("_said.turn")
    gaps = F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0))
    grouped = rows.groupBy("_key").agg(gaps.alias("gaps"), F.array_sort(F.collect_list("_said")).alias("turns"))
    said_only = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = grouped.select("_key", "gaps", said_only.alias("turns"))
    key_type = grouped.schema["_key"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [_marks(t) for t in batch.column("turns").to_pylist()]
            for name in ("blank", "duplicate", "truncated", "illegal"):
                batch = batch.append_column(name, pa.array([faults[name] for _, faults in marked], pa.int64()))
            yield batch.append_column("marks", pa.array([marks for marks, _ in marked], pa.string()))

    marked = settled(grouped.mapInArrow(mark, f"_key {key_type}, gaps long, turns {_TURNS}, {_COUNTS}, marks string"))
    grammar = learn_grammar(marked.select("marks"))
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits_of = lru_cache(1 << 16)(grammar.cheapest_edits)
        for batch in batches:
            found = [edits_of(marks) for marks in batch.column("marks").to_pylist()]
            repaired = [_edited(t, edits) for t, (_, edits) in zip(batch.column("turns").to_pylist(), found)]
            batch = batch.drop_columns(["turns", "marks"]).append_column("cost", pa.array([c for c, _ in found], pa.int64()))
            batch = batch.append_column("audit", pa.array([e for _, e in found], pa.string()))
            yield batch.append_column("repaired", pa.array(repaired, turns_type))

    schema = f"_key {key_type}, gaps long, {_COUNTS}, cost long, audit string, repaired {_TURNS}"
    return marked.mapInArrow(repair, schema).withColumnRenamed("_key", key)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Repaired conversations with a digest of their turns instead of the turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")
