"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

from rxforms.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?\Z")
BEGINNING = re.compile(r"s?(ua)*u?\Z")


def cheapest(turns):
    """Try every edit at every turn; at most two turns in a row are inserted."""
    seen, faults = set(), []
    for role, text in turns:
        words = text.split()
        faults.append("bad" if not words or (role, text) in seen else "cut" if words[-1][-1] not in ".!?" else None)
        seen.add((role, text))
    found, limit = [], [4 * len(turns)]

    def search(i, roles, cost, audit, inserted):
        if cost > limit[0] or not BEGINNING.match(roles):
            return
        if i == len(turns) and SOUND.match(roles):
            found.append((cost, audit))
            limit[0] = cost
        if inserted < 2:
            for role in "ua":
                search(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            search(i + 1, roles, cost + 4, audit + "D", 0)
            if faults[i] != "bad":
                cost += 3 if faults[i] else 0
                search(i + 1, roles + (turns[i][0][:1] or "?"), cost, audit + "K", 0)
                for role in "ua":
                    search(i + 1, roles + role, cost + 3, audit + "R", 0)

    search(0, "", 0, "", 0)
    return min(found)


def random_turns(rng, n):
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["A.", "B?", "c", "", " ", "d! ", "E.", "F."]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_edits_are_the_cheapest_with_and_without_symbols():
    rng = random.Random(5)
    plain = turn_repair.Grammar([])
    packed = turn_repair.Grammar([("ua", "\u4e00"), ("\u4e00\u4e00", "\u4e01"), ("u-", "\u4e02"), ("Us", "\u4e03")])
    for _ in range(400):
        turns = random_turns(rng, rng.randint(0, 6))
        marks, _ = turn_repair._marks([{"role": r, "text": t} for r, t in turns])
        assert plain.cheapest_edits(marks) == packed.cheapest_edits(marks) == cheapest(turns), turns


def test_very_long_conversation():
    marks = "ua-Ua" * 40_000
    cost, audit = turn_repair.Grammar([("ua", "\u4e00")]).cheapest_edits(marks)
    assert (cost, audit) == (7 * 40_000, "KKDKK" * 40_000)


def test_repaired_conversations(spark):
    rng = random.Random(6)
    talks = {i: random_turns(rng, rng.randint(1, 6)) for i in range(60)} | {i: [("user", "Hi."), ("assistant", "Yes.")] for i in range(60, 90)}
    rows = [(i, n, role, text, 1, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int, _key string")
    ids = spark.createDataFrame([(i,) for i in [*talks, 500, 500]], "conv_id long")
    got = {r["conv_id"]: r for r in turn_repair.repair_turns(table, ids).collect()}
    assert len(got) == 91
    assert got[500][1:] == (0, 0, 0, 0, 0, 0, "", [])
    for i, turns in talks.items():
        assert (got[i]["cost"], got[i]["audit"]) == cheapest(turns)
        assert SOUND.match("".join(t["role"][0] for t in got[i]["repaired"]))
        kept = [t for t, edit in zip(turns, got[i]["audit"].replace("I", "")) if edit != "D"]
        assert [t["text"] for t in got[i]["repaired"] if t["text"]] == [text for _, text in kept]


def test_missing_values_gaps_and_order(spark):
    rows = [(1, 7, "user", "Go on"), (1, 4, "user", "Hi."), (1, None, "system", "Be kind."), (1, 4, None, "What?"), (1, 6, "assistant", None), (None, 1, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in turn_repair.repair_turns(table).collect()}
    # system, (missing role), user, blank assistant, user without an end
    assert got[1]["gaps"] == 1 and got[1]["blank"] == 1 and got[1]["truncated"] == 1 and got[1]["illegal"] == 2
    assert got[1]["cost"] == cheapest([("system", "Be kind."), (" ", "What?"), ("user", "Hi."), ("assistant", " "), ("user", "Go on")])[0]
    assert got[None]["audit"] == "KI"
    assert turn_repair.repair_turns(table.limit(0)).count() == 0


def test_digest_of_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (2, 0, "user", " ")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r["repaired_sha256"] for r in turn_repair.repair_digests(turn_repair.repair_turns(table)).collect()}
    assert got == {1: hashlib.sha256(b"user:Hi.\nassistant:").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
