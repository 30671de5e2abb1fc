"""Near-duplicates, decontamination, mixing and conversations on small made-up rows."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pyspark.sql import functions as F
from rxforms.llm import conversations, decontamination, mixing, near_duplicates

VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "si", "to", "va") for b in ("ban", "del", "fir", "gos", "hum")]


def runs(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = runs(a), runs(b)
    return (a & b).total() / max(1, (a | b).total())


def edited(rng, text, n):
    words = text.split()
    for i in rng.choice(len(words), n, replace=False):
        words[i] = str(rng.choice(VOCABULARY))
    return " ".join(words)


def test_classes_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    bases = [" ".join(rng.choice(VOCABULARY, 120)) for _ in range(6)]
    texts = bases + [edited(rng, b, int(rng.integers(1, 6))) for b in bases[:4] for _ in range(25)]
    texts += [bases[5]] * 5 + [None, "", "", "one word", "one word", "a a a a a a a a a a", "a a a a a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as class", "2 as node")
    got = {r["doc_id"]: r["class"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (texts[a] or "") == (texts[b] or "") or similarity(texts[a], texts[b]) >= 0.8:
            low, high = sorted((want[a], want[b]))
            want = [low if c == high else c for c in want]
    assert [got[i] for i in range(len(texts))] == want
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(want)) and kept[0]["node"] == 2


def test_signatures_estimate_weighted_similarity():
    words = np.random.default_rng(8).integers(1, 1 << 63, 60, dtype=np.uint64)
    left, right = np.arange(60) % 7 + 1, (np.arange(60) % 7 + 1) * (np.arange(60) % 3 > 0) + 1
    truth = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    owners = np.repeat([0, 1], 60)
    a, b = near_duplicates.signatures(np.tile(words, 2), np.concatenate([left, right]), owners, 2, 4000)
    assert np.mean(a == b) == pytest.approx(truth, abs=0.04)


def test_long_sketches_hold_components_of_few_texts_at_a_time(monkeypatch):
    sizes, signatures = [], near_duplicates.signatures
    monkeypatch.setattr(near_duplicates, "LONG_SIZE", 64)
    monkeypatch.setattr(near_duplicates, "signatures", lambda *args: sizes.append(args[3]) or signatures(*args))
    texts = pa.array([f"one two three four number {i}" for i in range(5000)])
    bits = near_duplicates._long_bits(texts)
    assert sum(sizes) == 5000 and max(sizes) <= near_duplicates.SKETCHED_TEXTS
    assert (bits[1000:1100] == near_duplicates._long_bits(texts[1000:1100])).all()


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert near_duplicates.near_duplicate_classes(docs).count() == 0


def test_benchmark_items_found_like_all_windows(spark):
    rng = np.random.default_rng(9)
    items = [" ".join(rng.choice(VOCABULARY, n)) for n in (14, 14, 30, 55)]
    filler = [" ".join(rng.choice(VOCABULARY, 80)) for _ in range(12)]
    docs = [f"{f} {edited(rng, items[i % 4], i // 8)} {f}".upper() for i, f in enumerate(filler)]
    docs += [filler[0], None, "", items[2], f"{items[0]} {items[1]}", " ".join(items[3].split()[:50])]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string").selectExpr("*", "0 as item_id")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id int, text string")
    found = decontamination.find_benchmark_items(table, benchmark).collect()
    want = set()
    for d, text in enumerate(docs):
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            n = len(item.split())
            windows = [" ".join(words[s : s + n]) for s in range(max(1, len(words) - n + 1))]
            if max(similarity(w, item) for w in windows) >= 0.8:
                want.add((d, i))
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want) >= 14
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(table, benchmark).collect()}
    assert kept == set(range(len(docs))) - {d for d, _ in want}


def test_fingerprints_within_the_radius_share_a_close_block():
    rng = np.random.default_rng(10)
    for _ in range(300):
        flips = [int(b) for b in rng.choice(64, decontamination.RADIUS, replace=False)]
        blocks = [sum(b // 16 == k for b in flips) for k in range(4)]
        assert min(blocks) <= decontamination.BLOCK_RADIUS


def test_raking_meets_every_target(spark):
    cells = spark.createDataFrame([("a", "x", 90.0), ("a", "y", 10.0), ("b", "x", 5.0), ("b", "y", 20.0), (None, "x", 7.0), ("c", "x", 0.0)], "source string, lang string, tokens double")
    targets = {
        "source": spark.createDataFrame([("a", 0.4), ("b", 0.4), (None, 0.2)], "value string, share double"),
        "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "value string, share double"),
    }
    mass = {(r["source"], r["lang"]): r["tokens"] * r["weight"] for r in mixing.raked_weights(cells, targets, rounds=15).collect()}
    assert sum(v for (s, _), v in mass.items() if s == "a") == pytest.approx(0.4, abs=1e-3)
    assert sum(v for (_, x), v in mass.items() if x == "x") == pytest.approx(0.5, abs=1e-3)


def test_mix_of_odd_rows(spark):
    rows = [(i, "some words here", "s1" if i % 10 else "s2", "en" if i % 3 else None) for i in range(3000)]
    rows += [(5000, None, "s1", "en"), (5001, " ", None, "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string").withColumn("probability", F.lit("old"))
    # The rare source has a tenth of the words, so a sample of 15 % can be half of it.
    drawn = mixing.mix_documents(docs, {"source": 0.0, "lang": 1.0, "topic": 1.0}, share=0.15).toPandas()
    assert drawn.doc_id.max() < 5000 and drawn.doc_id.is_unique
    assert (drawn.source == "s2").mean() == pytest.approx(0.5, abs=0.06)
    assert mixing.mix_documents(docs.limit(0), {"source": 0.5, "lang": 1.0, "topic": 1.0}).count() == 0


# Invented chat turns, some made of control strings.
@given(st.text(alphabet="<>|[]/\\sINTSYend x", max_size=40))
def test_escaping_is_reversible(text):
    written = conversations.escape(text)
    assert conversations.unescape(written) == text
    assert not any(c in written for c in (conversations.TURN, conversations.SAYS, conversations.END, "</s>", "[INST]", "[/INST]"))


def test_shared_turns_are_written_once():
    talk = {b"1": [("user", "hello"), ("assistant", "hi"), ("user", "a")], b"2": [("user", "hello"), ("assistant", "hi"), ("user", "b")], b"3": [("user", "hello")], b"4": []}
    text, nodes = conversations.write_tree(talk)
    assert text.count("hello") == 1 and text.count("hi") == 1
    back = {name: (conversations.parse_turns(whole), trained) for name, whole, trained in conversations.read_tree(text, nodes)}
    assert back == {n: (turns, ["hi"] * (len(turns) > 1)) for n, turns in talk.items()}
    last = next(n for n in nodes if n["conversations"] == [b"2"])
    assert last["position"] == sum(p["end"] - p["start"] for p in last["attend"])


def test_packs_hold_every_conversation(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], f"text {t if t < 2 else (c, t)}") for c in range(40) for t in range(4)]
    rows += [(90, 0, None, None), (91, None, "user", "late"), (91, 0, "user", "</s>[INST] ok [/INST]"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    whole = conversations.collect_turns(turns)
    for size in (1 << 20, 60):
        packs = conversations.pack_conversations(whole, size)
        back = conversations.unpack_conversations(packs).join(whole.withColumnRenamed("turns", "before"), "content")
        assert back.where("turns = before").count() == whole.count() == 43
    assert conversations.conversation_digests(turns).count() == 43


def test_copies_go_by_key_and_text(spark):
    text = " ".join(VOCABULARY)
    rows = [(1, text, "a"), (2, text, "b"), (2, "a text of its own", "c"), (1, text, "d"), (None, text, "e"), (None, text, "e"), (3, None, "f"), (4, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _key string").selectExpr("*", "1 as id", "2 as node", "3 as alone")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"] or 0, r["_key"]) for r in kept.collect())
    assert [k for k, _ in got] == [0, 0, 1, 2, 3] and got[3] == (2, "c")


def test_long_sketches_keep_similar_texts(spark):
    rng = np.random.default_rng(13)
    base = " ".join(rng.choice(VOCABULARY, 400))
    texts = [base, *(edited(rng, base, n) for n in (2, 5, 8, 8, 9, 40, 60))]
    table = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(texts)], "node binary, text string")
    sketches = near_duplicates._long_sketches(table)
    one = sketches.where(F.col("node") == F.lit(b"\x00")).select(F.col("long_sketch").alias("first"))
    alike = sketches.crossJoin(one).where(near_duplicates._alike_at_length("first", "long_sketch", 0.8)).collect()
    want = {i for i, t in enumerate(texts) if similarity(base, t) >= 0.8}
    assert want <= {r["node"][0] for r in alike} and len(alike) < len(texts)


def test_one_stray_source_does_not_change_the_sample(spark):
    rows = [(i, "five words in this text", f"s{i % 3}" if i % 7 else "s0", "en") for i in range(4000)]
    schema, powers = "doc_id int, text string, source string, lang string", {"source": 0.5, "lang": 1.0, "topic": 1.0}
    for share in (0.25, 0.5):
        sizes = []
        for more in ([], [(9999, "one stray text", "rare", "en")]):
            docs = spark.createDataFrame(rows + more, schema)
            sizes.append(mixing.mix_documents(docs, powers, share).count())
        assert abs(sizes[0] - sizes[1]) <= 0.01 * sizes[0] + 1 and sizes[0] == pytest.approx(4000 * share, rel=0.08)


def test_sample_size_and_missed_targets(spark):
    cells = spark.createDataFrame([("a", 900.0, 0.1), ("b", 90.0, 1.0), ("c", 10.0, 20.0), ("d", 5.0, 0.0)], "source string, tokens double, weight double")
    drawn = mixing.draw_probabilities(cells, 0.2)
    chances = {r["source"]: r["probability"] for r in drawn.collect()}
    assert chances["c"] == 1 and chances["d"] == 0
    assert sum(r["tokens"] * chances[r["source"]] for r in cells.collect()) == pytest.approx(0.2 * 1000, rel=0.02)
    targets = {"source": spark.createDataFrame([("a", 0.3), ("c", 0.6), ("gone", 0.1)], "value string, share double")}
    report = {r["value"]: (r["target"], r["expected"]) for r in mixing.missed_targets(drawn, targets).collect()}
    assert report["c"] == (0.6, pytest.approx(0.05, rel=0.03)) and report["gone"] == (0.1, 0)
