"""Phrase mining against plain counts of all phrases. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F
from rxforms.llm import collocations
from rxforms.llm.hash_filter import HashFilter


def plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(said)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(said[i : i + k]) for i in range(len(said) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= found[q[i : i + k]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((1000 * found[p] * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        ranked.sort()
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(ranked[:top])]
    return out


def test_phrases_like_plain_counts(spark):
    rng = np.random.default_rng(11)
    vocabulary = ["of", "THE", "new", "york", "Äpfel", "x-y", "in", "fact", "a", "b"]
    rows = []
    for i in range(400):
        words = rng.choice(vocabulary, int(rng.integers(0, 40)), p=[0.2, 0.2, 0.1, 0.1, 0.05, 0.05, 0.1, 0.1, 0.05, 0.05])
        glue = rng.choice([" ", "  ", "\t", ", ", "\n", ".\u00a0"], len(words), p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])
        rows.append((["en", "de", None][i % 3], "".join(w + g for w, g in zip(words, glue)), i))
    rows += [("en", "as a matter of fact", 1)] * 50 + [("en", None, 2), ("en", "", 3), ("fr", "seul", 4), ("en", "the of " * 30_000, 5)]
    docs = spark.createDataFrame(rows, "lang string, text string, a int")
    for least, top in ((5, 20), (30, 2000)):
        got = collocations.mine_collocations(docs, least, top).collect()
        assert Counter(map(tuple, got)) == Counter(plain([r[:2] for r in rows], least, top))
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    n, often = 10**13, 10**12
    table = [("en", "", 1, n), ("en", "a", 1, often), ("en", "b", 1, often), ("en", "a b", 2, often - 1)]
    counts = spark.createDataFrame(table, "lang string, phrase string, size int, a long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    (row,) = collocations.mine_collocations(counts).collect()
    assert row["score"] == 1000 * (often - 1) * n // often**2


def test_hash_filter_never_misses(spark):
    hashes = np.random.default_rng(12).integers(0, 1 << 64, 4000, dtype=np.uint64)
    table = spark.createDataFrame([(int(h),) for h in hashes[:2000].view(np.int64)], "hash long")
    held = HashFilter(table, "hash", bits=20)
    assert held.may_hold(hashes[:2000]).all() and held.may_hold(hashes[2000:]).mean() < 0.02
    assert not HashFilter(table.where(F.lit(False)), "hash", bits=20).may_hold(hashes).any()


def test_counts_of_rare_words_travel_packed_and_frequent_ones_are_found():
    said = [f"w{i}" for i in range(100_000)]
    text = " ".join(said + said[:500] * 4)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    rows = list(collocations._hash_counts()(iter([batch] * 2)))
    assert sum(r.nbytes for r in rows) < 6 * 2 * len(said)
    table = pa.Table.from_batches(rows).sort_by("range").to_batches()
    found = np.concatenate([b.column(0).to_numpy() for b in collocations._frequent_hashes(10)(iter(table))]).view(np.uint64)
    words = collocations._Pieces(batch).words[:500]
    assert set(found) == set(collocations.mix(words) >> np.uint64(32) << np.uint64(32))


def test_a_task_gives_each_run_once(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    every = SimpleNamespace(may_hold=lambda hashes: np.ones(len(hashes), bool))
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 50, "text": ["one two. three", "eins. zwei drei"] * 50})
    rows = pa.Table.from_batches(collocations._spell(SimpleNamespace(value=(every, every, every)))(iter([batch] * 3))).to_pylist()
    assert len({(r["lang"], r["phrase"]) for r in rows}) == len(rows)
    packed = pa.Table.from_batches(collocations._count_phrases(SimpleNamespace(value=(every, every)))(iter([batch] * 3))).sort_by("range")
    assert packed["range"].to_pylist() == sorted(set(packed["range"].to_pylist()))
    counts = {r["hash"]: r["a"] for b in collocations._frequent_phrases(1)(iter(packed.to_batches())) for r in b.to_pylist()}
    found = {r["phrase"]: counts.get(r["hash"], r["n"]) for r in rows if r["lang"] == "en"}
    assert found == {"": 450, "one": 150, "one two": 150, "two": 150, "three": 150}


def test_texts_of_phrases_do_not_grow_with_the_number_of_tasks():
    rng = np.random.default_rng(13)
    every = SimpleNamespace(may_hold=lambda hashes: np.ones(len(hashes), bool))
    tasks = [pa.RecordBatch.from_pydict({"lang": ["en"] * 50, "text": [" ".join(rng.permutation([f"w{i}" for i in range(40)])) for _ in range(50)]}) for _ in range(20)]
    counts = pa.concat_tables(pa.Table.from_batches(collocations._count_phrases(SimpleNamespace(value=(every, every)))(iter([t]))) for t in tasks)
    often = pa.Table.from_batches(collocations._frequent_phrases(500)(iter(counts.sort_by("range").to_batches())))
    assert often["a"].to_pylist() == [1000] * 40
    marks = often["mark"].to_numpy().view(np.uint64)
    # Looks up whole marks where the filter takes their halves in turn.
    known = SimpleNamespace(may_hold=lambda hashes: np.isin(hashes, np.concatenate([marks, marks << np.uint64(32)])))
    spelled = [r for t in tasks for b in collocations._spell(SimpleNamespace(value=(every, every, known)))(iter([t])) for r in b.to_pylist() if r["phrase"]]
    assert {r["phrase"] for r in spelled} == {f"w{i}" for i in range(40)}
    assert len(spelled) < 3 * 40


def test_words_outside_frequent_phrases_are_not_counted_by_text(spark):
    docs = spark.createDataFrame([("en", "new york. alone. apart")] * 20, "lang string, text string")
    assert {r["phrase"] for r in collocations.phrase_counts(docs, 10).collect()} == {"", "new", "york", "new york"}
