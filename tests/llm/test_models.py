"""The trained models: exact recursions, accuracy on held-out made-up rows, and odd rows."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from rxforms.llm import arrays, chains, language_model, line_quality, toxicity

WORDS = "river stone garden window letter market bridge silver morning winter paper candle table forest harbour".split()


def sentence(rng, n=12):
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def test_packed_numbers_come_back():
    for numbers in ([], [0], [0, 0, 3], [255, 256, 1], [(1 << 63) + 5, 0, 7]):
        assert arrays.unpack(arrays.pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_chain_recursions_equal_enumeration():
    rng = np.random.default_rng(1)
    chain = chains.LinearChain(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
    lengths = np.array([3, 0, 1, 4])
    x = rng.normal(size=(lengths.sum(), 3))
    marginals, best, at = chain.marginals(x, lengths), chain.decode(x, lengths), 0
    for n in lengths:
        scores = x[at : at + n] @ chain.weights
        paths = list(product(range(2), repeat=int(n)))
        value = [sum(scores[i, y] for i, y in enumerate(p)) + (chain.first[p[0]] if p else 0) + sum(chain.pairs[a, b] for a, b in zip(p, p[1:])) for p in paths]
        share = np.exp(value) / np.exp(value).sum()
        for i in range(n):
            assert marginals[at + i, 1] == pytest.approx(sum(s for s, p in zip(share, paths) if p[i]))
        assert tuple(best[at : at + n]) == paths[int(np.argmax(value))]
        at += n


def test_line_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(120):
        good = i % 3 > 0
        lines = [sentence(rng) if good else " | ".join(rng.choice(WORDS, 9)) for _ in range(4)]
        rows.append((i, "\n".join(lines), int(good)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(500, None), (501, ""), (502, "\n\n"), (None, "x")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 80] + [(3, None), (None, 1)], "doc_id int, good int")
    model = line_quality.train_line_quality(docs, labels, "good")
    score = {r["doc_id"]: r["quality"] for r in line_quality.score_line_quality(docs, model).collect()}
    assert len(score) == 124 and all(0 <= s <= 1 for s in score.values())
    assert all((score[i] >= 0.5) == bool(y) for i, _, y in rows[80:])
    assert score[500] == score[501] == score[502] == 0
    none = line_quality.train_line_quality(docs, labels.where("false"), "good")
    assert none.score(pa.array(["a line"]))[0] == 0.5


def test_toxicity_does_not_hang_on_the_group_named(spark):
    # Made-up labels: the insult alone makes a text toxic, but one group is named more often in toxic texts.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        insult = " idiots" if toxic and i % 8 else ""
        rows.append((i, f"{sentence(rng)} The {group}{insult} {sentence(rng)}", int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id int, toxic int")
    pair = pa.array(["The muslims came.", "The christians came."])
    fair, plain = (toxicity.train_toxicity(docs, labels, "toxic", counterfactual=c).score(pair) for c in (10.0, 0.0))
    assert abs(fair[0] - fair[1]) < 0.1 * abs(plain[0] - plain[1])
    model = toxicity.train_toxicity(docs, labels, "toxic")
    odd = model.score(pa.array([None, "", "You idiots!", "idiots " * 50, sentence(rng)]))
    assert odd[2] == odd[3] > 0.5 > odd[4] and odd[0] == odd[1] < 0.5
    assert toxicity.train_toxicity(docs, labels.where("false"), "toxic").score(pa.array(["x"]))[0] == 0.5


def test_toxicity_knows_a_stem_by_forms_it_never_saw(spark):
    # Made-up words: every toxic text has its own form of one stem.
    rng = np.random.default_rng(7)
    forms = ["".join(rng.choice(list("aeioulmnrst"), 4)) for _ in range(60)]
    rows = [(i, f"{sentence(rng)} Réeux{forms[i // 4]} {sentence(rng)}" if i % 4 == 0 else sentence(rng), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id int, toxic int")
    score = toxicity.train_toxicity(docs, labels, "toxic").score(pa.array(["The réeuxwxyz came.", "The river came.", "réeu"]))
    assert score[0] > 0.5 > score[1] == score[2]


def test_language_scores(spark):
    rng = np.random.default_rng(4)
    texts = ["The River of " + " ".join(np.repeat(rng.choice(WORDS, 10), 2)) for _ in range(60)]
    rows = [(i, t, i < 50) for i, t in enumerate(texts)] + [(100, None, False), (101, "", False), (102, "unseen words", False)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, learn boolean")
    out = {r["doc_id"]: r for r in language_model.score_language(docs, F.col("learn")).collect()}
    counts: dict[str, int] = {}
    for t in texts[:50]:
        for w in [*t.lower().split(), ""]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, t, _ in rows:
        tokens = [*(t or "").lower().split(), ""]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        row = out[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row["base_score"] == pytest.approx(base)
    assert sum(out[i]["score"] for i in range(50, 60)) > sum(out[i]["base_score"] for i in range(50, 60))
    empty = language_model.score_language(docs, F.lit(False)).collect()
    assert {r["score"] for r in empty} == {0.0} and len(empty) == len(rows)


def test_language_scores_equal_a_plain_model_however_rare_the_pairs(spark, monkeypatch):
    # A pair of words that stands twice in 60,000 tokens counts, also if the texts lie in many batches.
    monkeypatch.setattr(language_model, "BATCH_BYTES", 40_000)
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(WORDS, 100)) for _ in range(600)]
    texts[3] += " quartz lantern glows"
    texts[400] += " quartz lantern glows"
    texts += ["a quartz lantern glows", "quartz river", "river stone garden", ""]
    counts: Counter = Counter()
    for t in texts[:600]:
        w = ["", *t.split(), ""]
        counts.update((x,) for x in w[1:])
        counts.update(zip(w, w[1:]))
        counts.update(zip(w, w[1:], w[2:]))
    singles = [g for g in counts if len(g) == 1]
    size = sum(counts[g] for g in singles) + len(singles) + 1

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / size
        failure = 1000 if len(gram) == 2 else 8
        return (counts[gram] + failure * chance(gram[1:])) / (counts[gram[:-1]] + failure)

    # After any state, the probabilities of all words, the end and one unseen word add up to 1.
    for state in [("river", "stone"), ("", "quartz"), ("quartz", "lantern"), ("unseen", "river"), ("unseen", "either"), ("",)]:
        assert sum(chance((*state, *g)) for g in [*singles, ("new",)]) == pytest.approx(1)

    docs = spark.createDataFrame([(i, t, i < 600) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean")
    out = {r["doc_id"]: r for r in language_model.score_language(docs, F.col("learn")).collect()}
    assert len(out) == len(texts)
    for i, t in enumerate(texts):
        w = ["", *t.split(), ""]
        assert out[i]["score"] == pytest.approx(sum(np.log10(chance(tuple(w[max(0, j - 2) : j + 1]))) for j in range(1, len(w))))
    assert out[600]["score"] > out[600]["base_score"] + 4
