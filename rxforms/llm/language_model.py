"""Score texts with an n-gram model run as a weighted automaton.

The states are the runs of words that the training texts hold, up to one word
shorter than the longest n-grams. An arc reads a word: it weighs ``count`` of the
n-gram against that of its state. Each state also has a failure arc of fixed
weight (``STRENGTHS``), which leads to the state without its first word, so the
probabilities after any state add up to 1. The state after a word depends on the
last few words only. One pass over a text thus takes one arc for each word.

The model grows with the corpus, so no task holds it. Documents are dealt into
batches of bounded size. Each batch asks for the counts of its own n-grams, which
are added up over all batches by ranges of their hashes. It asks with ascending
hashes and is answered in the same order, so that only differences between
neighbours, and what the other batches have counted, go through the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.llm.arrays import LOWER, SEPARATOR, Texts, mix, pack, run_hashes, slices, unpack

#: Stands for the end of a text, which is a token like any word, and for what comes before its first word.
END = np.uint64(0xE17A1465DD5F1E2D)
#: Weight of the failure arc from a state of one word, and from longer ones: a word seen alone says little about the next.
STRENGTHS = (1000.0, 8.0)
BATCH_BYTES = 16 << 20
#: Bits by which n-grams of two or more words are told apart: of 10^12 different ones, a thousandth share theirs.
GRAM_BITS = 50
WORD_BITS = 63
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by ``END``, and the offset of each text."""
    texts = Texts(column)
    starts, ends = texts.runs(SEPARATOR)
    counts = np.bincount(texts.owners(starts), minlength=len(texts)) if len(starts) else np.zeros(len(texts), int)
    offsets = np.concatenate([[0], np.cumsum(counts + 1)])
    out = np.full(offsets[-1], END)
    word = np.ones(len(out), bool)
    word[offsets[1:] - 1] = False
    out[word] = run_hashes(texts.bytes, starts, ends, LOWER)
    return out, offsets


def _grams(stream: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the tokens that such an n-gram ends at, and its hash there.

    The end of the text before stands for the start of a text, and no n-gram goes further back.
    """
    ids, whole = stream, np.ones(len(stream), bool)
    yield 1, whole, ids >> np.uint64(64 - WORD_BITS)
    inner = np.roll(stream, 1) != END
    for length in range(2, order + 1):
        ids = mix(np.roll(ids, 1) * _FACTOR + stream)
        if length > 2:
            whole = inner & np.roll(whole, 1)
        yield length, whole, ids[whole] >> np.uint64(64 - GRAM_BITS)


def _stream(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and offsets of a batch, and which tokens the model learns from."""
    stream, offsets = _tokens(texts.column("text").combine_chunks())
    return stream, offsets, np.repeat(texts.column("learn").to_numpy(), np.diff(offsets)).astype(bool)


def _distinct(ids: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending hashes, which of them stands at each place, and how often the model learns each here."""
    found, which = np.unique(ids, return_inverse=True)
    return found, which, np.bincount(which[learn], minlength=len(found))


def counted_elsewhere(dealt: DataFrame, batches: int, order: int = 3) -> DataFrame:
    """``(batch, length, part, more)``: how often other batches have each n-gram of a batch.

    ``dealt`` holds ``(batch, text, learn)``; only rows where ``learn`` is true
    are counted. The numbers are packed, in the order of the n-grams' hashes.
    """

    def asked(texts: pa.Table) -> pa.Table:
        stream, _, learn = _stream(texts)
        rows = []
        for length, whole, ids in _grams(stream, order):
            found, _, n = _distinct(ids, learn[whole])
            step = (1 << (WORD_BITS if length == 1 else GRAM_BITS)) // batches + 1
            cuts = np.searchsorted(found, np.arange(batches + 1, dtype=np.uint64) * np.uint64(step))
            rows += [(length, i, pack(np.diff(found[a:b], prepend=np.uint64(0))), pack(n[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        batch = pa.array(np.full(len(rows), texts.column("batch")[0].as_py()))
        kinds = {"length": pa.int64(), "part": pa.int64(), "hashes": pa.binary(), "n": pa.binary()}
        return pa.table([batch, *[pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())]], ["batch", *kinds])

    def added(asked: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack(x)) for x in asked.column("hashes").to_pylist()]
        own = np.concatenate([unpack(x) for x in asked.column("n").to_pylist()])
        found, which = np.unique(np.concatenate(hashes), return_inverse=True)
        more = np.bincount(which, own, len(found)).astype(np.uint64)[which] - own
        answers = np.split(more, np.cumsum([len(h) for h in hashes])[:-1])
        return asked.select(["batch", "length", "part"]).append_column("more", pa.array([pack(a) for a in answers], pa.binary()))

    rows = dealt.groupBy("batch").applyInArrow(asked, "batch long, length long, part long, hashes binary, n binary")
    return rows.groupBy("length", "part").applyInArrow(added, "batch long, length long, part long, more binary")


def _counts(stream: np.ndarray, learn: np.ndarray, elsewhere: pa.Table, order: int) -> list[np.ndarray]:
    """For each length: how often the training texts hold the n-gram that ends at each token; 0 where there is none."""
    answers = sorted(zip(*[elsewhere.column(c).to_pylist() for c in ("length", "part", "more")]))
    counts = []
    for length, whole, ids in _grams(stream, order):
        _, which, n = _distinct(ids, learn[whole])
        here = np.zeros(len(stream))
        here[whole] = (n + np.concatenate([unpack(more) for size, _, more in answers if size == length] or [n[:0]]))[which]
        counts.append(here)
    return counts


def probabilities(counts: list[np.ndarray], inner: np.ndarray, size: int) -> np.ndarray:
    """Probability of each token after those before it.

    ``inner`` marks all but the first tokens of texts. ``size`` is the number of
    training tokens and distinct words, plus one for a word never seen.
    """
    chance = (counts[0] + 1) / size
    reached = np.ones(len(inner), bool)
    for length, (state, arc) in enumerate(zip(counts, counts[1:]), 2):
        if length > 2:
            reached = inner & np.roll(reached, 1)
        failure = STRENGTHS[min(length, 3) - 2]
        chance = np.where(reached, (arc + failure * chance) / (np.roll(state, 1) + failure), chance)
    return chance


def _training_size(learn: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                values, counts = np.unique(_tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "n"])

    words = learn.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    size = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    return size["tokens"] or 0, size["distinct"]


def score_language(docs: DataFrame, training, key: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Score every text with a model learnt from the rows for which the condition ``training`` holds.

    Returns ``(key, n_tokens, n_known, train_tokens, base_score, score)``, one
    row per row of ``docs``. ``base_score`` is the log10 probability under
    single words with add-one smoothing, ``score`` that of the automaton of
    n-grams up to ``order`` words. A null or empty text is its end alone.
    Without training rows every token is equally likely. An empty table gives no rows.
    """
    learn = F.coalesce(training, F.lit(False)).alias("learn")
    full = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), learn)
    tokens, distinct = _training_size(full.where("learn"))
    size = tokens + distinct + 1
    total = full.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = total // BATCH_BYTES + 1
    # Rows without a key, or with the same one, are spread by their texts.
    dealt = full.withColumn("batch", F.pmod(F.xxhash64("id", "text"), F.lit(batches))).repartition("batch")

    def scored(texts: pa.Table, elsewhere: pa.Table) -> pa.Table:
        stream, offsets, learn = _stream(texts)
        counts = _counts(stream, learn, elsewhere, order)
        chance = probabilities(counts, np.roll(stream, 1) != END, size)
        parts = [(counts[0] > 0).astype(np.int64), np.log10((counts[0] + 1) / size), np.log10(chance)]
        sums = [pa.array(np.add.reduceat(x, offsets[:-1])) for x in parts]
        return pa.table([texts.column("id"), pa.array(np.diff(offsets)), *sums], ["id", "n_tokens", "n_known", "base_score", "score"])

    kind = full.schema["id"].dataType.simpleString()
    out = dealt.groupBy("batch").cogroup(counted_elsewhere(dealt, batches, order).groupBy("batch")).applyInArrow(
        scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return out.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
