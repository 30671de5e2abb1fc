"""Toxicity scores that do not hang on which group a text mentions.

A logistic model on the words of a text and their beginnings, which stand for
all forms of a stem. It is trained with a counterfactual
penalty: each labelled text that names a group is also read with that name
exchanged for another one, and a change of score costs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from rxforms.llm.arrays import LOWER, Texts, mix, run_hashes, slices, with_text_columns
from rxforms.llm.labelled import labelled_sample
from rxforms.llm.lineage import settled

#: Interchangeable names of groups; within a set, any may stand for any other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)

#: Lengths, in letters, of the word beginnings that count as features.
BEGINNINGS = (5, 6, 7)

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = False
_NOT_LETTER[128:] = False


def _features(column: pa.Array, named: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash and text of each word and word beginning.

    A word is a run of letters, ASCII capitals read as small ones; the words in ``named`` count
    only whole.
    """
    texts = Texts(column)
    starts, ends = texts.runs(_NOT_LETTER)
    words, owners = run_hashes(texts.bytes, starts, ends, LOWER), texts.owners(starts)
    letters = np.append(np.flatnonzero((texts.bytes & 0xC0) != 0x80), len(texts.bytes))
    first, after = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    free = ~np.isin(words, named)
    found, of = [words], [owners]
    for length in BEGINNINGS:
        long = free & (after - first >= length)
        cut = run_hashes(texts.bytes, starts[long], letters[first[long] + length], LOWER)
        found.append(mix(cut + np.uint64(length)))
        of.append(owners[long])
    return np.concatenate(found), np.concatenate(of), len(texts)


def _distinct(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(rows * width + columns), width)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the words and beginnings that matter, by ascending hash, and the score of a text without any.

    ``named`` holds the hashes of the group names.
    """

    words: np.ndarray
    weights: np.ndarray
    offset: float
    named: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        words, text, n = _features(column, self.named)
        z = np.full(n, self.offset)
        if len(self.words) and len(words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = self.words[at] == words
            rows, columns = _distinct(text[hit], at[hit], len(self.words))
            z += np.bincount(rows, self.weights[columns], n)
        return 1 / (1 + np.exp(-z))


def _telling_words(sample: DataFrame, rate: float, named: np.ndarray) -> np.ndarray:
    """Hashes of words and beginnings in at least 5 texts that are tied to the label beyond chance (5 standard deviations)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, text, _ = _features(part.column("text"), named)
                vocabulary, columns = np.unique(words, return_inverse=True)
                text, columns = _distinct(text, columns, max(1, len(vocabulary)))
                labels = part.column("label").to_numpy()[text]
                counts = [np.bincount(columns, w, len(vocabulary)).astype(np.int64) for w in (None, labels)]
                yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), *map(pa.array, counts)], ["word", "texts", "toxic"])

    words = sample.mapInArrow(run, "word long, texts long, toxic long").groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    spread = F.sqrt(F.col("texts") * rate * (1 - rate) + 1e-9)
    found = words.where((F.col("texts") >= 5) & (F.abs(F.col("toxic") - rate * F.col("texts")) >= 5 * spread))
    return np.array([r["word"] for r in found.select("word").collect()], np.int64).view(np.uint64)


def _presence(sample: DataFrame, keep: np.ndarray, named: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The combinations of words in ``keep`` that texts hold, their labels, and how many texts share both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, text, n = _features(part.column("text"), named)
                at = np.minimum(np.searchsorted(keep, words), len(keep) - 1)
                hit = keep[at] == words
                rows, columns = _distinct(text[hit], at[hit], len(keep))
                offsets = pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(columns))], ["label", "words"])

    found = sample.mapInArrow(run, "label int, words array<long>").groupBy("label", "words").count().collect()
    present = np.zeros((len(found), len(keep)), np.float32)
    for i, row in enumerate(found):
        present[i, row["words"]] = 1
    return present, np.array([r["label"] for r in found], float), np.array([r["count"] for r in found], float)


def _fit(
    present: np.ndarray, truth: np.ndarray, texts: np.ndarray, swaps: np.ndarray, counterfactual: float, ridge: float = 1.0
) -> np.ndarray:
    """Newton's method for the logistic loss, a ridge, and the squared score changes in ``swaps``.

    ``swaps`` is the sum of the outer products of the changes of features.
    """
    n, width = present.shape
    design = np.column_stack([present, np.ones(n, np.float32)])
    held = ridge * np.diag([*np.ones(width), 1e-3])
    held[:width, :width] += 2 * counterfactual * swaps
    w = np.zeros(width + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (texts * (truth - p)) - held @ w
        move = np.linalg.solve((design * (texts * p * (1 - p)).astype(np.float32)[:, None]).T @ design + held, slope)
        w = w + move * min(1.0, 5 / (np.abs(move).max() + 1e-12))
    return w


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 8000,
    counterfactual: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents.

    ``counterfactual`` weighs the squared score change when a group name gives
    way to the next one of its set. With no labelled document, every text
    scores one half.
    """
    sample = settled(labelled_sample(docs, labels, key, text, label, max_documents))
    rate = sample.agg(F.avg("label")).first()[0]
    if rate is None:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, np.zeros(0, np.uint64))
    next_term: dict[int, int] = {}
    for terms in identity_terms:
        own = [int(h) for h in _features(pa.array(terms), np.zeros(0, np.uint64))[0][: len(terms)]]
        next_term |= dict(zip(own, own[1:] + own[:1], strict=True))
    named = np.array(sorted(next_term), np.uint64)
    keep = np.union1d(_telling_words(sample, rate, named), named)
    place = {int(h): i for i, h in enumerate(keep)}
    present, truth, texts = _presence(sample, keep, named)
    terms = np.array([place[h] for h in next_term])
    after = np.array([int(np.flatnonzero(terms == place[n])[0]) for n in next_term.values()])
    moved = np.eye(len(terms))[after] - np.eye(len(terms))
    changes = present[:, terms] @ moved
    swaps = np.zeros((len(keep), len(keep)))
    swaps[np.ix_(terms, terms)] = (changes * texts[:, None]).T @ changes
    w = _fit(present, truth, texts, swaps, counterfactual)
    return ToxicityModel(keep, w[:-1], float(w[-1]), named)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each is toxic.

    Each word counts once, however often it stands in a text. A null or empty
    text scores like one without any telling word; an existing column called
    ``name`` is replaced.
    """
    return with_text_columns(docs, text, lambda column: {name: model.score(column)}, [StructField(name, DoubleType())])
