"""Document quality from a conditional random field over lines.

Every line gets the label good or bad from its own look and that of its
neighbours. A document's score is the share of its bytes that stand in good
lines, by the labels' marginal probabilities, put on the scale of the training
labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from rxforms.llm.arrays import LOWER, SEPARATOR, Texts, run_hashes, slices, with_text_columns
from rxforms.llm.chains import LinearChain, fit_chain
from rxforms.llm.labelled import labelled_sample

_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
#: Kinds of characters whose share of a line is a feature, and the share from which a second feature is on.
_CHARACTERS = {
    "capital": (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.3),
    "digit": (b"0123456789", 0.2),
    "mark": (b"#*$%&<>{}[]\\^~=_@", 0.04),
    "bar": (b"|", 0.04),
    "exclamation": (b"!?", 0.05),
    "punctuation": (b".,;:", 0.1),
}
_TABLES = []
for _bytes, _ in _CHARACTERS.values():
    _table = np.zeros(256, np.int32)
    _table[list(_bytes)] = 1
    _TABLES.append(_table)
_ENDINGS = np.zeros(256, bool)
_ENDINGS[list(b".!?:;\"')")] = True


def _line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-empty line, lines per text, and bytes per line."""
    data = texts.bytes
    starts, ends = texts.runs(_NEWLINE)
    counts = np.bincount(texts.owners(starts), minlength=len(texts)) if len(starts) else np.zeros(len(texts), int)
    if not len(starts):
        return np.zeros((0, 1)), counts, ends
    size = (ends - starts).astype(float)
    columns = [np.ones(len(starts)), np.log1p(size) / 5, size < 30, _ENDINGS[data[ends - 1]]]
    for table, (_, high) in zip(_TABLES, _CHARACTERS.values(), strict=True):
        total = np.concatenate([[0], np.cumsum(table[data])])
        share = (total[ends] - total[starts]) / size
        columns += [share, share >= high]
    first, last = texts.runs(SEPARATOR)
    words = run_hashes(data, first, last, LOWER)
    line = np.searchsorted(starts, first, "right") - 1
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    n_words = np.maximum(1, np.bincount(line, minlength=len(starts)))
    repeated = np.bincount(line, again, len(starts)) / n_words
    columns += [repeated, repeated >= 0.2, size / n_words / 10]
    own = np.column_stack(columns).astype(float)
    text = np.repeat(np.arange(len(texts)), counts)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.hstack([own, before, after]), counts, size


def _good_share(chain: LinearChain, features: np.ndarray, counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Share of each text's bytes in good lines; 0 for a text without a line."""
    n = len(counts)
    if not len(features):
        return np.zeros(n)
    good = chain.marginals(features, counts)[:, 1]
    text = np.repeat(np.arange(n), counts)
    return np.bincount(text, good * size, n) / np.maximum(1, np.bincount(text, size, n))


def _labelled_lines(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line features, lines per text and bytes per line of labelled texts, computed in tasks, and the texts' labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, counts, size = _line_features(Texts(part.column("text")))
                line = np.concatenate([[0], np.cumsum(counts)])
                lists = [pa.ListArray.from_arrays(pa.array(line * k, pa.int32()), pa.array(v.astype(float).ravel())) for k, v in ((features.shape[1], features), (1, size))]
                yield pa.RecordBatch.from_arrays([part.column("label"), *lists], ["label", "features", "size"])

    table = sample.mapInArrow(run, "label int, features array<double>, size array<double>").toArrow()
    features, size = (table.column(n).combine_chunks().flatten().to_numpy() for n in ("features", "size"))
    counts = pc.list_value_length(table.column("size")).to_numpy()
    return features.reshape(len(size), -1) if len(size) else np.zeros((0, 1)), counts, size, table.column("label").to_numpy()


@dataclass(frozen=True)
class LineQuality:
    """A trained line labeller, and the logistic curve from its shares to label probabilities."""

    chain: LinearChain
    slope: float
    offset: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is labelled good; 0 for a text without any character but newlines."""
        texts = Texts(column)
        share = _good_share(self.chain, *_line_features(texts))
        filled = np.bincount(texts.owners(texts.runs(_NEWLINE)[0]), minlength=len(texts)) > 0
        return np.where(filled, 1 / (1 + np.exp(-(self.slope * share + self.offset))), 0.0)


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, held back a little so that separable data has a finite answer."""
    design, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        slope = design.T @ (y - p) - 1e-2 * w
        w = w + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
    return max(0.0, float(w[0])), float(w[1])


def train_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 4000,
) -> LineQuality:
    """Fit on at most ``max_documents`` labelled documents; each line starts with its document's label.

    With no labelled document, every text with a line scores one half.
    """
    features, counts, size, truth = _labelled_lines(labelled_sample(docs, labels, key, text, label, max_documents))
    if not len(size):
        width = _line_features(Texts(pa.array(["x"])))[0].shape[1]
        return LineQuality(LinearChain(np.zeros((width, 2)), np.zeros((2, 2)), np.zeros(2)), 0.0, 0.0)
    chain = fit_chain(features, np.repeat(truth, counts), counts, 2, steps=150)
    return LineQuality(chain, *_logistic_curve(_good_share(chain, features, counts, size), truth))


def score_line_quality(docs: DataFrame, model: LineQuality, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with the probability that each is good.

    A null, empty or newline-only text scores 0. Repeated rows get equal
    scores; an existing column called ``name`` is replaced.
    """
    return with_text_columns(docs, text, lambda column: {name: model.score(column)}, [StructField(name, DoubleType())])
